"""Cohort retention in two steps: find each member's active periods, then compute the retention rate per cohort.

The first step is the only large shuffle. Partial aggregation deduplicates each member's days or years before
the shuffle, so the values shuffled per member are bounded by the date range rather than the row count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    col,
    collect_set,
    count,
    explode_outer,
    expr,
    first,
    lit,
    transform,
)

from tallyhouse.functions.columns import alias_columns, all_not_null
from tallyhouse.functions.dates import whole_years
from tallyhouse.operators.intervals import year_ends_in_span


def get_event_periods(
    events: DataFrame,
    member_col: str,
    date_col: str,
    period_func: Callable[[Column, Column], Column] = whole_years,
    **attributes: Column,
) -> DataFrame:
    """Return one row per member with `first_day`, the aggregates in `attributes`, and the `periods` with events.

    `period_func` computes an event's period as the time elapsed since `first_day`. Rows with a null member or
    date are ignored.
    """
    members = (
        events.filter(all_not_null(member_col, date_col))
        .groupBy(member_col)
        .agg(
            F.min(date_col).alias("first_day"),
            collect_set(date_col).alias("periods"),
            *alias_columns(attributes),
        )
    )
    periods = transform(
        "periods", lambda event_date: period_func(col("first_day"), event_date)
    )
    return members.withColumn("periods", array_distinct(periods))


def get_active_periods(
    intervals: DataFrame, member_col: str, start: str, end: str, **attributes: Column
) -> DataFrame:
    """Return one row per member with `first_day`, the aggregates in `attributes`, and their active `periods`.

    A member is active in period n if an interval contains December 31 of the nth year after their first year.
    Every member is active in period 0, even if no interval reaches a year end. Intervals are exploded to one row
    per year before `attributes` is computed, so use duplicate-insensitive aggregates such as `min` and `max`.
    """
    members = (
        intervals.filter(all_not_null(member_col, start))
        .withColumn("_year", explode_outer(year_ends_in_span(start, end)))
        .groupBy(member_col)
        .agg(
            F.min(start).alias("first_day"),
            collect_set("_year").alias("periods"),
            *alias_columns(attributes),
        )
    )
    periods = transform("periods", lambda year: year - F.year("first_day"))
    return members.withColumn("periods", array_union(lit([0]), periods))


def compute_retention(members: DataFrame, cohort_cols: Sequence[str] = ()) -> DataFrame:
    """Compute `cohort_size`, `cohort_retained` and the fraction `pct_retained` for each cohort and `period`.

    `members` is the output of `get_event_periods` or `get_active_periods`. Each window partition has only one
    row per period.
    """
    cohort_size = first("cohort_retained").over(
        Window.partitionBy(*cohort_cols).orderBy("period")
    )
    return (
        members.select(*cohort_cols, explode_outer("periods").alias("period"))
        .groupBy(*cohort_cols, "period")
        .agg(count("*").alias("cohort_retained"))
        .select(
            *cohort_cols, "period", cohort_size.alias("cohort_size"), "cohort_retained"
        )
        .withColumn("pct_retained", expr("cohort_retained / cohort_size"))
    )
