"""Range joins and aggregations over date intervals. Both bounds are inclusive; an interval with end < start is empty.

Spark plans a join on `day BETWEEN start AND end` as a nested loop join, which these operators avoid.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    floor,
    greatest,
    isnull,
    lead,
    least,
    sequence,
    unix_date,
    when,
    year,
)

from tallyhouse.functions.columns import ColumnOrName, all_not_null
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import broadcast_if_small, materialize

FEW_VERSIONS = 16


def join_days_in_span(
    spans_df: DataFrame,
    days_df: DataFrame,
    start: str,
    end: str,
    day: str,
    how: str = "inner",
    bin_days: int = 512,
) -> DataFrame:
    """Range join each interval to the rows of `days_df` within it. `how="left"` also keeps unmatched intervals.

    Dates are grouped into fixed-width bins, and each interval is exploded into the bins it overlaps so the
    bin can be used as an equi-join key. Set `bin_days` close to the typical interval length.
    """
    bins = when(
        col(start) <= col(end), sequence(_bin(start, bin_days), _bin(end, bin_days))
    )
    matched_df = (
        spans_df.select(start, end)
        .distinct()
        .withColumn("_bin", explode(bins))
        .join(days_df.withColumn("_bin", _bin(day, bin_days)), "_bin")
        .filter(col(day).between(col(start), col(end)))
    )
    return lookup(spans_df, matched_df.drop("_bin"), [start, end], how)


def point_in_time_join(
    facts_df: DataFrame,
    versions_df: DataFrame,
    on: Mapping[str, str],
    day: str,
    start: str,
    end: str,
    bin_days: int = 16,
) -> DataFrame:
    """Left join each fact to every version of its key that is valid on the fact's `day`.

    `on` maps join keys in `facts_df` to those in `versions_df`. A version with a null `end` is open-ended,
    and one with a null `start` is never valid.

    Keys with at most `FEW_VERSIONS` versions use a single bin. Keys with more are binned by date, with an
    open-ended last bin, so each fact is only compared with the versions that overlap its bin.
    """
    keys = list(on.values())
    valid_df = materialize(
        versions_df.filter(all_not_null(*keys) & (col(start) <= coalesce(end, start)))
    )
    hot_keys_df = broadcast_if_small(
        valid_df.groupBy(*keys)
        .agg(
            F.max(_bin(start, bin_days)).alias("_last_bin"),
            count("*").alias("_versions"),
        )
        .filter(col("_versions") > FEW_VERSIONS)
        .drop("_versions")
    )

    def get_bin(date_col: str) -> Column:
        return when(isnull("_last_bin"), 0).otherwise(
            least(_bin(date_col, bin_days), "_last_bin")
        )

    join_keys = {
        **{left_key: f"_of_{right_key}" for left_key, right_key in on.items()},
        "_bin": "_of_bin",
    }
    binned_versions_df = (
        valid_df.join(hot_keys_df, keys, "left")
        .withColumn("_of_bin", explode(sequence(get_bin(start), get_bin(end))))
        .drop("_last_bin")
        .withColumnsRenamed({key: f"_of_{key}" for key in keys})
    )
    binned_facts_df = facts_df.join(
        hot_keys_df.toDF(*on, "_last_bin"), list(on), "left"
    )
    binned_facts_df = binned_facts_df.select(
        *facts_df.columns, get_bin(day).alias("_bin")
    )
    key_conditions = [
        col(left_key) == col(right_key) for left_key, right_key in join_keys.items()
    ]
    in_range = col(day).between(col(start), coalesce(end, day))
    return binned_facts_df.join(
        binned_versions_df, [*key_conditions, in_range], "left"
    ).drop("_bin", *join_keys.values())


def year_ends_in_span(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of the years whose December 31 falls within the interval, or null if there are none."""
    first_year = year(start)
    last_year = year(date_add(end, 1)) - 1
    return when(first_year <= last_year, sequence(first_year, last_year))


def daily_coverage(
    spans_df: DataFrame, holder_col: str, start: str, end: str
) -> DataFrame:
    """Count active `spans` and distinct `holders` for each `day` from the earliest start to the latest end.

    Instead of being exploded into days, each interval emits +1 on its start date and -1 the day after its
    end, and a running sum of these deltas gives the counts. For `holders`, intervals are first trimmed to
    remove overlap with the same holder's earlier ones. Both windows have at most one row per day per partition.
    """
    preceding_window = (
        Window.partitionBy("holder")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    valid_df = spans_df.filter(
        all_not_null(holder_col) & (col(start) <= col(end))
    ).select(
        col(holder_col).alias("holder"),
        col(start).alias("first"),
        date_add(end, 1).alias("after"),
    )
    non_overlapping_df = (
        valid_df.groupBy("holder", "first")
        .agg(F.max("after").alias("after"))
        .select(
            greatest("first", F.max("after").over(preceding_window)).alias("first"),
            "after",
        )
        .filter("first < after")
    )
    span_deltas_df = valid_df.selectExpr(
        "stack(2, first, 1, 0, after, -1, 0) AS (day, spans, holders)"
    )
    holder_deltas_df = non_overlapping_df.selectExpr(
        "stack(2, first, 0, 1, after, 0, -1) AS (day, spans, holders)"
    )
    date_window = Window.orderBy("day")
    return (
        span_deltas_df.union(holder_deltas_df)
        .groupBy("day")
        .agg(F.sum("spans").alias("spans"), F.sum("holders").alias("holders"))
        .select(
            sequence("day", date_sub(lead("day").over(date_window), 1)).alias(
                "unchanged"
            ),
            F.sum("spans").over(date_window).alias("spans"),
            F.sum("holders").over(date_window).alias("holders"),
        )
        .select(explode("unchanged").alias("day"), "spans", "holders")
    )


def _bin(day: str, bin_days: int) -> Column:
    return floor(unix_date(day) / bin_days)
