"""Date coverage of legislator terms and related calendar jobs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, explode_outer, lit, make_date

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import date_literal, whole_months, whole_years
from tallyhouse.operators.aggregates import concat_ordered
from tallyhouse.operators.calendars import build_date_dimension
from tallyhouse.operators.intervals import (
    daily_coverage,
    join_days_in_span,
    year_ends_in_span,
)
from tallyhouse.operators.joins import with_group_aggregates
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table


def year_end_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each term into one row per December 31 it covers, or one row with a null `year_end` if it covers none.

    These are the detail records for year-end retention. `period` is the number of whole years from the start of
    the member's first term to the start of this one.
    """
    terms = read_table(spark, data_dir, "legislator_terms").filter(
        all_not_null("id_bioguide", "term_start")
    )
    year_end = make_date("year", lit(12), lit(31)).alias("year_end")
    return (
        with_group_aggregates(terms, ["id_bioguide"], first_term=F.min("term_start"))
        .withColumn("period", whole_years("first_term", "term_start"))
        .withColumn("year", explode_outer(year_ends_in_span("term_start", "term_end")))
        .select(
            "id_bioguide", "first_term", "term_start", "term_end", year_end, "period"
        )
    )


def terms_at_quarter_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each term to the quarter-end dates it covers. Terms that cover none get a null `quarter_end`.

    The dates come from the date dimension, so the same range join works for any other set of reporting dates.
    """
    terms = read_table(spark, data_dir, "legislator_terms").select(
        "id_bioguide", "term_start", "term_end"
    )
    date_dim = build_date_dimension(
        terms.selectExpr("explode(array(term_start, term_end)) AS day"), "day"
    )
    quarter_ends = date_dim.filter(
        "is_month_end AND month(calendar_date) % 3 = 0"
    ).selectExpr("calendar_date AS quarter_end")
    return join_days_in_span(
        terms, quarter_ends, "term_start", "term_end", "quarter_end", how="left"
    )


def terms_ending_soon(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = dt.date(2024, 12, 31),
    months: int = 3,
) -> DataFrame:
    """Return terms that are active on `as_of` and expire in fewer than `months` whole months."""
    as_of_date = date_literal(as_of)
    return (
        read_table(spark, data_dir, "legislator_terms")
        .filter(as_of_date.between(col("term_start"), col("term_end")))
        .select(
            "id_bioguide",
            "term_start",
            "term_end",
            datediff("term_end", "term_start").alias("duration_days"),
            whole_months(as_of_date, "term_end").alias("months_left"),
        )
        .filter(col("months_left") < months)
    )


def members_in_office_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active terms and distinct members in office on each calendar day.

    The counts differ when a member has overlapping or duplicate terms. Terms with a null end date or an end date
    before the start date are ignored.
    """
    terms = read_table(spark, data_dir, "legislator_terms")
    return daily_coverage(terms, "id_bioguide", "term_start", "term_end").toDF(
        "calendar_date", "open_terms", "members"
    )


def calendar_dimension(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish `date_dim` with weekday, month-end, leap-year and Friday the 13th attributes.

    It has one row per day for the years in which terms start, so joining to it reveals date gaps in other tables.
    """
    date_dim = build_date_dimension(
        read_table(spark, data_dir, "legislator_terms"), "term_start"
    )
    return TableStore(spark, store_dir).publish("date_dim", date_dim)


def leap_year_friday_13ths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the months with a Friday the 13th for each leap year in the date dimension."""
    return (
        build_date_dimension(
            read_table(spark, data_dir, "legislator_terms"), "term_start"
        )
        .filter("day_of_month = 13 AND day_name = 'Friday' AND is_leap_year")
        .groupBy("calendar_year")
        .agg(
            count("*").alias("friday_13ths"),
            concat_ordered("month_name", "calendar_date", ", ").alias("months"),
        )
    )
