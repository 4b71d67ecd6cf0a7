"""Legislator retention analysis, overall and by cohort."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct, year

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import century
from tallyhouse.operators.cohorts import (
    get_active_periods,
    get_event_periods,
    compute_retention,
)
from tallyhouse.sources.tables import read_table


def member_first_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start date and state of each member's first term."""
    terms = read_table(spark, data_dir, "legislator_terms").filter(
        all_not_null("id_bioguide", "term_start")
    )
    return terms.groupBy("id_bioguide").agg(
        F.min("term_start").alias("first_term"), _first_state().alias("first_state")
    )


def retention_by_term_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of members who start a term in each whole year since their first term began.

    Period 0 has a retention rate of 1. The curve dips in years without an election; `retention_in_office` avoids
    this.
    """
    terms = read_table(spark, data_dir, "legislator_terms")
    return compute_retention(get_event_periods(terms, "id_bioguide", "term_start"))


def retention_in_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of members in office at each year end after they first took office.

    Counting active periods instead of term starts treats members as retained throughout a multi-year term.
    """
    return compute_retention(_read_member_periods(spark, data_dir))


def retention_by_entry_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-end retention for cohorts defined by entry year and by entry century.

    `cohort_kind` identifies the cohort type, and each member belongs to one cohort of each type. Century 20
    covers the years 1900 to 1999.
    """
    member_periods = _read_member_periods(spark, data_dir).withColumns(
        {"year": year("first_day"), "century": century("first_day")}
    )
    cohort_periods = member_periods.unpivot(
        "periods", ["year", "century"], "cohort_kind", "cohort"
    )
    return compute_retention(cohort_periods, ["cohort_kind", "cohort"])


def retention_by_first_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-end retention by the state of each member's first term, ignoring later changes of state."""
    return compute_retention(
        _read_member_periods(spark, data_dir, first_state=_first_state()),
        ["first_state"],
    )


def retention_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-end retention by gender, excluding members with no recorded gender."""
    return compute_retention(
        _read_member_periods(spark, data_dir, gender=F.max("gender")).filter(
            all_not_null("gender")
        ),
        ["gender"],
    )


def _first_state() -> Column:
    """Return an aggregate for the earliest term's state, breaking ties by state in ascending order, nulls last."""
    return F.min(struct("term_start", isnull("state"), "state"))["state"]


def _read_member_periods(
    spark: SparkSession, data_dir: str, **attributes: Column
) -> DataFrame:
    terms = read_table(spark, data_dir, "legislator_terms")
    return get_active_periods(
        terms, "id_bioguide", "term_start", "term_end", **attributes
    )
