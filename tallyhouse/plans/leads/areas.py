"""Sales reports by lead location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, month, struct, trunc, year

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, rounded_ratio
from tallyhouse.operators.aggregates import (
    MONTH_PIVOT_COLUMNS,
    money_or_zero,
    pivot_columns,
    sum_or_zero,
    summary_rows,
    with_subtotals,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.leads.pairing import (
    join_sales_to_leads,
    aggregate_sale_lead_pairs,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table

AREA_COLUMNS = ["city", "state", "region"]


def region_state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and conversions by region and state, with labelled region subtotals and a grand total.

    A conversion is a matched sale-lead pair. `total_level` is 0 for a state, 1 for a region and 2 for the
    grand total, which distinguishes subtotals from null locations.
    """
    sales = read_table(spark, data_dir, "lead_sales")
    leads = read_table(spark, data_dir, "leads")
    state_totals = (
        aggregate_sale_lead_pairs(sales, leads, [], ["region", "state"])
        .groupBy("region", "state")
        .agg(F.sum("amount").alias("amount"), F.sum("pairs").alias("pairs"))
    )
    return with_subtotals(
        state_totals,
        {"region": "ALL REGIONS", "state": "ALL STATES"},
        state_sales=F.sum("amount").cast(MONEY_TOTAL_TYPE),
        conversion_count=sum_or_zero("pairs"),
    )


def area_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each year's sales per city and per region into one column per month.

    `area_level` marks each row as a city or a region. Cities are keyed by city and state, and months without
    sales show 0.
    """
    sales = _with_month(read_table(spark, data_dir, "lead_sales"))
    pairs = aggregate_sale_lead_pairs(
        sales, read_table(spark, data_dir, "leads"), ["month"], AREA_COLUMNS
    )
    group_keys = ["order_year", "region", "state", "city"]
    return (
        pairs.withColumn("order_year", year("month"))
        .groupingSets(
            [["order_year", "state", "city"], ["order_year", "region"]], *group_keys
        )
        .agg(
            expr("IF(grouping(region) = 1, 'city', 'region') AS area_level"),
            *pivot_columns(
                month("month"), MONTH_PIVOT_COLUMNS, "amount", money_or_zero
            ),
        )
        .select("area_level", *group_keys, *MONTH_PIVOT_COLUMNS)
    )


def sale_vs_area_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated sale with that month's average sale amount for its lead's city, state and region.

    Cities are grouped by name, regardless of state. All three averages come from one table of totals per month
    and location, computed without a row-level join. Window functions would send a large region's entire month to
    a single task.
    """
    sales = _with_month(read_table(spark, data_dir, "lead_sales"))
    leads = read_table(spark, data_dir, "leads")
    agg_exprs = [F.sum(name).alias(name) for name in ("amount", "priced_pairs")]
    area_totals = materialize(
        aggregate_sale_lead_pairs(sales, leads, ["month"], AREA_COLUMNS)
        .groupBy("month", *AREA_COLUMNS)
        .agg(*agg_exprs)
    )
    pairs = join_sales_to_leads(sales, leads, "cust_id", *AREA_COLUMNS)
    for area in AREA_COLUMNS:
        avg_sales = rounded_ratio(
            F.sum("amount"), F.sum("priced_pairs"), 2, precision=10
        ).alias(f"avg_{area}_sales")
        pairs = lookup(
            pairs,
            area_totals.groupBy("month", area).agg(avg_sales),
            ["month", area],
            match_nulls=True,
        )
    return pairs.select(
        "cust_id",
        *AREA_COLUMNS,
        "order_date",
        "sales_amt",
        *[f"avg_{area}_sales" for area in AREA_COLUMNS],
    )


def city_name_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead cities with the shortest and longest names, breaking ties lexicographically."""
    length = F.length("city")
    sort_keys = {"shortest": length, "longest": -length}
    extreme_cities = {
        label: F.min(struct(sort_key, "city"))["city"]
        for label, sort_key in sort_keys.items()
    }
    rows = {
        label: {"city": city, "name_length": F.length(city)}
        for label, city in extreme_cities.items()
    }
    return summary_rows(_read_distinct_cities(spark, data_dir), "extreme", rows)


def city_vowel_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct lead city with flags for a leading and a trailing vowel in its name."""
    return _read_distinct_cities(spark, data_dir).select(
        "city",
        col("city").rlike(r"(?i)\A[aeiou]").alias("starts_with_vowel"),
        col("city").rlike(r"(?i)[aeiou]\z").alias("ends_with_vowel"),
    )


def _read_distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "leads")
        .filter(all_not_null("city"))
        .select("city")
        .distinct()
    )


def _with_month(sales: DataFrame) -> DataFrame:
    return sales.filter(all_not_null("order_date")).withColumn(
        "month", trunc("order_date", "month")
    )
