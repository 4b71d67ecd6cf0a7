"""Leads and sales over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lag,
    lit,
    month,
    row_number,
    trunc,
    when,
    year,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import month_name
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, rounded_ratio
from tallyhouse.functions.text import equals_ignore_case
from tallyhouse.operators.aggregates import (
    at_maximum,
    at_minimum,
    money_or_zero,
    with_subtotals,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.leads.pairing import (
    BUYER_KEY,
    aggregate_sale_lead_pairs,
    with_buyer_key,
)
from tallyhouse.sources.tables import read_table

CATEGORY_PIVOT_COLUMNS = {
    "envelope_sales": "Envelopes",
    "letterhead_sales": "Letterhead",
    "copy_paper_sales": "Copy Paper",
}
LEAD_DETAIL_COLUMNS = {
    "sp": "sp_assigned",
    "city": "city",
    "state": "state",
    "region": "region",
}


def monthly_lead_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly lead growth and sales, with details of each month's smallest and largest sale.

    The two series are joined by position: the nth month with sales matches the nth month with leads. Row numbers
    are assigned only after aggregating to one row per month. If several sales tie for smallest or largest,
    each detail column takes its maximum among them.
    """
    sales = read_table(spark, data_dir, "lead_sales")
    leads = read_table(spark, data_dir, "leads")
    monthly_sales = _sales_by_month(sales, leads)
    lead_growth = _leads_by_month(leads)
    metric_columns = [
        name for name in monthly_sales.columns if name not in ("month", "position")
    ]
    return monthly_sales.join(lead_growth, "position", "left").select(
        year("month").alias("order_year"),
        month("month").alias("order_month"),
        *lead_growth.drop("position").columns,
        *metric_columns,
    )


def category_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales by calendar month across all years, with one column per category and a total row.

    Only sales with a matching lead are included. Sorting by `sort_position` puts the total first and the months
    in calendar order.
    """
    sales = read_table(spark, data_dir, "lead_sales").filter(all_not_null("order_date"))
    sales = sales.withColumn("sort_position", month("order_date"))
    pairs = aggregate_sale_lead_pairs(
        sales, read_table(spark, data_dir, "leads"), ["sort_position", "category"], []
    )
    pivot_exprs = {
        name: money_or_zero(
            when(equals_ignore_case("category", category), col("amount"))
        )
        for name, category in CATEGORY_PIVOT_COLUMNS.items()
    }
    category_totals = pairs.groupBy("sort_position", "category").agg(
        F.sum("amount").alias("amount")
    )
    label = when(col("sort_position") == 0, "*** TOTAL ***").otherwise(
        month_name("sort_position")
    )
    report = with_subtotals(category_totals, {"sort_position": 0}, **pivot_exprs)
    return report.select("sort_position", label.alias("sale_month"), *pivot_exprs)


def quick_conversions(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Return sales made at most `days` days after their lead date, including sales that precede it.

    A negative `days_after` usually indicates a lead that was entered late. Each buyer's distinct dates are joined
    first, so cost scales with the number of date pairs and output rows rather than with all sale-lead pairs.
    """
    sales, leads = (
        with_buyer_key(read_table(spark, data_dir, name))
        for name in ("lead_sales", "leads")
    )
    sale_keys = [BUYER_KEY, "order_date"]
    lead_keys = [BUYER_KEY, "lead_date"]
    date_pairs = (
        sales.select(sale_keys)
        .distinct()
        .join(leads.select(lead_keys).distinct(), BUYER_KEY)
    )
    matching_dates = date_pairs.withColumn(
        "days_after", datediff("order_date", "lead_date")
    ).filter(col("days_after") <= days)
    matching_sales = matching_dates.join(
        sales.select(*sale_keys, "sales_amt"), sale_keys
    )
    pairs = matching_sales.join(leads.select(*lead_keys, "cust_id"), lead_keys)
    return pairs.select("cust_id", "lead_date", "order_date", "days_after", "sales_amt")


def _sales_by_month(sales: DataFrame, leads: DataFrame) -> DataFrame:
    """Aggregate sales by month, pre-aggregating leads per buyer since only each detail's maximum is reported."""
    buyers = (
        with_buyer_key(leads)
        .groupBy(BUYER_KEY)
        .agg(
            count("*").alias("leads"),
            *[
                F.max(column).alias(alias)
                for alias, column in LEAD_DETAIL_COLUMNS.items()
            ],
        )
    )
    dated_sales = (
        with_buyer_key(sales)
        .filter(all_not_null("order_date"))
        .withColumnRenamed("category", "cat")
    )
    agg_exprs = [
        expr("sum(sales_amt * leads)").cast(MONEY_TOTAL_TYPE).alias("monthly_sales")
    ]
    for prefix, amount_agg, detail_agg in (
        ("min", F.min, at_minimum),
        ("max", F.max, at_maximum),
    ):
        agg_exprs.append(amount_agg("sales_amt").alias(f"{prefix}_sales_amt"))
        agg_exprs += [
            detail_agg("sales_amt", alias).alias(f"{prefix}_sales_{alias}")
            for alias in ("cat", *LEAD_DETAIL_COLUMNS)
        ]
    grouped_sales = lookup(dated_sales, buyers, [BUYER_KEY], "inner").groupBy(
        trunc("order_date", "month").alias("month")
    )
    return grouped_sales.agg(*agg_exprs).withColumn(
        "position", row_number().over(Window.orderBy("month"))
    )


def _leads_by_month(leads: DataFrame) -> DataFrame:
    month_window = Window.orderBy("month")
    previous_count = lag("num_leads").over(month_window)
    growth_pct = rounded_ratio(
        (col("num_leads") - previous_count) * 100, previous_count, 2
    )
    return (
        leads.filter(all_not_null("lead_date"))
        .groupBy(trunc("lead_date", "month").alias("month"))
        .agg(count_distinct("cust_id").alias("num_leads"))
        .select(
            row_number().over(month_window).alias("position"),
            year("month").alias("lead_year"),
            month("month").alias("lead_month"),
            "num_leads",
            coalesce(growth_pct, lit(0)).alias("pct_lead_growth"),
        )
    )
