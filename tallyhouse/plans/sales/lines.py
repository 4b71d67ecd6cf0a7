"""Reports built directly from the cleaned order lines and, where needed, the product history."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    trunc,
    when,
    xxhash64,
    year,
)

from tallyhouse.functions.columns import is_true, all_not_null
from tallyhouse.functions.dates import date_literal, is_weekend
from tallyhouse.operators.calendars import find_missing_dates
from tallyhouse.operators.intervals import point_in_time_join
from tallyhouse.plans.sales.star import get_order_lines_in_period, years
from tallyhouse.plans.warehouse.silver import clean_products, clean_sales
from tallyhouse.sources.tables import read_table

# 2**15 registers give a standard error of 0.6 percent in 32 KiB per month.
HLL_LG_CONFIG_K = 15


def zero_sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates with no orders between the first and last order dates.

    A gap indicates either a store closure or a missing data load. Every order line counts, regardless of its
    amount.
    """
    lines_df = clean_sales(read_table(spark, data_dir, "crm_sales_details"))
    return find_missing_dates(lines_df, "sls_order_dt").toDF("zero_sales_date")


def weekend_sales(
    spark: SparkSession, data_dir: str, first_year: int = 2011, last_year: int = 2013
) -> DataFrame:
    """Return the line count and total sales of Saturday and Sunday orders by year."""
    return (
        get_order_lines_in_period(
            read_table(spark, data_dir, "crm_sales_details"),
            years(first_year, last_year),
        )
        .filter(is_weekend("sls_order_dt"))
        .groupBy(year("sls_order_dt").alias("order_year"))
        .agg(count("*").alias("line_count"), F.sum("sls_sales").alias("weekend_sales"))
    )


def overdue_order_lines(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = dt.date(2014, 3, 1),
    recent_days: int = 30,
) -> DataFrame:
    """Return the lines that were past due and unshipped on `as_of`, with days overdue and a recent-order flag.

    Lines shipped after `as_of` count as open, so the report can also be run for historical dates.
    """
    as_of_date = date_literal(as_of)
    is_shipped = is_true(col("sls_ship_dt") <= as_of_date)
    lines_df = clean_sales(read_table(spark, data_dir, "crm_sales_details"))
    return lines_df.filter((col("sls_due_dt") < as_of_date) & ~is_shipped).select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_due_dt",
        "sls_sales",
        datediff(as_of_date, "sls_due_dt").alias("days_overdue"),
        is_true(datediff(as_of_date, "sls_order_dt") <= recent_days).alias("is_recent"),
    )


def sales_at_product_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to the product version valid on its order date to get the historical cost.

    The product dimension stores only the current cost. Lines without a valid version are kept with nulls. If a
    product was listed in two categories at once, its lines appear once per category.
    """
    lines_df = clean_sales(read_table(spark, data_dir, "crm_sales_details"))
    versions_df = clean_products(read_table(spark, data_dir, "crm_prd_info"))
    return point_in_time_join(
        lines_df,
        versions_df,
        {"sls_prd_key": "prd_key"},
        day="sls_order_dt",
        start="prd_start_dt",
        end="prd_end_dt",
    ).select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_order_dt",
        "sls_sales",
        "prd_id",
        "prd_start_dt",
        "prd_cost",
    )


def active_customers_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact line count and approximate distinct customer and order counts per month.

    Only fixed-size HyperLogLog sketches are shuffled, never the IDs.
    """
    lines_df = clean_sales(read_table(spark, data_dir, "crm_sales_details")).filter(
        all_not_null("sls_order_dt")
    )
    return lines_df.groupBy(trunc("sls_order_dt", "month").alias("order_month")).agg(
        count("*").alias("line_count"),
        _approx_count_distinct(expr("nullif(sls_cust_id, 0)")).alias(
            "customers_estimate"
        ),
        _approx_count_distinct(col("sls_ord_num")).alias("orders_estimate"),
    )


def _approx_count_distinct(value: Column) -> Column:
    """Estimate the distinct non-null count. Values are hashed first because the sketch ignores empty strings."""
    return hll_sketch_estimate(
        hll_sketch_agg(when(all_not_null(value), xxhash64(value)), HLL_LG_CONFIG_K)
    )
