"""Reports on customer purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, percentile_approx, when

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.text import equals_ignore_case
from tallyhouse.operators.aggregates import has_all, has_only
from tallyhouse.operators.joins import natural_join
from tallyhouse.plans.leads.pairing import BUYER_KEY, with_buyer_key
from tallyhouse.sources.tables import read_table

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 2000


def single_category_buyers(
    spark: SparkSession, data_dir: str, category: str = "Copy Paper"
) -> DataFrame:
    """Return buyers who purchased only `category`, with one spelling of their name.

    These buyers are cross-sell candidates. Names and categories are compared case-insensitively, and sales with
    a null category are ignored.
    """
    return (
        with_buyer_key(
            read_table(spark, data_dir, "lead_sales").filter(all_not_null("category"))
        )
        .groupBy(BUYER_KEY)
        .agg(
            F.min("cust_name").alias("spelling"),
            count("*").alias("sale_count"),
            has_only(lower("category"), category.lower()).alias("loyal"),
        )
        .filter("loyal")
        .drop("loyal")
    )


def salespeople_with_dual_buyers(
    spark: SparkSession,
    data_dir: str,
    first: str = "Envelopes",
    second: str = "Letterhead",
    min_buyers: int = 2,
) -> DataFrame:
    """Return salespeople with at least `min_buyers` buyers who each purchased both categories.

    This identifies salespeople who cross-sell. Both purchases must be from the same salesperson; purchases in
    other categories are ignored.
    """
    sales = with_buyer_key(read_table(spark, data_dir, "lead_sales"))
    return (
        sales.filter(
            all_not_null("sp_assigned") & equals_ignore_case("category", first, second)
        )
        .groupBy("sp_assigned", BUYER_KEY)
        .agg(has_all(lower("category"), [first.lower(), second.lower()]).alias("dual"))
        .filter("dual")
        .groupBy("sp_assigned")
        .agg(count("*").alias("dual_buyers"))
        .filter(col("dual_buyers") >= min_buyers)
    )


def own_lead_sales(
    spark: SparkSession, data_dir: str, leads_dir: str | None = None
) -> DataFrame:
    """Return each salesperson's total sales and the portion from leads assigned to them.

    The remainder comes from colleagues' leads or buyers with no lead. Set `leads_dir` to read leads from a
    separate directory or store. A sale counts once even if several leads share its buyer's name. Sales with a
    null salesperson are grouped into one row and never count as own-lead sales.
    """
    grouped_sales = read_table(spark, data_dir, "lead_sales").groupBy(
        "sp_assigned", lower("cust_name").alias(BUYER_KEY)
    )
    sales_totals = grouped_sales.agg(
        count("*").alias("sales"), F.sum("sales_amt").alias("amount")
    )
    assignments = (
        with_buyer_key(read_table(spark, leads_dir or data_dir, "leads"))
        .select("sp_assigned", BUYER_KEY)
        .distinct()
    )
    is_own_lead = col("own")
    return (
        natural_join(sales_totals, assignments.withColumn("own", lit(True)), "left")
        .groupBy("sp_assigned")
        .agg(
            F.sum("sales").alias("sale_count"),
            F.sum("amount").alias("sales_total"),
            F.sum(when(is_own_lead, col("sales")).otherwise(0)).alias("own_sale_count"),
            F.sum(when(is_own_lead, col("amount"))).alias("own_sales_total"),
        )
    )


def median_sale_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's sale count and approximate median amount, using quantile sketches to avoid a sort.

    The estimate is always an observed amount, with a relative rank error of at most 0.05 percent.
    """
    median = percentile_approx("sales_amt", 0.5, MEDIAN_ACCURACY).alias(
        "median_estimate"
    )
    sales = read_table(spark, data_dir, "lead_sales").filter(all_not_null("sales_amt"))
    return sales.groupBy("category").agg(count("*").alias("sale_count"), median)
