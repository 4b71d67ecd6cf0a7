"""Sales by category and subcategory."""

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, month

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.numbers import rounded_ratio
from tallyhouse.functions.text import concat_distinct
from tallyhouse.operators.aggregates import (
    MONTH_PIVOT_COLUMNS,
    pivot_columns,
    sum_or_zero,
)
from tallyhouse.operators.quality import NOT_AVAILABLE
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.timeseries import TimeSeries
from tallyhouse.plans.sales.star import PRODUCT_JOIN_KEY, Star, years


def subcategory_sales_range(
    spark: SparkSession, data_dir: str, year: int = 2013
) -> DataFrame:
    """Return the line count, minimum and maximum line amount and average price per subcategory for one year.

    Lines with no matching product are grouped under a null subcategory. The average is rounded to cents.
    """
    totals_df = Star.open(spark, data_dir, years(year)).totals("subcategory")
    avg_price = rounded_ratio("price_total", "price_count", 2).alias("avg_price")
    return totals_df.select(
        "subcategory", "line_count", "min_sales", "max_sales", avg_price
    )


def category_rolling_average(
    spark: SparkSession, data_dir: str, months: int = 3
) -> DataFrame:
    """Return sales per category and month of year across all years, with a rolling average over `months` rows.

    This shows each category's seasonality. Months without order lines are skipped, and the window does not
    wrap around from January to December.
    """
    totals_df = Star.open(spark, data_dir).totals(
        "category", order_month=month("order_date")
    )
    rolling_window = TimeSeries(["category"], "order_month", "sales").last_rows(months)
    rolling_avg = rounded_ratio(
        F.sum("sales").over(rolling_window), count("sales").over(rolling_window), 2
    )
    return totals_df.filter(all_not_null("category", "order_month")).select(
        "category", "order_month", "sales", rolling_avg.alias("rolling_avg")
    )


def category_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's subcategories and share of categorized sales, including categories with no sales.

    `overall_sales` excludes lines with unmatched or uncategorized products. Shares are percentages rounded to
    one decimal place.
    """
    star = Star.open(spark, data_dir)
    categories_df = (
        star.products.filter(all_not_null("category"))
        .join(star.per_product(), PRODUCT_JOIN_KEY, "left")
        .groupBy("category")
        .agg(
            concat_distinct("subcategory").alias("subcategories"),
            sum_or_zero("sales").alias("sales"),
        )
    )
    # An unpartitioned window is safe: it has one row per category, and that count does not grow with sales volume.
    with_total_df = categories_df.withColumn(
        "overall_sales", F.sum("sales").over(Window.partitionBy())
    )
    return with_total_df.withColumn(
        "pct_of_overall", rounded_ratio(expr("sales * 100BD"), "overall_sales", 1)
    )


def weakest_subcategories(
    spark: SparkSession, data_dir: str, year: int = 2013, quarter: int = 4
) -> DataFrame:
    """Return the subcategories with the lowest sales in each category for one quarter, including ties.

    Only subcategories with non-null sales in that quarter are ranked. Use `unsold_subcategories` to find those
    without orders.
    """
    last_month = 3 * quarter
    period = dt.date(year, last_month - 2, 1), dt.date(
        year, last_month, calendar.monthrange(year, last_month)[1]
    )
    totals_df = Star.open(spark, data_dir, period).totals("category", "subcategory")
    lowest_sales_df = top_n_per_group(
        totals_df.filter(all_not_null("category", "subcategory", "sales")),
        ["category"],
        ["sales"],
        1,
        "place",
    )
    return lowest_sales_df.selectExpr("category", "subcategory", "sales AS total_sales")


def subcategory_annual_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual and cumulative sales per subcategory, with growth over its previous year with sales.

    `growth_factor` is the change relative to the earlier year's sales: 1.0 means that sales doubled.
    """
    totals_df = Star.open(spark, data_dir).totals(
        "subcategory", order_year=F.year("order_date")
    )
    series = TimeSeries(["subcategory"], "order_year", "sales")
    return (
        totals_df.filter(all_not_null("subcategory", "order_year", "sales"))
        .select(
            "subcategory",
            "order_year",
            col("sales").alias("sales_annual"),
            series.cumulative().alias("sales_cumulative"),
            series.previous().alias("sales_prev_year"),
        )
        .withColumn("sales_diff", expr("sales_annual - sales_prev_year"))
        .withColumn("growth_factor", rounded_ratio("sales_diff", "sales_prev_year", 1))
    )


def subcategory_month_pivot(
    spark: SparkSession, data_dir: str, year: int = 2013
) -> DataFrame:
    """Pivot one year's order line counts per subcategory into one column per month.

    Lines with no matching product are grouped under a null subcategory, so the counts sum to the year's total.
    """
    totals_df = Star.open(spark, data_dir, years(year)).totals(
        "subcategory", order_month=month("order_date")
    )
    return totals_df.groupBy("subcategory").agg(
        *pivot_columns("order_month", MONTH_PIVOT_COLUMNS, "line_count", sum_or_zero)
    )


def unsold_subcategories(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = dt.date(2011, 1, 1),
    end_date: dt.date = dt.date(2013, 12, 31),
) -> DataFrame:
    """Count and list the subcategories with no orders in an inclusive date range.

    Always returns exactly one row. The list is sorted, or null if every subcategory has orders.
    """
    star = Star.open(spark, data_dir, (start_date, end_date))
    return (
        star.products.filter(all_not_null("subcategory"))
        .join(star.per_product(), PRODUCT_JOIN_KEY, "left")
        .groupBy("subcategory")
        .agg(count("line_count").alias("sold_products"))
        .filter("sold_products = 0")
        .agg(
            count("*").alias("unsold_count"),
            concat_distinct("subcategory").alias("unsold_list"),
        )
    )


def subcategory_units_in_period(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = dt.date(2012, 4, 1),
    end_date: dt.date = dt.date(2013, 3, 31),
) -> DataFrame:
    """Return the line count and units per subcategory ordered in an inclusive date range, such as a fiscal year."""
    totals_df = Star.open(spark, data_dir, (start_date, end_date)).totals("subcategory")
    return totals_df.filter(all_not_null("subcategory")).select(
        "subcategory", "line_count", "units"
    )


def categories_without_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the categories that contain a current product with no product line."""
    unassigned_df = Star.open(spark, data_dir).products.filter(
        col("product_line") == NOT_AVAILABLE
    )
    categories_df = unassigned_df.select("category").distinct()
    return categories_df.agg(
        count("category").alias("category_count"),
        concat_distinct("category").alias("categories"),
    )
