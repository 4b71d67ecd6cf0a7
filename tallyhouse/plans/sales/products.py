"""Sales by product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, month, substring_index, when

from tallyhouse.functions.columns import is_true, all_not_null
from tallyhouse.functions.numbers import rounded_ratio
from tallyhouse.functions.text import (
    concat_distinct,
    like_ignore_case,
    trim_around_hyphens,
)
from tallyhouse.operators.aggregates import pivot_columns, sum_or_zero
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.timeseries import TimeSeries
from tallyhouse.plans.sales.star import PRODUCT_JOIN_KEY, Star, years
from tallyhouse.plans.warehouse.gold import with_product_key
from tallyhouse.sources.tables import read_table


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current products with no order lines, with a flag for red products.

    A line counts as a sale even if it has no date or amount.
    """
    star = Star.open(spark, data_dir)
    products_df = (
        star.products
        if "product_key" in star.products.columns
        else with_product_key(star.products)
    )
    is_red = is_true(like_ignore_case("product_name", "% red%")).alias("is_red")
    return products_df.join(star.per_product(), PRODUCT_JOIN_KEY, "left_anti").select(
        "product_key",
        "product_number",
        "product_name",
        "category",
        "subcategory",
        is_red,
    )


def product_cumulative_sales(
    spark: SparkSession, data_dir: str, first_year: int = 2011, last_year: int = 2012
) -> DataFrame:
    """Return monthly and year-to-date sales per product. Lines with no matching product are grouped together."""
    star = Star.open(spark, data_dir, years(first_year, last_year), categories=False)
    totals_df = star.totals(
        "product_number",
        "product_name",
        order_year=F.year("order_date"),
        order_month=month("order_date"),
    )
    ytd_sales = TimeSeries(
        ["product_number", "order_year"], "order_month", "sales"
    ).cumulative()
    return totals_df.select(
        "order_year",
        "order_month",
        "product_number",
        "product_name",
        "sales",
        ytd_sales.alias("cumulative_sales"),
    )


def product_year_pivot(
    spark: SparkSession,
    data_dir: str,
    name_like: str = "%sleeve%",
    first_year: int = 2012,
    last_year: int = 2014,
) -> DataFrame:
    """Pivot sales per matching product name into one column per year, including products with no sales.

    `name_like` is a case-insensitive LIKE pattern. Products with the same name are summed, and years without
    sales are filled with 0.
    """
    star = Star.open(spark, data_dir, years(first_year, last_year), categories=False)
    year_columns = {f"sales_{year}": year for year in range(first_year, last_year + 1)}
    yearly_sales_df = star.lines.groupBy(PRODUCT_JOIN_KEY).agg(
        *pivot_columns(F.year("order_date"), year_columns, "sales_amount")
    )
    return (
        star.products.filter(like_ignore_case("product_name", name_like))
        .join(yearly_sales_df, PRODUCT_JOIN_KEY, "left")
        .groupBy("product_name")
        .agg(*[sum_or_zero(column).alias(column) for column in year_columns])
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, year: int = 2013, top_n: int = 5
) -> DataFrame:
    """Return each category's `top_n` average line amounts for one year, with all product names at each rank.

    Averages are rounded to cents before ranking, so products with the same displayed value share a rank.
    """
    averages_df = (
        Star.open(spark, data_dir, years(year))
        .totals("category", "product_name")
        .filter(all_not_null("product_name", "sales"))
        .select(
            "category",
            "product_name",
            rounded_ratio("sales", "amount_count", 2).alias("avg_sales"),
        )
    )
    top_products_df = top_n_per_group(
        averages_df, ["category"], [desc("avg_sales")], top_n, "sales_rank"
    )
    return top_products_df.groupBy("category", "sales_rank", "avg_sales").agg(
        concat_distinct("product_name").alias("product_names")
    )


def product_line_average_price(
    spark: SparkSession, data_dir: str, year: int = 2012
) -> DataFrame:
    """Return one year's average order line price per product line. Unmatched products are grouped under null."""
    totals_df = Star.open(spark, data_dir, years(year), categories=False).totals(
        "product_line"
    )
    return totals_df.select(
        "product_line",
        rounded_ratio("price_total", "price_count", 2).alias("avg_price"),
    )


def product_name_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace around hyphens in product names, extract the size label and flag names containing 'Red'.

    The size label is the text after the last hyphen. `has_red_exact` is case-sensitive. `has_red_any_case` is
    case-insensitive, so it also matches 'Tapered'.
    """
    cleaned_name = trim_around_hyphens("prd_nm")
    return read_table(spark, data_dir, "crm_prd_info").select(
        "prd_id",
        "prd_nm",
        cleaned_name.alias("tidy_name"),
        when(col("prd_nm").contains("-"), substring_index(cleaned_name, "-", -1)).alias(
            "size_label"
        ),
        col("prd_nm").contains("Red").alias("has_red_exact"),
        like_ignore_case("prd_nm", "%red%").alias("has_red_any_case"),
    )
