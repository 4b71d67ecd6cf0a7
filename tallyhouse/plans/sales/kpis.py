"""Key performance indicators (KPIs) for sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_number, struct, when

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.numbers import rounded_mean
from tallyhouse.functions.text import concat_distinct
from tallyhouse.plans.sales.star import PRODUCT_JOIN_KEY, Star


def business_kpi_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nine KPIs as (`item`, `item_value`) rows.

    Three are global aggregates, and six describe the order lines with the maximum or minimum amount. For tied
    lines, the report shows the highest order number, the latest date and every category or subcategory.
    """
    star = Star.open(spark, data_dir)
    global_aggs = {
        "least": F.min("sales_amount"),
        "greatest": F.max("sales_amount"),
        "revenue": F.sum("sales_amount"),
        "mean_price": rounded_mean("price"),
        "units": F.sum("quantity"),
    }
    global_stats = star.lines.agg(struct(*alias_columns(global_aggs))).scalar()

    amount = col("sales_amount")
    min_max_products_df = (
        star.lines.withColumns(
            {
                "top": amount == global_stats["greatest"],
                "bottom": amount == global_stats["least"],
            }
        )
        .filter("top OR bottom")
        .groupBy(PRODUCT_JOIN_KEY, "top", "bottom")
        .agg(
            F.max("order_number").alias("order_number"),
            F.max("order_date").alias("order_date"),
        )
    )
    min_max_aggs = {
        "Max Sales Order ID": F.max(_value_if_flagged("top", "order_number")),
        "Min Sales Order ID": F.max(_value_if_flagged("bottom", "order_number")),
        "Highest Sales Date": F.max(_value_if_flagged("top", "order_date")),
        "Lowest Sales Date": F.max(_value_if_flagged("bottom", "order_date")),
        "Highest Sales Category": concat_distinct(_value_if_flagged("top", "category")),
        "Lowest Sales Subcategory": concat_distinct(
            _value_if_flagged("bottom", "subcategory")
        ),
    }
    kpis = {
        "Total Revenue": format_number(global_stats["revenue"], 2),
        "Average Price": global_stats["mean_price"],
        "Total Units Sold": global_stats["units"],
        **{name: col(name) for name in min_max_aggs},
    }
    return (
        star.describe(min_max_products_df, "category", "subcategory")
        .agg(*alias_columns(min_max_aggs))
        .select(*[value.cast("string").alias(name) for name, value in kpis.items()])
        .unpivot([], list(kpis), "item", "item_value")
    )


def _value_if_flagged(flag_column: str, value_column: str) -> Column:
    return when(col(flag_column), col(value_column))
