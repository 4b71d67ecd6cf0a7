"""The star schema of order lines and products used by the sales reports."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.dates import date_as_number, date_literal
from tallyhouse.plans.warehouse import gold, silver
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table

PRODUCT_JOIN_KEY = "product_link"
Period = tuple[dt.date, dt.date]

# Measure name -> (aggregate expression over order lines, function that merges partial aggregates).
MEASURE_AGGREGATIONS = {
    "line_count": ("count(*)", "sum"),
    "units": ("sum(quantity)", "sum"),
    "sales": ("sum(sales_amount)", "sum"),
    "amount_count": ("count(sales_amount)", "sum"),
    "min_sales": ("min(sales_amount)", "min"),
    "max_sales": ("max(sales_amount)", "max"),
    "price_total": ("sum(price)", "sum"),
    "price_count": ("count(price)", "sum"),
}


def years(first_year: int, last_year: int | None = None) -> Period:
    """Return the period from January 1 of `first_year` to December 31 of `last_year` (default: the same year)."""
    return dt.date(first_year, 1, 1), dt.date(last_year or first_year, 12, 31)


@dataclass(frozen=True)
class Star:
    """Order lines and current products that share the join key `product_link`."""

    lines: DataFrame
    products: DataFrame

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        period: Period | None = None,
        categories: bool = True,
    ) -> "Star":
        """Read the star schema from the gold tables in `data_dir`, or derive it from bronze if they do not exist.

        The bronze path uses the product number as the join key to avoid generating surrogate keys.
        Both paths push the order date filter for `period` down to the file scan.
        """
        store = TableStore(spark, data_dir)
        if store.exists(gold.FACT_SALES) and store.exists(gold.DIM_PRODUCTS):
            gold_tables = gold.read_star_schema(store, [gold.DIM_PRODUCTS])
            lines_df = gold_tables[gold.FACT_SALES]
            products_df = gold_tables[gold.DIM_PRODUCTS]
            join_key = "product_key"
            if period:
                lines_df = lines_df.filter(
                    col("order_date").between(*map(date_literal, period))
                )
        else:
            raw_df = read_table(spark, data_dir, "crm_sales_details")
            lines_df = gold.rename_sales_columns(
                get_order_lines_in_period(raw_df, period)
                if period
                else silver.clean_sales(raw_df)
            )
            products_df = gold.get_current_products(
                silver.get_latest_products(read_table(spark, data_dir, "crm_prd_info"))
            )
            if categories:
                categories_df = silver.clean_categories(
                    read_table(spark, data_dir, "erp_px_cat")
                )
                products_df = gold.with_categories(products_df, categories_df)
            join_key = "product_number"
        return cls(
            lines_df.withColumnRenamed(join_key, PRODUCT_JOIN_KEY),
            products_df.withColumn(PRODUCT_JOIN_KEY, col(join_key)),
        )

    def describe(self, totals_df: DataFrame, *attributes: str) -> DataFrame:
        """Left join product attributes onto per-product totals. Attributes are null for unmatched products."""
        return totals_df.join(
            self.products.select(PRODUCT_JOIN_KEY, *attributes),
            PRODUCT_JOIN_KEY,
            "left",
        )

    def per_product(self, **by: Column) -> DataFrame:
        """Compute all `MEASURE_AGGREGATIONS`, grouped by product join key and the order line expressions in `by`."""
        measures = [
            expr(f"{agg_expr} AS {name}")
            for name, (agg_expr, _) in MEASURE_AGGREGATIONS.items()
        ]
        return self.lines.groupBy(PRODUCT_JOIN_KEY, *alias_columns(by)).agg(*measures)

    def totals(self, *attributes: str, **by: Column) -> DataFrame:
        """Compute all `MEASURE_AGGREGATIONS`, grouped by product attributes and order line expressions.

        Lines are pre-aggregated per product to avoid join skew from best sellers. Spark prunes unused measures.
        """
        measures = [
            expr(f"{merge_func}({name}) AS {name}")
            for name, (_, merge_func) in MEASURE_AGGREGATIONS.items()
        ]
        return (
            self.describe(self.per_product(**by), *attributes)
            .groupBy(*attributes, *by)
            .agg(*measures)
        )


def get_order_lines_in_period(raw_df: DataFrame, period: Period) -> DataFrame:
    """Return the cleaned order lines in a period, filtering on the raw integer dates for predicate pushdown."""
    in_range_df = raw_df.filter(
        col("sls_order_dt").between(*map(date_as_number, period))
    )
    # An integer like 20130230 passes the range filter but is not a valid date.
    return silver.clean_sales(in_range_df).filter("sls_order_dt IS NOT NULL")
