"""Entry point for the end-to-end warehouse load."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.warehouse.bronze import load_bronze
from tallyhouse.plans.warehouse.gold import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    load_gold,
    read_star_schema,
)
from tallyhouse.plans.warehouse.silver import AS_OF_DATE, load_silver
from tallyhouse.sources.delimited import WARNING_COLUMN
from tallyhouse.sources.store import TableStore


def warehouse_load_from_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: dt.date = AS_OF_DATE,
    run_id: str | None = None,
) -> DataFrame:
    """Load six CSV feeds through bronze and silver into the gold star schema, and return denormalized order lines.

    Layers run sequentially, and the tables within a layer load concurrently. Each table is replaced atomically
    and logged on completion, so an interrupted load is safe to rerun. A rerun with the same `run_id` skips
    completed tables.
    """
    store = TableStore(spark, store_dir)
    bronze = {
        feed: df.drop(WARNING_COLUMN)
        for feed, df in load_bronze(store, data_dir, run_id).items()
    }
    load_gold(store, load_silver(store, bronze, as_of, run_id), run_id)

    sales_columns = ["order_number", "order_date", "sales_amount", "quantity", "price"]
    customer_columns = ["customer_key", "customer_id", "country", "gender"]
    product_columns = ["product_key", "product_number", "category", "product_line"]
    gold = read_star_schema(store)
    sales_df = gold[FACT_SALES].join(gold[DIM_CUSTOMERS], "customer_key", "left")
    return sales_df.join(gold[DIM_PRODUCTS], "product_key", "left").select(
        *sales_columns, *customer_columns, *product_columns
    )
