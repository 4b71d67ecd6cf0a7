"""Warehouse tables streamed from bronze feeds using the batch load's transformations. Late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, trunc
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.versions import latest_per_key
from tallyhouse.plans.warehouse.silver import (
    clean_sales,
    get_latest_customers,
    standardize_customers,
)
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.arrivals import backfill, run_available_now
from tallyhouse.streaming.merging import UpsertTable

AS_DELIVERED = "as_delivered"


def current_customers(store: TableStore) -> UpsertTable:
    """Return the upsert table of cleaned customers. `as_delivered` keeps raw values to break ties with later versions."""

    def summarize(versions: DataFrame) -> DataFrame:
        raw_values = struct(
            "cust_firstname", "cust_lastname", "cust_marital_status", "cust_gender"
        )
        return standardize_customers(
            get_latest_customers(versions).withColumn(AS_DELIVERED, raw_values)
        )

    def merge(customers_df: DataFrame) -> DataFrame:
        return latest_per_key(
            customers_df, ["cust_id"], ["cust_create_date", "cust_key", AS_DELIVERED]
        )

    return UpsertTable(store, "current_customers", summarize, merge)


def monthly_sales(store: TableStore) -> UpsertTable:
    """Return the upsert table of order line counts, units and sales by product and month."""

    def summarize(raw_lines_df: DataFrame) -> DataFrame:
        lines = clean_sales(raw_lines_df).filter(all_not_null("sls_order_dt"))
        monthly_df = lines.withColumns(
            {"order_month": trunc("sls_order_dt", "month"), "line_count": lit(1)}
        )
        return merge(
            monthly_df.withColumnsRenamed(
                {"sls_quantity": "units", "sls_sales": "sales"}
            )
        )

    def merge(totals_df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(col_name).alias(col_name)
            for col_name in ("line_count", "units", "sales")
        ]
        return totals_df.groupBy("sls_prd_key", "order_month").agg(*sum_exprs)

    return UpsertTable(store, "monthly_sales", summarize, merge)


def customer_writer(store: TableStore, versions: DataFrame) -> DataStreamWriter:
    """Build a writer that upserts incoming customer versions. An older version never overwrites a newer one."""
    return current_customers(store).fed_by(versions)


def monthly_sales_writer(store: TableStore, lines: DataFrame) -> DataStreamWriter:
    """Build a writer that adds incoming raw order lines to the totals for their order month."""
    return monthly_sales(store).fed_by(lines)


def customer_upsert_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert all customer versions into `current_customers` in micro-batches and return the table.

    The result matches the silver customers table, even with out-of-order or duplicate delivery. An interrupted
    run resumes from its checkpoint, and subsequent runs process only newly added files.
    """
    table = current_customers(TableStore(spark, store_dir))
    run_available_now(
        table.fed_by(backfill(table.store, data_dir, "crm_cust_info", batches))
    )
    return table.read().drop(AS_DELIVERED)


def monthly_sales_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Aggregate all order lines into `monthly_sales` in micro-batches and return the monthly totals per product.

    Lines are cleaned with the silver rules and count toward their order month, however late they arrive. An
    interrupted run resumes without double-counting a batch, and subsequent runs process only newly added files.
    """
    table = monthly_sales(TableStore(spark, store_dir))
    run_available_now(
        table.fed_by(backfill(table.store, data_dir, "crm_sales_details", batches))
    )
    return table.read()
