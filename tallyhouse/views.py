"""Expose input tables, stored tables and streaming outputs as Spark SQL temporary views."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.warehouse.gold import FACT_SALES, read_star_schema
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import SCHEMAS, read_table
from tallyhouse.streaming.audit import AUDIT_LOG_TABLE, read_audit_log
from tallyhouse.streaming.warehouse import current_customers, monthly_sales


def read_folder_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return the current state of every table in a folder, keyed by table name.

    Gold tables all come from the same completed load, and streaming upsert tables are merged on read.
    """
    store = TableStore(spark, folder)
    entries = set(store.folder.matching("*"))
    tables = {
        name: read_table(spark, folder, name)
        for name in SCHEMAS
        if f"{name}.parquet" in entries
    }
    tables |= {name: store.read(name) for name in store.tables() if name not in tables}
    if FACT_SALES in tables:
        tables |= read_star_schema(store)
    for upsert_table in (current_customers(store), monthly_sales(store)):
        if upsert_table.name in tables:
            tables[upsert_table.name] = upsert_table.read()
    if AUDIT_LOG_TABLE in entries:
        tables[AUDIT_LOG_TABLE] = read_audit_log(store)
    return tables


def register_views(spark: SparkSession, folder: str, prefix: str = "") -> None:
    """Register each table in a folder as a temporary view. Use `prefix` to avoid name collisions between folders."""
    for name, df in read_folder_tables(spark, folder).items():
        df.createOrReplaceTempView(f"{prefix}{name}")
