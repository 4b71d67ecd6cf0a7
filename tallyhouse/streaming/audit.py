"""Streaming audit log of employee inserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.arrivals import backfill, run_available_now

AUDIT_LOG_TABLE = "employee_audit"
AUDIT_SCHEMA = "empid bigint, fullname string, hiredate date, insert_time timestamp"


def audit_writer(store: TableStore, employees: DataFrame) -> DataStreamWriter:
    """Build a writer that logs each incoming employee row exactly once. Spark's file sink skips committed batches."""
    audit_df = employees.select(
        "empid", "fullname", "hiredate", current_timestamp().alias("insert_time")
    )
    return audit_df.writeStream.format("parquet").options(
        path=store.folder.child(AUDIT_LOG_TABLE, "entries"),
        checkpointLocation=store.folder.child(AUDIT_LOG_TABLE, "_progress"),
    )


def read_audit_log(store: TableStore) -> DataFrame:
    """Read the audit log entries from all committed micro-batches."""
    return store.spark.read.schema(AUDIT_SCHEMA).parquet(
        store.folder.child(AUDIT_LOG_TABLE, "entries")
    )


def employee_audit_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Stream employees into the audit log with their ingestion timestamp and return the log.

    Subsequent runs against the same store process only newly added files.
    """
    store = TableStore(spark, store_dir)
    run_available_now(
        audit_writer(store, backfill(store, data_dir, "employees", batches))
    )
    return read_audit_log(store)
