"""Bronze layer: ingest six CRM and ERP CSV feeds, casting types but otherwise leaving the data unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, count, count_if, lit

from tallyhouse.operators.aggregates import union_all, sum_or_zero
from tallyhouse.session import run_concurrently
from tallyhouse.sources.delimited import WARNING_COLUMN, parse_leniently
from tallyhouse.sources.feeds import resolve_file_line_numbers, read_feed
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import BRONZE_SCHEMAS, bronze_table_name, working_copy


def load_bronze(
    store: TableStore, data_dir: str, run_id: str | None = None
) -> dict[str, DataFrame]:
    """Overwrite the six `bronze_` tables from their feeds and return them keyed by feed name."""

    def load_feed(feed: str) -> DataFrame:
        return store.replace(
            bronze_table_name(feed), _parse_feed(store.spark, data_dir, feed), run_id
        )

    return dict(
        zip(BRONZE_SCHEMAS, run_concurrently(store.spark, load_feed, BRONZE_SCHEMAS))
    )


def append_via_staging(
    store: TableStore, parsed_df: DataFrame, target_table: str, load_id: str
) -> DataFrame:
    """Append parsed rows to `target_table` through a temporary staging table, matching columns by position.

    The append is atomic and idempotent: retrying the same `load_id` does not duplicate rows.
    """
    staging_table = f"{target_table}_stage"
    if not store.holds_change(target_table, load_id):
        staged_df = store.replace(staging_table, parsed_df).drop(WARNING_COLUMN)
        store.append(
            target_table, staged_df.toDF(*store.read(target_table).columns), load_id
        )
    store.drop(staging_table)
    return store.read(target_table)


def bronze_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reload the six bronze tables from their CSV feeds and return row and warning counts per table.

    Malformed lines do not fail the load. Ragged lines and defaulted fields are recorded in each stored table's
    `load_warning` column.
    """
    return union_all(
        df.agg(
            lit(feed).alias("table_name"),
            count("*").alias("rows_loaded"),
            count_if(f"{WARNING_COLUMN}.ragged").alias("ragged_lines"),
            sum_or_zero(array_size(f"{WARNING_COLUMN}.defaulted")).alias(
                "defaulted_fields"
            ),
        )
        for feed, df in load_bronze(TableStore(spark, store_dir), data_dir).items()
    )


def bronze_load_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed lines that would produce a load warning, with the fields that would be defaulted."""
    location_cols = ["file_name", "block", "line_no"]
    warning_exprs = {
        feed: col(WARNING_COLUMN).withField("feed", lit(feed)).alias("note")
        for feed in BRONZE_SCHEMAS
    }
    lines = union_all(
        _parse_feed(spark, data_dir, feed, location_cols).select(
            *location_cols, warning
        )
        for feed, warning in warning_exprs.items()
    )
    return resolve_file_line_numbers(lines, "note").select(
        col("note.feed").alias("table_name"),
        "file_name",
        "line_no",
        "note.line",
        "note.ragged",
        array_join("note.defaulted", ",").alias("defaulted"),
    )


def staged_customer_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    load_id: str = "branch_extract",
) -> DataFrame:
    """Bulk load the raw customer feed into a stored copy of `crm_cust_info` through a staging table.

    The load is atomic. Use a unique `load_id` for each batch, because a load with an already applied ID is a
    no-op.
    """
    store = TableStore(spark, store_dir)
    working_copy(store, data_dir, "crm_cust_info")
    return append_via_staging(
        store, _parse_feed(spark, data_dir, "crm_cust_info"), "crm_cust_info", load_id
    )


def _parse_feed(
    spark: SparkSession, data_dir: str, feed: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse each data line of a warehouse feed into a typed row, setting `load_warning` on malformed lines."""
    return parse_leniently(
        read_feed(spark, data_dir, feed, header=True),
        BRONZE_SCHEMAS[feed],
        keep=passthrough_cols,
    )
