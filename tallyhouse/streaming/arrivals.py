"""Stream Parquet files from a landing folder."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import SCHEMAS, read_table

ORIGIN_COLUMN = "origin"


def read_landing_stream(
    spark: SparkSession, table: str, landing_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the files in a landing folder, using the declared schema of an input table."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def backfill(store: TableStore, data_dir: str, table: str, batches: int) -> DataFrame:
    """Stream an input table, splitting rows from files added since the last run into about `batches` micro-batches.

    Each run atomically appends the new rows, split into enough files, to the landing table `<table>_arrivals`,
    which is the stream's only source regardless of the number of input files. The input must be append-only:
    modifying or deleting an ingested file raises an error, because new rows can no longer be identified.
    """
    landing_table = f"{table}_arrivals"
    _land_new_files(
        store, landing_table, read_table(store.spark, data_dir, table), batches
    )
    version_folders = [
        folder.rpartition("/")[2] for folder in store.live_folders(landing_table)
    ]
    latest_file_count = len(
        list(store.folder.matching(landing_table, version_folders[-1], "*.parquet"))
    )
    # List the committed folders explicitly to exclude files from interrupted writes.
    committed_glob = store.folder.child(
        landing_table, "{" + ",".join(version_folders) + "}"
    )
    return read_landing_stream(
        store.spark, table, committed_glob, math.ceil(latest_file_count / batches)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming query from its checkpoint until all available data is processed, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _land_new_files(
    store: TableStore, landing_table: str, df: DataFrame, batches: int
) -> None:
    source_file = struct(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias(ORIGIN_COLUMN)
    # Both collects return one entry per input file, comparable in size to Spark's own file listing.
    row_counts = dict(df.select(source_file).groupBy(ORIGIN_COLUMN).count().collect())
    table_exists = store.exists(landing_table)
    ingested_files = (
        {
            file
            for (file,) in store.read(landing_table)
            .select(ORIGIN_COLUMN)
            .distinct()
            .collect()
        }
        if table_exists
        else set()
    )
    if changed_paths := sorted(
        file.file_path for file in ingested_files - row_counts.keys()
    ):
        raise ValueError(
            f"{changed_paths[0]} has changed or gone since it was delivered. New rows must come in new files."
        )

    new_files = row_counts.keys() - ingested_files
    if new_files or not table_exists:
        if ingested_files:
            df = df.filter(
                col("_metadata.file_path").isin([file.file_path for file in new_files])
            )
        rows_per_file = math.ceil(sum(row_counts[file] for file in new_files) / batches)
        store.append(
            landing_table, df.select("*", source_file), maxRecordsPerFile=rows_per_file
        )
