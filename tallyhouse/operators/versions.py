"""Operators for tables with multiple versions per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    isnull,
    lead,
    spark_partition_id,
    struct,
    to_date,
    when,
)

NUM_SALT_BUCKETS = 256


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order`, breaking ties on the remaining columns. Nulls sort lowest.

    Uses an aggregation instead of a window, so skewed keys are partially aggregated before the shuffle
    and the same code works on streaming DataFrames.
    """
    sort_cols = [*order, *(name for name in df.columns if name not in (*key, *order))]
    latest_df = df.groupBy(*key).agg(F.max(struct(*sort_cols)).alias("_latest"))
    return latest_df.select(*key, "_latest.*").select(*df.columns)


def add_version_end_dates(
    df: DataFrame, key: Sequence[str], order: Sequence[str], end_col: str
) -> DataFrame:
    """Add the date column `end_col`: the day before the key's next version starts, or null for the latest version.

    The first `order` column must be the start date or timestamp. Nulls sort first, and null is a regular key value.

    A version superseded on the same day can derive its end date from its own start. Versions are therefore first
    compared per key, day and salt bucket (based on the input partition), and only the last in each bucket enters
    the per-key window. That window sees at most `NUM_SALT_BUCKETS` rows per key and day, regardless of skew.
    """
    bucket_window = Window.partitionBy(*key, "_day", "_bucket").orderBy(*order)
    # The last row in each bucket gets a null bucket ID, which groups those rows into one partition per key.
    key_window = Window.partitionBy(*key, "_bucket").orderBy(*order)
    next_start = when(isnull("_bucket"), lead("_day").over(key_window)).otherwise(
        col("_day")
    )
    return (
        df.withColumns(
            {
                "_day": to_date(order[0]),
                "_bucket": spark_partition_id() % NUM_SALT_BUCKETS,
            }
        )
        .withColumn("_bucket", lead("_bucket").over(bucket_window))
        .withColumn(end_col, date_sub(next_start, 1))
        .drop("_day", "_bucket")
    )
