"""Features derived from individual events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, to_date

from tallyhouse.functions.dates import interval
from tallyhouse.sources.documents import DOCUMENT_COLUMN, parse_documents
from tallyhouse.sources.tables import read_table

TIME_OFFSETS = {
    "plus_15_minutes": (15, "MINUTE"),
    "minus_3_hours": (-3, "HOUR"),
    "minus_2_months": (-2, "MONTH"),
    "plus_year_month": ("2-3", "YEAR_MONTH"),
    "plus_day_minute": ("2 04:30", "DAY_MINUTE"),
    "plus_day_micro": ("1 01:02:03.456789", "DAY_MICROSECOND"),
}


def interval_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add simple and composite intervals to each event's wall-clock timestamp, with microsecond precision.

    Days are always 24 hours, regardless of the session time zone. Month offsets preserve the time of day and
    clamp to the last day of the target month.
    """
    shifted_cols = [
        (col("ts") + interval(*offset)).alias(name)
        for name, offset in TIME_OFFSETS.items()
    ]
    return read_table(spark, data_dir, "events").select(
        "event_id", "ts", to_date("ts").alias("event_date"), *shifted_cols
    )


def event_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the integer `k` from each event's JSON properties and flag whether they are a valid JSON object."""
    events_df = parse_documents(
        read_table(spark, data_dir, "events"), "struct<k: bigint>", text="props"
    )
    return events_df.select(
        "event_id",
        f"{DOCUMENT_COLUMN}.k",
        isnotnull(DOCUMENT_COLUMN).alias("props_valid"),
    )
