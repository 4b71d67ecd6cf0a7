"""Consecutive runs and other patterns in event type sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.sequences import find_runs, find_aba_patterns
from tallyhouse.sources.tables import read_table, file_row_index

# An event may be delivered any number of times. Sorting by `copy` lets its duplicates spread across tasks.
EVENT_SORT_COLUMNS = ["ts", "event_id", "event_type", "copy"]


def status_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's runs of consecutive same-type events, with run number, start, end and length.

    This gaps-and-islands query converts an event log into state intervals. Only a change of type ends a run;
    a time gap does not. Events with a null user, timestamp or type are ignored.
    """
    runs = find_runs(
        _read_user_events(spark, data_dir),
        "event_type",
        EVENT_SORT_COLUMNS,
        by=["user_id"],
    )
    return runs.withColumnsRenamed({"run_start": "start_ts", "run_end": "end_ts"})


def purchase_streaks(
    spark: SparkSession, data_dir: str, state: str = "purchase"
) -> DataFrame:
    """Count users' streaks of consecutive `state` events by streak length."""
    runs = status_islands(spark, data_dir).filter(col("event_type") == state)
    return runs.groupBy("run_length").agg(count("*").alias("streaks"))


def long_runs(spark: SparkSession, data_dir: str, min_length: int = 3) -> DataFrame:
    """Find runs of at least `min_length` consecutive same-type events, ordered by id across all users.

    Each run lists all its event ids. A null event type ends a run, but a gap in the ids does not.
    """
    events = read_table(spark, data_dir, "events").select(
        "event_id", "event_type", file_row_index().alias("copy")
    )
    return (
        find_runs(
            events,
            "event_type",
            ["event_id", "event_type", "copy"],
            min_length=min_length,
            listed=True,
        )
        .filter(all_not_null("event_type"))
        .drop("run_no")
        .withColumnsRenamed(
            {
                "run_start": "first_event_id",
                "run_end": "last_event_id",
                "run_steps": "event_ids",
            }
        )
    )


def sandwich_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find A-B-A patterns in each user's sequence of event types.

    A match shows a user switching to another type and straight back. Matches may overlap, and each is reported
    at its first event.
    """
    return find_aba_patterns(
        _read_user_events(spark, data_dir),
        "event_type",
        EVENT_SORT_COLUMNS,
        by=["user_id"],
    ).selectExpr(
        "user_id", "event_id", "ts", "event_type AS outer_type", "middle AS middle_type"
    )


def currently_in_state(
    spark: SparkSession, data_dir: str, state: str = "error"
) -> DataFrame:
    """Return users whose latest event, or any event tied for latest, has type `state`.

    A single aggregation compares each user's latest timestamp with their latest for that type, avoiding a sort.
    """
    latest_state_ts = F.max(when(col("event_type") == state, col("ts")))
    return (
        read_table(spark, data_dir, "events")
        .filter(all_not_null("user_id", "ts"))
        .groupBy("user_id")
        .agg(F.max("ts").alias("latest_ts"), latest_state_ts.alias("last_in_state"))
        .filter("latest_ts = last_in_state")
        .drop("last_in_state")
    )


def _read_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "events").withColumn("copy", file_row_index())
    return events.filter(all_not_null("user_id", "ts", "event_type")).select(
        "user_id", *EVENT_SORT_COLUMNS
    )
