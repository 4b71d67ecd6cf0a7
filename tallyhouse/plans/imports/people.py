"""Ingestion of person records from files that each hold one JSON array."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, isnull, when

from tallyhouse.operators.changes import with_duplicate_key_flag, with_generated_keys
from tallyhouse.operators.joins import with_match_flag
from tallyhouse.sources.documents import (
    DOCUMENT_COLUMN,
    get_malformed_rows,
    parse_documents,
)
from tallyhouse.sources.feeds import read_feed
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore

TABLE = "people"
# Read the id as a string to distinguish non-integer ids from missing ones.
FILE_SCHEMA = (
    "array<struct<id: string, first_name: string, last_name: string, email: string>>"
)


def append_people(store: TableStore, files: DataFrame, load_id: str) -> DataFrame:
    """Append the records in `files` to the `people` table, keeping ids unique. Idempotent per `load_id`.

    Identical records are deduplicated. Records that share an id with a different incoming record or a stored row
    go to `people_conflicts`, and files that are not valid JSON arrays to `people_broken_files`. Missing ids are
    generated in name order, above the highest incoming or stored id. Null records and those with a non-integer id
    go to `people_rejected` with a `reason`.
    """
    if store.holds_change(TABLE, load_id):
        return store.read(TABLE)
    parsed = parse_documents(files, FILE_SCHEMA)
    exploded = parsed.select(explode(DOCUMENT_COLUMN).alias("person"))
    is_integer = (
        col("person.id").rlike(r"\A-?[0-9]+\z")
        & col("person.id").try_cast("bigint").isNotNull()
    )
    reason = when(isnull("person"), "no object").when(
        isnotnull("person.id") & ~is_integer, "bad id"
    )
    validated = materialize(
        exploded.select("person.*", reason.alias("reason")).distinct()
    )
    valid_records = (
        validated.filter("reason IS NULL")
        .drop("reason")
        .withColumn("id", col("id").try_cast("bigint"))
    )
    stored_ids = (
        store.read(TABLE) if store.exists(TABLE) else valid_records.limit(0)
    ).select("id")

    with_id = with_duplicate_key_flag(
        valid_records.filter("id IS NOT NULL"), ["id"], "disputed"
    )
    with_id = with_match_flag(with_id, stored_ids, ["id"], "taken")
    quarantine_tables = {
        "people_conflicts": with_id.filter("disputed OR taken"),
        "people_rejected": validated.filter("reason IS NOT NULL"),
        "people_broken_files": get_malformed_rows(parsed),
    }
    store.replace_all(quarantine_tables, load_id)

    used_ids = valid_records.select("id").union(stored_ids)
    with_new_id = with_generated_keys(
        valid_records.filter("id IS NULL"),
        "id",
        ["first_name", "last_name", "email"],
        used_ids,
    )
    accepted = with_id.filter("NOT (disputed OR taken)").select(*valid_records.columns)
    return store.append(TABLE, accepted.unionByName(with_new_id), load_id)


def people_json_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    load_id: str = "initial",
) -> DataFrame:
    """Load JSON arrays of people into a table with a primary key, generating the missing ids.

    Conflicting records go to `people_conflicts`, invalid records to `people_rejected` and malformed files to
    `people_broken_files`. Use a unique `load_id` per batch: reusing one is a no-op.
    """
    return append_people(
        TableStore(spark, store_dir),
        read_feed(spark, data_dir, "people", whole_files=True),
        load_id,
    )
