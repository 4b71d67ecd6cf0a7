"""Ingestion of road accident records and their coordinates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from tallyhouse.functions.parsing import DATETIME_PATTERN, parse_matching
from tallyhouse.functions.points import parse_point, point_text
from tallyhouse.operators.changes import move_column_after
from tallyhouse.sources.delimited import split_fields
from tallyhouse.sources.feeds import read_feed
from tallyhouse.sources.store import TableStore

# The feed's columns, in file order.
FIELDS = """accident_id accident_timestamp day_of_week junction_control junction_detail accident_severity latlong
    light_conditions local_authority_district carriageway_hazards casualty_count vehicle_count police_force
    road_surface_conditions road_type speed_limit area weather_conditions vehicle_type""".split()

# Validation regex and data type for each non-string column.
TYPED_FIELDS = {
    "accident_id": ("[0-9]{1,18}", "bigint"),
    "accident_timestamp": (DATETIME_PATTERN, "timestamp_ntz"),
    "casualty_count": ("[0-9]{1,9}", "int"),
    "vehicle_count": ("[0-9]{1,9}", "int"),
    "speed_limit": ("[0-9]{1,9}", "int"),
}


def load_accidents(store: TableStore, lines: DataFrame) -> DataFrame:
    """Overwrite `accidents` with the parsed lines that have a valid, unique id, and return the table.

    Identical lines are deduplicated. Different lines that share an id are all rejected, since the correct one
    cannot be determined. Rejected lines are written to `accidents_rejected` with a `reason`.
    """
    has_valid_field_count = col("field_count") == len(FIELDS)
    keyed_lines = split_fields(lines.select("line"), FIELDS).select(
        "line",
        "field_count",
        when(has_valid_field_count, _parse_typed_field("accident_id")).alias(
            "accident_id"
        ),
    )
    valid_lines = (
        keyed_lines.groupBy("accident_id")
        .agg(
            F.min("line").alias("line"),
            F.max("line").alias("rival"),
            count("accident_id").alias("keyed_lines"),
        )
        .filter("keyed_lines > 0 AND line = rival")
    )
    parsed = split_fields(valid_lines.select("line"), FIELDS).withColumns(
        {name: _parse_typed_field(name) for name in TYPED_FIELDS}
    )
    with_location = move_column_after(
        parsed.select(*FIELDS), "latlong", "location", parse_point("latlong")
    )
    accidents = store.replace("accidents", with_location)

    reason = (
        when(~has_valid_field_count, "wrong number of fields")
        .when(isnull("accident_id"), "bad id")
        .otherwise("id on several lines")
    )
    rejected = keyed_lines.join(accidents, "accident_id", "left_anti").select(
        "line", reason.alias("reason")
    )
    store.replace("accidents_rejected", rejected.distinct())
    return accidents


def accident_spatial_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the `accidents` table from its CSV feed and return each accident with its coordinates.

    Lines without a valid, unique id are written to `accidents_rejected`. Points in the feed list latitude first.
    """
    accidents = load_accidents(
        TableStore(spark, store_dir),
        read_feed(spark, data_dir, "accidents", header=True),
    )
    return accidents.select(
        "accident_id",
        "accident_timestamp",
        "accident_severity",
        "casualty_count",
        "latlong",
        col("location.x").alias("latitude"),
        col("location.y").alias("longitude"),
        point_text("location").alias("point_text"),
    )


def _parse_typed_field(name: str) -> Column:
    return parse_matching(name, *TYPED_FIELDS[name])
