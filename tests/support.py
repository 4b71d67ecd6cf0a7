"""Helpers for comparing results and building small inputs."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.session import build_session
from tallyhouse.sources.tables import SCHEMAS

SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # Tests are too short to benefit from the JVM's optimizing JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


def start_spark(
    scratch_dir: Path, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Return the active local session, or create one that stores its files under `scratch_dir`."""
    warehouse_conf = {"spark.sql.warehouse.dir": str(scratch_dir / "catalog")}
    session = build_session(
        "local[*]", SESSION_SETTINGS | warehouse_conf | (extra_conf or {})
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(scratch_dir / "checkpoints"))
    return session


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    return in_order(tuple(row) for row in df.collect())


def in_order(rows) -> list[tuple]:
    """Sort rows that may contain nulls and NaN. Floats are compared last because they may differ by rounding."""

    def sort_key(row):
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [
            (math.isnan(value), value if value == value else 0)
            for value in row
            if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(df: DataFrame, expected) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = collect_sorted_rows(df)
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir) -> None:
    """Assert that the DataFrame's column names, types and rows match a DuckDB query over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        expected_schema = connection.execute(
            f"DESCRIBE SELECT * FROM ({sql})"
        ).fetchall()
        expected_rows = connection.execute(sql).fetchall()
    assert df.dtypes == [
        (name, SPARK_TYPE_NAMES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in expected_schema
    ]
    assert_same_rows(df, expected_rows)


def write_rows(path: Path, table: str, rows) -> None:
    """Write rows to one Parquet file using an input table's schema. Rows are tuples, or dicts that may omit columns."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **tables) -> str:
    """Write input tables to `data_dir` and return its path as a string."""
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def make_upload_rows(feed: str, *lines: str, file: str = "a") -> list[tuple]:
    """Build the uploads table rows for one file."""
    return [
        (f"{feed}_{file}", line_no, feed, line)
        for line_no, line in enumerate(lines, start=1)
    ]


@contextmanager
def settings(spark, values: dict):
    """Override session configuration for the duration of a `with` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action on `df`, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _same_value(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-11) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
