"""Helpers for adding result columns to a DataFrame while preserving its other columns."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, xxhash64


def unique_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column, replacing any column of the same name."""
    tmp_col = unique_column_name()
    tmp_df = df.withColumn(tmp_col, struct)
    return tmp_df.withColumns(
        {field: col(tmp_col)[field] for field in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def document_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate IDs. Sorts by ID, nulls first."""
    return F.struct(col("doc_id").alias("id"), xxhash64("text").alias("text_hash"))


def join_document_results(
    docs: DataFrame, results_df: DataFrame, defaults: Mapping[str, Column]
) -> DataFrame:
    """Left join the result columns named in `defaults` onto `docs`, filling nulls with their defaults.

    `results_df` must have at most one row per `document_key`, stored in its `doc` column.
    """
    tmp_col = unique_column_name()
    nested_df = results_df.select(
        col("doc").alias(f"{tmp_col}_doc"), F.struct(*defaults).alias(tmp_col)
    )
    # Put the join key in its own column so that the text is shuffled only if it is used downstream.
    joined_df = docs.withColumn(f"{tmp_col}_doc", document_key()).join(
        nested_df, f"{tmp_col}_doc", "left"
    )
    result_cols = {
        column: coalesce(col(tmp_col)[column], default)
        for column, default in defaults.items()
    }
    return joined_df.withColumns(result_cols).drop(tmp_col, f"{tmp_col}_doc")
