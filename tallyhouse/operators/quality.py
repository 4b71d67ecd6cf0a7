"""Data quality profiling. Each profile scans its input once, regardless of the number of columns or rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    octet_length,
    rlike,
    trim,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.text import equals_ignore_case
from tallyhouse.operators.aggregates import summary_rows

NOT_AVAILABLE = "NA"
FIRST_VISIBLE_CHARACTER = "!"


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of all string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with the DataFrame's `row_count` and `column_count`."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` that violate a primary key constraint, as `key_value`, `problem` and `row_count`.

    Nulls, empty strings and numeric zeros are reported as 'missing'. Any other duplicate value is 'repeated'.
    """
    value = col(key)
    is_blank = (
        value == 0
        if isinstance(df.schema[key].dataType, NumericType)
        else value.cast("string") == ""
    )
    violation = when(isnull(key) | is_blank, "missing").when(
        col("row_count") > 1, "repeated"
    )
    return (
        df.groupBy(key)
        .agg(count("*").alias("row_count"))
        .select(
            value.cast("string").alias("key_value"),
            violation.alias("problem"),
            "row_count",
        )
        .filter(isnotnull("problem"))
    )


def profile_string_columns(df: DataFrame) -> DataFrame:
    """Report each string column's non-null, padded, control-character and blank counts, and its max byte length."""

    def build_metrics(col_name: str) -> dict[str, Column]:
        may_be_blank = col(col_name) < FIRST_VISIBLE_CHARACTER
        return {
            "filled_count": count(col_name),
            "padded_count": count_if(trim(col_name) != col(col_name)),
            "hidden_count": count_if(rlike(col_name, lit(r"[\x00-\x1F]"))),
            "blank_count": count_if(
                may_be_blank & rlike(col_name, lit(r"\A[\x00-\x20]*\z"))
            ),
            "max_bytes": F.max(octet_length(col_name)),
        }

    return summary_rows(
        df,
        "column_name",
        {col_name: build_metrics(col_name) for col_name in get_string_columns(df)},
    )


def count_value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct `raw_value` in the given string columns, with its `hex_value` and `row_count`."""
    return (
        df.unpivot([], list(columns), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(F.hex("raw_value").alias("hex_value"), count("*").alias("row_count"))
    )


def count_rule_results(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the rows for which each named rule evaluates to true, false and null."""

    def build_metrics(rule_name: str) -> dict[str, Column]:
        return {
            "rows_passed": count_if(rule_name),
            "rows_failed": count(rule_name) - count_if(rule_name),
            "rows_unknown": count("*") - count(rule_name),
        }

    return summary_rows(
        df.select(*alias_columns(rules)),
        "rule_name",
        {name: build_metrics(name) for name in rules},
    )


def profile_nulls(df: DataFrame, string_sentinel: str = NOT_AVAILABLE) -> DataFrame:
    """Count each column's nulls and missing-value sentinels: `string_sentinel` (case-insensitive) or numeric zero."""

    def is_sentinel(field: StructField) -> Column:
        if isinstance(field.dataType, StringType):
            return equals_ignore_case(field.name, string_sentinel)
        return (
            col(field.name) == 0
            if isinstance(field.dataType, NumericType)
            else lit(False)
        )

    metrics_by_column = {
        field.name: {
            "column_position": lit(position),
            "row_count": count("*"),
            "null_count": count_if(isnull(field.name)),
            "marker_count": count_if(is_sentinel(field)),
        }
        for position, field in enumerate(df.schema, start=1)
    }
    return summary_rows(df, "column_name", metrics_by_column)
