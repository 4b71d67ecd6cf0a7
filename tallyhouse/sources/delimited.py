"""Delimited text: lenient parsing of unquoted feeds, and lossless CSV exports."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    isnull,
    lit,
    replace,
    split,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructType

from tallyhouse.functions.parsing import parse_padded

WARNING_COLUMN = "load_warning"

EXPORT_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Escape sequences for characters that would truncate a record or be mistaken for the null marker.
EXPORT_ESCAPES = {"\\": r"\\", "\n": r"\n", "\r": r"\r", "\0": r"\0"}

# Inverse mapping. A doubled backslash first becomes an unused placeholder, so its second half cannot start an escape.
EXPORT_UNESCAPES = {r"\\": r"\_", r"\n": "\n", r"\r": "\r", r"\0": "\0", r"\_": "\\"}


def split_fields(
    lines_df: DataFrame, names: list[str], separator: str = ","
) -> DataFrame:
    """Add `field_count` and one string column per name. Quoting is not supported; missing fields are empty strings."""
    fields = split("line", re.escape(separator))
    columns = [
        f"coalesce(get(_fields, {index}), '') AS `{name}`"
        for index, name in enumerate(names)
    ]
    return lines_df.withColumn("_fields", fields).selectExpr(
        *lines_df.columns, "size(_fields) AS field_count", *columns
    )


def parse_leniently(
    lines_df: DataFrame, schema: str, separator: str = ",", keep: Sequence[str] = ()
) -> DataFrame:
    """Parse every line, even a malformed one, into a row of `schema` followed by the input columns in `keep`.

    Strings are unchanged. Other fields are trimmed of spaces and carriage returns; if they still do
    not parse, numbers default to 0 and dates to null. The extra column `load_warning` is null for a valid
    line. Otherwise it holds the raw line, its source, whether it was `ragged` (too few or too many
    fields) and the names of its `defaulted` fields.
    """
    target_schema = StructType.fromDDL(schema)
    non_string_fields = [
        field for field in target_schema if not isinstance(field.dataType, StringType)
    ]
    parsed_df = split_fields(lines_df, target_schema.names, separator).withColumns(
        {
            field.name: parse_padded(field.name, field.dataType)
            for field in non_string_fields
        }
    )
    failed_names = concat_ws(
        ",", *[when(isnull(field.name), field.name) for field in non_string_fields]
    )
    defaulted_fields = array_remove(split(failed_names, ","), "")
    is_ragged = col("field_count") != len(target_schema)
    warning = struct(
        *lines_df.columns,
        is_ragged.alias("ragged"),
        defaulted_fields.alias("defaulted"),
    )
    result_df = parsed_df.select(
        *target_schema.names,
        *keep,
        when(is_ragged | (failed_names != ""), warning).alias(WARNING_COLUMN),
    )
    return result_df.fillna(
        0,
        [
            field.name
            for field in non_string_fields
            if isinstance(field.dataType, NumericType)
        ],
    )


def write_export(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files with headers, one line per row.

    Nulls, empty strings, surrounding spaces, quotes and line breaks all round-trip through `read_export`.
    If `df` is sorted, reading the files in name order preserves the row order.
    """
    _replace_in_string_columns(df, EXPORT_ESCAPES).write.options(
        **EXPORT_CSV_OPTIONS
    ).csv(path)


def read_export(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read the output of `write_export`, failing on any line that does not match `schema`."""
    escaped_df = (
        spark.read.schema(schema)
        .options(**EXPORT_CSV_OPTIONS)
        .csv(path, mode="FAILFAST")
    )
    return _replace_in_string_columns(escaped_df, EXPORT_UNESCAPES)


def _replace_in_string_columns(
    df: DataFrame, replacements: Mapping[str, str]
) -> DataFrame:
    """Apply the replacements in order to every string column."""

    def apply_replacements(column: Column) -> Column:
        for old, new in replacements.items():
            column = replace(column, lit(old), lit(new))
        return column

    return df.withColumns(
        {
            name: apply_replacements(df[f"`{name}`"])
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )
