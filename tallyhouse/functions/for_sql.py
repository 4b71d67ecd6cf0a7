"""SQL compatibility functions that other databases provide and Spark SQL lacks.

They are SQL expressions that Spark inlines into the query, so they add no overhead over built-in functions.
"""

from pyspark.sql import SparkSession

from tallyhouse.functions.points import POINT_PATTERN

POINT_TYPE = "struct<x: double, y: double>"

# Date format codes mapped to their Spark datetime patterns.
DATE_FORMAT_CODES = {
    "%Y": "yyyy",
    "%y": "yy",
    "%M": "MMMM",
    "%m": "MM",
    "%d": "dd",
    "%e": "d",
    "%W": "EEEE",
}


def _to_spark_date_pattern(format_expr: str) -> str:
    for code, spark_pattern in DATE_FORMAT_CODES.items():
        format_expr = f"replace({format_expr}, '{code}', '{spark_pattern}')"
    return format_expr


def _interval_field_sql(from_right: int) -> str:
    return (
        f"coalesce(try_element_at(split(ltrim('-', span), '[ :]'), -{from_right}), '0')"
    )


# Function signatures mapped to their SQL bodies. A function may call those defined above it.
SQL_FUNCTION_DEFINITIONS = {
    "strcmp(a string, b string)": "int(a > b) - int(a < b)",
    "field(text string, labels array<string>)": "int(coalesce(array_position(labels, text), 0))",
    "mid(text string, start int, size int)": "substring(text, start, size)",
    "ord(text string)": "ascii(text)",
    "truncate(x decimal(28, 10), digits int)": "x - x % CAST(pow(10, -digits) AS decimal(28, 10))",
    "month_name(day date)": "date_format(day, 'MMMM')",
    "day_name(day date)": "date_format(day, 'EEEE')",
    "format_date(day date, layout string)": f"date_format(day, {_to_spark_date_pattern('layout')})",
    "str_to_date(text string, layout string)": f"try_to_date(text, {_to_spark_date_pattern('layout')})",
    "addtime(moment timestamp_ntz, span string)": f"""
        moment + IF(startswith(span, '-'), -1, 1) * make_dt_interval({", ".join(map(_interval_field_sql, (4, 3, 2, 1)))})""",
    "point(x double, y double)": "IF(x IS NULL OR y IS NULL, NULL, named_struct('x', x, 'y', y))",
    "point_from_text(text string)": f"""point(
        try_cast(regexp_extract(replace(text, "'"), r'{POINT_PATTERN}', 1) AS double),
        try_cast(regexp_extract(replace(text, "'"), r'{POINT_PATTERN}', 2) AS double))""",
    f"point_as_text(p {POINT_TYPE})": "concat('POINT(', p.x, ' ', p.y, ')')",
}


def register_functions(spark: SparkSession) -> None:
    """Register all definitions as session-scoped temporary functions."""
    for signature, expression in SQL_FUNCTION_DEFINITIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {expression}"
        )
