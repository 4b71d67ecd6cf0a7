"""Points as `struct<x: double, y: double>`, with conversion to and from well-known text (WKT)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    regexp_extract,
    replace,
    struct,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.parsing import NUMBER_PATTERN

POINT_PATTERN = rf"\APOINT\(({NUMBER_PATTERN}) ({NUMBER_PATTERN})\)\z"


def make_point(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Build a point struct from x and y coordinates."""
    return struct(
        as_column(x).cast("double").alias("x"), as_column(y).cast("double").alias("y")
    )


def parse_point(text: ColumnOrName) -> Column:
    """Parse WKT `POINT(x y)`, ignoring single quotes. Return null for any other input."""
    unquoted = replace(text, lit("'"))
    x, y = (
        regexp_extract(unquoted, POINT_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    return when(unquoted.rlike(POINT_PATTERN), make_point(x, y))


def point_text(point: ColumnOrName) -> Column:
    """Format a point as WKT `POINT(x y)` without scientific notation, so it round-trips through `parse_point`."""
    point = as_column(point)
    return concat(
        lit("POINT("),
        _format_coordinate(point["x"]),
        lit(" "),
        _format_coordinate(point["y"]),
        lit(")"),
    )


def _format_coordinate(coordinate: Column) -> Column:
    """Format in fixed-point notation, using the much faster cast in the range where it emits no exponent."""
    fixed_point = call_function("format_number", coordinate, lit("0.0" + "#" * 40))
    return when(
        F.abs(coordinate).between(1e-3, 1e6), coordinate.cast("string")
    ).otherwise(fixed_point)
