"""Safe arithmetic that returns null instead of an error or NaN, with exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    count,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    nullif,
    shiftrightunsigned,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnOrName, as_column, all_not_null

MONEY_TOTAL_TYPE = "decimal(20,2)"


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the divisor is 0."""
    return try_divide(as_column(dividend).cast("double"), divisor)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return try_divide(as_column(part) * 100.0, total)


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percentage change from `base` to `value`, or null if `base` is 0."""
    return percent(as_column(value) - as_column(base), base)


def rounded_ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, scale: int, precision: int = 22
) -> Column:
    """Divide integers or decimals, rounding half away from zero. Return null if the divisor is 0.

    Decimal division already rounds, so rounding its result can cause a double-rounding error. Instead, the
    quotient is truncated after one extra digit, which does not affect the final rounding. Truncation is done by
    subtracting the remainder, because Spark's integer division overflows at 64 bits.
    """
    scaled = as_column(dividend) * expr(f"{10 ** (scale + 1)}BD")
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor).cast(
        "decimal(32,0)"
    )
    return F.round(truncated * expr(f"1E-{scale + 1}BD"), scale).cast(
        f"decimal({precision},{scale})"
    )


def rounded_mean(value: ColumnOrName, scale: int = 2, precision: int = 22) -> Column:
    """Aggregate non-null values to their exact mean, rounded half away from zero."""
    return rounded_ratio(F.sum(value), count(value), scale, precision)


def add_known(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls like SUM. The result is null only if both are null."""
    return coalesce(left + right, left, right)


def mean_ignore_nulls(*values: ColumnOrName) -> Column:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    total = sum(coalesce(value, lit(0)) for value in values)
    return ratio(total, sum(isnotnull(value).cast("int") for value in values))


def truncate(value: ColumnOrName, scale: int = 0) -> Column:
    """Truncate toward zero to `scale` decimal places."""
    return when(as_column(value) < 0, ceil(value, scale)).otherwise(floor(value, scale))


def quotient(dividend: ColumnOrName, divisor: Column) -> Column:
    """Return the integer quotient truncated toward zero, or null if the divisor is 0."""
    return call_function("div", dividend, nullif(divisor, lit(0)))


def strict_greatest(*values: ColumnOrName) -> Column:
    """Return the greatest value, or null if any is null. Spark's `greatest` skips nulls."""
    return when(all_not_null(*values), greatest(*values))


def strict_least(*values: ColumnOrName) -> Column:
    """Return the least value, or null if any is null. Spark's `least` skips nulls."""
    return when(all_not_null(*values), least(*values))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null, e.g. from out-of-range inputs to `sqrt`, `acos`, `cot` or `exp`."""
    return when(F.abs(value) < float("inf"), value)


def seeded_random(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniform value in [0, 1) determined only by the seed and the key columns.

    `rand` depends on partitioning, so it may differ after a retry or on another cluster.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(2**53)


def seeded_integer(low: int, high: int, seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniform integer from `low` to `high` inclusive. Deterministic, like `seeded_random`."""
    return floor(seeded_random(seed, *key_cols) * (high - low + 1)) + low
