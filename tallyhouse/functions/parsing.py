"""Strict string parsing: values that do not exactly match the expected format become null.

Spark's built-in casts are more lenient. They accept ' +7' as a number and '2020-1' as a date.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
)

from tallyhouse.functions.columns import ColumnOrName, as_column

INTEGER_PATTERN = r"-?[0-9]+"
NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATETIME_PATTERN = DAY + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"

_PATTERNS_BY_TYPE = {
    IntegralType: INTEGER_PATTERN,
    FractionalType: NUMBER_PATTERN,
    DateType: DAY,
    TimestampNTZType: DAY,
}


def parse_matching(
    text: ColumnOrName, pattern: str, data_type: DataType | str
) -> Column:
    """Cast a string that fully matches `pattern` to `data_type`. Return null if the match or the cast fails."""
    text = as_column(text)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_padded(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a plain numeric string as a number, or yyyy-MM-dd as a date or midnight timestamp.

    Leading and trailing spaces and carriage returns are allowed; the cast trims them.
    """
    for base_type, pattern in _PATTERNS_BY_TYPE.items():
        if isinstance(data_type, base_type):
            return parse_matching(text, rf"[ \r]*{pattern}[ \r]*", data_type)
    raise TypeError(f"Text cannot be parsed as {data_type.simpleString()}.")


def parse_leading_number(text: ColumnOrName) -> Column:
    """Parse a string's numeric prefix, or return 0 if it has none. Nulls are preserved."""
    numeric_prefix = regexp_extract(
        text, r"\A\s*([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))", 1
    )
    return when(numeric_prefix == "", 0.0).otherwise(numeric_prefix.cast("double"))
