"""Date arithmetic and English date formatting, independent of the locale, time zone and system clock."""

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    dayofyear,
    element_at,
    expr,
    floor,
    get,
    lit,
    lpad,
    make_date,
    weekday,
)

from tallyhouse.functions.columns import ColumnOrName, as_column

MONTH_NAMES = "January February March April May June July August September October November December".split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
INTERVAL_FIELDS = ["YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND", "MICROSECOND"]


def date_from_yyyymmdd(col_name: str) -> Column:
    """Convert an eight-digit yyyymmdd integer column to a date, or null if invalid.

    Uses arithmetic because this runs on every order line: string parsing is several times slower and
    raises an exception inside Spark for each invalid value.
    """
    year = f"int(`{col_name}` div 10000)"
    month = f"int(`{col_name}` div 100 % 100)"
    day = f"int(`{col_name}` % 100)"
    return expr(f"""
        CASE WHEN `{col_name}` BETWEEN 10000101 AND 99991231 AND {month} >= 1 AND {month} <= 12 AND {day} >= 1
        THEN CASE WHEN {day} <= 28 OR {day} <= day(last_day(make_date({year}, {month}, 1)))
             THEN make_date({year}, {month}, {day}) END
        END""")


def date_as_number(day: dt.date) -> int:
    """Convert a date to a yyyymmdd integer, so that filters on raw tables can be pushed down."""
    return day.year * 10000 + day.month * 100 + day.day


def in_year_range(
    column: ColumnOrName, start_year: int, end_year: int | None = None
) -> Column:
    """Check whether a date or timestamp is in an inclusive year range. The predicate can use Parquet statistics."""
    column = as_column(column)
    return (column >= date_literal(dt.date(start_year, 1, 1))) & (
        column < date_literal(dt.date((end_year or start_year) + 1, 1, 1))
    )


def date_literal(day: dt.date) -> Column:
    """Build a DATE literal in the Gregorian calendar."""
    return expr(f"DATE '{day.isoformat()}'")


def month_index(day: ColumnOrName) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(day) * 12 + F.month(day)


def whole_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the complete months between two dates; negative if `end` is before `start`.

    A month is complete once the same day of the month is reached again: January 31 to February 28 is 0.
    """
    # Treating every month as 32 days means truncation toward zero drops exactly the partial month.
    padded_days = (
        (month_index(end) - month_index(start)) * 32
        + dayofmonth(end)
        - dayofmonth(start)
    )
    return (padded_days / 32).cast("int")


def whole_years(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the complete years between two dates; negative if `end` is before `start`."""
    return (whole_months(start, end) / 12).cast("int")


def century(day: ColumnOrName) -> Column:
    """Return the century based on the year's leading digits: 1900 to 1999 is the 20th."""
    return (floor(F.year(day) / 100) + 1).cast("int")


def is_leap_year(year: ColumnOrName) -> Column:
    """Check whether the year is a leap year."""
    return dayofyear(make_date(year, lit(12), lit(31))) == 366


def is_weekend(day: ColumnOrName) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return weekday(day) >= DAY_NAMES.index("Saturday")


def month_name(month: ColumnOrName) -> Column:
    """Return the full name for a month number from 1 to 12."""
    return element_at(lit(MONTH_NAMES), as_column(month))


def day_name(day: ColumnOrName) -> Column:
    """Return the full weekday name of a date."""
    return get(lit(DAY_NAMES), weekday(day))


_FORMAT_CODES = {
    "%Y": lambda day: lpad(F.year(day).cast("string"), 4, "0"),
    "%y": lambda day: lpad((F.year(day) % 100).cast("string"), 2, "0"),
    "%M": lambda day: month_name(F.month(day)),
    "%m": lambda day: lpad(F.month(day).cast("string"), 2, "0"),
    "%d": lambda day: lpad(dayofmonth(day).cast("string"), 2, "0"),
    "%e": lambda day: dayofmonth(day).cast("string"),
    "%W": day_name,
}


def format_date(day: ColumnOrName, fmt: str) -> Column:
    """Format a date using a format string such as '%W %M %e %Y', which gives 'Monday March 5 2012'.

    %Y and %y are the four- and two-digit year, %M and %m the month name and two-digit month, %d and %e
    the day of the month with and without a leading zero, and %W the weekday name.
    """
    tokens = [token for token in re.split("(%.?)", fmt) if token]
    if unknown_codes := [
        token
        for token in tokens
        if token.startswith("%") and token not in _FORMAT_CODES
    ]:
        raise ValueError(f"Unknown codes {unknown_codes} in the date layout {fmt!r}.")
    return concat(
        *[
            _FORMAT_CODES[token](day) if token in _FORMAT_CODES else lit(token)
            for token in tokens
        ]
    )


def interval(amount: int | str, unit: str) -> Column:
    """Build an interval to add to a date or timestamp: `interval(-3, "HOUR")` or `interval("2 04:30", "DAY_MINUTE")`.

    A composite unit names its first and last field, and `amount` contains one number for each field in
    that range. A leading minus negates all fields. Adding months preserves the time of day and
    clamps to the last day of the month if the same day does not exist.
    """
    unit_parts = unit.upper().split("_")
    if len(unit_parts) > 2 or not set(unit_parts) <= set(INTERVAL_FIELDS):
        raise ValueError(f"Unknown interval unit {unit!r}.")
    fields = INTERVAL_FIELDS[
        INTERVAL_FIELDS.index(unit_parts[0]) : INTERVAL_FIELDS.index(unit_parts[-1]) + 1
    ]
    numbers = re.findall("[0-9]+", str(amount))
    if len(numbers) != len(fields):
        raise ValueError(
            f"{unit} needs {len(fields)} numbers, but {amount!r} has {len(numbers)}."
        )
    if len(fields) > 1 and fields[-1] == "MICROSECOND":
        numbers[-1] = numbers[-1].ljust(6, "0")[:6]
    sign = -1 if str(amount).lstrip().startswith("-") else 1
    values = dict.fromkeys(INTERVAL_FIELDS, 0) | {
        field: sign * int(number) for field, number in zip(fields, numbers)
    }
    template = "make_interval({YEAR}, {MONTH}, 0, {DAY}, {HOUR}, {MINUTE}, {SECOND} + {MICROSECOND} * 0.000001)"
    return expr(template.format(**values))
