from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import acos, array, cot, expr, lit

from tallyhouse.functions import dates, numbers, parsing, points, text
from tests.support import settings


@pytest.fixture
def value(spark):
    """Return a function that evaluates a single column expression."""
    return lambda column: spark.range(1).select(column).first()[0]


def test_yyyymmdd_parses_only_valid_calendar_dates(spark):
    valid_dates = {
        start + timedelta(offset)
        for start in (date(1899, 1, 1), date(1999, 1, 1))
        for offset in range(1096)
    }
    candidates_df = (
        spark.range(18990000, 19011232)
        .union(spark.range(19990000, 20011232))
        .selectExpr("int(id) AS n")
    )
    parsed_df = candidates_df.select(
        "n", dates.date_from_yyyymmdd("n").alias("day")
    ).filter("day IS NOT NULL")
    assert dict(parsed_df.collect()) == {
        dates.date_as_number(day): day for day in valid_dates if day.year != 1902
    }


@pytest.mark.parametrize(
    ("start", "end", "months", "years"),
    [
        (date(2023, 1, 31), date(2023, 2, 28), 0, 0),
        (date(2020, 2, 29), date(2021, 2, 28), 11, 0),
        (date(2020, 2, 29), date(2021, 3, 1), 12, 1),
        (date(2025, 5, 4), date(2023, 5, 3), -24, -2),
        (date(2025, 5, 2), date(2023, 5, 3), -23, -1),
    ],
)
def test_whole_months_and_years(value, start, end, months, years):
    start = dates.date_literal(start)
    end = dates.date_literal(end)
    assert value(
        array(dates.whole_months(start, end), dates.whole_years(start, end))
    ) == [months, years]


@pytest.mark.parametrize(
    ("amount", "unit", "expected"),
    [
        (1, "MONTH", "2024-04-30 00:00"),
        ("-1-1", "YEAR_MONTH", "2023-02-28 00:00"),
        ("1 5", "DAY_HOUR", "2024-04-01 05:00"),
        ("1 12:30:15", "DAY_SECOND", "2024-04-01 12:30:15"),
        ("2:45", "HOUR_MINUTE", "2024-03-31 02:45"),
        ("-02:15:30", "HOUR_SECOND", "2024-03-30 21:44:30"),
        ("15:45", "MINUTE_SECOND", "2024-03-31 00:15:45"),
        ("10.5", "SECOND_MICROSECOND", "2024-03-31 00:00:10.500000"),
        (5, "MICROSECOND", "2024-03-31 00:00:00.000005"),
        ("5 2:10:5.000003", "DAY_MICROSECOND", "2024-04-05 02:10:05.000003"),
    ],
)
def test_intervals_ignore_dst_transition_in_session_time_zone(
    spark, value, amount, unit, expected
):
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        shifted = value(
            expr("TIMESTAMP_NTZ '2024-03-31 00:00:00'") + dates.interval(amount, unit)
        )
    assert shifted == datetime.fromisoformat(expected)


@pytest.mark.parametrize(
    ("amount", "unit"), [(1, "FORTNIGHT"), ("1", "DAY_HOUR"), ("1 2", "HOUR_DAY")]
)
def test_malformed_intervals_are_rejected(spark, amount, unit):
    with pytest.raises(ValueError):
        dates.interval(amount, unit)


def test_date_format_specifiers(value):
    day = dates.date_literal(date(2007, 6, 5))
    assert (
        value(dates.format_date(day, "%W, %M %e %Y = %d.%m.%y"))
        == "Tuesday, June 5 2007 = 05.06.07"
    )
    with pytest.raises(ValueError, match="%Q"):
        dates.format_date(day, "%Q")


@pytest.mark.parametrize(
    ("dividend", "divisor", "expected"),
    [
        (1, 8, "0.13"),
        (-1, 8, "-0.13"),
        (1, -3, "-0.33"),
        (201, 200, "1.01"),
        (5 * 10**15 - 1, 10**18, "0.00"),
        (1, 0, None),
    ],
)
def test_ratios_round_half_away_from_zero_exactly(value, dividend, divisor, expected):
    assert value(numbers.rounded_ratio(lit(dividend), lit(divisor), 2)) == (
        expected and Decimal(expected)
    )


def test_undefined_arithmetic_returns_null(value):
    zero = lit(0)
    two = lit(2)
    null_int = lit(None).cast("int")
    undefined_exprs = [
        numbers.ratio(two, zero),
        numbers.percent_change(two, zero),
        numbers.quotient(two, zero),
        numbers.finite_or_null(acos(two)),
        numbers.finite_or_null(cot(zero)),
        numbers.strict_greatest(two, null_int),
        numbers.mean_ignore_nulls(null_int, null_int),
    ]
    assert value(array(*undefined_exprs)) == [None] * len(undefined_exprs)


@pytest.mark.parametrize(
    ("written", "number"),
    [("hello", 0.0), (" -1.5kg", -1.5), (".5", 0.5), ("", 0.0), (None, None)],
)
def test_parse_leading_number(value, written, number):
    assert value(parsing.parse_leading_number(lit(written).cast("string"))) == number


def test_like_matches_non_wildcards_literally_and_ignores_only_ascii_case(value):
    cases = [
        ("A.b\nC", "a._%c", True),
        ("axb", "a.b", False),
        ("É", "é", False),
        ("a\\b", "a\\b", True),
        ("er\n", "%er", False),
    ]
    matches = array(
        *[
            text.like_ignore_case(lit(input_text), pattern)
            for input_text, pattern, _ in cases
        ]
    )
    assert value(matches) == [expected for _, _, expected in cases]


def test_string_functions_index_by_code_point(value):
    assert value(text.every_nth_character(lit("🙂b\n🙂efg"), 3)) == "🙂🙂g"
    assert value(text.position_ignore_case(lit("İ🙂Ab"), "aB")) == 3


@pytest.mark.parametrize(
    ("x", "y"), [(45.1, -2.3), (0.0, 1e-9), (123456789012.5, -0.1 - 0.2)]
)
def test_points_round_trip_through_text(value, x, y):
    assert value(
        points.parse_point(points.point_text(points.make_point(lit(x), lit(y))))
    ) == (x, y)
