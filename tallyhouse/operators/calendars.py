"""Date spines, date dimensions, and gap detection and filling.

Tables with one row per day are bounded in size: ten thousand years is only 3.7 million rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    dayofmonth,
    explode,
    last_day,
    lit,
    make_date,
    quarter,
    sequence,
    size,
    trunc,
    weekday,
)

from tallyhouse.functions.columns import ColumnOrName, alias_columns
from tallyhouse.functions.dates import (
    DAY_NAMES,
    day_name,
    is_leap_year,
    is_weekend,
    month_name,
)


def build_date_spine(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Return one row per day between the aggregates `start` and `end` inclusive, or no rows if either is null."""
    return df.agg(sequence(start, end).alias("days")).select(
        explode("days").alias(output_col)
    )


def find_missing_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Return the dates missing between the minimum and maximum of `date_col`, using a single scan."""
    distinct_dates = df.select(date_col).distinct()
    gaps = array_except(
        sequence(F.min(date_col), F.max(date_col)), collect_list(date_col)
    )
    return distinct_dates.agg(gaps.alias("gaps")).select(
        explode("gaps").alias(date_col)
    )


def build_date_dimension(df: DataFrame, column: ColumnOrName) -> DataFrame:
    """Build a date dimension with one row per day, covering full years from the column's earliest to its latest."""
    start_date = trunc(F.min(column), "year")
    end_date = make_date(F.year(F.max(column)), lit(12), lit(31))
    date_col = "calendar_date"
    year = F.year("calendar_date")
    friday_13ths = F.filter(
        sequence(lit(1), lit(12)),
        lambda month: weekday(make_date(year, month, lit(13)))
        == DAY_NAMES.index("Friday"),
    )
    attributes = {
        "calendar_year": year,
        "quarter_no": quarter(date_col),
        "month_name": month_name(F.month(date_col)),
        "day_of_month": dayofmonth(date_col),
        "day_name": day_name(date_col),
        "weekday_no": weekday(date_col),
        "is_weekend": is_weekend(date_col),
        "is_month_end": last_day(date_col) == col(date_col),
        "is_leap_year": is_leap_year(year),
        "friday_13ths": size(friday_13ths),
    }
    return build_date_spine(df, start_date, end_date, date_col).withColumns(attributes)


def build_month_grid(
    spark: SparkSession, first_year: int, last_year: int, year_col: str, month_col: str
) -> DataFrame:
    """Return one (`year_col`, `month_col`) row per month from `first_year` through `last_year`."""
    months = spark.range(first_year * 12, (last_year + 1) * 12, numPartitions=1)
    return months.selectExpr(
        f"int(id div 12) AS `{year_col}`", f"int(id % 12 + 1) AS `{month_col}`"
    )


def fill_gaps(df: DataFrame, grid: DataFrame, **fill_values: Column) -> DataFrame:
    """Add a row for each key in `grid` that is missing from `df`, setting other columns to `fill_values` or null.

    An outer join from the grid would shuffle all rows on a few keys. This avoids shuffling the existing rows.
    """
    missing = grid.join(df.select(*grid.columns).distinct(), grid.columns, "left_anti")
    return df.unionByName(
        missing.select("*", *alias_columns(fill_values)), allowMissingColumns=True
    )
