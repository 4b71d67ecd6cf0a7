"""Retail sales growth, shares, moving averages and seasonality by kind of business.

Sales values may be suppressed. A sum is null if all its inputs are null, as is every metric derived from it.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, month, trunc, when

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import (
    date_literal,
    in_year_range,
    month_index,
    month_name,
)
from tallyhouse.functions.numbers import percent, percent_change, ratio
from tallyhouse.operators.aggregates import pivot_columns
from tallyhouse.operators.timeseries import TimeSeries
from tallyhouse.sources.tables import read_table

BUSINESS_KIND_COLUMN = "kind_of_business"
MONTHLY_SERIES = TimeSeries([BUSINESS_KIND_COLUMN], "sales_month", "sales")
YEARLY_SERIES = TimeSeries([BUSINESS_KIND_COLUMN], "sales_year", "yearly_sales")
CLOTHING_PIVOT_COLUMNS = {
    "womens_sales": "Women's clothing stores",
    "mens_sales": "Men's clothing stores",
}


def retail_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales per kind of business, with the percent change from its previous and first years.

    The previous year is the most recent earlier year with a record. A change is null if the earlier value is
    suppressed or 0.
    """
    sales_df = _read_retail_sales(spark, data_dir).withColumn(
        "sales_year", F.year("sales_month")
    )
    return YEARLY_SERIES.totals(sales_df, "sales").withColumns(
        {
            "prev_year_sales": YEARLY_SERIES.previous(),
            "base_year_sales": YEARLY_SERIES.base(),
            "pct_from_previous": percent_change(
                "yearly_sales", YEARLY_SERIES.previous()
            ),
            "pct_from_base": percent_change("yearly_sales", YEARLY_SERIES.base()),
        }
    )


def retail_clothing_gap(
    spark: SparkSession, data_dir: str, until: dt.date = dt.date(2019, 12, 1)
) -> DataFrame:
    """Women's against men's clothing stores, year by year, as differences, a ratio and a percentage."""
    clothing_filter = col(BUSINESS_KIND_COLUMN).isin(
        *CLOTHING_PIVOT_COLUMNS.values()
    ) & (col("sales_month") <= date_literal(until))
    grouped_by_year = (
        _read_retail_sales(spark, data_dir)
        .filter(clothing_filter)
        .groupBy(F.year("sales_month").alias("sales_year"))
    )
    return grouped_by_year.agg(
        *pivot_columns(BUSINESS_KIND_COLUMN, CLOTHING_PIVOT_COLUMNS, "sales")
    ).withColumns(
        {
            "womens_minus_mens": expr("womens_sales - mens_sales"),
            "mens_minus_womens": expr("mens_sales - womens_sales"),
            "womens_times_of_mens": ratio("womens_sales", "mens_sales"),
            "womens_pct_over_mens": percent_change("womens_sales", "mens_sales"),
        }
    )


def retail_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per kind of business as a percentage of the month's total and of its own yearly total.

    `pct_of_month` measures market share, and `pct_of_year` measures seasonality.
    """
    monthly_df = _read_monthly_totals(spark, data_dir)
    # Safe to broadcast: one row per calendar month, regardless of the number of business kinds.
    market_totals_df = broadcast(
        monthly_df.groupBy("sales_month").agg(F.sum("sales").alias("month_total"))
    )
    yearly_sales = F.sum("sales").over(
        Window.partitionBy(BUSINESS_KIND_COLUMN, F.year("sales_month"))
    )
    return (
        monthly_df.join(market_totals_df, "sales_month")
        .select(*monthly_df.columns, "month_total", yearly_sales.alias("yearly_sales"))
        .withColumns(
            {
                "pct_of_month": percent("sales", "month_total"),
                "pct_of_year": percent("sales", "yearly_sales"),
            }
        )
    )


def retail_moving_totals(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Return the moving average, year-to-date total and cumulative total of sales per kind of business.

    The average spans `months` calendar months. A missing or suppressed month reduces the number of values
    instead of extending the window. `records_count` is the number of months averaged.
    """
    series = TimeSeries([BUSINESS_KIND_COLUMN], "month_no", "sales")
    rolling_window = series.last_periods(months)
    metrics = {
        "records_count": count("sales").over(rolling_window).cast("int"),
        "moving_avg": avg("sales").over(rolling_window),
        "sales_ytd": series.cumulative(F.year("sales_month")),
        "sales_cumulative": series.cumulative(),
    }
    indexed_df = _read_monthly_totals(spark, data_dir).withColumn(
        "month_no", month_index("sales_month")
    )
    return indexed_df.withColumns(metrics).drop("month_no")


def retail_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales per kind of business with its previous reported month.

    A series can have gaps, so `prev_month` identifies the baseline month for the growth rate.
    """
    return (
        _read_monthly_totals(spark, data_dir)
        .withColumns(
            {
                "prev_month": MONTHLY_SERIES.previous_period(),
                "prev_month_sales": MONTHLY_SERIES.previous(),
            }
        )
        .withColumn("pct_growth", percent_change("sales", "prev_month_sales"))
    )


def retail_seasonal_comparison(
    spark: SparkSession, data_dir: str, years: int = 3
) -> DataFrame:
    """Compare monthly sales per kind of business with the same month in prior years to control for seasonality.

    The baselines are the previous reported year and the mean of up to `years` prior ones. `pct_of_prior` uses
    whichever of those years have sales, while the last column is null unless all `years` of them do.
    """
    seasonal_series = TimeSeries(
        [BUSINESS_KIND_COLUMN, "season"], "sales_month", "sales"
    )
    prior_window = seasonal_series.rows_before(years)
    return (
        _read_monthly_totals(spark, data_dir)
        .withColumn("season", month("sales_month"))
        .withColumns(
            {
                "prev_year_month": seasonal_series.previous_period(),
                "prev_year_sales": seasonal_series.previous(),
                "prior_count": count("sales").over(prior_window).cast("int"),
                "pct_of_prior": percent("sales", avg("sales").over(prior_window)),
            }
        )
        .withColumn(
            f"pct_of_{years}_prev",
            when(col("prior_count") == years, col("pct_of_prior")),
        )
        .drop("season")
    )


def retail_month_year_matrix(
    spark: SparkSession, data_dir: str, first_year: int = 1992, last_year: int = 1994
) -> DataFrame:
    """Pivot the maximum reported sales per kind of business and month into one column per year.

    Each row compares the same month across consecutive years.
    """
    year_columns = {f"sales_{year}": year for year in range(first_year, last_year + 1)}
    return (
        _read_retail_sales(spark, data_dir)
        .filter(in_year_range("sales_month", first_year, last_year))
        .groupBy(BUSINESS_KIND_COLUMN, month("sales_month").alias("month_number"))
        .agg(*pivot_columns(F.year("sales_month"), year_columns, "sales", F.max))
        .select(
            BUSINESS_KIND_COLUMN,
            "month_number",
            month_name("month_number").alias("month_name"),
            *year_columns,
        )
    )


def _read_retail_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_sales").filter(
        all_not_null(BUSINESS_KIND_COLUMN, "sales_month")
    )


def _read_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return MONTHLY_SERIES.totals(
        _read_retail_sales(spark, data_dir).withColumn(
            "sales_month", trunc("sales_month", "month")
        ),
        "sales",
    )
