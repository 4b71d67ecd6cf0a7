"""Customer retention by cohort."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import percent
from tallyhouse.operators.aggregates import pivot_columns
from tallyhouse.operators.cohorts import get_event_periods, compute_retention
from tallyhouse.plans.warehouse import gold, silver
from tallyhouse.sources.tables import read_table


def customer_retention_pivot(
    spark: SparkSession, data_dir: str, years: int = 3
) -> DataFrame:
    """Pivot customer retention percentages by country and gender into one column per year since the first order.

    Years are relative to each customer's first order, so `yr0` is always 100. Lines with no order date or no
    matching customer are ignored.
    """
    customers_df = gold.customers_from_bronze(partial(read_table, spark, data_dir))
    lines_df = gold.rename_sales_columns(
        silver.clean_sales(read_table(spark, data_dir, "crm_sales_details"))
    )
    customer_periods_df = get_event_periods(lines_df, "customer_id", "order_date").join(
        customers_df, "customer_id"
    )
    year_columns = {f"yr{period}": period for period in range(years)}
    return (
        compute_retention(customer_periods_df, ["country", "gender"])
        .groupBy("country", "gender", "cohort_size")
        .agg(
            *pivot_columns(
                "period", year_columns, percent("cohort_retained", "cohort_size"), F.max
            )
        )
    )
