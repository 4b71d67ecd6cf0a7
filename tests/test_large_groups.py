"""Scalability tests using groups too large to materialize every joined pair or replicate the group for each row."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tallyhouse.catalog import jobs
from tallyhouse.plans.leads.pairing import join_sales_to_leads
from tests.support import collect_sorted_rows, settings, write_tables

JOBS = jobs()
SIZE = 100_000


@pytest.fixture(scope="module")
def one_buyer(spark, tmp_path_factory) -> str:
    """Write leads and sales that share one fictional customer name, so joining them yields ten billion rows."""
    leads = [
        {"cust_id": i, "cust_name": "Acme", "city": f"C{i % 10}"} for i in range(SIZE)
    ]
    sale = {
        "cust_name": "ACME",
        "category": "Envelopes",
        "order_date": date(2021, 1, 5),
        "sales_amt": Decimal(2),
    }
    return write_tables(
        tmp_path_factory.mktemp("one_buyer"), leads=leads, lead_sales=[sale] * SIZE
    )


@pytest.mark.parametrize(
    ("name", "total"),
    [
        ("region_state_rollup", "state_sales"),
        ("area_month_pivot", "m01"),
        ("category_month_totals", "envelope_sales"),
        ("monthly_lead_sales_report", "monthly_sales"),
    ],
)
def test_reports_aggregate_without_join_explosion(spark, one_buyer, name, total):
    assert JOBS[name](spark, one_buyer).agg(F.max(total)).first()[0] == 2 * SIZE * SIZE


def test_quick_conversions_scales_to_ten_billion_candidate_pairs(spark, tmp_path):
    leads = [
        {"cust_name": "Acme", "lead_date": date(2020, 1, 1) + timedelta(i % 300)}
        for i in range(SIZE)
    ]
    sales = [
        {"cust_name": "ACME", "order_date": date(2022, 1, 1) + timedelta(i % 250)}
        for i in range(SIZE)
    ]
    recent_lead = {"cust_id": 7, "cust_name": "acme", "lead_date": date(2021, 12, 25)}
    conversions_df = JOBS["quick_conversions"](
        spark, write_tables(tmp_path, leads=[*leads, recent_lead], lead_sales=sales)
    )
    assert collect_sorted_rows(conversions_df.select("cust_id", "days_after")) == [
        (7, 7)
    ] * (SIZE // 250)


def test_join_key_skewed_on_both_sides_is_spread_across_partitions(spark):
    hot_key_df = spark.range(3000).select(
        col("id").alias("cust_id"), lit("Acme").alias("cust_name")
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        partition_sizes = dict(
            join_sales_to_leads(hot_key_df, hot_key_df, "cust_id")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert sum(partition_sizes.values()) == 3000**2 > 4 * max(partition_sizes.values())


def test_large_salary_history_is_fully_processed(spark, tmp_path):
    history = [
        (date(1900, 1, 1) + timedelta(day), Decimal(1 + day), "Yes")
        for day in range(SIZE)
    ]
    num_years = history[-1][0].year - 1900 + 1
    data_dir = write_tables(
        tmp_path, employees=[{"empid": 1, "salary_history": history[::-1]}]
    )
    assert collect_sorted_rows(JOBS["salary_history_report"](spark, data_dir)) == [
        (1, SIZE, SIZE, 100, "Y", 0.0, 1)
    ]
    assert collect_sorted_rows(JOBS["consecutive_raises"](spark, data_dir)) == [
        (1, None, 1900, num_years - 2)
    ]


def test_point_in_time_join_scales_to_many_product_versions(spark, tmp_path):
    days = [datetime(1900, 1, 1) + timedelta(day) for day in range(SIZE)]
    versions = [{"prd_key": "WC-SK-OAR", "prd_start_dt": day} for day in days]
    sales_lines = [
        {"sls_prd_key": "OAR", "sls_order_dt": int(f"{day:%Y%m%d}")} for day in days
    ]
    data_dir = write_tables(
        tmp_path, crm_prd_info=versions, crm_sales_details=sales_lines
    )
    matched_df = JOBS["sales_at_product_version"](spark, data_dir)
    assert matched_df.selectExpr(
        "count(*)", "count_if(prd_start_dt = sls_order_dt)"
    ).first() == (SIZE, SIZE)
