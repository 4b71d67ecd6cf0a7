"""Data skew tests: with a hot key in a third of the rows, results stay correct and no task reads all of its rows."""

import json
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from tallyhouse.catalog import jobs, plain_sql
from tallyhouse.sources.tables import SCHEMAS
from tests.support import assert_matches_sql, start_spark

FILES_PER_TABLE = 8
MAX_TASK_SHARE = 0.2
SMALL_STAGE_ROWS = 1000

# Hot key values assigned to every third row of each table.
HOT_VALUES = {
    "crm_cust_info": {"cust_id": 7},
    "crm_prd_info": {"prd_key": "WC-SK-HOT", "prd_start_dt": "2011-07-01"},
    "crm_sales_details": {"sls_prd_key": "HOT", "sls_cust_id": 7},
    "erp_cust": {"cid": "KQ000000000042"},
    "erp_loc": {"cid": "KQ000000000042"},
    "leads": {"city": "Hot", "state": "Hot", "region": "Hot"},
    "lead_sales": {"cust_name": "Hot", "order_date": "2021-06-01"},
    "retail_sales": {"kind_of_business": "Hot"},
    "legislator_terms": {"id_bioguide": "Hot"},
    "employees": {
        "mgrid": 1,
        "deptid": 7,
        "salary": 50000,
        "fullname": "Hot",
        "job": "Hot",
        "hiredate": "2015-06-01",
    },
    "events": {"user_id": 7, "event_id": 7, "ts": "2024-01-02 00:00:00"},
    "orders": {"o_custkey": 7},
    "lineitem": {"l_orderkey": 7, "l_partkey": 7, "l_suppkey": 7},
    "part": {"p_type": "Hot"},
}
DUPLICATE_ACCIDENT_ID_SQL = """
    UPDATE uploads SET line = regexp_replace(line, '^[0-9]+', '7') WHERE feed = 'accidents' AND rowid % 3 = 1"""

# Simulate large tables with only a few thousand rows: disable automatic broadcast joins and read one file per task.
LARGE_SCALE_SETTINGS = {
    "spark.default.parallelism": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.files.openCostInBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.shuffle.compress": "false",
}

# At least one job for each strategy the library uses to join, group or sort on a potentially skewed key.
JOIN_OR_SORT_JOBS = """
    silver_customers silver_products gold_dim_customers gold_fact_sales sales_orphan_keys sales_at_product_version
    product_cumulative_sales customer_retention_pivot sale_vs_area_averages monthly_lead_sales_report
    retail_moving_totals year_end_presence retention_in_office salary_ranks salary_median department_salary_frames
    same_salary_colleagues pay_comparison hierarchy_families status_islands sandwich_pattern order_line_star_join
    customer_order_outer_join update_orders_by_customer reverse_ids_in_category accident_spatial_load
    quick_conversions direct_reports employee_managers
""".split()


def write_skewed_tables(sample_dir: Path, data_dir: Path) -> None:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE TABLE {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
            for column, value in HOT_VALUES.get(table, {}).items():
                connection.execute(
                    f"UPDATE {table} SET {column} = ? WHERE rowid % 3 = 1", [value]
                )
        connection.execute("UPDATE leads SET cust_name = 'Hot' WHERE rowid = 1")
        connection.execute(DUPLICATE_ACCIDENT_ID_SQL)
        for table in SCHEMAS:
            (data_dir / f"{table}.parquet").mkdir()
            for file_index in range(FILES_PER_TABLE):
                query = f"FROM {table} WHERE rowid % {FILES_PER_TABLE} = {file_index}"
                connection.execute(
                    f"COPY ({query}) TO '{data_dir}/{table}.parquet/{file_index}.parquet'"
                )


def rows_per_task(event_log: Path) -> dict[str, list[list[int]]]:
    """Return the number of shuffle records read by each task, grouped by job and stage."""
    stages, stages_by_job = {}, defaultdict(list)
    with event_log.open() as log_file:
        for event in map(json.loads, log_file):
            if event["Event"] == "SparkListenerStageSubmitted":
                row_counts = stages[event["Stage Info"]["Stage ID"]] = []
                stages_by_job[event["Properties"].get("job")].append(row_counts)
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                stages[event["Stage ID"]].append(
                    event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
                )
    return stages_by_job


@pytest.fixture(scope="module")
def runs(request, spark, data_root, tmp_path_factory):
    """Run the selected jobs in a dedicated session and return their futures and per-task shuffle row counts."""
    data_dir = tmp_path_factory.mktemp("hot")
    log_dir = tmp_path_factory.mktemp("events")
    write_skewed_tables(data_root / "sf0.01", data_dir)
    event_log_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    spark.stop()

    def check_job(name: str) -> None:
        session.sparkContext.setLocalProperty("job", name)
        assert_matches_sql(
            jobs()[name](session, str(data_dir)), plain_sql(jobs()[name]), data_dir
        )

    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with start_spark(
        tmp_path_factory.getbasetemp(), LARGE_SCALE_SETTINGS | event_log_conf
    ) as session, ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(check_job, name) for name in selected_jobs}
    return futures, rows_per_task(next(log_dir.glob("local-*")))


@pytest.mark.parametrize("name", JOIN_OR_SORT_JOBS)
def test_job_is_correct_and_avoids_shuffle_skew(runs, name):
    futures, stages_by_job = runs
    futures[name].result()
    assert stages_by_job[name]
    large_stages = [
        row_counts
        for row_counts in stages_by_job[name]
        if sum(row_counts) > SMALL_STAGE_ROWS
    ]
    assert not [
        (max(row_counts), sum(row_counts))
        for row_counts in large_stages
        if max(row_counts) > MAX_TASK_SHARE * sum(row_counts)
    ]
