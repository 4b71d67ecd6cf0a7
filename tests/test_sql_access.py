"""Tests for accessing tables and functions through Spark SQL."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.catalog import jobs, plain_sql
from tallyhouse.functions.for_sql import register_functions
from tallyhouse.streaming.arrivals import backfill, run_available_now
from tallyhouse.streaming.warehouse import (
    AS_DELIVERED,
    current_customers,
    monthly_sales,
)
from tallyhouse.views import register_views, read_folder_tables
from tests.support import assert_matches_sql

JOBS = jobs()


@pytest.fixture(scope="module")
def session(spark, awkward_dir):
    session = spark.newSession()
    register_functions(session)
    register_views(session, awkward_dir)
    return session


@pytest.mark.parametrize(
    ("call", "expected"),
    [
        (
            "array(strcmp('a', 'b'), strcmp('b', 'b'), strcmp('b', 'B'), strcmp('b', NULL))",
            [-1, 0, 1, None],
        ),
        (
            "array(field('b', array('a', 'b')), field('z', array('a')), field(NULL, array('a')))",
            [2, 0, 0],
        ),
        ("mid('warehouse', -5, 3)", "hou"),
        ("ord('A1')", 65),
        ("truncate(-1.999, 2)", Decimal("-1.99")),
        ("truncate(1299, -2)", 1200),
        (
            "month_name(DATE '2024-02-29') || day_name(DATE '2024-02-29')",
            "FebruaryThursday",
        ),
        (
            "format_date(DATE '2007-06-05', '%W, %M %e %Y = %d.%m.%y')",
            "Tuesday, June 5 2007 = 05.06.07",
        ),
        ("str_to_date('20240229', '%Y%m%d')", date(2024, 2, 29)),
        ("str_to_date('20230229', '%Y%m%d')", None),
        (
            "addtime(TIMESTAMP_NTZ '2024-02-28 23:00:00', '1 1:02:3.000004')",
            datetime(2024, 3, 1, 0, 2, 3, 4),
        ),
        (
            "addtime(TIMESTAMP_NTZ '2024-01-01 00:00:00', '-1.5')",
            datetime(2023, 12, 31, 23, 59, 58, 500_000),
        ),
        ("point_as_text(point_from_text('POINT(45.10 -2)'))", "POINT(45.1 -2.0)"),
        ("point_from_text('POINT(45.10)')", None),
    ],
)
def test_registered_sql_functions(session, call, expected):
    assert session.sql(f"SELECT {call}").first()[0] == expected


@pytest.mark.parametrize(
    "query",
    [
        "SELECT cid, gen, cntry FROM erp_cust NATURAL JOIN (SELECT replace(cid, '-', '') AS cid, cntry FROM erp_loc)",
        "SELECT cust_name, city, sales_amt FROM leads JOIN lead_sales USING (cust_name, sp_assigned)",
        "SELECT c_name, o_orderkey FROM orders, customer WHERE o_custkey = c_custkey",
        "SELECT c_name, o_orderkey FROM orders RIGHT JOIN customer ON o_custkey = c_custkey",
        "SELECT c_custkey, n FROM customer, LATERAL (SELECT count(*) AS n FROM orders WHERE o_custkey = c_custkey)",
        "SELECT empid, (SELECT count(*) FROM employees AS o WHERE o.job = e.job) AS n FROM employees AS e",
        "SELECT empid, label FROM employees JOIN (VALUES (1, 'a'), (2, 'b')) AS v (empid, label) USING (empid)",
        "SELECT empid, lag(salary) OVER w AS earlier FROM employees WINDOW w AS (PARTITION BY deptid ORDER BY empid)",
    ],
)
def test_views_support_standard_sql_queries(session, awkward_dir, query):
    assert_matches_sql(session.sql(query), query, awkward_dir)


@pytest.mark.parametrize(
    ("name", "source", "merged_table"),
    [
        ("customer_upsert_stream", "crm_cust_info", current_customers),
        ("monthly_sales_stream", "crm_sales_details", monthly_sales),
    ],
)
def test_streaming_table_returns_one_row_per_key(
    spark, awkward_dir, store, name, source, merged_table
):
    table = merged_table(store)
    run_available_now(table.fed_by(backfill(store, awkward_dir, source, batches=3)))
    assert len(store.live_folders(table.name)) == 3
    actual_df = read_folder_tables(spark, store.folder.path)[table.name].drop(
        AS_DELIVERED
    )
    assert_matches_sql(actual_df, plain_sql(JOBS[name]), awkward_dir)


def test_read_folder_tables_includes_audit_log(spark, awkward_dir, tmp_path):
    audit_df = JOBS["employee_audit_stream"](spark, awkward_dir, str(tmp_path))
    assert (
        read_folder_tables(spark, str(tmp_path))["employee_audit"].count()
        == audit_df.count()
        > 0
    )
