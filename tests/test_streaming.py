import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.catalog import plain_sql
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming import warehouse
from tallyhouse.streaming.arrivals import run_available_now, read_landing_stream
from tallyhouse.streaming.audit import (
    AUDIT_LOG_TABLE,
    audit_writer,
    employee_audit_stream,
    read_audit_log,
)
from tallyhouse.streaming.merging import UpsertTable
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, collect_sorted_rows, write_rows


def test_audit_log_records_each_employee_once_across_batches(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        audit_df = employee_audit_stream(spark, awkward_dir, str(tmp_path), batches=3)
    employees_df = read_table(spark, awkward_dir, "employees").select(
        "empid", "fullname", "hiredate"
    )
    assert collect_sorted_rows(audit_df.drop("insert_time")) == collect_sorted_rows(
        employees_df
    )
    assert audit_df.selectExpr(
        "count(DISTINCT insert_time)", "count_if(insert_time IS NULL)"
    ).first() == (3, 0)


def sales_line(number: int) -> dict:
    return {
        "sls_order_dt": 20130105,
        "sls_prd_key": str(number),
        "sls_quantity": number,
    }


@pytest.mark.parametrize("batches", [2, 3])
@pytest.mark.parametrize(
    ("job", "table", "row", "column"),
    [
        (employee_audit_stream, "employees", lambda number: {"empid": number}, "empid"),
        (
            warehouse.customer_upsert_stream,
            "crm_cust_info",
            lambda number: {"cust_id": number},
            "cust_id",
        ),
        (warehouse.monthly_sales_stream, "crm_sales_details", sales_line, "units"),
    ],
)
def test_rerun_ingests_new_files_exactly_once(
    spark, store, tmp_path, job, table, row, column, batches
):
    for new_file_numbers in ([1], [2], [3, 4]):
        for number in new_file_numbers:
            write_rows(
                tmp_path / f"{table}.parquet" / f"file {number}.parquet",
                table,
                [row(number)],
            )
        result_df = job(spark, str(tmp_path), store.folder.path, batches)
        assert collect_sorted_rows(result_df.select(column)) == [
            (number,) for number in range(1, new_file_numbers[-1] + 1)
        ]


def test_modifying_an_ingested_file_raises_error(spark, store, tmp_path):
    write_rows(
        tmp_path / "employees.parquet", "employees", [{"empid": 1}, {"empid": 2}]
    )
    employee_audit_stream(spark, str(tmp_path), store.folder.path)
    write_rows(
        tmp_path / "employees.parquet",
        "employees",
        [{"empid": 1}, {"empid": 2}, {"empid": 3}],
    )
    with pytest.raises(ValueError, match="employees.parquet has changed"):
        employee_audit_stream(spark, str(tmp_path), store.folder.path)


def test_stream_ignores_uncommitted_files(spark, store, tmp_path):
    write_rows(tmp_path / "employees.parquet", "employees", [{"empid": 1}])
    uncommitted_dir = Path(store.folder.child("employees_arrivals", "00000001-append"))
    write_rows(uncommitted_dir / "part.parquet", "employees", [{"empid": 1}])
    assert employee_audit_stream(spark, str(tmp_path), store.folder.path).count() == 1


def test_audit_log_skips_replayed_batch_and_ingests_new_files(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    write_rows(landing_dir / "1.parquet", "employees", [{"empid": 1}])
    # Use a different checkpoint location to simulate a crash between writing the rows and committing the checkpoint.
    writer = audit_writer(
        store, read_landing_stream(spark, "employees", str(landing_dir))
    )
    run_available_now(
        writer.option("checkpointLocation", str(tmp_path / "lost_progress"))
    )
    rows_before_replay = collect_sorted_rows(read_audit_log(store))
    run_available_now(
        audit_writer(store, read_landing_stream(spark, "employees", str(landing_dir)))
    )
    assert store.folder.exists(AUDIT_LOG_TABLE, "_progress", "commits", "0")
    assert collect_sorted_rows(read_audit_log(store)) == rows_before_replay

    write_rows(landing_dir / "2.parquet", "employees", [{"empid": 2}])
    run_available_now(
        audit_writer(store, read_landing_stream(spark, "employees", str(landing_dir)))
    )
    assert collect_sorted_rows(read_audit_log(store).select("empid")) == [(1,), (2,)]


def test_late_arriving_customer_record_does_not_overwrite_newer_version(
    spark, store, tmp_path
):
    batches = [
        [
            (1, "K1", " Ann", "New", "m", "f", date(2020, 1, 2)),
            (2, "K2", "Bo", "Old", "S", "M", None),
        ],
        [
            (1, "K9", "Ann", "Old", "S", "F", date(2020, 1, 1)),
            (2, "K2", "Bo", "New", "?", None, date(2001, 1, 1)),
        ],
    ]
    for number, rows in enumerate([*batches, batches[0]]):
        write_rows(tmp_path / "landing" / f"{number}.parquet", "crm_cust_info", rows)
        run_available_now(
            warehouse.customer_writer(
                store,
                read_landing_stream(spark, "crm_cust_info", str(tmp_path / "landing")),
            )
        )
    assert collect_sorted_rows(
        warehouse.current_customers(store).read().drop(warehouse.AS_DELIVERED)
    ) == [
        (1, "K1", "Ann", "New", "Married", "Female", date(2020, 1, 2)),
        (2, "K2", "Bo", "New", "NA", "NA", date(2001, 1, 1)),
    ]


def test_totals_count_batch_once_when_stream_fails_after_upsert(
    spark, store, tmp_path, monkeypatch
):
    sales_lines = generate_edge_case_tables(seed=2)["crm_sales_details"]
    random.Random(0).shuffle(sales_lines)
    for number in range(4):
        write_rows(
            tmp_path / "crm_sales_details.parquet" / f"{number}.parquet",
            "crm_sales_details",
            sales_lines[number::4],
        )
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(self, batch, batch_id):
        original_upsert(self, batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        warehouse.monthly_sales_stream(
            spark, str(tmp_path), store.folder.path, batches=4
        )
    totals_df = warehouse.monthly_sales_stream(
        spark, str(tmp_path), store.folder.path, batches=4
    )
    assert_matches_sql(totals_df, plain_sql(warehouse.monthly_sales_stream), tmp_path)


def test_compaction_preserves_rows_and_processed_batch_ids(spark, store):
    def sum_by_key(df):
        return df.groupBy("key").sum("value").toDF("key", "value")

    table = UpsertTable(
        store, "t", summarize=sum_by_key, merge=sum_by_key, compact_after=2
    )
    batches = [
        [(1, 1), (None, 2)],
        [(1, 4), (3, None)],
        [(2, 8), (None, 16)],
        [(2, 32)],
    ]
    for batch_id in (0, 1, 2, 1, 3):
        table.upsert(
            spark.createDataFrame(batches[batch_id], "key int, value long"), batch_id
        )
    assert collect_sorted_rows(table.read()) == [(None, 18), (1, 5), (2, 40), (3, None)]
    assert [Path(path).name.split("-")[1] for path in store.live_folders("t")] == [
        "replace",
        "append",
    ]
