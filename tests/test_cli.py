from datetime import date, timedelta
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.sources.delimited import read_export
from tallyhouse.streaming.audit import read_audit_log
from tests.support import collect_sorted_rows, write_rows, write_tables


def test_list_shows_jobs_with_their_parameters(capsys):
    main(["list"])
    assert (
        "orders_page skip=6 size=3\n    One page of the orders"
        in capsys.readouterr().out
    )


def test_job_index_is_up_to_date(capsys):
    main(["list", "--markdown"])
    assert capsys.readouterr().out == (
        Path(__file__).parents[1] / "docs" / "jobs.md"
    ).read_text(encoding="utf-8")


def test_describe_shows_full_job_description(capsys):
    main(["describe", "bronze_load"])
    assert "No line stops the load." in capsys.readouterr().out


def test_sql_joins_same_named_tables_from_two_directories(spark, tmp_path):
    shop_dir = write_tables(tmp_path / "shop", part=[{"p_partkey": 1, "p_name": "oar"}])
    depot_dir = write_tables(
        tmp_path / "depot", part=[{"p_partkey": 1, "p_name": "paddle"}]
    )
    query = "SELECT strcmp(part.p_name, d.p_name) AS placed FROM part JOIN depot_part AS d USING (p_partkey)"
    main(
        [
            "sql",
            query,
            "--data",
            shop_dir,
            "--attach",
            "depot",
            depot_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [(-1,)]


def test_run_job_with_parameters_and_query_stored_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        erp_cust=[("NASK1", date(2001, 1, 1), "F"), ("K2", date(1999, 1, 1), "M")],
    )
    store_dir, result_dir, export_dir = (
        str(tmp_path / name) for name in ("store", "result", "export")
    )
    parameters = ["--set", f"store_dir={store_dir}", "--set", "as_of=2000-01-01"]
    main(
        [
            "run",
            "silver_erp_customers",
            "--data",
            data_dir,
            *parameters,
            "--output",
            result_dir,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(result_dir)) == [
        ("K1", None, "Female"),
        ("K2", date(1999, 1, 1), "Male"),
    ]

    query = "SELECT cid, s.gen FROM erp_cust JOIN silver_erp_cust AS s USING (cid)"
    main(
        [
            "sql",
            query,
            "--data",
            data_dir,
            "--data",
            store_dir,
            "--output",
            export_dir,
            "--format",
            "csv",
        ]
    )
    assert collect_sorted_rows(
        read_export(spark, export_dir, "cid string, gen string")
    ) == [("K2", "Male")]


def test_date_parameter_accepts_today(spark, tmp_path):
    customers = [("K1", date.today(), "F"), ("K2", date.today() + timedelta(2), "F")]
    data_dir = write_tables(tmp_path / "in", erp_cust=customers)
    result_dir = str(tmp_path / "result")
    main(
        [
            "run",
            "silver_erp_customers",
            "--data",
            data_dir,
            "--set",
            "as_of=today",
            "--output",
            result_dir,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(result_dir).drop("gen")) == [
        customers[0][:2],
        ("K2", None),
    ]


def test_unknown_parameter_is_reported(capsys):
    with pytest.raises(SystemExit):
        main(["run", "orders_page", "--data", "anywhere", "--set", "offset=3"])
    assert "no parameter 'offset'; it has: skip, size" in capsys.readouterr().err


def test_follow_once(spark, store, tmp_path):
    write_rows(tmp_path / "landing" / "1.parquet", "employees", [{"empid": 7}])
    main(
        [
            "follow",
            "employees",
            "--landing",
            str(tmp_path / "landing"),
            "--store",
            store.folder.path,
            "--once",
        ]
    )
    assert collect_sorted_rows(read_audit_log(store).select("empid")) == [(7,)]


def test_stale_excludes_dimension_version_referenced_by_fact_table(
    spark, store, capsys
):
    for run_id in ("monday", "tuesday", "wednesday"):
        store.replace("gold_dim_products", spark.range(1), run_id)
    store.replace("gold_fact_sales", spark.range(1), "tuesday")
    main(["stale", "--store", store.folder.path])
    assert capsys.readouterr().out.split() == [
        store.folder.child("gold_dim_products", "00000001-replace-monday")
    ]
