"""Tests that jobs that write tables are idempotent and can be safely rerun after a crash."""

import itertools
import logging
import threading

import pytest
from pyspark.sql.functions import expr

from tallyhouse.catalog import jobs, plain_sql
from tallyhouse.plans.orders.maintenance import insert_orders, update_customer_orders
from tallyhouse.plans.warehouse.gold import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    read_star_schema,
)
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import working_copy
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    make_upload_rows,
    write_tables,
)

# Number of tables each job writes or drops in a single run.
WRITES_PER_JOB = {
    "staged_customer_load": 4,
    "lead_sales_rekey": 5,
    "people_json_load": 4,
    "archive_old_orders": 3,
    "update_orders_by_customer": 2,
    "delete_orders_by_customer": 2,
    "reopen_recent_orders": 2,
    "migrate_order_columns": 2,
}


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def stop_after(monkeypatch):
    """Return a helper that runs a function and simulates a crash just before it exceeds the write limit."""

    def run_until_crash(max_writes: int, func) -> None:
        original_next_folder = TableStore._next_folder
        write_counter = itertools.count()
        lock = threading.Lock()

        def next_folder_or_crash(*args):
            with lock:
                if next(write_counter) >= max_writes:
                    raise SimulatedCrash
            return original_next_folder(*args)

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(TableStore, "_next_folder", next_folder_or_crash)
            func()

    return run_until_crash


@pytest.mark.parametrize(
    ("name", "allowed"),
    [
        *[
            (name, allowed)
            for name, write_count in WRITES_PER_JOB.items()
            for allowed in range(1, write_count)
        ],
        ("bronze_load", 3),
        ("silver_refresh", 3),
    ],
)
def test_job_reruns_are_idempotent_after_crash(
    spark, awkward_dir, tmp_path, stop_after, name, allowed
):
    job = jobs()[name]
    stop_after(allowed, lambda: job(spark, awkward_dir, store_dir=str(tmp_path)))
    job(spark, awkward_dir, store_dir=str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_dir, store_dir=str(tmp_path)), plain_sql(job), awkward_dir
    )


def test_warehouse_load_resumes_and_logs_each_table_once(
    spark, awkward_dir, store, stop_after, caplog
):
    job = jobs()["warehouse_load_from_files"]
    job_kwargs = {"store_dir": store.folder.path, "run_id": "night_1"}
    with caplog.at_level(logging.INFO, "tallyhouse"):
        for max_writes in (4, 5, 4):
            stop_after(max_writes, lambda: job(spark, awkward_dir, **job_kwargs))
        assert_matches_sql(
            job(spark, awkward_dir, **job_kwargs), plain_sql(job), awkward_dir
        )
    logged_tables = sorted(
        message.partition(":")[0]
        for message in caplog.messages
        if "finished" in message
    )
    assert logged_tables == store.tables() and len(logged_tables) == 15
    assert store.read("silver_crm_sales_details").filter("loaded_at IS NULL").isEmpty()
    assert (
        spark.table("gold_fact_sales").count()
        == store.read("bronze_crm_sales_details").count()
    )


def test_reports_read_last_complete_star_schema_after_partial_reload(
    spark, store, tmp_path, stop_after
):
    def load_warehouse(*products: str):
        upload_rows = make_upload_rows(
            "crm_prd_info",
            "header",
            *[f"1,AA-BB-{name},{name},1,M,2010-01-01," for name in products],
        )
        upload_rows += make_upload_rows(
            "crm_sales_details", "header", "S1,Oar,1,20110105,0,0,8,1,8"
        )
        data_dir = write_tables(tmp_path / "_".join(products), uploads=upload_rows)
        jobs()["warehouse_load_from_files"](spark, data_dir, store.folder.path)

    def collect_product_sales():
        return collect_sorted_rows(
            jobs()["product_cumulative_sales"](spark, store.folder.path).select(
                "product_name", "sales"
            )
        )

    load_warehouse("Oar")
    # The new product takes the old one's surrogate key, and the load crashes just before writing the fact table.
    stop_after(14, lambda: load_warehouse("Map", "Oar"))
    assert store.read("gold_dim_products").count() == 2
    assert collect_product_sales() == [("Oar", 8)]


@pytest.mark.parametrize(
    "start",
    [["warehouse_load_from_files"], ["gold_fact_sales", DIM_PRODUCTS, DIM_CUSTOMERS]],
)
def test_rerunning_one_gold_job_never_joins_facts_to_wrong_dimension_rows(
    spark, store, tmp_path, start
):
    def run_jobs(
        job_names: list[str], products: list[str], customer_ids: list[int]
    ) -> None:
        upload_rows = make_upload_rows(
            "crm_prd_info",
            "header",
            *[f"1,AA-BB-{name},{name},1,M,," for name in products],
        )
        upload_rows += make_upload_rows(
            "crm_cust_info",
            "header",
            *[f"{customer_id},K,,,,," for customer_id in customer_ids],
        )
        upload_rows += make_upload_rows(
            "crm_sales_details", "header", "S1,Oar,5,20110105,0,0,8,1,8"
        )
        data_dir = write_tables(
            tmp_path / "_".join(products),
            uploads=upload_rows,
            crm_prd_info=[{"prd_key": f"AA-BB-{name}"} for name in products],
            crm_cust_info=[{"cust_id": customer_id} for customer_id in customer_ids],
            crm_sales_details=[{"sls_prd_key": "Oar", "sls_cust_id": 5}],
            **dict.fromkeys(["erp_cust", "erp_loc", "erp_px_cat"], []),
        )
        for name in job_names:
            jobs()[name](spark, data_dir, store.folder.path)

    def collect_joined_sales():
        star_schema = read_star_schema(store)
        sales_df = star_schema["gold_fact_sales"].join(
            star_schema[DIM_PRODUCTS], "product_key"
        )
        sales_df = sales_df.join(star_schema[DIM_CUSTOMERS], "customer_key")
        return collect_sorted_rows(
            sales_df.select(
                "product_number", "customer_id", "product_key", "customer_key"
            )
        )

    run_jobs(start, ["Oar"], [5])
    # The new product and customer sort first, so they take the surrogate keys referenced by the existing fact row.
    for name, expected_key in (
        (DIM_PRODUCTS, 1),
        (DIM_CUSTOMERS, 1),
        ("gold_fact_sales", 2),
    ):
        run_jobs([name], ["Map", "Oar"], [4, 5])
        assert collect_joined_sales() == [("Oar", 5, expected_key, expected_key)]
    run_jobs(["gold_fact_sales"], ["Fin", "Map", "Oar"], [4, 5])
    with pytest.raises(LookupError, match=DIM_PRODUCTS):
        collect_joined_sales()


def test_staged_load_discards_stale_data_and_drops_staging_table(
    spark, awkward_dir, store
):
    job = jobs()["staged_customer_load"]
    store.replace("crm_cust_info_stage", spark.range(5))
    assert_matches_sql(
        job(spark, awkward_dir, store_dir=store.folder.path),
        plain_sql(job),
        awkward_dir,
    )
    assert store.tables() == ["crm_cust_info"]


@pytest.fixture
def order_book(store, tmp_path):
    orders = [
        {"o_orderkey": 3, "o_custkey": 1, "o_totalprice": 5.0},
        {"o_orderkey": 10, "o_custkey": None},
    ]
    data_dir = write_tables(
        tmp_path / "input", orders=orders, lineitem=[{"l_orderkey": 3, "l_partkey": 1}]
    )
    working_copy(store, data_dir, "orders")
    working_copy(store, data_dir, "lineitem")
    return store


@pytest.mark.parametrize("allowed", [1, 2])
def test_order_keys_are_stable_after_crash_and_interleaved_insert(
    spark, order_book, stop_after, allowed
):
    orders_df = spark.createDataFrame(
        [("b", 200), ("a", 100)], "basket string, o_custkey long"
    )
    line_items_df = spark.createDataFrame(
        [("b", 7), ("b", 7), ("stray", 8)], "basket string, l_partkey long"
    )
    stop_after(
        allowed,
        lambda: insert_orders(order_book, orders_df, line_items_df, "basket", "monday"),
    )
    insert_orders(
        order_book, orders_df.filter("basket = 'a'"), line_items_df, "basket", "tuesday"
    )
    for _ in range(2):
        inserted_df = insert_orders(
            order_book, orders_df, line_items_df, "basket", "monday"
        )

    actual_df = inserted_df.select(
        "o_orderkey", "o_custkey", "o_orderstatus", "l_partkey"
    )
    assert collect_sorted_rows(actual_df) == [
        (11, 100, "O", None),
        (12, 200, "O", 7),
        (12, 200, "O", 7),
    ]
    assert collect_sorted_rows(order_book.read("orders").select("o_orderkey")) == [
        (3,),
        (10,),
        (11,),
        (12,),
        (13,),
    ]
    assert collect_sorted_rows(
        order_book.read("lineitem").select("l_orderkey", "l_partkey")
    ) == [(3, 1), (12, 7), (12, 7)]


def test_update_returns_affected_row_count_and_is_idempotent(spark, order_book):
    customers_df = spark.createDataFrame([(1,), (1,), (None,)], "c_custkey long")
    assignments = {"o_totalprice": expr("o_totalprice * 2")}
    assert [
        update_customer_orders(order_book, customers_df, "reprice", **assignments)
        for _ in range(2)
    ] == [1, 0]
    assert collect_sorted_rows(
        order_book.read("orders").select("o_orderkey", "o_totalprice")
    ) == [(3, 10.0), (10, None)]
