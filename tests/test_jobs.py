"""Test what the reference SQL comparison does not cover: estimates, side outputs, other inputs and file pruning."""

import json
import random
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.catalog import jobs, plain_sql
from tallyhouse.plans.imports.people import append_people
from tallyhouse.plans.warehouse import gold
from tallyhouse.plans.warehouse.gold import get_current_products
from tallyhouse.plans.warehouse.silver import (
    clean_products,
    clean_sales,
    get_latest_products,
)
from tallyhouse.sources.feeds import read_feed
from tallyhouse.sources.tables import BRONZE_SCHEMAS, read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    physical_plan,
    collect_sorted_rows,
    settings,
    make_upload_rows,
    write_tables,
)

JOBS = jobs()


def test_distinct_estimates_are_within_five_percent(spark, tmp_path):
    cardinalities = {1: 1, 2: 40, 3: 3000, 4: 60_000}
    sales_rows = [
        {
            "sls_order_dt": 20130001 + 100 * month,
            "sls_cust_id": 1 + i % cardinality,
            "sls_ord_num": f"S{i // 2}",
        }
        for month, cardinality in cardinalities.items()
        for i in range(2 * cardinality)
    ]
    sales_rows += [
        {"sls_order_dt": 20130501, "sls_cust_id": 0},
        {"sls_order_dt": 20130601, "sls_ord_num": ""},
        {"sls_cust_id": 1},
    ]
    estimates = collect_sorted_rows(
        JOBS["active_customers_estimate"](
            spark, write_tables(tmp_path, crm_sales_details=sales_rows)
        )
    )
    for (_, line_count, customer_count, order_count), cardinality in zip(
        estimates, cardinalities.values()
    ):
        assert line_count == 2 * cardinality
        assert customer_count == pytest.approx(
            cardinality, rel=0.05
        ) and order_count == pytest.approx(cardinality, rel=0.05)
    assert estimates[4:] == [(date(2013, 5, 1), 1, 0, 0), (date(2013, 6, 1), 1, 0, 1)]


def test_median_estimate_is_input_value_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(1)
    sizes = (1, 2, 3, 4, 51, 50_000)
    amounts_by_category = {
        str(size): [Decimal(rng.randrange(-99, 10**10)) / 100 for _ in range(size)]
        for size in sizes
    }
    amounts_by_category[None] = [Decimal(250)] * 5 + [Decimal(1)] * 4
    sales_rows = [
        {"category": category, "sales_amt": amount}
        for category, amounts in amounts_by_category.items()
        for amount in [*amounts, None]
    ]
    data_dir = write_tables(
        tmp_path, lead_sales=[*sales_rows, {"category": "no amounts"}]
    )
    estimates = collect_sorted_rows(JOBS["median_sale_estimate"](spark, data_dir))
    assert {category for category, _, _ in estimates} == set(amounts_by_category)
    for category, count, median in estimates:
        amounts = amounts_by_category[category]
        assert count == len(amounts) and median in amounts
        assert (
            max(
                sum(amount < median for amount in amounts),
                sum(amount > median for amount in amounts),
            )
            <= 0.51 * count
        )


def test_order_sample_returns_five_distinct_orders(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    sample = collect_sorted_rows(JOBS["random_order_sample"](spark, data_dir))
    assert len(set(sample)) == 5 and set(sample) <= set(
        collect_sorted_rows(read_table(spark, data_dir, "orders"))
    )
    assert sample != collect_sorted_rows(
        JOBS["random_order_sample"](spark, data_dir, seed=1)
    )


@pytest.fixture(scope="module")
def upload_folder(tmp_path_factory):
    """Write the edge-case uploads as raw files and return the data directory."""
    data_dir = tmp_path_factory.mktemp("files")
    files = defaultdict(str)
    for file_name, _, feed, line in generate_edge_case_tables(seed=1)["uploads"]:
        files[data_dir / "uploads" / feed / file_name] += f"{line}\n"
    for path, text in files.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    ["warehouse_load_from_files", "accident_spatial_load", "post_comments_flatten"],
)
def test_raw_file_load_matches_uploads_table_load(
    spark, upload_folder, awkward_dir, name
):
    assert_matches_sql(
        JOBS[name](spark, upload_folder), plain_sql(JOBS[name]), awkward_dir
    )


def test_checks_and_reports_read_stored_bronze_tables(
    spark, awkward_dir, store, tmp_path
):
    JOBS["bronze_load"](spark, awkward_dir, store.folder.path)
    bronze_tables = {
        feed: collect_sorted_rows(store.read(f"bronze_{feed}").drop("load_warning"))
        for feed in BRONZE_SCHEMAS
    }
    bronze_dir = write_tables(tmp_path / "bronze", **bronze_tables)
    for name in (
        "bronze_shapes",
        "bronze_rule_check",
        "sales_orphan_keys",
        "weekend_sales",
        "monthly_sales_stream",
    ):
        assert_matches_sql(
            JOBS[name](spark, store.folder.path), plain_sql(JOBS[name]), bronze_dir
        )


def test_reads_multiline_json_array_file(spark, tmp_path):
    feed_dir = tmp_path / "uploads" / "quotes"
    feed_dir.mkdir(parents=True)
    quotes = [
        {"_id": 1, "quantity": 2, "price": 6, "targetPrice": 11},
        {"_id": 2, "quantity": 1, "price": 1, "targetPrice": 1},
    ]
    (feed_dir / "quotes.json").write_text(json.dumps(quotes, indent=2) + "\n")
    assert collect_sorted_rows(
        JOBS["document_sales_over_target"](spark, str(tmp_path))
    ) == [(1, 2, 6, 11, 1)]


def test_rejected_accident_lines_include_reason(spark, store, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        "1" + "," * 18,
        "1" + "," * 18,
        "2" + "," * 18,
        "02" + "," * 18,
        "x" + "," * 18,
        "1,short",
    ]
    data_dir = write_tables(
        tmp_path, uploads=make_upload_rows("accidents", "header", *lines)
    )
    assert collect_sorted_rows(
        JOBS["accident_spatial_load"](spark, data_dir, store.folder.path).select(
            "accident_id"
        )
    ) == [(1,)]
    assert [
        reason for _, reason in collect_sorted_rows(store.read("accidents_rejected"))
    ] == [
        "id on several lines",
        "wrong number of fields",
        "id on several lines",
        "bad id",
    ]
    columns = store.read("accidents").columns
    assert len(columns) == 20 and columns[columns.index("latlong") + 1] == "location"


def test_incremental_people_load_preserves_existing_ids(spark, store, tmp_path):
    # The person records and the truncated file are synthetic test data.
    loads = {
        "first": ['[{"id": 5, "first_name": "Ann"}]'],
        "second": [
            '[{"id": 5, "first_name": "Bo"}, {"first_name": "Cy"}, {"id": 2, "first_name": "Di"}]',
            '[{"id": 9',
        ],
    }
    for load_id, files in loads.items():
        data_dir = write_tables(
            tmp_path / load_id, uploads=make_upload_rows("people", *files)
        )
        people_df = append_people(store, read_feed(spark, data_dir, "people"), load_id)
    assert collect_sorted_rows(people_df.select("id", "first_name")) == [
        (2, "Di"),
        (5, "Ann"),
        (6, "Cy"),
    ]
    assert collect_sorted_rows(
        store.read("people_conflicts").select("id", "first_name")
    ) == [(5, "Bo")]
    assert collect_sorted_rows(store.read("people_broken_files").select("line")) == [
        ('[{"id": 9',)
    ]


@pytest.fixture(scope="module")
def gold_dir(spark, awkward_dir, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("gold"))
    JOBS["gold_dim_products"](spark, awkward_dir, store_dir)
    JOBS["gold_fact_sales"](spark, awkward_dir, store_dir)
    return store_dir


def test_each_fact_file_is_sorted_by_order_date(gold_dir):
    files = list(Path(gold_dir, "gold_fact_sales").rglob("part-*.parquet"))
    assert files
    for file in files:
        order_dates = pq.read_table(file)["order_date"].drop_null().to_pylist()
        assert order_dates == sorted(order_dates)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_fact_sort_is_limited_to_one_file_per_task(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(gold, "LINES_PER_FILE", 500, raising=False)
    monkeypatch.setattr(gold, "BROADCAST_ROWS", broadcast_rows, raising=False)
    base_row = {"sls_prd_key": "Oar", "sls_order_dt": 20240105}
    sales_rows = [
        {**base_row, "sls_ord_num": f"N{i}", "sls_cust_id": i % 2}
        for i in range(10_000)
    ]
    sales_df = clean_sales(
        read_table(
            spark,
            write_tables(tmp_path, crm_sales_details=sales_rows),
            "crm_sales_details",
        )
    )
    products_df = spark.sql("SELECT 'Oar' AS product_number, 3L AS product_key")
    customers_df = spark.sql("SELECT 1L AS customer_id, 4L AS customer_key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fact_df = gold.build_sales_fact(sales_df, products_df, customers_df)
        assert (
            max(
                row_count
                for _, row_count in fact_df.groupBy(spark_partition_id())
                .count()
                .collect()
            )
            < 600
        )
        assert "SortMergeJoin" not in physical_plan(fact_df)
        actual = collect_sorted_rows(
            fact_df.select("order_number", "product_key", "customer_key")
        )
    assert actual == sorted((f"N{i}", 3, 4 if i % 2 else None) for i in range(10_000))


@pytest.mark.parametrize(
    "name",
    [
        "unsold_products",
        "business_kpi_sheet",
        "product_cumulative_sales",
        "weakest_subcategories",
        "category_sales_share",
    ],
)
def test_reports_on_gold_tables_match_reports_on_bronze_tables(
    spark, gold_dir, awkward_dir, name
):
    assert_matches_sql(JOBS[name](spark, gold_dir), plain_sql(JOBS[name]), awkward_dir)


@pytest.mark.parametrize(
    ("name", "in_scan"),
    [
        ("weekend_sales", "GreaterThanOrEqual(sls_order_dt,20110101)"),
        ("weakest_subcategories", "LessThanOrEqual(sls_order_dt,20131231)"),
        ("zero_sales_dates", "ReadSchema: struct<sls_order_dt:int>"),
        ("retail_month_year_matrix", "LessThan(sales_month,1995-01-01)"),
        ("retail_clothing_gap", "In(kind_of_business"),
        ("customer_order_outer_join", "GreaterThanOrEqual(o_orderdate,2000-01-01"),
        ("document_array_stats", "EqualTo(feed,series)"),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, awkward_dir, name, in_scan):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert in_scan in physical_plan(JOBS[name](spark, awkward_dir))


def test_latest_products_use_same_tiebreaker_as_full_history(spark, tmp_path):
    # The raw code ' t' sorts before 'M', but its label 'Touring' sorts after 'Mountain'.
    start_dates = {"AA-BB-undated": None, "AA-BB-dated": datetime(2020, 1, 1)}
    rows = [
        (1, key, "Cap", 5, product_line, start, None)
        for key, start in start_dates.items()
        for product_line in (" t", "M")
    ]
    bronze_df = read_table(
        spark, write_tables(tmp_path, crm_prd_info=rows), "crm_prd_info"
    )
    for versions_df in (clean_products(bronze_df), get_latest_products(bronze_df)):
        product_lines_df = get_current_products(versions_df).select(
            "product_number", "product_line"
        )
        assert collect_sorted_rows(product_lines_df) == [
            ("dated", "Mountain"),
            ("undated", "Touring"),
        ]


def test_review_weeks_are_evenly_distributed_and_independent_of_other_employees(
    spark, tmp_path
):
    def get_review_weeks(employee_ids) -> dict:
        data_dir = write_tables(
            tmp_path / str(len(employee_ids)),
            employees=[{"empid": empid} for empid in employee_ids],
        )
        return dict(
            JOBS["staff_review_weeks"](spark, data_dir, weeks=4)
            .select("empid", "review_week")
            .collect()
        )

    assignments = get_review_weeks(range(4000))
    assert all(
        900 < list(assignments.values()).count(week) < 1100 for week in (1, 2, 3, 4)
    )
    assert (
        set(assignments.values()) == {1, 2, 3, 4}
        and get_review_weeks(range(0, 4000, 7)).items() <= assignments.items()
    )


def test_raw_file_warnings_include_line_numbers_and_missing_feeds_are_empty(
    spark, tmp_path
):
    feed_dir = tmp_path / "uploads" / "erp_loc"
    feed_dir.mkdir(parents=True)
    for name in "ab":
        (feed_dir / name).write_text(
            "".join(
                "ragged\n" if line_no % 400 == 1 else "K,DE\n"
                for line_no in range(1, 1001)
            )
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        warnings_df = JOBS["bronze_load_warnings"](spark, str(tmp_path)).selectExpr(
            "right(file_name, 1)", "line_no"
        )
        assert collect_sorted_rows(warnings_df) == [
            ("a", 401),
            ("a", 801),
            ("b", 401),
            ("b", 801),
        ]
        load_summary = collect_sorted_rows(JOBS["bronze_load"](spark, str(tmp_path)))
    assert load_summary == [
        (name, 1998, 4, 0) if name == "erp_loc" else (name, 0, 0, 0)
        for name in BRONZE_SCHEMAS
    ]
    lines_df = read_feed(spark, str(tmp_path), "erp_loc", header=True)
    assert "Exchange" not in physical_plan(lines_df) and all(
        str(feed_dir) in file for file in lines_df.inputFiles()
    )


def test_invalid_people_records_are_quarantined_with_reason(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path,
        uploads=make_upload_rows(
            "people", '[null, {"id":"x"}, {"id":99999999999999999999}]'
        ),
    )
    assert JOBS["people_json_load"](spark, data_dir, store.folder.path).isEmpty()
    rejected = collect_sorted_rows(store.read("people_rejected").select("id", "reason"))
    assert rejected == [
        (None, "no object"),
        ("99999999999999999999", "bad id"),
        ("x", "bad id"),
    ]


def test_lossy_migration_fails_and_leaves_table_unchanged(spark, store, tmp_path):
    data_dir = write_tables(tmp_path, orders=[{"o_orderkey": 1, "o_totalprice": 1e30}])
    with pytest.raises(Exception, match="o_totalprice cannot become"):
        JOBS["migrate_order_columns"](spark, data_dir, store.folder.path)
    assert collect_sorted_rows(store.read("order_ledger").select("o_totalprice")) == [
        (1e30,)
    ]


def test_direct_reports_filters_unknown_managers_before_aggregation(spark, awkward_dir):
    plan = physical_plan(JOBS["direct_reports"](spark, awkward_dir))
    assert plan.rindex("collect_list") < plan.index("LeftSemi")
