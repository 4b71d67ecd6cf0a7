import random
import statistics
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lead, to_date
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import whole_months
from tallyhouse.operators import selection
from tallyhouse.operators.aggregates import (
    exact_median,
    ordered_list_agg,
    with_subtotals,
)
from tallyhouse.operators.changes import (
    delete_where,
    move_column_after,
    rename_columns,
    update_where,
    with_defaults,
)
from tallyhouse.operators.cohorts import get_event_periods, compute_retention
from tallyhouse.operators.formulas import evaluate_formulas
from tallyhouse.operators.hierarchy import find_roots
from tallyhouse.operators.ordering import descending
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.timeseries import TimeSeries
from tallyhouse.operators.versions import add_version_end_dates
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows


@pytest.mark.parametrize("depth", [0, 2, 3, 4, 15, 16, 1100])
def test_find_roots_handles_any_depth_and_excludes_cycles_and_orphans(spark, depth):
    chain = [(node, node - 1 if node else None) for node in range(depth + 1)]
    cycles_and_orphans = [(-1, -1), (-2, -3), (-3, -2), (-4, -3), (-5, -99), (-6, -5)]
    df = spark.createDataFrame(chain + cycles_and_orphans, "id long, parent long")
    assert collect_sorted_rows(find_roots(df, "id", "parent")) == [
        (node, 0, node) for node in range(depth + 1)
    ]


def test_find_roots_handles_multiple_trees_with_string_ids(spark):
    parents = {"A": None, "G": None, "T": "A", "V": "B", "B": "G", "Z": "T", "N": "V"}
    df = spark.createDataFrame(list(parents.items()), "person string, parent string")
    roots = {
        person: root
        for person, root, _ in collect_sorted_rows(find_roots(df, "person", "parent"))
    }
    assert roots == dict.fromkeys("ATZ", "A") | dict.fromkeys("GBVN", "G")


def test_version_end_dates_match_lead_window_with_duplicates(spark):
    rng = random.Random(2)
    starts = [
        None,
        *(datetime(2020, 1, day, hour) for day in (1, 2, 9) for hour in (0, 12)),
    ]
    rows = [
        (rng.choice(["hot", "hot", None, str(i)]), rng.choice(starts), rng.randrange(3))
        for i in range(600)
    ]
    df = spark.createDataFrame(
        rows, "key string, start timestamp_ntz, version int"
    ).repartition(5)
    next_start_date = lead(to_date("start")).over(
        Window.partitionBy("key").orderBy("start", "version")
    )
    assert_same_rows(
        add_version_end_dates(df, ["key"], ["start", "version"], "end"),
        collect_sorted_rows(df.select("*", next_start_date - 1)),
    )


def test_exact_median_of_odd_even_and_large_groups(spark):
    rng = random.Random(4)
    groups = {
        size: [rng.randrange(size * 2) for _ in range(size)]
        for size in (1, 2, 3, 4, 7, 2000, 2001)
    }
    groups[None] = [5, 5, 5, 8, 8, 8]
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    expected = [
        (key, len(values), float(statistics.median(values)))
        for key, values in groups.items()
    ]
    assert_same_rows(
        exact_median(
            spark.createDataFrame(rows, "key int, value int"), "value", ["key"]
        ),
        expected,
    )


def test_ordered_list_agg_preserves_order_across_chunks_and_keeps_empty_strings(spark):
    rows = [
        ("a", 10**12, "last"),
        ("a", -70_000, "first"),
        ("a", 3, None),
        ("a", 2, ""),
        ("a", 99_999, None),
    ]
    rows += [("b", 4, None)]
    aggregated_df = ordered_list_agg(
        spark.createDataFrame(rows, "key string, id long, name string"),
        ["key"],
        "name",
        "id",
    )
    assert collect_sorted_rows(aggregated_df) == [
        ("a", 5, "first, , last"),
        ("b", 1, None),
    ]


def test_subtotals_are_distinct_from_null_keys_and_keys_equal_to_label(spark):
    df = spark.createDataFrame(
        [("x", None, 1), ("x", "all", 2), (None, "y", 4)], "a string, b string, n long"
    )
    expected = [
        (0, "x", None, 1),
        (0, "x", "all", 2),
        (0, None, "y", 4),
        (1, "x", "all", 3),
        (1, None, "all", 4),
    ]
    assert_same_rows(
        with_subtotals(df, {"a": "all", "b": "all"}, total=F.sum("n")),
        [*expected, (2, "all", "all", 7)],
    )


def test_top_n_per_group_prunes_rows_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).selectExpr(
        "id % 2 AS key", "id div 4 AS score"
    )
    top_df = top_n_per_group(df, ["key"], [desc("score")], 1, "place")
    assert collect_sorted_rows(top_df) == [
        (0, 24, 1),
        (0, 24, 1),
        (1, 24, 1),
        (1, 24, 1),
    ]
    assert "Partial" in physical_plan(top_df)


@pytest.mark.parametrize("top_k_limit", [0, 1000])
def test_paginate_returns_each_row_exactly_once(spark, monkeypatch, top_k_limit):
    monkeypatch.setattr(selection, "TOP_K_LIMIT", top_k_limit)
    df = spark.range(10).selectExpr("id", "nullif(id % 3, 0) AS price")
    pages = [
        collect_sorted_rows(
            selection.paginate(df, [descending("price"), "id"], offset, 4)
        )
        for offset in (0, 4, 8, 12)
    ]
    assert [[row[1] for row in page] for page in pages] == [
        [2, 5, 8, 1],
        [4, 7, 0, 3],
        [6, 9],
        [],
    ]


def test_nth_highest_is_empty_with_fewer_than_n_distinct_values(spark):
    df = spark.createDataFrame([(5,), (5,), (7,), (None,)], "n int")
    assert [
        collect_sorted_rows(selection.nth_highest(df, "n", n)) for n in (1, 2, 3)
    ] == [[(7,)], [(5,)], []]


def test_sample_rows_is_deterministic_and_uniform(spark):
    df = spark.range(20_000)
    sample = collect_sorted_rows(selection.sample_rows(df, ["id"], 2000, seed=1))
    assert len(set(sample)) == 2000
    assert sample == collect_sorted_rows(
        selection.sample_rows(df.repartition(3), ["id"], 2000, seed=1)
    )
    assert (
        130
        < len(
            set(sample)
            & set(collect_sorted_rows(selection.sample_rows(df, ["id"], 2000, seed=2)))
        )
        < 270
    )
    for bucket_counts in (
        Counter(key // 2000 for (key,) in sample),
        Counter(key % 10 for (key,) in sample),
    ):
        assert len(bucket_counts) == 10 and all(
            140 < count < 260 for count in bucket_counts.values()
        )


def test_evaluate_formulas(spark):
    expected = {
        "2+3": 26.0,
        "1*5": 180.0,
        "4-2": 3.0,
        "3/1": 1.4,
        "1/6": None,
        "1+7": None,
        "1+99": None,
    }
    expected |= {"8*8": 2.0**124, "01+1": 20.0}
    expected |= dict.fromkeys(["1 + 2", "-1+2", "1+2\n", "9" * 30 + "+1", None])
    values = [10, 12, 14, 15, 18, 0, None, 2**62] + [1] * 6
    df = spark.createDataFrame(
        list(zip(range(1, 15), values, expected)), "id int, value long, formula string"
    )
    assert (
        dict(
            evaluate_formulas(df, "id", "value", "formula")
            .select("formula", "answer")
            .collect()
        )
        == expected
    )


def test_retention_by_month(spark):
    visits = [
        (1, date(2024, 1, 31)),
        (1, date(2024, 2, 29)),
        (1, date(2024, 3, 31)),
        (2, date(2024, 5, 1)),
        (3, None),
    ]
    periods_df = get_event_periods(
        spark.createDataFrame(visits, "user int, day date"), "user", "day", whole_months
    )
    assert collect_sorted_rows(compute_retention(periods_df)) == [
        (0, 2, 2, 1.0),
        (2, 2, 1, 0.5),
    ]


def test_time_series_lag_with_offset_and_default(spark):
    rows = [("a", 1, 10), ("a", 2, None), ("a", 7, 30), ("a", 9, 40)]
    df = spark.createDataFrame(rows, "key string, year int, n int")
    lagged_df = df.select(
        "year", TimeSeries(["key"], "year", "n").previous(2, default=0)
    )
    assert collect_sorted_rows(lagged_df) == [(1, 0), (2, 0), (7, 10), (9, None)]


def test_update_reads_original_values_and_null_condition_is_noop(spark):
    df = spark.createDataFrame([(1, 2), (None, 3), (5, 4)], "a int, b int")
    swapped_df = update_where(df, expr("a < b"), a=col("b"), b=expr("a * 1.0"))
    assert (swapped_df.dtypes, collect_sorted_rows(swapped_df)) == (
        df.dtypes,
        [(None, 3), (2, 1), (5, 4)],
    )
    assert collect_sorted_rows(delete_where(df, expr("a < b"))) == [(None, 3), (5, 4)]


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    schema = StructType.fromDDL("a long, b string, c string, d date")
    df = spark.createDataFrame([(None, 1)], "b string, a int")
    assert collect_sorted_rows(with_defaults(df, schema, {"b": "x", "c": "y"})) == [
        (1, None, "y", None)
    ]
    with pytest.raises(ValueError, match="no columns"):
        with_defaults(df.withColumnRenamed("a", "typo"), schema, {})


def test_moving_and_renaming_columns(spark):
    df = spark.createDataFrame([], "`unit price` int, b int, c int")
    assert move_column_after(df, "b", "unit price").columns == ["b", "unit price", "c"]
    assert rename_columns(df, lambda name: name.replace(" ", "_")).columns == [
        "unit_price",
        "b",
        "c",
    ]
    with pytest.raises(ValueError, match="not distinct"):
        rename_columns(df, lambda name: "same")
