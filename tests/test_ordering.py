"""Tests that slice-based ordering matches native window functions without sending a large group to a single task."""

import random
from datetime import datetime
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc_nulls_first,
    expr,
    first,
    lag,
    last,
    lead,
    rank,
    row_number,
)

from tallyhouse.operators import ordering
from tallyhouse.operators.numbering import with_row_number
from tallyhouse.operators.ordering import SLICE_COLUMN, Ordered, descending, nulls_last
from tallyhouse.operators.ranking import rank_rows
from tallyhouse.operators.sequences import (
    find_runs,
    find_aba_patterns,
    reverse_within_group,
)
from tests.support import assert_same_rows, collect_sorted_rows, settings


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 3,000 rows with mostly null amounts: half share a hot key, the rest have null or infrequent keys."""
    rng = random.Random(7)
    rows = [
        (
            row_id,
            rng.choice(
                [
                    "hot",
                    "hot",
                    "hot",
                    None,
                    f"g{rng.randrange(200)}",
                    f"g{rng.randrange(200)}",
                ]
            ),
            rng.choice([None, "", "a", "a", "é", "🙂"]),
            rng.randrange(-5, 6) if rng.random() < 0.02 else None,
        )
        for row_id in rng.sample(range(100_000), 3000)
    ]
    return spark.createDataFrame(
        rows, "id long, team string, name string, amount long"
    ).cache()


@pytest.mark.parametrize("by", [[], ["team"], ["team", "name"]])
def test_measures_match_native_window_functions(skewed, by):
    window = Window.partitionBy(*by).orderBy("name", "id")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    measure_pairs = {
        "place": (ordering.row_number(), row_number().over(window)),
        "size": (ordering.group_size(), count("*").over(unbounded_window)),
        "total": (ordering.running_sum("amount"), F.sum("amount").over(window)),
        "filled": (ordering.last_known("amount"), last("amount", True).over(window)),
        "id_before": (ordering.previous("id"), lag("id").over(window)),
        "before": (ordering.previous("amount"), lag("amount").over(window)),
        "id_after": (ordering.lead_value("id"), lead("id").over(window)),
        "after": (ordering.lead_value("amount"), lead("amount").over(window)),
        "first": (
            ordering.first_in_group("name"),
            first("name").over(unbounded_window),
        ),
        "last": (ordering.last_in_group("id"), last("id").over(unbounded_window)),
    }
    ordered = Ordered.of(skewed, ["name", "id"], by).add(
        **{name: pair[0] for name, pair in measure_pairs.items()}
    )
    assert_same_rows(
        ordered.rows,
        collect_sorted_rows(
            skewed.withColumns({name: pair[1] for name, pair in measure_pairs.items()})
        ),
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_slicing_limits_window_partition_size(skewed, by):
    sizes_df = (
        Ordered.of(skewed, ["name", "id"], by).sliced.groupBy(*by, SLICE_COLUMN).count()
    )
    parallelism = skewed.sparkSession.sparkContext.defaultParallelism
    assert sizes_df.agg(F.max("count")).first()[0] < 3000 * 0.4 / parallelism**0.5


def test_row_number_scales_to_max_slices(skewed, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 3000 / ordering.MAX_SLICES)
    numbered_df = (
        Ordered.of(skewed, ["id"], ["team"]).add(place=ordering.row_number()).rows
    )
    expected_df = skewed.withColumn(
        "place", row_number().over(Window.partitionBy("team").orderBy("id"))
    )
    assert_same_rows(numbered_df, collect_sorted_rows(expected_df))


@pytest.mark.parametrize("partitions", [2, 50])
def test_row_numbers_are_contiguous_across_sorted_partitions(spark, skewed, partitions):
    order_by = [desc_nulls_first("name"), "id"]
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, no_coalesce_conf):
        numbered_df = with_row_number(skewed, "place", order_by)
    assert len(numbered_df.inputFiles()) == partitions
    assert_same_rows(
        numbered_df,
        collect_sorted_rows(
            skewed.withColumn("place", row_number().over(Window.orderBy(*order_by)))
        ),
    )


def test_row_numbers_are_independent_of_input_partitioning(skewed):
    repartitioned_df = skewed.repartition(7, "name")
    assert collect_sorted_rows(
        with_row_number(skewed, "key", ["id"])
    ) == collect_sorted_rows(with_row_number(repartitioned_df, "key", ["id"]))


@pytest.mark.parametrize("row_count", [0, 1, 2])
def test_row_numbers_on_empty_and_small_inputs(spark, row_count):
    df = spark.range(row_count)
    expected = [(n, n + 1) for n in range(row_count)]
    assert collect_sorted_rows(with_row_number(df, "key", ["id"])) == expected
    assert (
        collect_sorted_rows(Ordered.of(df, ["id"]).add(key=ordering.row_number()).rows)
        == expected
    )


@pytest.mark.parametrize(
    ("kind", "key", "in_order"),
    [
        (
            "double",
            descending,
            [float("nan"), float("inf"), 2.5, 0.0, -1.0, float("-inf"), None],
        ),
        (
            "decimal(36,26)",
            descending,
            [Decimal("1." + "0" * 25 + "2"), Decimal("1." + "0" * 25 + "1"), None],
        ),
        ("string", nulls_last, ["", "Z", "a", "é", "￮", "🙂", None]),
        (
            "timestamp_ntz",
            col,
            [None, *(datetime(2024, 1, 1, microsecond=micro) for micro in range(5))],
        ),
    ],
)
def test_sort_directions(spark, kind, key, in_order):
    df = spark.createDataFrame(
        list(enumerate(in_order, start=1))[::-1], f"expected long, value {kind}"
    )
    assert (
        with_row_number(df, "place", [key("value")])
        .filter("place <> expected")
        .isEmpty()
    )
    assert (
        Ordered.of(df, [key("value")])
        .add(place=ordering.row_number())
        .rows.filter("place <> expected")
        .isEmpty()
    )


@pytest.mark.parametrize("by", [[], ["team"]])
@pytest.mark.parametrize("ranked_by", ["name", "amount", "id div 700", "id"])
def test_rank_rows_handles_ties_across_slices(skewed, by, ranked_by):
    sort_key = expr(ranked_by)
    rank_window = Window.partitionBy(*by).orderBy(sort_key)
    expected_df = skewed.select(
        "*",
        row_number().over(rank_window.orderBy(sort_key, "id")),
        rank().over(rank_window),
        dense_rank().over(rank_window),
    )
    assert_same_rows(
        rank_rows(skewed, [sort_key], "id", by), collect_sorted_rows(expected_df)
    )


def test_find_runs_across_slices(spark):
    rng = random.Random(3)
    states = [
        state
        for _ in range(60)
        for state in [rng.choice(["a", "b", None])] * rng.choice([1, 1, 2, 3, 150])
    ]
    rows = list(enumerate(states))
    expected = []
    for run_no, (state, run) in enumerate(
        groupby(rows, key=lambda row: row[1]), start=1
    ):
        steps = [step for step, _ in run]
        expected.append(
            (run_no, state, steps[0], steps[-1], len(steps), ",".join(map(str, steps)))
        )
    df = spark.createDataFrame(rows, "step int, state string")
    assert_same_rows(find_runs(df, "state", ["step"], listed=True), expected)
    assert_same_rows(
        find_runs(df, "state", ["step"], min_length=100),
        [run[:5] for run in expected if run[4] >= 100],
    )


def test_run_lengths_of_binary_flag(spark):
    df = spark.createDataFrame(
        list(enumerate("110111010111100110")), "step int, bit string"
    )
    runs_df = (
        find_runs(df, "bit", ["step"])
        .filter("bit = '1'")
        .select("run_no", "run_length")
    )
    assert [length for _, length in collect_sorted_rows(runs_df)] == [2, 3, 1, 4, 2]


def test_find_aba_patterns_allows_overlaps_and_excludes_three_equal_values(spark):
    df = spark.createDataFrame(
        list(enumerate([4, 7, 4, 9, 9, 9, 3, 9, 3], start=1)), "step int, value int"
    )
    assert collect_sorted_rows(find_aba_patterns(df, "value", ["step"])) == [
        (1, 4, 7),
        (6, 9, 3),
        (7, 3, 9),
    ]


def test_reversing_twice_restores_original_ids(skewed):
    reversed_df = reverse_within_group(skewed, "id", ["team"], "mirrored")
    restored_df = reverse_within_group(reversed_df, "mirrored", ["team"], "restored")
    assert restored_df.selectExpr(
        "count_if(restored = id)", "count_if(mirrored <> id) > 2800"
    ).first() == (3000, True)
