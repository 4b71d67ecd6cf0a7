import random
from datetime import date, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import count

from tallyhouse.operators import intervals
from tallyhouse.operators.intervals import (
    daily_coverage,
    join_days_in_span,
    point_in_time_join,
)
from tallyhouse.operators.joins import (
    exceeds_all,
    exceeds_any,
    lookup,
    scalar_lookup,
    not_in,
    with_group_aggregates,
)
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows, settings

# Disable broadcast joins and lower the AQE size thresholds so a small test table is planned like a large one.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def numbers(spark):
    return spark.createDataFrame([(None,), (1,), (2,), (3,)], "n int")


def test_lookup_matches_null_keys_only_when_enabled(spark, numbers):
    names_df = spark.createDataFrame([(None, "none"), (1, "one")], "n int, name string")
    assert collect_sorted_rows(lookup(numbers, names_df, ["n"], "inner")) == [
        (1, "one")
    ]
    assert collect_sorted_rows(
        lookup(numbers, names_df, ["n"], "inner", match_nulls=True)
    ) == [(None, "none"), (1, "one")]
    assert collect_sorted_rows(lookup(numbers, names_df, ["n"], "left_anti")) == [
        (None,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("partitions", ["32", "2001"])
def test_with_group_aggregates_uses_skew_join_for_hot_key(spark, partitions):
    df = spark.range(0, 90_000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "xxhash64(id) AS load"
    )
    with settings(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": partitions}
    ):
        joined_df = with_group_aggregates(df, ["key"], size=count("*"))
        sizes = joined_df.toArrow()["size"].to_pylist()
    assert "skew=true" in physical_plan(joined_df)
    assert (sizes.count(30_000), sizes.count(1)) == (30_000, 60_000)


def test_scalar_lookup_raises_only_when_duplicate_key_is_matched(spark, numbers):
    names_df = spark.createDataFrame(
        [(1, "one"), (3, "three"), (3, "drei")], "n int, name string"
    )
    assert collect_sorted_rows(
        scalar_lookup(numbers.filter("n < 3"), names_df, ["n"], "name")
    ) == [(1, "one"), (2, None)]
    with pytest.raises(SparkRuntimeException, match="more than one row"):
        scalar_lookup(numbers, names_df, ["n"], "name").collect()


@pytest.mark.parametrize(
    ("values", "outside", "above_any", "above_all"),
    [
        ([], [None, 1, 2, 3], [], [None, 1, 2, 3]),
        ([1, 2, 2], [3], [2, 3], [3]),
        ([1, None], [], [2, 3], []),
    ],
)
def test_subquery_predicates_follow_three_valued_logic(
    spark, numbers, values, outside, above_any, above_all
):
    subquery_df = spark.createDataFrame([(value,) for value in values], "v int")
    assert collect_sorted_rows(not_in(numbers, "n", subquery_df)) == [
        (n,) for n in outside
    ]
    assert collect_sorted_rows(numbers.filter(exceeds_any("n", subquery_df))) == [
        (n,) for n in above_any
    ]
    assert collect_sorted_rows(numbers.filter(exceeds_all("n", subquery_df))) == [
        (n,) for n in above_all
    ]


def random_date(rng):
    """Return None or a random date around the Unix epoch, covering negative and positive epoch days."""
    return (
        None
        if rng.random() < 0.1
        else date(1969, 11, 1) + timedelta(rng.randrange(120))
    )


@pytest.fixture(scope="module")
def spans():
    rng = random.Random(5)
    rows = [
        (rng.choice(["a", "a", "b", "c", None]), random_date(rng), random_date(rng))
        for _ in range(50)
    ]
    return rows + rows[:5]


@pytest.mark.parametrize("bin_days", [1, 16, 1000])
def test_join_days_in_span_matches_brute_force(spark, spans, bin_days):
    rng = random.Random(6)
    days = [random_date(rng) for _ in range(15)] * 2
    expected = []
    for key, start, end in spans:
        matching_days = [
            day for day in days if day and start and end and start <= day <= end
        ]
        expected += [(key, start, end, day) for day in matching_days or [None]]
    joined_df = join_days_in_span(
        spark.createDataFrame(spans, "key string, start date, end date"),
        spark.createDataFrame([(day,) for day in days], "day date"),
        "start",
        "end",
        "day",
        how="left",
        bin_days=bin_days,
    )
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize("bin_days", [1, 16, 1000])
@pytest.mark.parametrize("few_versions", [0, 6, 1000])
def test_point_in_time_join_matches_brute_force(
    spark, spans, monkeypatch, bin_days, few_versions
):
    monkeypatch.setattr(intervals, "FEW_VERSIONS", few_versions)
    rng = random.Random(8)
    facts = [(rng.choice(["a", "b", "z", None]), random_date(rng)) for _ in range(60)]
    facts += [("a", date(9999, 12, 31))] * 2
    expected = []
    for item, day in facts:
        valid_spans = [
            span[1:] for span in spans if item and span[0] == item and day and span[1]
        ]
        valid_spans = [
            (start, end) for start, end in valid_spans if start <= day <= (end or day)
        ]
        expected += [(item, day, *span) for span in valid_spans or [(None, None)]]
    joined_df = point_in_time_join(
        spark.createDataFrame(facts, "item string, day date"),
        spark.createDataFrame(spans, "key string, start date, end date"),
        {"item": "key"},
        "day",
        "start",
        "end",
        bin_days,
    )
    assert_same_rows(joined_df, expected)


def test_daily_coverage_matches_brute_force(spark, spans):
    spans = [
        *spans,
        ("a", date(1970, 4, 1), date(1970, 4, 2)),
        ("a", date(1970, 4, 3), date(1970, 4, 3)),
    ]
    valid_spans = [span for span in spans if all(span) and span[1] <= span[2]]
    min_date = min(span[1] for span in valid_spans)
    max_date = max(span[2] for span in valid_spans)
    expected = []
    for day in (
        min_date + timedelta(offset) for offset in range((max_date - min_date).days + 1)
    ):
        active_keys = [key for key, start, end in valid_spans if start <= day <= end]
        expected.append((day, len(active_keys), len(set(active_keys))))
    df = spark.createDataFrame(spans, "key string, start date, end date")
    assert_same_rows(daily_coverage(df, "key", "start", "end"), expected)
