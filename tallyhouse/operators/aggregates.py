"""Reporting helpers and aggregates beyond a plain GROUP BY."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    grouping,
    inline,
    isnotnull,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, all_of, as_column, alias_columns
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE
from tallyhouse.functions.text import LIST_SEPARATOR
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import Ordered, running_sum
from tallyhouse.sources.scratch import materialize_with_count

TOTAL_LEVEL_COLUMN = "total_level"
MONTH_PIVOT_COLUMNS = {f"m{month:02d}": month for month in range(1, 13)}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def summary_rows(
    df: DataFrame, label_col: str, rows: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Aggregate `df` in a single pass and return one row per entry in `rows`.

    Each entry must map the same column names to aggregates, and its key is written to `label_col`. All
    rows are returned even if the input is empty.
    """
    records = [
        struct(lit(name).alias(label_col), *alias_columns(measures))
        for name, measures in rows.items()
    ]
    return df.agg(array(*records).alias("records")).select(inline("records"))


def pivot_columns(
    pivot_col: ColumnOrName,
    pivot_values: Mapping[str, object],
    value: ColumnOrName,
    agg_func: Callable[[Column], Column] = F.sum,
) -> list[Column]:
    """Build one `agg` expression per entry in `pivot_values`, aggregating `value` where `pivot_col` matches it.

    Unlike `pivot`, this needs one aggregation instead of two and also works with grouping sets.
    """
    pivot_col, value = as_column(pivot_col), as_column(value)
    return [
        agg_func(when(pivot_col == match, value)).alias(name)
        for name, match in pivot_values.items()
    ]


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the group's sum, or 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def money_or_zero(amount: ColumnOrName) -> Column:
    """Return `sum_or_zero` cast to `MONEY_TOTAL_TYPE`."""
    return sum_or_zero(amount).cast(MONEY_TOTAL_TYPE)


def with_subtotals(
    detail: DataFrame, labels: Mapping[str, object], **measures: Column
) -> DataFrame:
    """Roll up the keys of `labels` from right to left, replacing each rolled-up key with its label.

    `total_level` counts the rolled-up keys, which distinguishes a subtotal from a real null or a value
    equal to a label. Unlike `rollup`, this returns a grand total even for empty input. It reads
    `detail` twice, so pass it already grouped by the keys; Spark then reuses that shuffle.
    """
    keys = list(labels)
    level = sum(grouping(key).cast("int") for key in keys).alias(TOTAL_LEVEL_COLUMN)
    grouping_sets = [keys[:length] for length in range(len(keys), 0, -1)]
    subtotals = detail.groupingSets(grouping_sets, *keys).agg(
        level, *alias_columns(measures)
    )
    grand_total = detail.agg(
        lit(len(keys)).alias(TOTAL_LEVEL_COLUMN), *alias_columns(measures)
    )
    key_cols = [
        when(col(TOTAL_LEVEL_COLUMN) >= len(keys) - index, labels[key])
        .otherwise(col(key))
        .alias(key)
        for index, key in enumerate(keys)
    ]
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        TOTAL_LEVEL_COLUMN, *key_cols, *measures
    )


def at_maximum(number: ColumnOrName, attribute: ColumnOrName) -> Column:
    """Return the greatest non-null `attribute` among the group's rows with the maximum non-null `number`."""
    sort_key = struct(
        as_column(number).alias("number"), as_column(attribute).alias("attribute")
    )
    return F.max(when(isnotnull(number), sort_key))["attribute"]


def at_minimum(number: ColumnOrName, attribute: ColumnOrName) -> Column:
    """Return the greatest non-null `attribute` among the group's rows with the minimum non-null `number`."""
    return at_maximum(-as_column(number), attribute)


def has_only(value: ColumnOrName, expected: object) -> Column:
    """Return whether `expected` is the group's only distinct non-null value."""
    return bool_and(as_column(value) == expected)


def has_all(value: ColumnOrName, expected_values: Iterable[object]) -> Column:
    """Return whether the group contains all of `expected_values`."""
    return all_of(bool_or(as_column(value) == expected) for expected in expected_values)


def exact_median(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return each group's non-null `value_count` and `median`, averaging the middle two values for an even count.

    Spark's `median` holds a group's distinct values in one task's memory. This instead counts each distinct
    value and computes a distributed running sum of the counts.
    """
    frequencies = (
        df.filter(isnotnull(value)).groupBy(*by, value).agg(count("*").alias("copies"))
    )
    counts, row_count = materialize_with_count(frequencies)
    group_sizes = counts.groupBy(*by).agg(F.sum("copies").alias("value_count"))
    cumulative_counts = (
        Ordered.of(counts, [value], by, row_count)
        .add(reached=running_sum("copies"))
        .rows
    )
    return (
        lookup(cumulative_counts, group_sizes, by, match_nulls=True)
        .filter("2 * reached >= value_count AND 2 * (reached - copies) <= value_count")
        .groupBy(*by, "value_count")
        .agg(avg(value).alias("median"))
    )


def concat_ordered(
    text: ColumnOrName, order_by: ColumnOrName, separator: str
) -> Column:
    """Concatenate the group's non-null strings sorted by `order_by`, or return null if there are none."""
    item = struct(as_column(order_by).alias("order"), as_column(text).alias("text"))
    sorted_texts = sort_array(collect_list(when(isnotnull(text), item)))["text"]
    return when(count(text) > 0, array_join(sorted_texts, separator))


def ordered_list_agg(
    df: DataFrame,
    by: Sequence[str],
    text: ColumnOrName,
    row_id: str,
    separator: str = LIST_SEPARATOR,
) -> DataFrame:
    """Return each group's `row_count` and `listed`, its non-null strings concatenated in `row_id` order.

    `row_id` must be a unique integer. Lists are never truncated. They are pre-aggregated in blocks of 65,536
    consecutive ids, so large groups are sorted in parallel and the final task only concatenates partial results.
    """
    return (
        df.groupBy(*by, shiftright(row_id, 16).alias("_block"))
        .agg(
            count("*").alias("row_count"),
            concat_ordered(text, row_id, separator).alias("listed"),
        )
        .groupBy(*by)
        .agg(
            F.sum("row_count").alias("row_count"),
            concat_ordered("listed", "_block", separator).alias("listed"),
        )
    )
