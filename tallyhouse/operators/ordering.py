"""Running totals, forward fills and lag/lead over window partitions that are too large for a single task.

Spark sorts each window partition in a single task, which does not scale to global windows or heavily
skewed groups. This module range-partitions the rows by sort key into contiguous slices
of similar size:

1. Slice boundaries are chosen from a small sample of sort keys. They are embedded in the plan as
   literals, so a row's slice depends only on its key and is stable across task retries.
2. Per-slice aggregates provide the state that each slice needs from the others, such as the number
   of preceding rows.
3. A regular window function runs within each slice, and its result is combined with that state.

The rows are shuffled once. Steps 1 and 2 also scan the input, so `materialize` it first if it is
expensive to compute or non-deterministic.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    first,
    from_json,
    get,
    isnan,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.numbers import add_known
from tallyhouse.operators.joins import lookup

SLICE_COLUMN = "_slice"
ROWS_PER_SLICE = 1_000_000
SLICES_PER_CORE = 4
MAX_SLICES = 2**15
SAMPLES_PER_SLICE = 16

_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into steps for parallel evaluation across slices."""

    in_slice: Callable[[WindowSpec], Column]
    """Computes the slice-local result, given a window over the row's slice."""

    of_slice: Callable[[Column], Column]
    """Aggregates one slice, given the sort key."""

    carry: Callable[[Column, WindowSpec], Column]
    """Computes each slice's carry value from the per-slice aggregates, given a window over the slices."""

    combine: Callable[[Column, Column], Column]
    """Merges the row's `in_slice` result with the carry value, which is null if the group was not split."""


@dataclass(frozen=True)
class Ordered:
    """A DataFrame split into ordered slices for evaluating window functions in parallel.

    >>> Ordered.of(staff, order=["hiredate", "empid"], by=["deptid"]).add(paid=running_sum("salary")).rows
    """

    sliced: DataFrame
    order: Sequence[ColumnOrName]
    by: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order: Sequence[ColumnOrName],
        by: Sequence[str] = (),
        row_count: int | None = None,
    ) -> "Ordered":
        """Order rows ascending with nulls first, within each `by` group or globally if `by` is empty.

        Use `descending` and `nulls_last` for other sort orders. Rows that tie on all of `order` share a
        slice and are ordered non-deterministically, so end `order` with a unique key. Pass `row_count`,
        if known, to save one scan.
        """
        return cls(
            _assign_slices(
                df, order, by, df.count() if row_count is None else row_count
            ),
            order,
            by,
        )

    @property
    def rows(self) -> DataFrame:
        """The result DataFrame, with all added columns and without the slice ID."""
        return self.sliced.drop(SLICE_COLUMN)

    @property
    def window(self) -> WindowSpec:
        """The window over the rows within each slice of `sliced`."""
        return Window.partitionBy(*self.by, SLICE_COLUMN).orderBy(*self.order)

    @property
    def across_slices(self) -> WindowSpec:
        """The window over each group's slices, for a DataFrame with one row per slice."""
        return Window.partitionBy(*self.by).orderBy(SLICE_COLUMN)

    @property
    def cut_rows(self) -> DataFrame:
        """The rows of groups that contain a slice boundary. Other groups are not split and have a null slice ID."""
        return self.sliced.filter(isnotnull(SLICE_COLUMN)) if self.by else self.sliced

    def join_slices(self, rows: DataFrame, per_slice_df: DataFrame) -> DataFrame:
        """Left join the sliced `rows` to `per_slice_df` on the group keys and slice ID."""
        # Safe to broadcast: each slice starts at a boundary or starts a split group, so at most 2 * MAX_SLICES rows.
        return lookup(
            rows, broadcast(per_slice_df), [*self.by, SLICE_COLUMN], match_nulls=True
        )

    def add(self, **window_funcs: WindowFunction) -> "Ordered":
        """Add one column for each named window function."""
        sort_key = _sort_key(self.order)
        carry_funcs = {f"_{name}": func for name, func in window_funcs.items()}
        carry_df = (
            self.cut_rows.groupBy(*self.by, SLICE_COLUMN)
            .agg(
                *[
                    func.of_slice(sort_key).alias(name)
                    for name, func in carry_funcs.items()
                ]
            )
            .withColumns(
                {
                    name: func.carry(col(name), self.across_slices)
                    for name, func in carry_funcs.items()
                }
            )
        )
        local_df = self.sliced.withColumns(
            {name: func.in_slice(self.window) for name, func in window_funcs.items()}
        )
        result_df = self.join_slices(local_df, carry_df).withColumns(
            {
                name: func.combine(col(name), col(f"_{name}"))
                for name, func in window_funcs.items()
            }
        )
        return replace(self, sliced=result_df.drop(*carry_funcs))


def descending(number: ColumnOrName) -> Column:
    """Build a sort key for descending numeric order, with NaN first and nulls last."""
    return struct(isnull(number), ~isnan(number), -as_column(number))


def nulls_last(value: ColumnOrName) -> Column:
    """Build a sort key for ascending order with nulls last."""
    return struct(isnull(value), as_column(value))


def row_number() -> WindowFunction:
    """Return the 1-based row number within the group."""
    return WindowFunction(
        in_slice=lambda window: F.row_number().over(window),
        of_slice=lambda sort_key: count("*"),
        carry=lambda rows, window: F.sum(rows).over(_preceding_frame(window)),
        combine=add_known,
    )


def group_size() -> WindowFunction:
    """Return the number of rows in the group."""
    return WindowFunction(
        in_slice=lambda window: count("*").over(_unbounded_frame(window)),
        of_slice=lambda sort_key: count("*"),
        carry=lambda rows, window: F.sum(rows).over(_unbounded_frame(window)),
        combine=lambda local, carry: coalesce(carry, local),
    )


def running_sum(value: ColumnOrName) -> WindowFunction:
    """Return the cumulative sum through the current row, ignoring nulls. Null until the first non-null value."""
    return WindowFunction(
        in_slice=lambda window: F.sum(value).over(_cumulative_frame(window)),
        of_slice=lambda sort_key: F.sum(value),
        carry=lambda total, window: F.sum(total).over(_preceding_frame(window)),
        combine=add_known,
    )


def last_known(value: ColumnOrName) -> WindowFunction:
    """Forward fill nulls with the most recent non-null value."""
    return WindowFunction(
        in_slice=lambda window: last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        of_slice=lambda sort_key: max_by(value, when(isnotnull(value), sort_key)),
        carry=lambda last_non_null, window: last(last_non_null, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=coalesce,
    )


def previous(value: ColumnOrName) -> WindowFunction:
    """Return the previous row's value (LAG), or null for the first row in the group."""
    return WindowFunction(
        in_slice=lambda window: lag(_wrap_in_struct(value)).over(window),
        of_slice=lambda sort_key: max_by(value, sort_key),
        carry=lambda last_value, window: lag(_wrap_in_struct(last_value)).over(window),
        combine=lambda local, carry: coalesce(local, carry)["value"],
    )


def lead_value(value: ColumnOrName) -> WindowFunction:
    """Return the next row's value (LEAD), or null for the last row in the group."""
    return WindowFunction(
        in_slice=lambda window: lead(_wrap_in_struct(value)).over(window),
        of_slice=lambda sort_key: min_by(value, sort_key),
        carry=lambda first_value, window: lead(_wrap_in_struct(first_value)).over(
            window
        ),
        combine=lambda local, carry: coalesce(local, carry)["value"],
    )


def first_in_group(value: ColumnOrName) -> WindowFunction:
    """Return the first value in the group, even if it is null."""
    return WindowFunction(
        in_slice=lambda window: first(_wrap_in_struct(value)).over(
            _unbounded_frame(window)
        ),
        of_slice=lambda sort_key: min_by(value, sort_key),
        carry=lambda first_value, window: first(_wrap_in_struct(first_value)).over(
            _unbounded_frame(window)
        ),
        combine=lambda local, carry: coalesce(carry, local)["value"],
    )


def last_in_group(value: ColumnOrName) -> WindowFunction:
    """Return the last value in the group, even if it is null."""
    return WindowFunction(
        in_slice=lambda window: last(_wrap_in_struct(value)).over(
            _unbounded_frame(window)
        ),
        of_slice=lambda sort_key: max_by(value, sort_key),
        carry=lambda last_value, window: last(_wrap_in_struct(last_value)).over(
            _unbounded_frame(window)
        ),
        combine=lambda local, carry: coalesce(carry, local)["value"],
    )


def _wrap_in_struct(value: ColumnOrName) -> Column:
    """Wrap a value in a struct to distinguish a null value from a missing row."""
    return struct(as_column(value).alias("value"))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _sort_key(columns: Sequence[ColumnOrName]) -> Column:
    return struct(
        *[as_column(column).alias(f"k{index}") for index, column in enumerate(columns)]
    )


def _assign_slices(
    df: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str], row_count: int
) -> DataFrame:
    """Assign each row a slice ID by binary search, or null if its group contains no slice boundary.

    The search is unrolled into one projection per step to keep it in generated code. All rows in a group follow
    the same search path until they reach a boundary in that group, so they agree on whether the group is split.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    depth = math.ceil(
        math.log2(
            min(
                max(row_count / ROWS_PER_SLICE, SLICES_PER_CORE * num_cores), MAX_SLICES
            )
        )
    )
    search_df = df.withColumns(
        {"_key": _sort_key([*by, *order]), "_path": lit(0), "_is_cut": lit(not by)}
    )
    bounds = _sample_slice_boundaries(search_df.select("_key"), 2**depth, row_count)

    # All fields of the parsed boundaries are nullable. Make the key match, or Spark casts it again at every step.
    keys_type = ArrayType(search_df.schema.toNullable()["_key"].dataType)
    search_df = search_df.withColumn("_key", col("_key").cast(keys_type.elementType))
    in_group = (
        " AND ".join(f"_key.k{index} <=> _cut.k{index}" for index in range(len(by)))
        or "true"
    )
    step_exprs = {
        "_path": expr("2 * _path + IF(_key >= _cut, 1, 0)"),
        "_is_cut": expr(f"_is_cut OR {in_group}"),
    }
    for level in range(depth):
        stride = 2 ** (depth - level)
        midpoints = from_json(
            lit(f"[{','.join(bounds[stride // 2 :: stride])}]"),
            keys_type,
            _TIMESTAMP_FORMAT_OPTIONS,
        )
        search_df = search_df.withColumn("_cut", get(midpoints, "_path")).withColumns(
            step_exprs
        )
    # Emit the slice ID from a generator to block filter pushdown, which would inline all steps into one huge expression.
    return search_df.select(
        *df.columns,
        expr("explode(array(IF(_is_cut, _path, NULL)))").alias(SLICE_COLUMN),
    )


def _sample_slice_boundaries(
    keys_df: DataFrame, num_slices: int, row_count: int
) -> list[str]:
    """Return the lower bound of each slice as JSON, estimated from a sample of bounded size.

    The boundaries do not affect correctness. A poor sample only produces uneven slices.
    """
    sample_size = num_slices * SAMPLES_PER_SLICE
    sample_df = (
        keys_df.sample(min(1.0, sample_size / max(row_count, 1)), seed=0)
        .orderBy("_key")
        .limit(2 * sample_size)
    )
    samples = sample_df.select(to_json("_key", _TIMESTAMP_FORMAT_OPTIONS)).collect()
    return (
        [samples[index * len(samples) // num_slices][0] for index in range(num_slices)]
        if samples
        else []
    )
