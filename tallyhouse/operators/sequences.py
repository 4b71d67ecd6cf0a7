"""Gaps-and-islands detection and other patterns over consecutive rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.columns import alias_columns
from tallyhouse.operators.aggregates import concat_ordered
from tallyhouse.operators.joins import with_group_aggregates
from tallyhouse.operators.numbering import with_row_number
from tallyhouse.operators.ordering import SLICE_COLUMN, Ordered, lead_value, previous
from tallyhouse.sources.scratch import materialize


def find_runs(
    df: DataFrame,
    state: str,
    order: Sequence[str],
    by: Sequence[str] = (),
    min_length: int = 1,
    listed: bool = False,
) -> DataFrame:
    """Collapse each run of consecutive rows with the same `state`, including null, into one row.

    The result has the `by` columns, then `run_no` (1-based per group, assigned before filtering by
    `min_length`), `state`, `run_start` and `run_end` (the min and max of the first `order` column) and
    `run_length`. If `listed` is set, `run_steps` holds all of that column's values in the run, comma-separated.

    Runs are first detected within each slice. Only a slice's first and last runs can cross a boundary,
    so at most two partial runs per slice need to be merged.
    """
    ordered = Ordered.of(df, order, by)
    partial_runs_df = _find_partial_runs(ordered, state, min_length, listed)
    run_aggs = {
        "run_start": F.min("run_start"),
        "run_end": F.max("run_end"),
        "run_length": F.sum("run_length"),
    }
    if listed:
        run_aggs["run_steps"] = concat_ordered("run_steps", SLICE_COLUMN, ",")

    window = Window.partitionBy(*by).orderBy(SLICE_COLUMN, "_piece")
    new_run_count = when(col("_piece") > 1, col("_piece") - 1).otherwise(
        _state_change_flag(state, window)
    )
    boundary_df = partial_runs_df.filter("_at_edge").withColumn(
        "run_no", F.sum(new_run_count).over(window)
    )
    offsets_df = boundary_df.filter("_piece = 1").selectExpr(
        *by, SLICE_COLUMN, "run_no - 1 AS _runs_before"
    )
    interior_df = ordered.join_slices(
        partial_runs_df.filter("NOT _at_edge"), offsets_df
    )
    merged_df = (
        boundary_df.groupBy(*by, "run_no", state)
        .agg(*alias_columns(run_aggs))
        .filter(col("run_length") >= min_length)
    )
    return interior_df.selectExpr(
        *by, "_piece + coalesce(_runs_before, 0) AS run_no", state, *run_aggs
    ).union(merged_df)


def find_aba_patterns(
    df: DataFrame, value_col: str, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row of each A, B, A pattern in consecutive rows, with B in the `middle` column."""
    lag_lead_df = (
        Ordered.of(df, order, by)
        .add(_first=previous(struct(*df.columns)), _third=lead_value(value_col))
        .rows
    )
    first_value = col("_first")[value_col]
    matched_df = lag_lead_df.filter(
        (first_value == col("_third")) & (first_value != col(value_col))
    )
    return matched_df.select("_first.*", col(value_col).alias("middle"))


def reverse_within_group(
    df: DataFrame, column: str, by: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col` with `column` reversed per group: the row with the kth smallest value gets the kth largest.

    After a global sort, each group has a contiguous range of row numbers, so row i is joined to row min + max - i.
    """
    ranked_df = with_row_number(df, "_place", [*by, column])
    ranges_df = with_group_aggregates(
        ranked_df.select(*by, column, "_place"),
        by,
        _ends=F.min("_place") + F.max("_place"),
    )
    reversed_df = ranges_df.select(
        expr("_ends - _place AS _place"), col(column).alias(output_col)
    )
    return ranked_df.join(reversed_df, "_place").drop("_place")


def _find_partial_runs(
    ordered: Ordered, state: str, min_length: int, listed: bool
) -> DataFrame:
    """Find the runs within each slice, numbered in `_piece`. `_at_edge` flags runs that may cross a slice boundary."""
    order_col = ordered.order[0]
    window = ordered.window
    at_boundary = isnotnull(SLICE_COLUMN) & (
        isnull(lag(SLICE_COLUMN).over(window)) | isnull(lead(SLICE_COLUMN).over(window))
    )
    runs_df = (
        ordered.sliced.withColumns(
            {"_change": _state_change_flag(state, window), "_at_edge": at_boundary}
        )
        .withColumn(
            "_piece",
            F.sum("_change").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .groupBy(*ordered.by, SLICE_COLUMN, "_piece", state)
        .agg(
            bool_or("_at_edge").alias("_at_edge"),
            F.min(order_col).alias("run_start"),
            F.max(order_col).alias("run_end"),
            count("*").alias("run_length"),
            collect_list(order_col).alias("run_steps"),
        )
        .filter(col("_at_edge") | (col("run_length") >= min_length))
    )
    steps_csv = array_join(sort_array("run_steps").cast("array<string>"), ",")
    return materialize(
        runs_df.withColumn("run_steps", steps_csv)
        if listed
        else runs_df.drop("run_steps")
    )


def _state_change_flag(state: str, window: WindowSpec) -> Column:
    """Return 1 for the window's first row and whenever `state` differs from the previous row, otherwise 0."""
    return (~equal_null(lag(struct(state)).over(window), struct(state))).cast("int")
