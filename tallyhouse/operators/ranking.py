"""Ranking with tie handling, for all rows of a large table or the top N per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    equal_null,
    expr,
    lag,
    row_number,
    struct,
    when,
)

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.operators.ordering import SLICE_COLUMN, Ordered


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
    keep_ties: bool = True,
) -> DataFrame:
    """Return the rows in each group's top `n` ranks, with the rank in `rank_col`.

    Uses DENSE_RANK if `keep_ties` is set and ROW_NUMBER otherwise. Spark applies the group limit before
    the shuffle, so only candidate rows are shuffled, even for large groups.
    """
    rank = dense_rank() if keep_ties else row_number()
    return df.withColumn(
        rank_col, rank.over(Window.partitionBy(*by).orderBy(*order))
    ).filter(col(rank_col) <= n)


def rank_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    id_col: str,
    by: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add `row_no`, `rank_with_gaps` and `rank_without_gaps`: ROW_NUMBER, RANK and DENSE_RANK by `order`.

    The unique `id_col` breaks ties for `row_no` and lets a large set of tied rows span multiple slices.
    Each slice is ranked independently, then offset to account for the preceding slices.
    """
    ordered = Ordered.of(
        df.withColumn("_tie", struct(*order)), ["_tie", id_col], by, row_count
    )
    rank_window = ordered.window.orderBy("_tie")
    local_ranks_df = ordered.sliced.withColumns(
        {
            "_row": row_number().over(ordered.window),
            "_rank": F.rank().over(rank_window),
            "_dense": dense_rank().over(rank_window),
        }
    )
    return ordered.join_slices(local_ranks_df, _shifts(ordered)).selectExpr(
        *[f"`{name}`" for name in df.columns],
        "_row + coalesce(_rows_before, 0) AS row_no",
        "_rank + coalesce(_rows_before - IF(_rank = 1, _tied_before, 0), 0) AS rank_with_gaps",
        "_dense + coalesce(_ties_before, 0) AS rank_without_gaps",
    )


def _shifts(ordered: Ordered) -> DataFrame:
    """Compute each slice's rank offsets: preceding rows, those tied with its first key, and distinct lower keys."""
    slice_keys = [*ordered.by, SLICE_COLUMN]
    stats_df = (
        ordered.cut_rows.groupBy(*slice_keys, "_tie")
        .agg(count("*").alias("_rows"))
        .groupBy(*slice_keys)
        .agg(
            F.sum("_rows").alias("_rows"),
            count("*").alias("_ties"),
            F.min("_tie").alias("_first_tie"),
            F.max(struct("_tie", "_rows")).alias("_last"),
        )
    )
    slices_window = ordered.across_slices
    continues_tie = equal_null("_first_tie", lag("_last._tie").over(slices_window))
    tie_window = Window.partitionBy(*ordered.by, "_last._tie").orderBy(SLICE_COLUMN)
    carry_df = stats_df.withColumns(
        {
            "_continues": continues_tie,
            "_open_rows": F.sum("_last._rows").over(tie_window),
        }
    )
    return carry_df.select(
        *slice_keys,
        (F.sum("_rows").over(slices_window) - col("_rows")).alias("_rows_before"),
        when(col("_continues"), lag("_open_rows").over(slices_window))
        .otherwise(0)
        .alias("_tied_before"),
        (
            F.sum(expr("_ties - int(_continues)")).over(slices_window) - col("_ties")
        ).alias("_ties_before"),
    )
