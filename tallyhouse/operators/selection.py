"""Operators for paginating, sampling, deduplicating and exploding rows."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    equal_null,
    expr,
    greatest,
    least,
    lit,
    posexplode_outer,
    row_number,
    split,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, all_not_null
from tallyhouse.functions.numbers import seeded_random
from tallyhouse.operators.numbering import with_row_number

POSITION_COLUMN = "sort_position"
TOP_K_LIMIT = 10_000


def paginate(
    df: DataFrame, order: Sequence[ColumnOrName], skip: int, size: int
) -> DataFrame:
    """Return `size` rows at offset `skip`, ranked by `order`, with `sort_position` as the first column.

    Early pages use a top-k query. For large offsets that would send all skipped rows through a single task,
    so the rows are numbered in parallel instead.
    """
    if skip < 0 or size < 0:
        raise ValueError("Neither skip nor size may be negative.")
    if skip + size <= TOP_K_LIMIT:
        position = row_number().over(Window.orderBy(*order)).cast("bigint")
        ranked_df = (
            df.orderBy(*order).limit(skip + size).withColumn(POSITION_COLUMN, position)
        )
    else:
        ranked_df = with_row_number(df, POSITION_COLUMN, order)
    return ranked_df.filter(col(POSITION_COLUMN).between(skip + 1, skip + size)).select(
        POSITION_COLUMN, *df.columns
    )


def nth_highest(df: DataFrame, value_col: str, n: int) -> DataFrame:
    """Return the nth highest distinct non-null value of a numeric column, or no rows if there are fewer than `n`."""
    if n < 1:
        raise ValueError("n counts from 1.")
    values_df = df.filter(all_not_null(value_col)).select(value_col).distinct()
    return paginate(values_df, [desc(value_col)], n - 1, 1).drop(POSITION_COLUMN)


def sample_rows(df: DataFrame, key: Sequence[str], size: int, seed: int) -> DataFrame:
    """Sample `size` rows uniformly without replacement. The selection depends only on the seed and the unique keys."""
    return df.orderBy(seeded_random(seed, *key), *key).limit(size)


def deduplicate_undirected_edges(
    df: DataFrame, src: str, dst: str, length: str
) -> DataFrame:
    """Keep one edge per pair of endpoints, ignoring direction, with the original edge count in `link_count`.

    Keeps the edge with the smallest `length` in its original direction. Ties prefer the edge with `src <= dst`.
    """
    is_ascending = col(src) <= col(dst)
    edges_df = (
        df.filter(all_not_null(src, dst, length))
        .groupBy(least(src, dst).alias("_low"), greatest(src, dst).alias("_high"))
        .agg(
            equal_null(F.min(length), F.min(when(is_ascending, col(length)))).alias(
                "_upward"
            ),
            F.min(length).alias(length),
            count("*").alias("link_count"),
        )
    )
    endpoints = [
        expr("IF(_upward, _low, _high)").alias(src),
        expr("IF(_upward, _high, _low)").alias(dst),
    ]
    return edges_df.select(*endpoints, length, "link_count")


def explode_delimited(df: DataFrame, text: str, separator: str = ",") -> DataFrame:
    """Explode a delimited string column into one row per `item`, with its 1-based position in `item_no`.

    Items are not trimmed and empty items are kept. A null string produces one row with a null item.
    """
    other_cols = [name for name in df.columns if name != text]
    items = posexplode_outer(split(text, re.escape(separator))).alias("item_no", "item")
    return df.select(*other_cols, items).withColumn(
        "item_no", coalesce("item_no", lit(0)) + 1
    )
