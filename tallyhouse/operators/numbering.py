"""Consecutive global row numbers for surrogate keys, generated IDs and sort positions."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
)

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.sources.scratch import materialize

# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID in the upper bits.
ROW_BITS = 33


def with_row_number(
    df: DataFrame, output_col: str, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add 1-based row numbers as `output_col`, sorted by `order`, which should end with a unique key.

    A global `row_number` window would sort in a single task. This uses Spark's range-partitioned sort, numbers
    rows within each partition and offsets them by the sizes of the preceding partitions. The sorted rows are
    materialized to shared storage, so the numbers are stable across repeated reads and executor loss.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, ROW_BITS).cast("int")
    # Collects only one row per shuffle partition, regardless of table size.
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    partition_offset = get(expr(f"array({', '.join(map(str, offsets))})"), partition_id)
    return sorted_df.withColumn(
        output_col, partition_offset + col(output_col) % 2**ROW_BITS
    )
