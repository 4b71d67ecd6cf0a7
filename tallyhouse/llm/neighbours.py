"""Approximate nearest neighbour search by inner product, with one index per block of vectors."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tallyhouse.llm.collision_index import CollisionIndex
from tallyhouse.llm.staging import store
from tallyhouse.llm.workers import Batches, map_batches, rebatch_by_key

QUERY_BATCH_SIZE = 128
MAX_TASKS = 100_000


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    miss_rate: float = 0.05,
    block_rows: int = 4096,
) -> DataFrame:
    """Find the approximate top `k` vectors by inner product for each query, excluding the query's own id.

    Both tables have `vec_id` and `embedding`. Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the exact
    inner product in double precision. Ties go to the smaller id. With fewer than `k` candidates, all are returned.

    Both sides are hash-partitioned by id into blocks of about `block_rows` rows, so identical vectors do not cause
    skew. Every vector is indexed, and each query block searches each vector block. The probability of missing a
    true neighbour is at most about `miss_rate`.

    Rows are dropped if the id is null, or if the vector is null, empty, zero or has a null or non-finite component.
    Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping the vector that sorts first.
    Other columns are ignored, and empty input on either side returns no rows.
    """
    if k < 1 or not 0 < miss_rate < 1:
        raise ValueError("k must be positive, and miss_rate must lie between 0 and 1")
    valid_queries = store(_get_valid_vectors(queries))
    valid_vectors = store(_get_valid_vectors(vectors))
    num_query_blocks, num_vector_blocks = (
        max(1, -(-table.size // block_rows)) for table in (valid_queries, valid_vectors)
    )

    def replicate_to_tiles(df: DataFrame, is_query: bool) -> DataFrame:
        num_blocks, num_other_blocks = (
            (num_query_blocks, num_vector_blocks)
            if is_query
            else (num_vector_blocks, num_query_blocks)
        )
        block = pmod(xxhash64("vec_id"), lit(num_blocks))
        other_block = col("other")
        query_block, vector_block = (
            (block, other_block) if is_query else (other_block, block)
        )
        tile_id = (
            size("embedding").cast("long") * num_query_blocks + query_block
        ) * num_vector_blocks + vector_block
        replicated_df = df.withColumn(
            "other", explode(sequence(lit(0), lit(num_other_blocks - 1)))
        )
        return replicated_df.select(
            tile_id.alias("tile"),
            lit(is_query).alias("is_query"),
            "vec_id",
            "embedding",
        )

    tiles_df = replicate_to_tiles(valid_queries.rows, True).union(
        replicate_to_tiles(valid_vectors.rows, False)
    )
    # Tiles are compute-heavy for their size, so set the partition count explicitly rather than by data size.
    num_tasks = min(num_query_blocks * num_vector_blocks, MAX_TASKS)
    partitioned_df = tiles_df.repartitionById(
        num_tasks, (col("tile") % num_tasks).cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions("tile", "is_query", "vec_id")
    candidates_df = map_batches(
        sorted_df,
        partial(_search_tiles, k, miss_rate),
        "query_id bigint, vec_id bigint, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return coalesce(F.abs(component) < float("inf"), lit(False))

    is_valid = (
        isnotnull("vec_id")
        & forall("embedding", is_finite)
        & exists("embedding", lambda x: x != 0)
    )
    by_id = vectors.filter(is_valid).groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _search_tiles(k: int, miss_rate: float, batches: Batches) -> Batches:
    for tile in rebatch_by_key(batches, "tile", piece_bytes=0):
        num_indexed = np.count_nonzero(~tile["is_query"].to_numpy())
        if not 0 < num_indexed < len(tile):
            continue
        ids = tile["vec_id"].to_numpy()
        vectors = (
            tile["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(tile), -1)
        )
        index = CollisionIndex(vectors[:num_indexed], miss_rate)
        self_match_rows = (
            pc.index_in(tile["vec_id"], tile["vec_id"][:num_indexed])
            .fill_null(-1)
            .to_numpy()
        )
        for start in range(num_indexed, len(tile), QUERY_BATCH_SIZE):
            query_slice = slice(start, start + QUERY_BATCH_SIZE)
            matches = index.search(
                vectors[query_slice], k, self_match_rows[query_slice]
            )
            columns = {
                "query_id": ids[query_slice][matches.queries],
                "vec_id": ids[matches.rows],
                "score": matches.scores,
            }
            yield pa.record_batch(columns)
