"""An exact Jaccard self-join on word shingles, using R-trees over count vectors.

A single R-tree cannot span a cluster, so sets are first assigned to cells by lossless prefix filtering: under a fixed
ordering, two similar sets must share several prefix shingles, and both are assigned to the cell of the rarest one.
Each task then indexes the count vectors in its cells, and only the candidates that pass the overlap bound are
fetched and verified. When computing connected components, a task emits only a spanning forest of its edges.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    max_by,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import expand_struct
from tallyhouse.llm.components import (
    connected_components,
    merge_components,
    with_component_id,
)
from tallyhouse.llm.count_tree import (
    NUM_TOKEN_GROUPS,
    CountTree,
    count_vector,
    meets_jaccard_threshold,
)
from tallyhouse.llm.sampling import SampleLimits, downsample, limit_by_bytes
from tallyhouse.llm.shingles import intersection_size, shingle_sets
from tallyhouse.llm.staging import StagedTable, store
from tallyhouse.llm.workers import Batches, map_batches, apply_text_udf, rebatch_by_key
from tallyhouse.sources.scratch import frees_scratch, materialize

FREQUENCY_BUCKETS = 2**22
SAMPLE_TASKS = 16
# Prefixes extend size * percent / SURPLUS_DIVISOR shingles beyond the minimum needed to overlap every similar set.
SURPLUS_DIVISOR = 1_000
# A set's weight is its shingle count plus this constant, which bounds both the memory and the pair count of a chunk.
BASE_SET_WEIGHT = 2_000
# One in VISITOR_RATE sets of a split cell is replicated to a second chunk to connect large components across chunks.
VISITOR_RATE = 16
PAIR_COLUMNS = ["doc_id", "other_id", "n_shared", "n_union"]


@frees_scratch
def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    order_sample: SampleLimits = SampleLimits(),
    chunk_weight: int = 2_000_000,
) -> DataFrame:
    """Find the connected components of documents linked by a Jaccard similarity of at least `percent`.

    Returns `doc_id`, `n_shingles` and `component_id` (the smallest id in the component) for each input row. Text is
    split on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its distinct n-grams of
    `shingle_words` words, or the whole word sequence if it is shorter. Shingles are compared by 64-bit hash.

    `order_sample` limits the sample used to estimate shingle frequencies, so that common shingles sort last.
    `chunk_weight` is the weight above which a cell is split across tasks. Neither affects the result.

    Null, empty and blank texts have no shingles and match nothing. Texts are never truncated. Rows with the same id
    share one component, connected through any of their texts. Rows with a null id match nothing and get a null
    component. Other columns are ignored, and empty input returns no rows.
    """
    index = _build_cell_index(docs, shingle_words, percent, order_sample, chunk_weight)
    members = index.members
    split_cells = index.divided
    search = index.search
    edges = search.links(_build_chunk_tiles(members, split_cells))
    components = connected_components(
        edges.union(index.copies.select("doc_id", "first"))
    )
    if split_cells.size:
        labelled = with_component_id(
            members.join(split_cells.lookup(), "cell", "left_semi"),
            "doc_id",
            components,
        )
        components = merge_components(
            components,
            search.links(
                _build_cross_component_tiles(labelled, split_cells, chunk_weight)
            ),
        )
    labelled = with_component_id(index.sizes, "doc_id", components)
    return materialize(labelled.toDF("doc_id", "n_shingles", "component_id"))


@frees_scratch
def jaccard_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    order_sample: SampleLimits = SampleLimits(),
    chunk_weight: int = 2_000_000,
) -> DataFrame:
    """Return the pairs underlying `jaccard_components` as `doc_id`, the smaller `other_id`, `n_shared` and `n_union`.

    Documents with identical shingle sets form an equivalence class represented by its smallest id. Every other member
    is paired only with that id, with `n_shared` equal to `n_union`. Each match between two classes yields one row for
    their representatives. A cluster of near duplicates can produce a quadratic number of pairs, so prefer
    `jaccard_components` when only the grouping is needed.

    Rows with no words or a null id are excluded, as are self-pairs. Duplicate rows count once, and texts are never
    truncated. Other columns are ignored, and empty input returns no rows.
    """
    index = _build_cell_index(docs, shingle_words, percent, order_sample, chunk_weight)
    pairs = index.search.pairs(_build_all_pairs_tiles(index.members, index.divided))
    return materialize(
        pairs.union(index.copies.select("doc_id", "first", "size", "size")).distinct()
    )


@frees_scratch
def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the rows with the smallest id in each `jaccard_components` component, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    doc_counts = (
        jaccard_components(docs, shingle_words, percent)
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_canonical = col("doc_id") == col("component_id")
    duplicate_ids = store(
        doc_counts.filter(~is_canonical | (col("count") > 1)).select(
            "doc_id", is_canonical.alias("is_first")
        )
    )
    deduplicated = docs.join(duplicate_ids.lookup(), "doc_id", "left_anti")
    if not duplicate_ids.rows.filter("is_first").isEmpty():
        canonical_duplicates = docs.join(
            duplicate_ids.lookup().filter("is_first"), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(
            canonical_duplicates.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.select([docs[f"`{name}`"] for name in docs.columns])


@dataclass(frozen=True)
class _TileSearch:
    """Finds similar pairs within tiles: bounded groups of sets given as (tile, doc_id, component) rows."""

    texts: DataFrame
    profiles: DataFrame
    shingle_words: int
    percent: int

    def links(self, tiles: DataFrame) -> DataFrame:
        """Return the edges of a spanning forest that preserves the connectivity of each tile."""
        return self._by_tile(
            self._surviving_sets(tiles),
            _find_spanning_edges,
            "one bigint, other bigint",
        )

    def pairs(self, tiles: DataFrame) -> DataFrame:
        """Return all similar cross-component pairs in each tile, with their intersection and union sizes."""
        return self._by_tile(
            self._surviving_sets(tiles),
            _find_all_edges,
            ", ".join(f"{name} bigint" for name in PAIR_COLUMNS),
        )

    def _surviving_sets(self, tiles: DataFrame) -> DataFrame:
        vectors = tiles.join(
            self.profiles.select("doc_id", "size", "counts").distinct(), "doc_id"
        )
        candidates = store(
            self._by_tile(
                vectors,
                _filter_candidates,
                "tile bigint, doc_id bigint, component bigint",
            )
        )
        candidate_texts = self.texts.join(
            candidates.lookup().select("doc_id"), "doc_id", "left_semi"
        )
        sets = candidate_texts.select(
            "doc_id",
            _shingles_column(tiles.sparkSession, self.shingle_words).alias("shingles"),
        ).distinct()
        return candidates.rows.join(sets, "doc_id")

    def _by_tile(self, df: DataFrame, func, schema: str) -> DataFrame:
        return map_batches(
            df.repartition("tile").sortWithinPartitions("tile"),
            partial(func, self.percent),
            schema,
        )


@dataclass(frozen=True)
class _CellIndex:
    """A corpus indexed by cell for similarity search.

    `sizes` holds each row's shingle count, and `copies` maps ids with identical sets to the smallest such id, `first`.
    `members` assigns the remaining sets to cells, and `divided` holds the chunk count of each oversized cell.
    """

    sizes: DataFrame
    copies: DataFrame
    members: DataFrame
    divided: StagedTable
    search: _TileSearch


def _build_cell_index(
    docs: DataFrame,
    shingle_words: int,
    percent: int,
    order_sample: SampleLimits,
    chunk_weight: int,
) -> _CellIndex:
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "percent must lie between 1 and 100, and shingle_words must be positive"
        )
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    profile_texts = partial(
        _compute_profiles,
        shingle_words,
        percent,
        _estimate_shingle_frequencies(texts, shingle_words, order_sample),
    )
    schema = "size bigint, digest binary, counts binary, prefix array<bigint>"
    profiles = materialize(
        expand_struct(
            texts, apply_text_udf(docs.sparkSession, profile_texts, schema)
        ).drop("text")
    )

    valid_profiles = profiles.filter((col("size") > 0) & isnotnull("doc_id"))
    duplicate_profiles = valid_profiles.join(
        _find_duplicate_keys(valid_profiles, "digest").lookup(), "digest"
    ).filter(col("doc_id") != col("first"))
    duplicates = store(duplicate_profiles.select("doc_id", "digest", "first", "size"))
    canonical_profiles = valid_profiles.join(
        duplicates.lookup(), ["doc_id", "digest"], "left_anti"
    )
    members = materialize(_assign_cells(canonical_profiles, percent))
    chunk_counts = members.groupBy("cell").agg(
        ceil(F.sum("weight") / chunk_weight).alias("chunks")
    )
    split_cells = store(chunk_counts.filter(col("chunks") > 1))
    search = _TileSearch(texts, canonical_profiles, shingle_words, percent)
    return _CellIndex(
        profiles.select("doc_id", "size"), duplicates.rows, members, split_cells, search
    )


def _find_duplicate_keys(df: DataFrame, key: str) -> StagedTable:
    """Return the `key` values shared by multiple ids, with the smallest id (`first`) and the row count (`holders`)."""
    agg_exprs = [
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        count("*").alias("holders"),
    ]
    return store(
        df.groupBy(key).agg(*agg_exprs).filter(col("first") != col("last")).drop("last")
    )


def _assign_cells(profiles: DataFrame, percent: int) -> DataFrame:
    """Return (cell, doc_id, weight) rows such that any two similar sets share a cell.

    The prefixes of similar sets share at least `min_overlap` shingles, so each set can skip `min_overlap` - 1 of them.
    Skipping those that occur in the most prefixes removes nearly all false positives. A cell is keyed by the smallest
    id whose prefix contains the shingle, so the many shingles of a near-duplicate cluster map to a single cell.
    """
    tokens = profiles.select("doc_id", "size", explode("prefix").alias("token"))
    token_counts = (
        tokens.join(_find_duplicate_keys(tokens, "token").rows, "token")
        .groupBy("doc_id", "size", "holders", "first")
        .count()
    )
    frequency_window = Window.partitionBy("doc_id", "size").orderBy(
        desc("holders"), "first"
    )
    min_match_size = ceil(col("size") * percent / 100)
    min_overlap = 1 + floor(min_match_size * percent / SURPLUS_DIVISOR)
    assignments = token_counts.withColumn(
        "so_far", F.sum("count").over(frequency_window)
    ).filter(col("so_far") >= min_overlap)
    weight = (col("size") + BASE_SET_WEIGHT).alias("weight")
    return assignments.select(col("first").alias("cell"), "doc_id", weight).distinct()


def _build_chunk_tiles(members: DataFrame, split_cells: StagedTable) -> DataFrame:
    """Build one tile per cell, or one per chunk for split cells."""
    chunk = _assign_chunk(coalesce("chunks", lit(1)))
    is_replicated = (chunk > 0) & (pmod(F.hash("doc_id"), lit(VISITOR_RATE)) == 0)
    target_chunks = when(is_replicated, array(chunk, shiftright(chunk, 1))).otherwise(
        array(chunk)
    )
    assignments = members.join(split_cells.lookup(), "cell", "left").select(
        "cell", "doc_id", explode(target_chunks).alias("chunk")
    )
    return assignments.select(
        xxhash64("cell", "chunk").alias("tile"),
        "doc_id",
        col("doc_id").alias("component"),
    )


def _build_cross_component_tiles(
    members: DataFrame, split_cells: StagedTable, chunk_weight: int
) -> DataFrame:
    """Build tiles that pair each set outside its cell's highest-weight component with every other set in the cell.

    Sets within that component need no further comparison with each other, so a large near-duplicate cluster that was
    already connected in the per-chunk pass adds no cost.
    """
    component_weights = members.groupBy("cell", "component").agg(
        F.sum("weight").alias("weight")
    )
    cell_stats = component_weights.groupBy("cell").agg(
        max_by("component", struct("weight", "component")).alias("core"),
        ceil(F.max("weight") / chunk_weight).alias("core_chunks"),
        ceil((F.sum("weight") - F.max("weight")) / chunk_weight).alias("outer_chunks"),
    )
    unresolved_cells = split_cells.lookup_within(
        cell_stats.filter(col("outer_chunks") > 0)
    )
    in_core = col("component") == col("core")
    outer_chunks = col("outer_chunks")
    core_chunks = col("core_chunks")
    assignments = members.join(unresolved_cells, "cell").select(
        "cell",
        "doc_id",
        "component",
        when(in_core, outer_chunks + _assign_chunk(core_chunks))
        .otherwise(_assign_chunk(outer_chunks))
        .alias("chunk"),
        explode(
            sequence(
                lit(0),
                when(in_core, outer_chunks).otherwise(outer_chunks + core_chunks) - 1,
            )
        ).alias("partner"),
    )
    return assignments.select(_chunk_pair_tile_id(), "doc_id", "component")


def _build_all_pairs_tiles(members: DataFrame, split_cells: StagedTable) -> DataFrame:
    """Build one tile per chunk and per pair of chunks, so that each pair of sets in a cell is considered once."""
    num_chunks = coalesce("chunks", lit(1))
    assignments = members.join(split_cells.lookup(), "cell", "left").select(
        "cell",
        "doc_id",
        _assign_chunk(num_chunks).alias("chunk"),
        explode(sequence(lit(0), num_chunks - 1)).alias("partner"),
    )
    component = when(col("chunk") == col("partner"), col("doc_id")).otherwise(
        col("chunk")
    )
    return assignments.select(
        _chunk_pair_tile_id(), "doc_id", component.alias("component")
    )


def _chunk_pair_tile_id() -> Column:
    return xxhash64(
        "cell", least("chunk", "partner"), greatest("chunk", "partner")
    ).alias("tile")


def _assign_chunk(num_chunks: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_chunks)


def _estimate_shingle_frequencies(
    texts: DataFrame, shingle_words: int, limits: SampleLimits
) -> np.ndarray:
    """Return the log2 of the highest sampled document frequency among the shingles in each hash bucket."""
    spark = texts.sparkSession
    sample = limit_by_bytes(
        *downsample(texts.withColumn("label", lit(0)), limits), limits
    ).select("text")
    repartitioned = sample.repartition(
        min(spark.sparkContext.defaultParallelism, SAMPLE_TASKS)
    )
    sets = repartitioned.select(
        _shingles_column(spark, shingle_words).alias("shingles")
    )
    token_counts = (
        sets.select(explode("shingles").alias("token"))
        .groupBy("token")
        .count()
        .filter(col("count") > 1)
    )
    bucket = col("token").bitwiseAND(FREQUENCY_BUCKETS - 1).alias("cell")
    bucket_stats = (
        token_counts.groupBy(bucket)
        .agg(log2(F.max("count")).cast("byte").alias("level"))
        .toArrow()
    )
    log_frequencies = np.zeros(FREQUENCY_BUCKETS, np.uint8)
    log_frequencies[bucket_stats["cell"].to_numpy()] = bucket_stats["level"].to_numpy()
    return log_frequencies


def _cells(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.int64) & (FREQUENCY_BUCKETS - 1)


def _compute_profiles(
    shingle_words: int, percent: int, commonness: np.ndarray, texts: pa.Array
) -> list:
    profiles = []
    for tokens in shingle_sets(texts, shingle_words):
        sort_keys = commonness[_cells(tokens)].astype(np.int64) << 58 | (
            tokens >> np.uint64(6)
        ).view(np.int64)
        # At most this many shingles can be missing from a similar set.
        max_missing = len(tokens) * (100 - percent) // 100
        prefix = np.sort(sort_keys)[
            : max_missing + 1 + len(tokens) * percent // SURPLUS_DIVISOR
        ]
        profiles.append(
            (
                len(tokens),
                xxhash.xxh3_128_digest(tokens),
                count_vector(tokens).tobytes(),
                prefix,
            )
        )
    return list(zip(*profiles))


def _shingles_column(spark: SparkSession, shingle_words: int) -> Column:
    def compute_shingles(texts: pa.Array) -> list:
        return [
            [tokens.view(np.int64) for tokens in shingle_sets(texts, shingle_words)]
        ]

    return apply_text_udf(spark, compute_shingles, "shingles array<bigint>")["shingles"]


def _filter_candidates(percent: int, batches: Batches) -> Batches:
    """Keep the rows whose count vector passes the overlap bound with at least one other row in the tile."""
    for table in rebatch_by_key(batches, "tile"):
        counts = np.frombuffer(b"".join(table["counts"].to_numpy()), np.uint8).reshape(
            -1, NUM_TOKEN_GROUPS
        )
        tree = CountTree(
            counts,
            table["size"].to_numpy(),
            table["tile"].to_numpy(),
            table["component"].to_numpy(),
        )
        is_candidate = np.zeros(len(table), bool)
        for left, right in tree.surviving_pairs(percent):
            is_candidate[left] = is_candidate[right] = True
        yield from table.select(["tile", "doc_id", "component"]).filter(
            is_candidate
        ).to_batches()


def _find_spanning_edges(percent: int, batches: Batches) -> Batches:
    """Verify the candidate pairs that are not yet connected, and yield those that meet the threshold."""
    for table in rebatch_by_key(batches, "tile"):
        sets, counts, sizes = _extract_set_features(table)
        doc_ids = table["doc_id"].to_numpy()
        components = table["component"].to_numpy().copy()
        edges = []
        for left, right in CountTree(
            counts, sizes, table["tile"].to_numpy(), components
        ).surviving_pairs(percent):
            cross_component = components[left] != components[right]
            for i, j in zip(
                left[cross_component].tolist(), right[cross_component].tolist()
            ):
                if components[i] == components[j]:
                    continue
                if meets_jaccard_threshold(
                    intersection_size(sets[i], sets[j]), sizes[i], sizes[j], percent
                ):
                    components[components == components[j]] = components[i]
                    edges.append((doc_ids[i], doc_ids[j]))
        if edges:
            yield pa.record_batch(
                list(map(pa.array, zip(*edges))), names=["one", "other"]
            )


def _find_all_edges(percent: int, batches: Batches) -> Batches:
    """Verify all candidate pairs, and yield those that meet the threshold."""
    for table in rebatch_by_key(batches, "tile"):
        sets, counts, sizes = _extract_set_features(table)
        doc_ids, tiles, components = (
            table[name].to_numpy() for name in ("doc_id", "tile", "component")
        )
        for left, right in CountTree(counts, sizes, tiles, components).surviving_pairs(
            percent
        ):
            overlap = np.array(
                [intersection_size(sets[i], sets[j]) for i, j in zip(left, right)],
                np.int64,
            )
            min_ids, max_ids = np.sort([doc_ids[left], doc_ids[right]], axis=0)
            pairs = pa.record_batch(
                [max_ids, min_ids, overlap, sizes[left] + sizes[right] - overlap],
                PAIR_COLUMNS,
            )
            yield pairs.filter(
                meets_jaccard_threshold(overlap, sizes[left], sizes[right], percent)
            )


def _extract_set_features(
    table: pa.Table,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the shingle sets in `table`, along with their count vectors and sizes."""
    sets = [tokens.view(np.uint64) for tokens in table["shingles"].to_numpy()]
    return sets, np.stack(list(map(count_vector, sets))), np.array(list(map(len, sets)))
