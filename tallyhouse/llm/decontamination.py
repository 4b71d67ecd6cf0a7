"""Detect benchmark contamination in a corpus by n-gram matching."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    col,
    concat,
    isnotnull,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import unique_column_name, expand_struct
from tallyhouse.llm.words import ASCII_NON_ALPHANUMERIC, split_words
from tallyhouse.llm.workers import expand_ranges, apply_text_udf
from tallyhouse.llm.wu_manber import WuManber
from tallyhouse.sources.scratch import frees_scratch, materialize

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@frees_scratch
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    index_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Add `n_words`, `hit_spans`, `n_hit` and `item_ids` columns describing each document's benchmark matches.

    Text is split into words on ASCII punctuation, whitespace and control characters, with A-Z lowercased. Each item
    is matched by its n-grams of `window_words` words, or as a whole if it is shorter. `hit_spans` holds the maximal
    runs of matched words (zero-based, end-exclusive), and `n_hit` counts those words. `item_ids` holds the distinct
    ids of the matched items as sorted strings.

    The documents are not shuffled. The benchmark is indexed in partitions of about `index_bytes` of text to bound
    per-process memory, and the corpus is scanned once per partition.

    Null and empty texts have no words, in either input. Texts are never truncated, and duplicate rows get the same
    result. Items that share an id count as one. Items with a null id produce matches but are omitted from `item_ids`.
    Other columns pass through unless their names collide with the four output columns. An empty benchmark produces
    no matches, and an empty `docs` returns no rows.
    """
    temp_col = unique_column_name()
    schema = f"n_words bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"
    for partition_id, items in enumerate(_partition_benchmark(benchmark, index_bytes)):
        matches = apply_text_udf(
            docs.sparkSession, _BenchmarkIndex(items, window_words).search, schema
        )
        if partition_id:
            docs = materialize(docs).withColumn(f"{temp_col}_more", matches)
            matches = _merge_findings(col(temp_col), col(f"{temp_col}_more"))
        docs = docs.withColumn(temp_col, matches).drop(f"{temp_col}_more")
    n_hit = aggregate(
        "hit_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return expand_struct(docs, col(temp_col)).drop(temp_col).withColumn("n_hit", n_hit)


class _BenchmarkIndex:
    """An index of benchmark n-grams, encoded as sequences of word ids.

    Each n-gram length has its own Wu-Manber matcher, since one short item would otherwise limit the shift distance
    for all patterns.
    """

    def __init__(self, items: pa.Table, window_words: int):
        self._item_ids = items["item_id"].to_pylist()
        words, offsets = split_words(
            items["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC
        )
        self._vocabulary = words.unique()
        word_ids = self._symbols(words)
        widths = np.minimum(np.diff(offsets), window_words)
        self._matchers = []
        for width in np.unique(widths[widths > 0]).tolist():
            item_indices = np.flatnonzero(widths == width)
            range_indices, starts = expand_ranges(
                offsets[item_indices], offsets[item_indices + 1] - width + 1
            )
            ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, width)[starts]
            patterns, pattern_ids, counts = np.unique(
                ngrams, axis=0, return_inverse=True, return_counts=True
            )
            items_by_pattern = item_indices[range_indices][
                np.argsort(pattern_ids.ravel())
            ]
            self._matchers.append(
                (
                    WuManber(patterns),
                    items_by_pattern,
                    np.concatenate([[0], np.cumsum(counts)]),
                )
            )

    def search(self, texts: pa.Array) -> list:
        words, offsets = split_words(texts, ASCII_NON_ALPHANUMERIC)
        # End each text with a sentinel that no pattern contains, so matches and spans cannot cross text boundaries.
        word_ids = np.insert(self._symbols(words), offsets[1:], 0)
        text_starts = offsets + np.arange(len(offsets))
        hit_mask = np.zeros(len(word_ids), bool)
        items_by_text = defaultdict(set)
        for matcher, items_by_pattern, item_offsets in self._matchers:
            starts, pattern_ids = matcher.find(word_ids)
            for offset in range(matcher.length):
                hit_mask[starts + offset] = True
            text_indices = np.searchsorted(text_starts, starts, side="right") - 1
            for i, pattern_id in set(zip(text_indices.tolist(), pattern_ids.tolist())):
                items_by_text[i].update(
                    items_by_pattern[
                        item_offsets[pattern_id] : item_offsets[pattern_id + 1]
                    ].tolist()
                )

        starts, ends = np.flatnonzero(np.diff(hit_mask, prepend=False)).reshape(-1, 2).T
        base_offsets = text_starts[
            np.searchsorted(text_starts, starts, side="right") - 1
        ]
        spans = pa.StructArray.from_arrays(
            [starts - base_offsets, ends - base_offsets], ["start", "end"]
        )
        item_ids = [
            sorted({self._item_ids[item] for item in items_by_text[i]} - {None})
            for i in range(len(texts))
        ]
        return [
            np.diff(offsets),
            pa.ListArray.from_arrays(np.searchsorted(starts, text_starts), spans),
            item_ids,
        ]

    def _symbols(self, words: pa.Array) -> np.ndarray:
        """Map words to one-based vocabulary ids, using 0 for out-of-vocabulary words."""
        return pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy() + 1


def _partition_benchmark(benchmark: DataFrame, index_bytes: int) -> Iterator[pa.Table]:
    columns = [col(name).cast("string").alias(name) for name in ("item_id", "text")]
    items = benchmark.select(columns).filter(isnotnull("text")).distinct()
    num_partitions = (
        1 + (items.agg(F.sum(octet_length("text"))).first()[0] or 0) // index_bytes
    )
    for partition_id in range(num_partitions):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_partitions)) == partition_id
        ).toArrow()


def _merge_findings(left: Column, right: Column) -> Column:
    """Combine the results of two benchmark partitions, merging overlapping or adjacent spans."""

    def merge_span(spans: Column, span: Column) -> Column:
        last = try_element_at(spans, lit(-1))
        extended = array_append(
            F.slice(spans, 1, size(spans) - 1), last.withField("end", span["end"])
        )
        merged = when(span["end"] > last["end"], extended).otherwise(spans)
        return when(span["start"] <= last["end"], merged).otherwise(
            array_append(spans, span)
        )

    sorted_spans = sort_array(concat(left["hit_spans"], right["hit_spans"]))
    return struct(
        left["n_words"].alias("n_words"),
        aggregate(sorted_spans, array().cast(SPANS_TYPE), merge_span).alias(
            "hit_spans"
        ),
        sort_array(array_union(left["item_ids"], right["item_ids"])).alias("item_ids"),
    )
