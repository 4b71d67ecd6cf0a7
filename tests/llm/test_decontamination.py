import random
import re

import numpy as np
import pytest

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.wu_manber import WuManber
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()))


def brute_force(text, items, ngram_size):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        size = min(ngram_size, len(item_words))
        ngrams = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words)):
            if size and words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(str(item_id))
    return len(words), sorted(hit_positions), len(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("length", [1, 2, 3, 4, 7, 10])
def test_wu_manber_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    text = rng.integers(0, 3, 3000)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    patterns = np.unique(windows[[0, 250, 255, 256, 700, -1]], axis=0)
    expected = sorted(
        map(tuple, np.argwhere((windows[:, None] == patterns).all(axis=2)))
    )
    assert sorted(zip(*WuManber(patterns).find(text))) == expected


@pytest.mark.parametrize("index_bytes", [2**20, 400])
def test_contamination_matches_brute_force_with_single_or_sharded_index(
    spark, index_bytes
):
    rng = random.Random(1)

    def random_text(min_words, max_words):
        words = rng.choices(
            ["a", "B", "é", "É", "7"], k=rng.randint(min_words, max_words)
        )
        return "".join(word + rng.choice([" ", "_", ",\n"]) for word in words)

    items = [(item_id, random_text(3, 14)) for item_id in range(40)]
    docs_df = documents(spark, [(doc_id, random_text(0, 80)) for doc_id in range(150)])
    actual = find_contamination(
        docs_df, table(spark, items, ITEM_SCHEMA), 5, index_bytes
    ).collect()
    assert len(actual) == 150
    for row in actual:
        hit_positions = [
            position for span in row.hit_spans for position in range(*span)
        ]
        assert (row.n_words, hit_positions, row.n_hit, row.item_ids) == brute_force(
            row.text, items, 5
        )
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.hit_spans, row.hit_spans[1:])
        )


def test_contamination_handles_edge_cases(spark):
    ten_words = "one two three four five six seven eight nine ten"
    items = [
        (9, f"{ten_words} eleven"),
        (10, ten_words),
        (10, ten_words),
        (3, None),
        (4, "?!"),
        (None, "lone pair"),
    ]
    rows = [
        (None, ten_words.upper()),
        (1, None),
        (2, ""),
        (3, "a lone"),
        (4, "pair b"),
        (5, ten_words[4:]),
    ]
    rows += [(6, "lone-pair"), (6, "lone-pair"), (7, "x " * 1_500_000 + ten_words)]
    docs_df = documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    result_df = find_contamination(
        with_conflicting_columns(docs_df, "n_hit"), table(spark, items, ITEM_SCHEMA)
    )
    assert collect_sorted_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == [
        (None, 10, 10, ["10", "9"]),
        *[
            (doc_id, n_words, 0, [])
            for doc_id, n_words in enumerate([0, 0, 2, 2, 9], start=1)
        ],
        *[(6, 2, 2, [])] * 2,
        (7, 1_500_010, 10, ["10", "9"]),
    ]
    assert_columns_preserved(result_df)


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        documents(spark, [(1, "two words")]), table(spark, [], ITEM_SCHEMA)
    )
    assert collect_sorted_rows(result_df.select("n_words", "n_hit", "item_ids")) == [
        (2, 0, [])
    ]
