import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.cutting_stock import plan_patterns, price_patterns, solve_relaxation
from tallyhouse.llm.jobs import default_tokenizer_path, packed_pieces
from tallyhouse.llm.packing import assemble_sequences, pack_documents
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.llm.tokens import TokenEncoder, pack_ids
from tests.llm.support import documents, random_words, with_conflicting_columns
from tests.support import collect_sorted_rows

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    "　",
    "\x1c",
    "a",
    "the",
    "'s",
    "é",
    "日",
    "1",
    ".",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(Path(default_tokenizer_path()).read_text())


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sequence_lengths(chunks) -> list[int]:
    """Assert that sequence IDs and chunk offsets are contiguous, and return the sequence lengths."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id] and chunk.length > 0
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder.encode(pa.array(texts)) == [
        pack_ids(encode_token_ids(tokenizer, text)) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = (
        Path(default_tokenizer_path()).with_name("word_bpe_49k.json").read_text()
    )
    text = "Two  Words, twice"
    assert TokenEncoder(tokenizer_json).encode(pa.array([text])) == [
        pack_ids(encode_token_ids(Tokenizer.from_str(tokenizer_json), text))
    ]


def test_knapsack_finds_highest_value_pattern():
    best_value, patterns = price_patterns(
        np.array([3, 4, 6]), np.array([0.35, 0.45, 0.6]), 10
    )
    assert best_value == pytest.approx(1.15) and patterns[0] == (4, 3, 3)


def test_column_generation_improves_greedy_solution_and_reaches_optimum():
    demand = np.zeros(101, np.int64)
    demand[[45, 36, 31, 14]] = 97, 610, 395, 211
    initial_cost, final_cost = (
        sum(count for _, count in solve_relaxation(demand * 1000, 0, pricing_rounds))
        for pricing_rounds in (0, 50)
    )
    assert initial_cost > final_cost + 1 and final_cost == pytest.approx(452_250)
    assert sum(plan_patterns(demand).values()) <= 454


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=40)
)
def test_plan_meets_demand_exactly(demand):
    planned = [0] * len(demand)
    for pattern, count in plan_patterns(np.array([0, *demand])).items():
        assert sum(pattern) <= len(demand)
        for length in pattern:
            planned[length - 1] += count
    assert planned == demand


def test_packing_preserves_all_tokens_with_high_utilisation(
    spark, data_root, tokenizer
):
    data_dir = str(data_root / "sf0.01")
    docs = read_corpus_table(spark, data_dir, "documents").collect()
    token_ids = {
        row.doc_id: [*encode_token_ids(tokenizer, row.text), 0] for row in docs
    }
    chunks = packed_pieces(spark, data_dir).orderBy("start").collect()
    packed_counts = Counter()
    for chunk in chunks:
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(token_ids[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            pack_ids(token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length])
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)
    assert sum(chunk.start % 1024 > 0 for chunk in chunks) < 0.05 * len(token_ids)


def test_documents_that_fit_no_pattern_are_split_instead_of_padded(
    spark, without_broadcasts
):
    docs_df = documents(spark, [(doc_id, "a" + " a" * 38) for doc_id in range(80)])
    assert (
        sequence_lengths(
            pack_documents(docs_df, default_tokenizer_path(), capacity=64).collect()
        )
        == [64] * 50
    )


def test_packing_handles_edge_cases(spark, tokenizer):
    rows = [(None, "x"), (1, None), (2, ""), (3, "twice"), (3, "twice")]
    rows.append((4, " ".join(random_words(random.Random(1), 100_000))))
    docs_df = with_conflicting_columns(documents(spark, rows))
    chunks = (
        pack_documents(docs_df, default_tokenizer_path()).orderBy("start").collect()
    )
    actual = defaultdict(bytes)
    expected = defaultdict(bytes)
    for chunk in chunks:
        actual[chunk.doc_id] += chunk.ids
    for doc_id, text in rows:
        expected[doc_id] += pack_ids([*encode_token_ids(tokenizer, text), 0])
    assert actual == expected and max(sequence_lengths(chunks)) == 1024


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    chunks = [
        (0, 2, 1, pack_ids([7])),
        (0, 0, 2, pack_ids([5, 6])),
        (1, 0, 4, pack_ids([1, 2, 3, 4])),
    ]
    packed_df = spark.createDataFrame(
        chunks, "sequence_id long, offset long, length long, ids binary"
    )
    assert collect_sorted_rows(assemble_sequences(packed_df, capacity=8, pad_id=9)) == [
        (0, 3, [2, 1], pack_ids([5, 6, 7, 9, 9, 9, 9, 9])),
        (1, 4, [4], pack_ids([1, 2, 3, 4])),
    ]
