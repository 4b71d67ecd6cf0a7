import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.sampling import SampleLimits, collect_texts, downsample
from tallyhouse.llm.words import ASCII_NON_ALPHANUMERIC, WHITESPACE, split_words
from tallyhouse.llm.workers import iter_text_chunks, rebatch_by_key
from tests.llm.support import reference_connected_components, table


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZ9É \t\n\x00\x1c\xa0_-日"), max_size=5))
def test_split_words_matches_regex(texts):
    for separators, pattern in (
        (WHITESPACE, rb"[^\x20\x09-\x0D]+"),
        (ASCII_NON_ALPHANUMERIC, rb"[0-9a-z\x80-\xff]+"),
    ):
        words, offsets = split_words(pa.array(["skipped", *texts])[1:], separators)
        actual = [
            words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
        ]
        assert actual == [re.findall(pattern, text.encode().lower()) for text in texts]


def test_text_chunks_preserve_whole_texts_and_order():
    chunks = [
        chunk.to_pylist()
        for chunk in iter_text_chunks(
            pa.array(["ab", None, "x" * 50, "cd", "e"]), piece_bytes=10
        )
    ]
    assert chunks == [["ab", "", "x" * 50], ["cd", "e"]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 6)), st.integers(1, 5), st.integers(0, 60))
def test_rebatch_never_splits_a_key_across_batches(keys, batch_rows, chunk_bytes):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    groups = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", chunk_bytes)
    ]
    assert sum(groups, []) == sorted(keys)
    assert sum(len(set(group)) for group in groups) == len(set(keys))
    assert chunk_bytes or len(groups) == len(set(keys))


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 800),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        table(spark, edges, "a bigint, b bigint")
    ).rows.collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_downsample_respects_limits_and_keeps_rare_classes(spark):
    rows = [
        (doc_id, f"text {doc_id:05}", "rare" if doc_id < 5 else "common")
        for doc_id in range(3000)
    ]
    labelled_df = table(
        spark,
        [*rows, (9000, "unlabelled", None)],
        "doc_id bigint, text string, label string",
    )
    limits = SampleLimits(rows=200, text_bytes=1000)
    sample = collect_texts(*downsample(labelled_df, limits), limits)
    assert {label: len(texts) for label, texts in sample.items()} == {
        "common": 50,
        "rare": 5,
    }
    assert sample == collect_texts(
        *downsample(labelled_df.repartition(7), limits), limits
    )
