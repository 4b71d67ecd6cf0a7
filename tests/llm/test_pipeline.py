import random

import pytest

import corpus_pipeline
from tallyhouse.llm.tables import SCHEMAS, read_corpus_table
from tallyhouse.sources.scratch import materialize
from tests.llm.support import (
    replace_random_words,
    random_words,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows


def test_each_stage_removes_only_expected_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rng = random.Random(1)
    docs_df, labels_df, benchmark_df = (
        read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    high_quality_docs = (
        docs_df.join(labels_df, "doc_id")
        .filter("quality = 1 AND lang = 'en'")
        .orderBy("doc_id")
        .collect()
    )
    vocabulary = [word for row in high_quality_docs for word in row.text.split()]

    def wrap_lines(words, width=40):
        return "\n".join(
            " ".join(words[start : start + width])
            for start in range(0, len(words), width)
        )

    first, second, third, fourth, fifth = (
        rng.choices(vocabulary, k=400) for _ in range(5)
    )
    rows = [
        (1, wrap_lines(first)),
        (2, wrap_lines(first)),
        (3, wrap_lines(first[3:], 23)),
        (4, wrap_lines(second + first[:40])),
        (5, f"{wrap_lines(third)} {benchmark_df.orderBy('item_id').first().text}"),
        (6, "BUY!! " * 400),
        (7, None),
        (8, ""),
        (9, wrap_lines(fourth)),
        (9, wrap_lines(fourth)),
        (10, wrap_lines(rng.choices(vocabulary, k=30_000))),
        (None, wrap_lines(fifth)),
    ]
    docs_df = table(spark, rows, SCHEMAS["documents"])
    remaining_ids = {doc_id for doc_id, _ in rows}
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df, docs_df = docs_df, materialize(
            stage(
                spark, with_conflicting_columns(docs_df, "predicted", "n_hit"), data_dir
            )
        )
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
        removed_by_stage[name] = remaining_ids - {
            row.doc_id for row in docs_df.collect()
        }
        remaining_ids -= removed_by_stage[name]

    assert list(removed_by_stage.values()) == [{6, 7, 8}, {2}, {3}, {5}, set()]
    assert input_df.count() == len(remaining_ids)
    assert input_df.filter("doc_id = 4").select("text", "n_chars").first() == (
        wrap_lines(second),
        len(wrap_lines(second)),
    )


def test_near_duplicate_with_edits_in_every_line_is_fully_removed(spark, tmp_path):
    # Both documents are synthetic test data.
    rng = random.Random(2)
    stages = dict(corpus_pipeline.STAGES)
    lines = [random_words(rng, 30) for _ in range(40)]
    original = "\n".join(map(" ".join, lines))
    near_duplicate = "\n".join(
        " ".join(replace_random_words(rng, line, 3)) for line in lines
    )
    docs_df = table(spark, [(1, original), (2, near_duplicate)], SCHEMAS["documents"])
    for name in ("line_dedup", "near_duplicates"):
        docs_df = materialize(stages[name](spark, docs_df, str(tmp_path)))
    assert collect_sorted_rows(docs_df.select("doc_id", "text")) == [(1, original)]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality", [None, 3, 3, 4]),
        ("line_dedup", [None, 1, 2, 3, 3]),
        ("near_duplicates", [None, 1, 2, 3]),
        ("decontamination", [1, 2, 3, 3, 4]),
        ("packing", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_null_empty_and_duplicate_rows(
    spark, tmp_path, name, expected
):
    rows = [
        (None, "a test item"),
        (1, None),
        (2, ""),
        (3, "same words"),
        (3, "same words"),
        (4, "same words"),
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=[], benchmark=[(1, "Test item")]
    )
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents"), "removed_lines", "component_id"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(result_df.select("doc_id"))
    ] == expected


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, **dict.fromkeys(SCHEMAS, []))
        ).collect()
        == []
    )
