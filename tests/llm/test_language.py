import random
from itertools import product

import numpy as np
import pytest

from tallyhouse.llm.jobs import document_languages
from tallyhouse.llm.language import fit_language_model, identify_languages
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.llm.viterbi import viterbi_decode
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

# Three synthetic languages. Two share a script and some letters.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгдежз"}


def generate_text(language: str, n_words: int, seed: int = 0) -> str:
    return " ".join(random_words(random.Random(seed), n_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(language, 300, seed), language)
        for seed, language in enumerate([*ALPHABETS] * 10, start=1)
    ]
    rows += [(98, None, "aa"), (99, "xyz", None)]
    return fit_language_model(
        table(spark, rows, "doc_id long, text string, lang string")
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = document_languages(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    metric_exprs = (
        "avg(int(lang_pred = lang)) FILTER (WHERE held_out)",
        "every(score BETWEEN 0 AND 1)",
        "count(*)",
    )
    accuracy, scores_in_range, row_count = predictions_df.selectExpr(
        *metric_exprs
    ).first()
    assert accuracy > 0.98 and scores_in_range and row_count == 1000


def test_viterbi_finds_optimal_path():
    rng, penalty = np.random.default_rng(1), 1.5
    offsets = np.cumsum([0, *rng.integers(0, 7, 60)])
    scores = rng.normal(size=(offsets[-1], 3)) * 2
    labels = viterbi_decode(scores, offsets, penalty)

    def score_path(emissions, path):
        return sum(
            row[label] for row, label in zip(emissions, path)
        ) - penalty * np.count_nonzero(np.diff(path))

    for start, end in zip(offsets, offsets[1:]):
        best_score = max(
            score_path(scores[start:end], path)
            for path in product(range(3), repeat=end - start)
        )
        assert score_path(scores[start:end], labels[start:end]) == pytest.approx(
            best_score
        )


def test_segments_mixed_language_text_into_spans(spark, model):
    first = generate_text("aa", 60) + " abcd"
    second = "ijkl " + generate_text("bb", 20)
    third = generate_text("cc", 1)
    result = identify_languages(
        documents(spark, [(1, f"😀 {first}. {second}, {third}!")]), model
    ).first()
    assert [
        (result.text[span.start : span.end], span.lang) for span in result.spans
    ] == [
        (first, "aa"),
        (second, "bb"),
        (third, "cc"),
    ]
    assert result.lang_pred == "aa" and 0.6 < result.score < 0.85


def test_switch_penalty_suppresses_single_word_span(spark, model):
    docs_df = documents(spark, [(1, "abcd dcba cab ij bad dab abba")])
    span_counts = [
        len(identify_languages(docs_df, model, penalty).first().spans)
        for penalty in (25.0, 0.5)
    ]
    assert span_counts == [1, 3]


def test_language_identification_handles_edge_cases(spark, model):
    long_text = f"{generate_text('aa', 20_000)} {generate_text('bb', 40_000)}"
    rows = [
        (None, "ABCD"),
        (1, None),
        (2, ""),
        (3, "12 + ½ ×"),
        (4, "ЯЮЩ"),
        (4, "ЯЮЩ"),
        (5, long_text),
        (6, "日本"),
    ]
    result_df = identify_languages(
        with_conflicting_columns(documents(spark, rows)), model
    )
    *actual, unknown_script = collect_sorted_rows(
        result_df.selectExpr("doc_id", "lang_pred", "score > 0", "size(spans)")
    )
    undetermined = [(doc_id, "und", False, 0) for doc_id in (1, 2, 3)]
    assert actual == [
        (None, "aa", True, 1),
        *undetermined,
        (4, "cc", True, 1),
        (4, "cc", True, 1),
        (5, "bb", True, 2),
    ]
    assert unknown_script[1] in ALPHABETS
    assert_columns_preserved(result_df, "score", "spans")


def test_invalid_utf8_bytes_are_treated_as_non_letters(spark, model):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT concat('abcd', string(X'FF'), 'dcba') AS text")
    assert identify_languages(docs_df, model).select("lang_pred").first()[0] == "aa"


def test_model_without_languages_predicts_undetermined(spark):
    docs_df = table(
        spark, [(1, "words", None)], "doc_id long, text string, lang string"
    )
    assert collect_sorted_rows(
        identify_languages(docs_df, fit_language_model(docs_df)).select(
            "lang_pred", "score"
        )
    ) == [("und", 0.0)]
