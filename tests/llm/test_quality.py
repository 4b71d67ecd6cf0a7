import numpy as np
import pytest

from tallyhouse.llm.calibration import Calibration
from tallyhouse.llm.jobs import quality_scores
from tallyhouse.llm.quality import fit_quality_model, score_quality
from tallyhouse.llm.tables import read_corpus_table
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_held_out_accuracy_and_calibration(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    scored_df = (
        quality_scores(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    recall, specificity, brier_score, positive_size_diff, negative_size_diff = (
        scored_df.selectExpr(
            "avg(predicted) FILTER (WHERE quality = 1)",
            "avg(1 - predicted) FILTER (WHERE quality = 0)",
            "avg(pow(score - quality, 2))",
            "avg(size_difference) FILTER (WHERE quality = 1)",
            "avg(size_difference) FILTER (WHERE quality = 0)",
        ).first()
    )
    assert recall > 0.98 and specificity > 0.9 and brier_score < 0.02
    assert positive_size_diff > 0 > negative_size_diff


def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    flip_expr = "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)"
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .selectExpr("doc_id", flip_expr)
        .collect()
    )
    texts = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    flipped_dir = write_corpus(tmp_path, documents=texts, labels=labels)
    assert collect_sorted_rows(
        quality_scores(spark, flipped_dir)
    ) == collect_sorted_rows(quality_scores(spark, data_dir))


def test_calibration_recovers_logistic_curve():
    rng = np.random.default_rng(1)
    features = rng.uniform(-3, 3, (20_000, 1))
    is_positive = rng.random(len(features)) < 1 / (1 + np.exp(-features[:, 0]))
    probabilities = Calibration.fit(
        features, is_positive, is_positive.mean()
    ).probability(np.array([[-2.0], [0.0], [2.0]]))
    assert probabilities == pytest.approx([0.12, 0.5, 0.88], abs=0.04)


def test_handles_edge_case_rows(spark, data_root):
    docs_df, labels_df = (
        read_corpus_table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    good_text = (
        docs_df.join(labels_df, "doc_id")
        .filter("quality = 1 AND n_chars > 1000")
        .orderBy("doc_id")
        .first()
        .text
    )
    rows = [
        (None, good_text),
        (1, None),
        (2, ""),
        (3, good_text),
        (3, good_text),
        (4, "buy " * 1_000_000),
    ]
    scored_df = score_quality(
        with_conflicting_columns(documents(spark, rows)),
        fit_quality_model(docs_df, labels_df),
    )
    _, scores, predicted = zip(
        *collect_sorted_rows(scored_df.select("doc_id", "score", "predicted"))
    )
    assert predicted == (1, 0, 0, 1, 1, 0)
    assert scores[1] == scores[2] and scores[0] == scores[3] == scores[4]
    assert_columns_preserved(scored_df, "score")


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, 1), (2, 1), (3, None), (9, 0), (None, 0)], 0.75)],
)
def test_score_falls_back_to_smoothed_prior_when_class_is_missing(spark, labels, score):
    docs_df = documents(spark, [(1, "some text"), (2, None), (3, "more")])
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, table(spark, labels, LABEL_SCHEMA))
    )
    assert [
        row.score for row in scored_df.orderBy("doc_id").collect()
    ] == pytest.approx([score, 0, score])
