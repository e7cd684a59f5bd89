"""Tests for the compression classifier: held-out accuracy, calibration and minimal training data."""

import numpy as np
import pytest

from bookgauge.llm.compression import score_quality, train_classifier
from bookgauge.llm.queries import compression_quality
from bookgauge.llm.tables import held_out, read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, prose, add_conflicting_columns
from tests.rows import table

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed, num_words=120):
    """Generate deliberately corrupted prose."""
    return prose(seed, num_words).upper().replace(" ", "!! ")


def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, sample_docs, tmp_path
):
    scores = compression_quality(spark, sample_dir)
    labels = read_table(spark, sample_dir, "labels")
    eval_df = (
        scores.where("held_out")
        .join(labels, "doc_id")
        .select("score", "predicted", "quality")
    )
    score, predicted, quality = np.array(eval_df.collect()).T
    assert (
        min(np.mean(predicted[quality == label] == label) for label in (0, 1)) >= 0.85
    )
    assert np.mean((score - quality) ** 2) < 0.3 * quality.var()

    sample_docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.where(~held_out(3, 1)).write.parquet(str(tmp_path / "labels.parquet"))
    assert_same_rows(compression_quality(spark, str(tmp_path)), scores.collect())


def test_scores_full_text_and_all_edge_case_rows(spark, odd_docs):
    docs = documents(
        spark, [prose(i) if i % 2 else junk(i) for i in range(60)] + [None]
    )
    edge_case_labels = [(60, 0), (1, 1), (3, 0), (None, 1), (5, None), (999, 0)]
    labels = table(
        spark, LABELS_SCHEMA, [(i, i % 2) for i in range(60)] + edge_case_labels
    )
    classifier = train_classifier(
        add_conflicting_columns(docs, "quality label value"), labels
    )

    test_docs = documents(
        spark, [prose("new"), prose("start", 400) + junk("rest", 4000)]
    )
    good, mostly_bad = score_quality(test_docs, classifier).collect()
    assert good.score > 0.9 and mostly_bad.score < 0.2
    rows = score_quality(
        add_conflicting_columns(odd_docs, "score margin"), classifier
    ).collect()
    assert len(rows) == odd_docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert {row.margin for row in rows if not row.text} == {classifier.typical_margin}


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [prose(1), junk(2), None])
    scored_df = score_quality(
        docs, train_classifier(docs, table(spark, LABELS_SCHEMA, labels))
    )
    assert_same_rows(scored_df.select("score"), [(score,)] * 3)


def test_trains_on_one_example_per_class_or_empty_input(spark, no_docs):
    docs = documents(spark, [prose(1), junk(2)])
    labels = table(spark, LABELS_SCHEMA, [(0, 1), (1, 0)])
    good, bad = score_quality(docs, train_classifier(docs, labels)).collect()
    assert good.score > 0.5 > bad.score
    assert score_quality(no_docs, train_classifier(no_docs, labels)).collect() == []
