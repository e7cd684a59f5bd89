"""Tests for the quality rules. Low-quality samples are synthetic, deliberately corrupted prose."""

from collections import Counter

import numpy as np
import pytest

from bookgauge.llm.divergence import (
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
    filter_by_quality,
)
from bookgauge.llm.queries import divergence_rules
from bookgauge.llm.sql import TEXT_MEASURES
from bookgauge.llm.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_matches_sql,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.rows import table


@pytest.fixture(scope="module")
def references(odd_docs):
    return fit_references(
        add_conflicting_columns(odd_docs, "word count trusted copy"), common_words=4
    )


def make_text_without_common_words(num_words):
    return " ".join(
        [word for word in prose("rare", 2 * num_words).split() if len(word) > 3][
            :num_words
        ]
    )


def test_jensen_shannon_distance_matches_hand_computed_values():
    histograms = np.array([[3, 3, 0], [0, 0, 9], [0, 2, 2], [0, 0, 0]])
    distances = jensen_shannon_distance(histograms, np.array([1, 1, 0]))
    assert distances == pytest.approx([0, 1, 0.5**0.5, np.nan], nan_ok=True)


def test_metrics_match_sql_and_filter_agrees_with_labels(
    spark, sample_dir, sample_docs
):
    result_df = divergence_rules(spark, sample_dir)
    assert_matches_sql(result_df, sample_docs, TEXT_MEASURES)
    rows = result_df.join(read_table(spark, sample_dir, "labels"), "doc_id").collect()
    assert not any(row.kept and row.base_failed for row in rows)
    assert (
        np.mean([row.kept for row in rows if row.quality == 1 and not row.base_failed])
        >= 0.99
    )
    assert (
        np.mean([row.kept for row in rows if row.quality == 0 and not row.base_failed])
        <= 0.2
    )


def test_metrics_match_sql_for_edge_case_rows(odd_docs, references):
    docs = add_conflicting_columns(odd_docs, "kept n_words row")
    result_df = evaluate_quality(docs, references)
    assert_matches_sql(result_df, odd_docs, TEXT_MEASURES)
    filtered_df = filter_by_quality(docs, references)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(
        filtered_df.select("doc_id"), result_df.where("kept").select("doc_id").collect()
    )


def test_each_histogram_rule_rejects_outliers_unless_text_is_too_short(
    spark, references
):
    cases = [
        (prose("new"), "aa", True),
        (prose("mislabelled", 200, "zz"), "aa", True),
        (prose("unlabelled"), None, True),
        (prose("numbers", 30) + " 4000123412341234 +1 555 0100", "aa", True),
        (prose("shouted").upper(), "aa", False),
        (prose("listed").replace(" ", " | "), "aa", False),
        (" ".join(map(str, range(1000, 1100))), "aa", False),
        (make_text_without_common_words(300), "aa", False),
        (make_text_without_common_words(40), "aa", True),
        (make_text_without_common_words(300), "a language without reference", True),
    ]
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, text, lang) for i, (text, lang, _) in enumerate(cases)],
    )
    result_df = evaluate_quality(docs, references).select(
        "doc_id", "base_failed", "kept"
    )
    assert_same_rows(
        result_df, [(i, False, is_kept) for i, (_, _, is_kept) in enumerate(cases)]
    )


def test_fit_references_deduplicates_texts(spark):
    texts = [*map(prose, range(20)), make_text_without_common_words(100).upper()]
    (baseline,) = fit_references(documents(spark, texts), 4)
    (with_duplicates,) = fit_references(documents(spark, texts + texts[-1:] * 60), 4)
    assert baseline.words == with_duplicates.words
    assert np.array_equal(baseline.word_counts, with_duplicates.word_counts)
    assert np.array_equal(baseline.class_counts, with_duplicates.class_counts)


@pytest.mark.parametrize("mark", ["#", ""])
def test_duplicated_large_vocabulary_text_does_not_displace_common_words(spark, mark):
    clean_texts = [prose(i, 20) for i in range(200)]
    # Synthetic junk with 400 distinct words. Trusted only if it has no symbols, and then counted once.
    junk_text = " ".join(f"{mark}junk{i}" for i in range(400))
    (reference,) = fit_references(documents(spark, clean_texts + [junk_text] * 100))

    trusted_texts = clean_texts if mark else [*clean_texts, junk_text]
    counts = Counter(
        word.strip(".") for text in trusted_texts for word in text.lower().split()
    )
    top_words = dict(sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))[:24])
    assert dict(zip(reference.words.to_pylist(), reference.word_counts)) == top_words
    assert reference.word_counts.sum() == counts.total()


def test_only_base_rules_apply_without_references(spark, no_docs):
    assert fit_references(no_docs) == []
    assert evaluate_quality(no_docs, []).collect() == []
    for text, is_kept in ((prose(1).upper(), True), (None, False)):
        result_df = evaluate_quality(documents(spark, [text]), [])
        assert_same_rows(result_df.select("kept", "class_distance"), [(is_kept, None)])
