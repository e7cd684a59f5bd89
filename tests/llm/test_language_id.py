"""Tests for cross-parsing language ID: parity with brute-force search and held-out accuracy."""

from random import Random

import numpy as np
import pytest

from bookgauge.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    fit_language_profiles,
)
from bookgauge.llm.queries import cross_parsing_languages
from bookgauge.llm.suffix_automaton import PADDING, SuffixAutomaton
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, prose, add_conflicting_columns


@pytest.fixture(scope="module")
def languages(odd_docs):
    return fit_language_profiles(odd_docs)


def parse_phrases_brute_force(text, reference):
    num_phrases = 0
    while text:
        match_length = max(
            size for size in range(len(text) + 1) if text[:size] in reference
        )
        num_phrases, text = num_phrases + 1, text[max(match_length, 1) :]
    return num_phrases


@pytest.mark.parametrize("size", [0, 1, 30, 2000])
def test_suffix_automaton_finds_longest_matches(size):
    rng = Random(size)
    reference = bytes(rng.choices(b"aabc", k=size))
    texts = [bytes(rng.choices(b"aaabbcx", k=rng.randrange(60))) for _ in range(200)]
    padded_texts = np.array(
        [list(text.ljust(60, bytes([PADDING]))) for text in texts], np.uint8
    ).T
    automaton = SuffixAutomaton.of(reference)
    assert automaton.states <= 2 * size + 1
    expected = [parse_phrases_brute_force(text, reference) for text in texts]
    assert automaton.count_phrases(padded_texts).tolist() == expected


def test_identifies_language_of_held_out_documents(spark, sample_dir, sample_docs):
    predictions = (
        cross_parsing_languages(spark, sample_dir).join(sample_docs, "doc_id").collect()
    )
    assert len(predictions) == sample_docs.count()
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        >= 0.98
    )


def test_uses_full_text_and_scores_mixed_text_by_language_share(spark, languages):
    mixed = prose(1, 3000, "aa") + " " + prose(2, 6000, "zz")
    monolingual, mixed = identify_languages(
        documents(spark, [prose(3), mixed]), languages
    ).collect()
    assert (monolingual.lang_pred, mixed.lang_pred) == ("aa", "zz")
    assert monolingual.score > 0.99 and 0.6 < mixed.score < 0.8


def test_only_rows_without_letters_are_undetermined_and_rejected(odd_docs, languages):
    docs = add_conflicting_columns(odd_docs, "score lang_pred row bits_per_byte")
    rows = identify_languages(docs, languages).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (("aa", "zz") if has_letter else ("und",))
        assert 0 <= row.score <= has_letter
    rows_with_letters = [
        row for row in docs.collect() if any(map(str.isalpha, row.text or ""))
    ]
    assert_same_rows(
        filter_by_language_score(docs, languages, min_score=0), rows_with_letters
    )


def test_ties_resolve_to_first_language_alphabetically(spark):
    docs = documents(spark, [prose(1)], "b").union(documents(spark, [prose(1)], "a"))
    predictions = identify_languages(docs, fit_language_profiles(docs))
    assert_same_rows(predictions.select("lang_pred", "score"), [("a", 0.5)] * 2)


def test_nothing_is_identified_or_rejected_without_labels(spark, no_docs, languages):
    docs = documents(spark, ["words"])
    empty_profiles = fit_language_profiles(no_docs)
    assert identify_languages(docs, empty_profiles).first().lang_pred == "und"
    assert filter_by_language_score(docs, empty_profiles).count() == 1
    assert identify_languages(no_docs, languages).collect() == []
    assert identify_languages(documents(spark, [None]), languages).first().score == 0
