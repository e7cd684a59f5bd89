"""Tests for the language model: counts, gradients, normalised probabilities and held-out gain."""

from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from bookgauge.llm.language_model import SMOOTHING, score_texts, train_language_model
from bookgauge.llm.log_bilinear import NOISE_GROUP_SIZE, NUM_NOISE_SAMPLES, LogBilinear
from bookgauge.llm.queries import log_bilinear_scores
from bookgauge.llm.sql import UNIGRAM_SCORES
from bookgauge.llm.words import split_lowered
from tests.compare import assert_same_rows
from tests.llm.corpus import assert_matches_sql, documents, add_conflicting_columns


def make_random_network(vocab_size=5, embedding_dim=3):
    rng = np.random.default_rng(0)
    network = LogBilinear.untrained(rng.dirichlet(np.ones(vocab_size)), embedding_dim)
    return replace(network, weights=rng.normal(0, 0.5, len(network.weights)))


def test_gradient_matches_finite_differences_of_nce_objective():
    rng = np.random.default_rng(1)
    network = make_random_network()
    trigrams = rng.integers(5, size=(40, 3))
    noise = rng.integers(5, size=(2, NUM_NOISE_SAMPLES))

    def nce_objective(weights):
        vectors = weights[:-5].reshape(-1, 3)
        biases = weights[-5:]
        total = 0
        for i, (prev2, prev1, target) in enumerate(trigrams):
            predicted = vectors[prev2] @ vectors[10:13] + vectors[prev1] @ vectors[13:]
            logits = vectors[5:10] @ predicted + biases - np.log(NUM_NOISE_SAMPLES)
            total -= np.logaddexp(
                0, [-logits[target], *logits[noise[i // NOISE_GROUP_SIZE]]]
            ).sum()
        return total

    params = network.weights
    steps = 1e-6 * np.eye(len(network.weights))
    numeric_grad = [
        (nce_objective(params + step) - nce_objective(params - step)) / 2e-6
        for step in steps
    ]
    assert network.gradient(trigrams, noise) == pytest.approx(numeric_grad, abs=1e-4)


def test_probabilities_sum_to_one_for_every_context():
    probs = np.exp(
        make_random_network().log_probabilities(
            np.array([*product(range(5), repeat=3)])
        )
    )
    assert probs.reshape(25, 5).sum(axis=1) == pytest.approx(1, abs=1e-6)


def test_outperforms_unigram_baseline_on_held_out_texts(spark, sample_dir, sample_docs):
    scores = log_bilinear_scores(spark, sample_dir)
    assert_matches_sql(scores, sample_docs, UNIGRAM_SCORES)
    gain = (
        scores.where("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
    )
    assert gain > 0.2


def test_scores_all_edge_case_rows(spark, odd_dir, odd_docs):
    scores = log_bilinear_scores(spark, odd_dir)
    assert_matches_sql(scores, odd_docs, UNIGRAM_SCORES)
    assert all(-np.inf < row.score < 0 for row in scores.collect())


def test_unit_masses_match_word_counts_and_broadcast_matches_join(odd_docs):
    docs = add_conflicting_columns(odd_docs, "word count row rare score n_tokens label")
    model = train_language_model(docs, max_units=32, shared_words=40)
    counts = model.counts.toArrow()
    assert len(model.frequent) <= 40 < len(counts)
    tokens = model.units.trigrams(split_lowered(pa.array(counts["word"].to_pylist())))
    expected_masses = np.bincount(
        tokens.values[::2, 2], counts["count"].to_numpy() + SMOOTHING
    )
    expected_masses[0] += model.texts + SMOOTHING
    expected_masses[1 + len(model.units.words) :] += SMOOTHING
    assert model.units.masses == pytest.approx(expected_masses)

    broadcast_scores = score_texts(docs, replace(model, frequent=counts))
    assert_same_rows(score_texts(docs, model), broadcast_scores.collect())


def test_learns_word_order(spark):
    rng = Random(0)
    cycle = "one two three four five six seven".split() * 9
    texts = [
        " ".join(cycle[rng.randrange(7) :][: rng.randint(30, 50)]) for _ in range(300)
    ]
    model = train_language_model(documents(spark, texts))
    test_docs = documents(
        spark, [" ".join(cycle[:28]), " ".join(rng.sample(cycle[:28], 28))]
    )
    ordered, shuffled = sorted(score_texts(test_docs, model).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 2 and shuffled.score < shuffled.base_score
    )


def test_model_trained_on_empty_input_can_score(spark, no_docs):
    model = train_language_model(no_docs)
    assert score_texts(no_docs, model).collect() == []
    row = score_texts(documents(spark, ["two words"]), model).first()
    assert row[1:4] == (3, 0, pytest.approx(0)) and -np.inf < row.score < 0
