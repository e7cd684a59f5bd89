"""Score texts with a neural language model trained on the corpus.

A text's tokens are its ASCII-lowercased words plus an end token. The vocabulary is open and grows
with the corpus, so a token's probability has two factors. A log-bilinear network predicts its unit:
the word itself if it is common, otherwise its suffix. Exact counts of all training words then give
the token's probability within that unit. Both factors are normalised, and so is their product.

Counts of frequent words are broadcast to the executors. All others stay in a table and are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    right,
    size,
)

from bookgauge.llm.log_bilinear import LogBilinear
from bookgauge.llm.ragged import RaggedArray
from bookgauge.llm.sampling import sample_excerpt, sample
from bookgauge.llm.words import (
    TokenizedTexts,
    collect_top_words,
    count_words,
    lookup_word_indices,
    split_lowered,
)
from bookgauge.llm.workers import (
    Columns,
    add_text_derived_columns,
    map_batches,
    iter_slices,
    whole_text,
)
from bookgauge.operators.joins import skew_join
from bookgauge.sources.scratch import materialize

# Additive smoothing applied to the count of every token, and to one out-of-vocabulary token.
SMOOTHING = 0.1

SUFFIX_LENGTH = 3
END_UNIT = 0

# Weights are averaged as fixed-point integers so the result does not depend on summation order.
FIXED_POINT_SCALE = 2.0**40


@dataclass(frozen=True)
class Vocabulary:
    """The network's output units: end token, common words, other words' suffixes, and a fallback."""

    words: pa.Array
    endings: pa.Array
    masses: np.ndarray

    def trigrams(self, words: TokenizedTexts) -> RaggedArray:
        """Return the two preceding units and the current unit for each token of each text."""
        word_indices = lookup_word_indices(words.vocabulary, self.words)
        suffixes = pc.utf8_slice_codeunits(words.vocabulary, -SUFFIX_LENGTH)
        units = (
            1
            + word_indices
            + np.where(
                word_indices < len(self.words),
                0,
                lookup_word_indices(suffixes, self.endings),
            )
        )
        tokens = RaggedArray(units[words.codes.values], words.codes.offsets).append(
            END_UNIT
        )
        # Each text follows the previous text's end token; mask any context before that token.
        last = np.roll(tokens.values, 1)
        second_last = np.where(last == END_UNIT, END_UNIT, np.roll(last, 1))
        return RaggedArray(
            np.column_stack([second_last, last, tokens.values]), tokens.offsets
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` covers every training word, and `frequent` only the top N."""

    counts: DataFrame
    frequent: pa.Table
    texts: int
    tokens: int
    distinct_tokens: int
    units: Vocabulary
    network: LogBilinear


def train_language_model(
    docs: DataFrame,
    max_units: int = 2048,
    dimensions: int = 16,
    shared_words: int = 250_000,
    warm_up_texts: int = 2000,
) -> LanguageModel:
    """Count tokens and train the network over the full corpus.

    Each task trains on its own partition and the weights are averaged. Averaging requires a common
    warm start, which is fitted on excerpts of at most `warm_up_texts` texts.
    `shared_words` limits how many word counts are broadcast and does not affect any score.
    """
    counts = materialize(count_words(docs, split_lowered))
    n_texts = docs.count()
    n_words, n_distinct = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    frequent = collect_top_words(counts, max(shared_words, max_units))
    vocab = _build_vocabulary(
        counts, frequent, n_texts, n_words + SMOOTHING * n_distinct, max_units
    )
    network = LogBilinear.untrained(vocab.masses / vocab.masses.sum(), dimensions)
    if n_texts:
        network = _train_network(docs, vocab, network, n_words + n_texts, warm_up_texts)
    n_distinct += min(n_texts, 1)
    return LanguageModel(
        counts, frequent, n_texts, n_words + n_texts, n_distinct, vocab, network
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known` tokens, and two log10 probabilities.

    `score` comes from the full model, and `base_score` from the smoothed unigram counts. A null or
    empty text has only the end token. Rows with duplicate or null ids are scored independently.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.frequent, model.units, model.network)
    )

    def compute_partial_scores(texts: pa.Array) -> Columns:
        frequent, vocab, network = model_bc.value
        words = split_lowered(texts)
        trigrams = vocab.trigrams(words)
        codes = words.codes
        log_prob_per_mass = network.log_probabilities(trigrams.values) / np.log(10)
        log_prob_per_mass -= np.log10(vocab.masses)[trigrams.values[:, 2]]
        word_indices = lookup_word_indices(words.vocabulary, frequent["word"])[
            codes.values
        ]
        log_counts = np.append(np.log10(frequent["count"].to_numpy() + SMOOTHING), 0)
        rare_codes = codes.where(word_indices == len(frequent))
        rare_words = pa.ListArray.from_arrays(
            rare_codes.offsets, words.vocabulary.take(rare_codes.values)
        )
        return (
            trigrams.lengths,
            trigrams.sums(log_prob_per_mass),
            codes.sums(log_counts[word_indices]),
            rare_words,
        )

    schema = "n_tokens bigint, per_mass double, log_counts double, rare array<string>"
    scored = add_text_derived_columns(
        docs.select("doc_id", "text"), schema, compute_partial_scores
    ).drop("text")
    extra_columns = {"row": monotonically_increasing_id(), "n_rare": size("rare")}
    partial_scores = materialize(scored.withColumns(extra_columns))

    rare_tokens = partial_scores.select("row", explode("rare").alias("word"))
    gain = F.sum(log10(col("count") / SMOOTHING + 1)).alias("gain")
    rare_matches = skew_join(rare_tokens, model.counts, "word").groupBy("row")
    rare_matches = rare_matches.agg(gain, count("*").alias("n_found"))
    joined = (
        partial_scores.drop("rare")
        .join(rare_matches, "row", "left")
        .fillna(0, ["gain", "n_found"])
    )

    oov_log_counts = col("n_rare") * log10(lit(SMOOTHING))
    end_log_count = log10(lit(model.texts + SMOOTHING))
    log_counts = col("log_counts") + oov_log_counts + col("gain") + end_log_count
    total_mass = lit(model.tokens + SMOOTHING * (model.distinct_tokens + 1))
    return joined.select(
        "doc_id",
        "n_tokens",
        (expr("n_tokens - n_rare + n_found") - int(model.texts == 0)).alias("n_known"),
        (log_counts - col("n_tokens") * log10(total_mass)).alias("base_score"),
        (log_counts + col("per_mass")).alias("score"),
    )


def _build_vocabulary(
    counts: DataFrame,
    frequent: pa.Table,
    n_texts: int,
    total_word_mass: float,
    max_units: int,
) -> Vocabulary:
    """Allocate up to half the units to words. A unit's mass sums its tokens' smoothed counts."""
    top_words = frequent[: max_units // 2]
    top_words_df = broadcast(
        counts.sparkSession.createDataFrame(top_words.select(["word"]))
    )
    other_words = counts.join(top_words_df, "word", "left_anti")
    by_suffix = other_words.groupBy(right("word", lit(SUFFIX_LENGTH)).alias("word"))
    suffix_counts = by_suffix.agg(
        F.sum("count").alias("count"), count("*").alias("words")
    )
    suffixes = collect_top_words(suffix_counts, max_units - len(top_words) - 2)

    word_masses = top_words["count"].to_numpy() + SMOOTHING
    suffix_masses = (
        suffixes["count"].to_numpy() + SMOOTHING * suffixes["words"].to_numpy()
    )
    remaining_mass = max(total_word_mass - word_masses.sum() - suffix_masses.sum(), 0)
    open_vocab_masses = np.append(suffix_masses, remaining_mass) + SMOOTHING
    masses = np.concatenate([[n_texts + SMOOTHING], word_masses, open_vocab_masses])
    return Vocabulary(
        *(
            pa.array(table["word"].to_pylist(), pa.string())
            for table in (top_words, suffixes)
        ),
        masses,
    )


def _train_network(
    docs: DataFrame,
    vocab: Vocabulary,
    network: LogBilinear,
    n_tokens: int,
    warm_up_texts: int,
) -> LogBilinear:
    excerpts = pa.array(
        sample(docs, whole_text(), sample_excerpt(2048), warm_up_texts), pa.string()
    )
    warm_up_trigrams = vocab.trigrams(split_lowered(excerpts)).values
    grad_sq_sums = np.ones_like(network.weights)
    rng = np.random.default_rng(0)
    for batch_size in (512, 1024):
        network.train(
            warm_up_trigrams, grad_sq_sums, len(warm_up_trigrams), batch_size, rng
        )
    state_bc = docs.sparkSession.sparkContext.broadcast((vocab, network, grad_sq_sums))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        vocab, base_model, grad_sq_sums = state_bc.value
        local_model = replace(base_model, weights=base_model.weights.copy())
        grad_sq_sums = grad_sq_sums.copy()
        tokens_seen = 0
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in iter_slices(batch["text"])
        ):
            trigrams = vocab.trigrams(split_lowered(texts)).values
            local_model.train(trigrams, grad_sq_sums, n_tokens, 4096, rng)
            tokens_seen += len(trigrams)
        if tokens_seen:
            delta = (local_model.weights - base_model.weights).astype(np.float64) * (
                tokens_seen / n_tokens
            )
            yield np.arange(len(delta)), np.rint(delta * FIXED_POINT_SCALE).astype(
                np.int64
            )

    texts = docs.select(whole_text().alias("text"))
    deltas = map_batches(texts, "weight int, change bigint", train_partition)
    mean_deltas = (
        deltas.groupBy("weight").agg(F.sum("change").alias("change")).toArrow()
    )
    delta = mean_deltas.sort_by("weight")["change"].to_numpy() / FIXED_POINT_SCALE
    return replace(network, weights=network.weights + delta.astype(np.float32))
