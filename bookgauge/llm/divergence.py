"""Quality rules that compare a text's histograms with per-language reference distributions.

Each language has reference histograms of character classes and of its most frequent words. A text
is rejected if its Jensen-Shannon distance to the nearest reference is too large for either. Short
texts deviate through sampling noise alone, so each threshold loosens as texts get shorter and has
a minimum length. Two base rules apply first: at least ten words, and at most 20% repeated words.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, struct, xxhash64

from bookgauge.llm.prefilter import flag_possible_matches
from bookgauge.llm.ragged import RaggedArray, splitmix64
from bookgauge.llm.sampling import MAX_LABELS
from bookgauge.llm.words import (
    TokenizedTexts,
    to_code_points,
    lookup_word_indices,
    split_words,
    aggregate_word_counts,
)
from bookgauge.llm.workers import Columns, add_columns, iter_slices, whole_text
from bookgauge.sources.scratch import materialize, temporary_tables

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# Word separators, characters counted as symbols, and punctuation stripped from word edges.
WHITESPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
EDGE_PUNCTUATION = ".,;:!?\"'()"

# Texts with a higher symbol-to-word ratio are excluded when fitting references.
MAX_TRUSTED_SYMBOL_SHARE = 0.1


class CharacterClass(IntEnum):
    """The bins of the character histogram. A run of digits counts once, as a single number."""

    LETTER = 0
    CAPITAL = 1
    DIGIT = 2
    BLANK = 3
    PUNCTUATION = 4
    SYMBOL = 5
    OTHER = 6


# Keys for totals aggregated with the word counts. Each has a space, so none collides with a word.
_TOTAL_KEYS = [
    "all words",
    *(f"class {char_class.name}" for char_class in CharacterClass),
]


@dataclass(frozen=True)
class ReferenceDistribution:
    """A language's character class counts and common `words` counts, with a final "other" bin."""

    language: str | None
    class_counts: np.ndarray
    words: pa.Array
    word_counts: np.ndarray


@dataclass(frozen=True)
class DistanceThreshold:
    """The maximum distance for a long text, and the minimum word count for the check to apply.

    A sample of size n over k bins has a squared distance of about (k - 1) / (8 n ln 2) from its
    source distribution, and `chance` times that is added as a tolerance. Characters within a word
    are not independent, so n counts words.
    """

    distance: float
    min_words: int
    chance: float

    def is_exceeded(
        self, distances: np.ndarray, n_bins: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        """Return whether each distance exceeds the threshold for its bin and word counts."""
        tolerance = (
            self.chance * (n_bins - 1) / (8 * np.log(2) * np.maximum(n_words, 1))
        )
        return (n_words >= self.min_words) & (
            distances**2 > self.distance**2 + tolerance
        )


CHAR_CLASS_THRESHOLD = DistanceThreshold(distance=0.15, min_words=10, chance=2.0)
WORD_THRESHOLD = DistanceThreshold(distance=0.3, min_words=50, chance=1.0)


def fit_references(
    docs: DataFrame, common_words: int = 24, min_reference_words: int = 1000
) -> list[ReferenceDistribution]:
    """Fit a reference distribution for each `lang`, including null, with enough trusted text.

    A text is trusted if it passes the base rules and has few symbols. Texts are deduplicated, so
    neither junk nor heavily duplicated text skews a reference. The common words are selected from
    exact word counts over the trusted texts, with ties broken by byte order.
    """
    texts = docs.select(col("lang").cast("string").alias("lang"), "text")
    with temporary_tables(docs.sparkSession):
        counts = materialize(
            aggregate_word_counts(
                _deduplicate_texts(texts), _count_trusted_texts, "lang"
            )
        )
        if texts.select("lang").distinct().count() > MAX_LABELS:
            raise ValueError(f"cannot learn more than {MAX_LABELS} languages")
        is_total = col("word").isin(_TOTAL_KEYS)
        totals = {
            (lang, key): count for lang, key, count in counts.where(is_total).collect()
        }
        top_rows = _top_words(counts.where(~is_total), common_words).collect()

    references = []
    for language in sorted(
        {lang for lang, _ in totals}, key=lambda lang: (lang is not None, lang)
    ):
        n_words, *class_counts = (totals.get((language, key), 0) for key in _TOTAL_KEYS)
        top_counts = dict(
            sorted((row.word, row["count"]) for row in top_rows if row.lang == language)
        )
        if n_words >= min_reference_words:
            words = pa.array(list(top_counts), pa.string())
            counts = [*top_counts.values(), n_words - sum(top_counts.values())]
            references.append(
                ReferenceDistribution(
                    language, np.array(class_counts), words, np.array(counts)
                )
            )
    return references


def evaluate_quality(
    docs: DataFrame,
    references: list[ReferenceDistribution],
    class_threshold: DistanceThreshold = CHAR_CLASS_THRESHOLD,
    word_threshold: DistanceThreshold = WORD_THRESHOLD,
) -> DataFrame:
    """Add metrics for the full `text`, `base_failed`, both distances, and the `kept` flag.

    `word_chars` counts the characters in words. `n_dup_lines` counts non-blank lines that duplicate
    an earlier line, and `n_repeat_words` counts the words in repeated five-word windows.

    A null or empty text has no words and fails. A wrong or null `lang` is harmless, because the
    nearest reference is used. The word distance check is skipped if a text's `lang` has no
    reference. With no references, the distances are null and only the base rules apply.
    """
    references_bc = docs.sparkSession.sparkContext.broadcast(references)

    def evaluate_slice(texts: pa.Array, check_words: np.ndarray) -> Columns:
        metrics = _TextMetrics.of(texts)
        words = _normalize_words(metrics.words)
        n_words = metrics.words.codes.lengths
        class_distance, word_distance = np.full((2, len(texts)), np.nan)
        n_bins = np.ones(len(texts))
        for reference in references_bc.value:
            class_distance = np.fmin(
                class_distance,
                jensen_shannon_distance(metrics.classes, reference.class_counts),
            )
            word_indices = lookup_word_indices(words.vocabulary, reference.words)[
                words.codes.values
            ]
            histograms = words.codes.histograms(
                word_indices, len(reference.word_counts)
            )
            distances = jensen_shannon_distance(histograms, reference.word_counts)
            word_distance = np.fmin(word_distance, distances)
            n_bins[distances == word_distance] = len(reference.word_counts)
        is_outlier = class_threshold.is_exceeded(
            class_distance, len(CharacterClass), n_words
        )
        is_outlier |= check_words & word_threshold.is_exceeded(
            word_distance, n_bins, n_words
        )
        return (
            n_words,
            pc.utf8_length(texts).to_numpy() - metrics.classes[:, CharacterClass.BLANK],
            metrics.classes[:, CharacterClass.SYMBOL],
            _count_duplicate_lines(texts),
            metrics.repeated_words,
            metrics.base_failed,
            *(
                pa.array(distances, from_pandas=True)
                for distances in (class_distance, word_distance)
            ),
            ~(metrics.base_failed | is_outlier),
        )

    def evaluate_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        for texts, check_words in (batch.flatten() for batch in batches):
            for chunk in iter_slices(texts):
                yield evaluate_slice(
                    texts[chunk], check_words[chunk].to_numpy(zero_copy_only=False)
                )

    lang = col("lang").cast("string")
    known_langs = [
        reference.language for reference in references if reference.language is not None
    ]
    inputs = struct(
        whole_text().alias("text"),
        (lang.isNull() | lang.isin(known_langs)).alias("known"),
    )
    schema = (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, class_distance double, word_distance double, "
        "kept boolean"
    )
    return add_columns(docs, schema, evaluate_batches, inputs)


def filter_by_quality(
    docs: DataFrame, references: list[ReferenceDistribution]
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their original columns."""
    evaluated = evaluate_quality(
        docs.select(struct("*").alias("row"), "text", "lang"), references
    )
    return evaluated.where("kept").select("row.*")


def jensen_shannon_distance(
    histograms: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return each histogram's distance to the reference, from 0 to 1, or NaN if it is empty."""
    totals = histograms.sum(axis=1)
    p = histograms / np.maximum(totals, 1)[:, None]
    q = reference / reference.sum()
    divergence = _entropy((p + q) / 2) - (_entropy(p) + _entropy(q)) / 2
    return np.where(totals > 0, np.sqrt(np.clip(divergence, 0, 1)), np.nan)


@dataclass(frozen=True)
class _TextMetrics:
    words: TokenizedTexts
    classes: np.ndarray
    repeated_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TextMetrics:
        characters = to_code_points(texts)
        words = split_words(texts)
        bins = _char_class_table()[characters.values]
        continues_number = (bins == CharacterClass.DIGIT) & (bins == np.roll(bins, 1))
        continues_number[characters.starts[characters.lengths > 0]] = False
        bins[continues_number] = len(CharacterClass)
        class_counts = characters.histograms(bins, len(CharacterClass) + 1)[:, :-1]
        return cls(words, class_counts, _count_repeated_words(words.codes))

    @property
    def base_failed(self) -> np.ndarray:
        n_words = self.words.codes.lengths
        return (n_words < MIN_WORDS) | (
            100 * self.repeated_words > MAX_REPEAT_PERCENT * n_words
        )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate on `lang` and `text`, shuffling only the texts that may be duplicates."""
    hashed = texts.withColumn("copy", xxhash64("lang", "text"))
    duplicate_hashes = materialize(
        hashed.groupBy("copy").count().where("count > 1").select("copy")
    )
    flagged = flag_possible_matches(hashed, duplicate_hashes, "copy")
    unique_texts = flagged.where("NOT possible").select("lang", "text")
    return unique_texts.union(
        flagged.where("possible").select("lang", "text").distinct()
    )


def _count_trusted_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words and the `_TOTAL_KEYS`, with their counts over the trusted texts."""
    metrics = _TextMetrics.of(texts)
    words = _normalize_words(metrics.words)
    n_words = metrics.words.codes.lengths
    has_few_symbols = (
        metrics.classes[:, CharacterClass.SYMBOL] <= MAX_TRUSTED_SYMBOL_SHARE * n_words
    )
    is_trusted = has_few_symbols & ~metrics.base_failed
    counts = TokenizedTexts(
        words.vocabulary, words.codes.where(np.repeat(is_trusted, n_words))
    ).counts()
    totals = [n_words[is_trusted].sum(), *metrics.classes[is_trusted].sum(axis=0)]
    keys = pa.concat_arrays(
        [words.vocabulary, pa.array(_TOTAL_KEYS, words.vocabulary.type)]
    )
    return keys, np.append(counts, totals)


def _top_words(counts: DataFrame, limit: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    return counts.withColumn("rank", rank).where(col("rank") <= limit)


def _normalize_words(words: TokenizedTexts) -> TokenizedTexts:
    """Lowercase the words and strip leading and trailing punctuation."""
    encoded = pc.ascii_trim(
        pc.utf8_lower(words.vocabulary), EDGE_PUNCTUATION
    ).dictionary_encode()
    codes = RaggedArray(
        encoded.indices.to_numpy()[words.codes.values], words.codes.offsets
    )
    return TokenizedTexts(encoded.dictionary, codes)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = TokenizedTexts.of_lists(pc.split_pattern(texts, "\n"))
    has_word = (
        pc.binary_length(pc.ascii_trim(lines.vocabulary, WHITESPACE)).to_numpy() > 0
    )
    non_blank = lines.codes.where(has_word[lines.codes.values])
    distinct_keys = np.unique(
        non_blank.values.astype(np.int64) * len(texts) + non_blank.owners()
    )
    return non_blank.lengths - np.bincount(
        distinct_keys % len(texts), minlength=len(texts)
    )


def _count_repeated_words(codes: RaggedArray) -> np.ndarray:
    """Count each text's words in repeated windows, sorting by hash and verifying the matches."""
    words, text_indices = codes.values, codes.owners()
    offsets = np.arange(REPEAT_WINDOW)
    starts = np.flatnonzero(text_indices[: -offsets[-1]] == text_indices[offsets[-1] :])
    hashes = text_indices[starts].astype(np.uint64)
    word_hashes = splitmix64(words.astype(np.uint64))
    for offset in offsets:
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes[starts + offset]
    order = np.argsort(hashes)
    candidates = np.flatnonzero(np.diff(hashes[order]) == 0)
    left, right = (
        starts[order[indices], None] + offsets
        for indices in (candidates, candidates + 1)
    )
    is_match = (words[left] == words[right]).all(axis=1) & (
        text_indices[left[:, 0]] == text_indices[right[:, 0]]
    )
    is_repeated = np.zeros(len(words), bool)
    is_repeated[left[is_match]] = is_repeated[right[is_match]] = True
    return np.bincount(text_indices[is_repeated], minlength=len(codes))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -np.sum(probs * np.log2(np.where(probs > 0, probs, 1)), axis=-1)


@cache
def _char_class_table() -> np.ndarray:
    """Build a code point to class lookup table. Everything past the first four planes is `OTHER`."""
    class_by_category = {
        "L": CharacterClass.LETTER,
        "M": CharacterClass.LETTER,
        "N": CharacterClass.DIGIT,
        "P": CharacterClass.PUNCTUATION,
    }
    table = np.full(sys.maxunicode + 1, CharacterClass.OTHER, np.uint8)
    table[:0x40000] = [
        (
            CharacterClass.CAPITAL
            if category == "Lu"
            else class_by_category.get(category[0], CharacterClass.OTHER)
        )
        for category in map(unicodedata.category, map(chr, range(0x40000)))
    ]
    table[list(WHITESPACE.encode())] = CharacterClass.BLANK
    table[list(SYMBOLS.encode())] = CharacterClass.SYMBOL
    return table
