"""A text quality classifier that compares compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good texts and one on bad. A text's margin is the number of bytes
that the good dictionary saves over the bad one, per byte of text, and logistic calibration maps it
to a probability. Texts are compressed in short blocks, because in longer inputs the compressor
would rely on the text's own history instead of the dictionary.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from bookgauge.llm.calibration import Calibration, fit_calibration
from bookgauge.llm.sampling import Stratum, sample_excerpt, sample_by_label
from bookgauge.llm.words import to_python_strings
from bookgauge.llm.workers import Columns, add_text_derived_columns

BLOCK_BYTES = 1024
LEVEL = 3

# Every Nth labelled text is held out from dictionary training and used for calibration.
CALIBRATION_STRIDE = 3

# Short texts have noisy margins, so smooth each margin with this many bytes of typical text.
TYPICAL_BYTES = 128


@dataclass(frozen=True)
class CompressionClassifier:
    """Both dictionaries, the majority class's typical margin, and the probability calibration."""

    good: bytes
    bad: bytes
    typical_margin: float = 0.0
    calibration: Calibration = Calibration()

    def margins(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the smoothed per-byte savings of the good dictionary for each full text."""
        bytes_saved = _compressed_sizes(texts, self.bad) - _compressed_sizes(
            texts, self.good
        )
        sizes = np.array([len(text) for text in texts])
        return (bytes_saved + self.typical_margin * TYPICAL_BYTES) / (
            sizes + TYPICAL_BYTES
        )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_class: int = 1500,
    excerpt_characters: int = 4096,
    dictionary_bytes: int = 65_536,
) -> CompressionClassifier:
    """Train a classifier on `labels` (`doc_id`, `quality` 1 or 0) and the matching documents.

    At most `texts_per_class` excerpts are sampled per class, then deduplicated. Null labels and ids
    with conflicting labels are ignored. If either class has no text, every score is the smoothed
    fraction of good labels, which is 0.5 when there are no labels.
    """
    matched_labels = labels.where("quality IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    mean_labels = matched_labels.groupBy("doc_id").agg(
        avg(col("quality").cast("int")).alias("quality")
    )
    valid_labels = mean_labels.where("quality IN (0, 1)")
    doc_id = col("doc_id")
    strata = sample_by_label(
        valid_labels, col("quality") == 1, doc_id, doc_id, texts_per_class
    )
    classes = [strata.get(is_good, Stratum([], 0)) for is_good in (True, False)]
    prior_log_odds = log((classes[0].population + 1) / (classes[1].population + 1))

    id_rows = [(value,) for stratum in classes for value in stratum.values]
    sampled_ids = broadcast(
        docs.sparkSession.createDataFrame(id_rows, valid_labels.select("doc_id").schema)
    )
    docs_by_id = (
        docs.select("doc_id", "text").join(sampled_ids, "doc_id").groupBy("doc_id")
    )
    excerpts = dict(docs_by_id.agg(F.min(sample_excerpt(excerpt_characters))).collect())
    good_texts, bad_texts = (
        list(
            dict.fromkeys(
                excerpts[key].encode() for key in stratum.values if excerpts[key]
            )
        )
        for stratum in classes
    )
    if not good_texts or not bad_texts:
        return CompressionClassifier(
            b"", b"", calibration=Calibration(0.0, prior_log_odds)
        )
    return _fit_classifier(good_texts, bad_texts, prior_log_odds, dictionary_bytes)


def score_quality(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Add the `margin` of the full `text`, and `score`, the probability that the text is good.

    A null or empty text carries no signal and gets the typical margin of the majority class.
    """
    classifier_bc = docs.sparkSession.sparkContext.broadcast(classifier)

    def score_batch(texts: pa.Array) -> Columns:
        margins = classifier_bc.value.margins(
            to_python_strings(texts.cast(pa.large_binary()))
        )
        return margins, classifier_bc.value.calibration(margins)

    return add_text_derived_columns(docs, "margin double, score double", score_batch)


def _fit_classifier(
    good_texts: list[bytes],
    bad_texts: list[bytes],
    prior_log_odds: float,
    dict_size: int,
) -> CompressionClassifier:
    (good_train, good_holdout), (bad_train, bad_holdout) = _split_for_calibration(
        good_texts
    ), _split_for_calibration(bad_texts)
    # Dictionaries of unequal size would favour the class that has more text.
    dict_size = min(
        dict_size, *(sum(map(len, texts)) for texts in (good_train, bad_train))
    )
    classifier = CompressionClassifier(
        _train_dictionary(good_train, dict_size),
        _train_dictionary(bad_train, dict_size),
    )
    median_margin = np.median(
        classifier.margins(good_holdout if prior_log_odds >= 0 else bad_holdout)
    )
    classifier = replace(classifier, typical_margin=float(median_margin))
    is_good = np.arange(len(good_holdout) + len(bad_holdout)) < len(good_holdout)
    calibration = fit_calibration(
        classifier.margins(good_holdout + bad_holdout), is_good
    )
    # The classes were sampled at different rates, so correct the intercept to the population prior.
    intercept = (
        calibration.intercept
        + prior_log_odds
        - log((len(good_holdout) + 1) / (len(bad_holdout) + 1))
    )
    return replace(classifier, calibration=replace(calibration, intercept=intercept))


def _split_for_calibration(texts: list[bytes]) -> tuple[list[bytes], list[bytes]]:
    """Split texts into training and calibration sets. A single text is used for both."""
    train_texts = [text for i, text in enumerate(texts) if i % CALIBRATION_STRIDE]
    return train_texts or texts, texts[::CALIBRATION_STRIDE]


def _train_dictionary(texts: list[bytes], dict_size: int) -> bytes:
    samples = [block for text in texts for block in _blocks(text)]
    try:
        return zstandard.train_dictionary(
            dict_size, samples, k=200, d=8, level=LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to the raw text as the dictionary.
        return b" ".join(texts)[:dict_size]


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        LEVEL, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
    ).compress
    return np.array(
        [sum(len(compress(block)) for block in _blocks(text)) for text in texts]
    )


def _blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    ]
