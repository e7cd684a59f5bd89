"""Split texts into word and character arrays within a task, and count words across a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, octet_length

from bookgauge.llm.ragged import RaggedArray
from bookgauge.llm.workers import Columns, map_batches, iter_slices, whole_text

# Number of partial counts a task buffers before aggregating and flushing them to the shuffle.
MAX_BUFFERED_COUNTS = 1_000_000

# Longer words are excluded from the vocabularies sent to every executor, to bound their size.
MAX_VOCAB_WORD_BYTES = 64


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, dictionary-encoded as indices into a distinct vocabulary."""

    vocabulary: pa.Array
    codes: RaggedArray

    @classmethod
    def of_lists(cls, word_lists: pa.Array) -> TokenizedTexts:
        """Build from an Arrow array of string lists, dropping empty strings."""
        words = word_lists.flatten()
        dict_encoded = words.dictionary_encode()
        codes = RaggedArray.of_lengths(
            dict_encoded.indices.to_numpy(), word_lists.value_lengths().to_numpy()
        )
        return cls(
            dict_encoded.dictionary, codes.where(pc.binary_length(words).to_numpy() > 0)
        )

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each vocabulary word."""
        return np.bincount(self.codes.values, minlength=len(self.vocabulary))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    return TokenizedTexts.of_lists(pc.ascii_split_whitespace(texts))


def split_lowered(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split texts on ASCII whitespace."""
    return split_words(pc.ascii_lower(texts))


def to_python_strings(values: pa.Array) -> list:
    """Convert an Arrow string or binary array to a list of Python objects."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lookup_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in `vocabulary`, or `len(vocabulary)` if it is out of vocabulary."""
    return pc.index_in(words, vocabulary).fill_null(len(vocabulary)).to_numpy()


def to_code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each text."""
    utf32_bytes = (
        RaggedArray.of_bytes(texts).values.tobytes().decode().encode("utf-32-le")
    )
    return RaggedArray.of_lengths(
        np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy()
    )


def count_words(
    docs_df: DataFrame,
    split_fn: Callable[[pa.Array], TokenizedTexts],
    group_col: str | None = None,
) -> DataFrame:
    """Return the exact `count` of each `word` across all texts, optionally per `group_col` value.

    Each task pre-aggregates its counts before the shuffle, so frequent words do not cause skew.
    """

    def count_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        words = split_fn(texts)
        return words.vocabulary, words.counts()

    return aggregate_word_counts(docs_df, count_batch, group_col)


def aggregate_word_counts(
    docs_df: DataFrame,
    count_fn: Callable[[pa.Array], tuple[pa.Array, np.ndarray]],
    group_col: str | None = None,
) -> DataFrame:
    """Like `count_words`, but sum the words and counts `count_fn` returns for each slice of texts."""
    column_names = ["label", "word", "count"]

    def sum_counts(tables: list[pa.Table]) -> Columns:
        grouped = pa.concat_tables(tables).group_by(column_names[:2], use_threads=False)
        sums = grouped.aggregate([("count", "sum")]).select(
            [*column_names[:2], "count_sum"]
        )
        return [column.combine_chunks() for column in sums.columns]

    def compute_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffered_rows = [], 0
        for label, texts in _group_texts_by_label(batches):
            words, counts = count_fn(texts)
            labels = pa.repeat(label, len(words))
            buffer.append(pa.table([labels, words, counts], column_names))
            buffered_rows += len(labels)
            if buffered_rows >= MAX_BUFFERED_COUNTS:
                yield sum_counts(buffer)
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield sum_counts(buffer)

    label_col = col(group_col) if group_col else lit("")
    texts_df = docs_df.select(
        label_col.cast("string").alias("label"), whole_text().alias("text")
    )
    partial_counts_df = map_batches(
        texts_df, "label string, word string, count bigint", compute_partial_counts
    )
    group_keys = [col("label").alias(group_col), "word"] if group_col else ["word"]
    return (
        partial_counts_df.where("word != '' AND count > 0")
        .groupBy(*group_keys)
        .agg(expr("sum(count) count"))
    )


def collect_top_words(counts_df: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` of the most frequent short words and their counts, most frequent first.

    Tied words are either all included or all excluded. The cutoff comes from a histogram of the
    counts, which has at most sqrt(2n) rows for n occurrences, so the full vocabulary is never sorted.
    """
    short_words_df = counts_df.where(octet_length("word") <= MAX_VOCAB_WORD_BYTES)
    histogram_df = short_words_df.groupBy("count").agg(count("*").alias("words"))
    cumulative_words = F.sum("words").over(Window.orderBy(desc("count")))
    within_limit_df = histogram_df.withColumn("at_least", cumulative_words).where(
        col("at_least") <= limit
    )
    min_count = within_limit_df.agg(F.min("count")).first()[0]
    top_words = short_words_df.where(col("count") >= lit(min_count)).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def _group_texts_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.Array]]:
    for batch in batches:
        labels = pc.dictionary_encode(batch["label"], null_encoding="encode")
        for code, label in enumerate(labels.dictionary):
            label_mask = labels.indices.to_numpy() == code
            texts = (
                batch["text"] if label_mask.all() else batch["text"].filter(label_mask)
            )
            yield from ((label, texts[row_slice]) for row_slice in iter_slices(texts))
