"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed into the longest phrases that occur in a language's reference text. The number of
phrases, times the bits needed to encode a position in that reference, estimates the cross-entropy.
The language that needs the fewest bits is predicted.

Only letters are used: they are lowercased, and each run of other characters becomes one space. The
full text is parsed in blocks, so one long text vectorises as well as many short ones.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from bookgauge.llm.ragged import RaggedArray, concat_ranges
from bookgauge.llm.sampling import sample_excerpt, sample_by_label
from bookgauge.llm.suffix_automaton import PADDING, SuffixAutomaton
from bookgauge.llm.words import to_code_points
from bookgauge.llm.workers import Columns, add_text_derived_columns, whole_text

UNDETERMINED = "und"
LETTER = r"\p{L}"
BLOCK_BYTES = 256

# Raw phrase costs are overconfident, so it takes this many bits per block to double the odds.
BITS_PER_DOUBLING = 4.0


@dataclass(frozen=True)
class LanguageProfile:
    """A language's suffix automaton, and the bits to encode a reference position or literal byte."""

    name: str
    automaton: SuffixAutomaton
    phrase_bits: float


def fit_language_profiles(
    docs: DataFrame, texts_per_language: int = 256, reference_bytes: int = 65_536
) -> list[LanguageProfile]:
    """Build a profile for each non-null `lang` from its texts that contain a letter.

    Each reference text has at most `reference_bytes`, taken evenly from excerpts of at most
    `texts_per_language` distinct texts.
    """
    docs_with_letters = docs.where(col("text").rlike(LETTER))
    label = col("lang").cast("string")
    strata = sample_by_label(
        docs_with_letters, label, whole_text(), sample_excerpt(4096), texts_per_language
    )
    profiles = []
    for name, stratum in strata.items():
        excerpts = normalize_letters(pa.array(stratum.values, pa.string()))
        byte_offsets = concat_ranges(
            np.zeros(len(excerpts), np.int64), excerpts.lengths
        )
        selected = np.sort(np.argsort(byte_offsets, kind="stable")[:reference_bytes])
        automaton = SuffixAutomaton.of(excerpts.values[selected].tobytes())
        profiles.append(
            LanguageProfile(name, automaton, float(np.log2(len(selected) + 256)))
        )
    return profiles


def identify_languages(docs: DataFrame, profiles: list[LanguageProfile]) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte`, computed from the full `text` only.

    The score, from 0 to 1, is the expected fraction of the text in the predicted language, so it is
    low for mixed-language and very short texts. Ties go to the first profile. If a text is null or
    has no letters, or there are no profiles, the result is `und` with score 0 and null bits.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)
    schema = "lang_pred string, score double, bits_per_byte double"
    return add_text_derived_columns(
        docs, schema, lambda texts: _identify_batch(texts, profiles_bc.value)
    )


def filter_by_language_score(
    docs: DataFrame, profiles: list[LanguageProfile], min_score: float = 0.5
) -> DataFrame:
    """Keep rows scoring at least `min_score` for a known language, or all if `profiles` is empty."""
    if not profiles:
        return docs
    predictions = identify_languages(
        docs.select(struct("*").alias("row"), "text"), profiles
    )
    is_identified = col("bits_per_byte").isNotNull() & (col("score") >= min_score)
    return predictions.where(is_identified).select("row.*")


def normalize_letters(texts: pa.Array) -> RaggedArray:
    """Return each text's lowercased letters as UTF-8 bytes, with one space after each run."""
    characters = to_code_points(texts).append(ord(" "))
    folded = _case_folding_table()[characters.values]
    is_letter = folded != ord(" ")
    collapsed = RaggedArray(folded, characters.offsets).where(
        is_letter | np.roll(is_letter, 1)
    )
    joined = collapsed.values.tobytes().decode("utf-32-le")
    offsets = collapsed.offsets.tolist()
    return RaggedArray.of_bytes(
        pa.array(
            [joined[start:end] for start, end in zip(offsets, offsets[1:])], pa.string()
        )
    )


def _identify_batch(texts: pa.Array, profiles: list[LanguageProfile]) -> Columns:
    n_texts = len(texts)
    if not profiles:
        return [UNDETERMINED] * n_texts, np.zeros(n_texts), [None] * n_texts
    letters = normalize_letters(texts)
    block_counts = -(-letters.lengths // BLOCK_BYTES)
    block_indices = concat_ranges(np.zeros(n_texts, np.int64), block_counts)
    remaining_bytes = (
        np.repeat(letters.lengths, block_counts) - block_indices * BLOCK_BYTES
    )
    block_sizes = np.minimum(remaining_bytes, BLOCK_BYTES)
    blocks = RaggedArray.of_lengths(block_sizes, block_counts)
    padded = np.full((len(block_sizes), BLOCK_BYTES), PADDING, np.uint8)
    padded[np.arange(BLOCK_BYTES) < block_sizes[:, None]] = letters.values
    transposed = np.ascontiguousarray(padded.T)

    block_bits = np.array(
        [
            profile.automaton.count_phrases(transposed) * profile.phrase_bits
            for profile in profiles
        ]
    )
    total_bits = np.array([blocks.sums(lang_bits) for lang_bits in block_bits])
    best_lang = total_bits.argmin(axis=0)
    odds = np.exp2((block_bits.min(axis=0) - block_bits) / BITS_PER_DOUBLING)
    block_probs = odds[
        best_lang[blocks.owners()], np.arange(len(block_sizes))
    ] / odds.sum(axis=0)

    has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(zero_copy_only=False)
    names = pa.array([*(profile.name for profile in profiles), UNDETERMINED])
    lengths = np.maximum(letters.lengths, 1)
    return (
        names.take(np.where(has_letter, best_lang, len(profiles))),
        np.where(
            has_letter,
            np.minimum(blocks.sums(block_probs * block_sizes) / lengths, 1),
            0,
        ),
        pa.array(total_bits.min(axis=0) / lengths, mask=~has_letter),
    )


@cache
def _case_folding_table() -> np.ndarray:
    """Build a lookup table that lowercases letters and marks and maps all else to a space."""
    table = np.full(sys.maxunicode + 1, ord(" "), "<u4")
    # There are no letters beyond the first four Unicode planes.
    for character in map(chr, range(0x40000)):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table
