"""Word shingle sets and their MinHash signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from bookgauge.llm.ragged import RaggedArray, concat_ranges, splitmix64
from bookgauge.llm.words import split_lowered, to_python_strings

# Signature length. Two sets match at each position with probability equal to their Jaccard similarity.
MINHASH_PERMUTATIONS = 128


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct word shingles of each text as sorted 64-bit hashes.

    Only ASCII letters are lowercased. A text with fewer than `width` words yields one shingle, and
    a text with no words yields none.
    """
    words = split_lowered(texts)
    vocabulary = to_python_strings(words.vocabulary.cast(pa.large_binary()))
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    lengths = words.codes.lengths
    padded = RaggedArray(word_hashes[words.codes.values], words.codes.offsets).append(
        0, width - 1
    )
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    starts = concat_ranges(padded.starts, counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = splitmix64(hashes + padded.values[starts + offset])

    shingles = RaggedArray.of_lengths(hashes, counts)
    for row in shingles.rows():
        row.sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[shingles.starts[counts > 0]] = True
    return shingles.where(is_first_occurrence)


def minhash_signatures(sets: RaggedArray) -> np.ndarray:
    """Return the low 16 bits of each set's minimum hash under `MINHASH_PERMUTATIONS` permutations."""
    multipliers = (
        splitmix64(np.arange(1, MINHASH_PERMUTATIONS + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    shingles = sets.values.astype(np.uint32)
    non_empty = sets.lengths > 0
    starts = sets.starts[non_empty]
    permuted = np.empty_like(shingles)
    signatures = np.zeros((len(sets), MINHASH_PERMUTATIONS), np.uint16)
    for position, multiplier in enumerate(multipliers):
        min_hashes = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts
        )
        signatures[non_empty, position] = min_hashes
    return signatures
