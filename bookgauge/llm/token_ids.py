"""Encode texts to the same token ids as the `tokenizers` library, several times faster.

A byte-level tokenizer always splits before a space that starts a word, so texts are chunked at
those boundaries and each distinct chunk is encoded once. Latin-script chunks are encoded by
`tiktoken` with the same vocabulary. All other chunks fall back to `tokenizers`, which also encodes
whole texts for any other type of tokenizer.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from bookgauge.llm.merges import reassemble
from bookgauge.llm.ragged import RaggedArray
from bookgauge.llm.word_bpe import UNICODE_VERSION_DEPENDENT_PATTERN, bytes_to_unicode
from bookgauge.llm.words import TokenizedTexts, to_python_strings

# Pre-tokenization regex that byte-level tokenizers use to split text into words.
BYTE_LEVEL_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# UTF-8 lead bytes of all non-ASCII whitespace characters.
MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Maximum number of chunks concatenated per encode call, to amortize the per-call overhead.
CHUNKS_PER_CALL = 256


@dataclass(frozen=True)
class Encoder:
    """Encoder for any tokenizer, built from its JSON definition. Does not truncate or pad."""

    definition: str

    def largest_id(self) -> int:
        """Return the largest token id the tokenizer can produce."""
        config = json.loads(self.definition)
        vocab = config["model"]["vocab"]
        ids = vocab.values() if isinstance(vocab, dict) else range(len(vocab))
        return max([*ids, *(token["id"] for token in config["added_tokens"])])

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each full text, without adding special tokens."""
        if self._byte_level is None:
            return self._library_ids(texts)
        chunks = self._byte_level.stretches(texts)
        fallback = pc.match_substring_regex(
            chunks.vocabulary, self._byte_level.needs_care
        )
        fast_path, fallback = (
            np.flatnonzero(fallback.to_numpy(False) == flag) for flag in (False, True)
        )
        parts = [
            (
                fast_path,
                self._byte_level.encode(
                    RaggedArray.of_bytes(chunks.vocabulary.take(fast_path))
                ),
            ),
            (fallback, self._library_ids(chunks.vocabulary.take(fallback))),
        ]
        return chunks.codes.expand(reassemble(parts))

    def _library_ids(self, texts: pa.Array) -> RaggedArray:
        ids = [
            self._library.encode(text, add_special_tokens=False).ids
            for text in to_python_strings(texts)
        ]
        return RaggedArray.of_lists(pa.array(ids, pa.list_(pa.uint32())))

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _byte_level(self) -> _ByteLevelEncoder | None:
        config = json.loads(self.definition)
        return _ByteLevelEncoder(config) if _is_plain_byte_level(config) else None


class _ByteLevelEncoder:
    def __init__(self, config: dict) -> None:
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self.needs_care = "|".join(
            [UNICODE_VERSION_DEPENDENT_PATTERN, *map(regex.escape, added_tokens)]
        )
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [
                *MULTIBYTE_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in added_tokens),
            ]
        ] = False

        char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())}
        vocab_items = config["model"]["vocab"].items()
        ranks = {
            bytes(map(char_to_byte.get, token)): i
            for token, i in vocab_items
            if token not in added_tokens
        }
        self._encoding = tiktoken.Encoding(
            "byte level",
            pat_str=BYTE_LEVEL_WORDS,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def stretches(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts into chunks before each space that starts a word regardless of context."""
        text_bytes = RaggedArray.of_bytes(texts)
        is_boundary = self._word_starts(text_bytes)
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = _to_string_array(text_bytes.values, boundaries)
        return TokenizedTexts.of_lists(
            pa.ListArray.from_arrays(
                boundaries.searchsorted(text_bytes.offsets), chunks
            )
        )

    def encode(self, chunks: RaggedArray) -> RaggedArray:
        """Encode chunks, concatenating those that start a word and re-splitting by token length."""
        joins_previous = self._word_starts(chunks)[chunks.offsets]
        joins_previous[::CHUNKS_PER_CALL] = False
        texts = to_python_strings(
            _to_string_array(chunks.values, chunks.offsets[~joins_previous])
        )
        ids = np.concatenate(
            [np.zeros(0, np.uint32), *map(self._encoding.encode_to_numpy, texts)]
        )
        token_offsets = np.append(0, np.cumsum(self._token_bytes[ids]))
        return RaggedArray(ids, token_offsets.searchsorted(chunks.offsets))

    def _word_starts(self, texts: RaggedArray) -> np.ndarray:
        is_word_start = np.zeros(len(texts.values) + 1, bool)
        is_word_start[:-2] = (texts.values[:-1] == ord(" ")) & self._opens_word[
            texts.values[1:]
        ]
        is_word_start[texts.offsets[1:] - 1] = False
        return is_word_start


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer only splits and merges, with token ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    merged_tokens = ("".join(pair).replace(" ", "") for pair in model.get("merges", []))
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or " " in token["content"] for token in added_tokens
        )
        and all(
            model["vocab"].get(token) == i for i, token in enumerate(merged_tokens, 256)
        )
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return RaggedArray(data, offsets).to_binary().view(pa.large_string())
