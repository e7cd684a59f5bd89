"""Encode and decode text with a byte-pair encoding (BPE) vocabulary that has end-of-word markers.

Spark counts the words in the corpus. Frequent words and their ids are compiled into a transducer
that every executor memory-maps, and all other words go through exact BPE merging. The lexicon
therefore only affects speed: the ids always match those of the `tokenizers` library.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact
from tokenizers import Regex, normalizers, pre_tokenizers

from bookgauge.llm.merges import MergeTable, reassemble
from bookgauge.llm.ragged import RaggedArray
from bookgauge.llm.transducer import Transducer, compile_lexicon
from bookgauge.llm.words import (
    TokenizedTexts,
    collect_top_words,
    count_words,
    split_words,
    to_python_strings,
)
from bookgauge.llm.workers import (
    Columns,
    add_columns,
    add_text_derived_columns,
    ship_file,
)
from bookgauge.sources.scratch import materialize, temporary_tables

# Preprocessing steps that a supported tokenizer file must declare.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
PRE_TOKENIZERS = ["Split", "ByteLevel"]

# Matches anything except Latin letters and common punctuation, which behave the same in all Unicode
# versions. Also matches the dotted capital I, because it lowercases to two characters.
UNICODE_VERSION_DEPENDENT_PATTERN = r"[^\x{00}-\x{12F}\x{131}-\x{24F}\x{2010}-\x{2027}]"

# Bytes that map to their own code point in a token. The rest map to code points from 256 upward.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def bytes_to_unicode() -> list[str]:
    """Return the character that represents each byte in a token."""
    spare_code_points = iter(range(256, 512))
    return [
        chr(byte if byte in PRINTABLE_BYTES else next(spare_code_points))
        for byte in range(256)
    ]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. `byte_ids` has one row for non-final bytes and one for word-final bytes."""

    tokens: pa.Array
    special_ids: dict[str, int]
    byte_ids: np.ndarray
    merges: MergeTable
    word_pattern: str

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load a `tokenizers` JSON file. Raise ValueError if the tokenizer type is unsupported."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        normalizer_steps = (config["normalizer"] or {}).get("normalizers", [])
        pre_tokenizer_steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        step_types = [step["type"] for step in normalizer_steps + pre_tokenizer_steps]
        suffix = model.get("end_of_word_suffix")
        is_supported = (
            step_types == NORMALIZERS + PRE_TOKENIZERS
            and suffix
            and not config["decoder"]
        )
        if not is_supported or not regex.fullmatch(
            pre_tokenizer_steps[0]["pattern"]["Regex"], "wörd"
        ):
            raise ValueError(
                f"{path} is not a lower-casing byte-pair vocabulary with word ends"
            )

        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_to_id = model["vocab"] | special_ids
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        return cls(
            pa.array(
                [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
                pa.string(),
            ),
            special_ids,
            np.array(
                [
                    [token_to_id[char + ending] for char in bytes_to_unicode()]
                    for ending in ("", suffix)
                ]
            ),
            MergeTable.of(merge_pairs, token_to_id),
            pre_tokenizer_steps[0]["pattern"]["Regex"],
        )

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Pre-tokenize each text into normalized words and special tokens.

        Words never span whitespace, so each distinct whitespace-delimited chunk is split only once.
        """
        chunks = split_words(texts)
        fallback_pattern = "|".join(
            [UNICODE_VERSION_DEPENDENT_PATTERN, *map(regex.escape, self.special_ids)]
        )
        needs_fallback = pc.match_substring_regex(
            chunks.vocabulary, fallback_pattern
        ).to_numpy(False)
        lowercased = pc.utf8_lower(chunks.vocabulary)
        is_alpha = pc.utf8_is_alpha(lowercased).to_numpy(False) & ~needs_fallback
        is_mixed = ~is_alpha & ~needs_fallback
        mixed_text = " ".join(["", *to_python_strings(lowercased.filter(is_mixed)), ""])
        words = self._words_and_spaces.findall(mixed_text)
        for chunk in to_python_strings(chunks.vocabulary.filter(needs_fallback)):
            words += [*self._split_with_library(chunk), " "]

        # A space (code 0) terminates each chunk's words. Alphabetic chunks are one word each.
        all_words = pa.concat_arrays(
            [pa.array(words, lowercased.type), lowercased.filter(is_alpha)]
        )
        dict_encoded = all_words.dictionary_encode()
        codes = dict_encoded.indices.to_numpy()
        words_per_chunk = np.append(
            np.diff(np.flatnonzero(codes == 0)) - 1, is_alpha[is_alpha]
        )
        chunk_indices = np.concatenate(
            [np.flatnonzero(mask) for mask in (is_mixed, needs_fallback, is_alpha)]
        )
        chunk_word_codes = reassemble(
            [
                (
                    chunk_indices,
                    RaggedArray.of_lengths(codes[codes > 0] - 1, words_per_chunk),
                )
            ]
        )
        return TokenizedTexts(
            dict_encoded.dictionary[1:], chunks.codes.expand(chunk_word_codes)
        )

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Apply BPE merges to words given as UTF-8 bytes and return their token ids."""
        is_last = np.zeros(len(words.values), np.intp)
        is_last[words.offsets[1:] - 1] = 1
        return self.merges.merge(
            RaggedArray(self.byte_ids[is_last, words.values], words.offsets)
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Map each row's ids to their raw vocabulary tokens and join them with spaces."""
        valid_ids = ids.where((ids.values >= 0) & (ids.values < len(self.tokens)))
        tokens = pa.ListArray.from_arrays(
            valid_ids.offsets, self.tokens.take(valid_ids.values)
        )
        return pc.binary_join(tokens, " ")

    def _split_with_library(self, chunk: str) -> Iterator[str]:
        special_token_pattern, normalizer, pre_tokenizer = self._library_steps
        for index, part in enumerate(special_token_pattern.split(chunk)):
            if index % 2:
                yield part
            else:
                words = pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(part))
                yield from (word for word, _ in words)

    @cached_property
    def _words_and_spaces(self) -> regex.Pattern:
        return regex.compile(f" |{self.word_pattern}")

    @cached_property
    def _library_steps(
        self,
    ) -> tuple[regex.Pattern, normalizers.Sequence, pre_tokenizers.Split]:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return (
            regex.compile(f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"),
            normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]),
            pre_tokenizers.Split(Regex(self.word_pattern), "removed", invert=True),
        )


@dataclass(frozen=True)
class Lexicon:
    """A broadcast `Vocabulary` and the name of the transducer file shipped to the executors."""

    vocabulary: Broadcast
    file_name: str

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids, using the transducer and falling back to BPE merging."""
        vocabulary = self.vocabulary.value
        words = vocabulary.split(texts)
        word_bytes = RaggedArray.of_bytes(words.vocabulary)
        in_lexicon, lexicon_ids = Transducer.open(
            SparkFiles.get(self.file_name)
        ).look_up(word_bytes)
        missing_indices = np.flatnonzero(~in_lexicon)
        merged_ids = vocabulary.merge(word_bytes.take(missing_indices))
        ids = reassemble(
            [(np.flatnonzero(in_lexicon), lexicon_ids), (missing_indices, merged_ids)]
        )
        return words.codes.expand(RaggedArray(ids.values.astype(np.int32), ids.offsets))


def build_lexicon(
    docs_df: DataFrame, tokenizer_path: str | Path, max_words: int = 65_536
) -> Lexicon:
    """Count the words in the corpus and compile up to `max_words` of the most frequent ones."""
    spark = docs_df.sparkSession
    vocabulary = Vocabulary.read(tokenizer_path)
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    with temporary_tables(spark):
        counts_df = materialize(
            count_words(docs_df, lambda texts: broadcast_vocab.value.split(texts))
        )
        words = [
            word.encode()
            for word in collect_top_words(counts_df, max_words)["word"].to_pylist()
        ]
    ids = (
        vocabulary.merge(RaggedArray.of_bytes(pa.array(words, pa.binary())))
        .to_lists()
        .to_pylist()
    )
    special_entries = {
        token.encode(): [token_id] for token, token_id in vocabulary.special_ids.items()
    }
    return Lexicon(
        broadcast_vocab,
        ship_file(spark, compile_lexicon(dict(zip(words, ids)) | special_entries)),
    )


def encode(docs_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add an `ids` column with the token ids of the full `text`, empty for null or blank text.

    No special tokens are added, but any that appear literally in the text are mapped to their ids.
    """
    return add_text_derived_columns(
        docs_df, "ids array<int>", lambda texts: [lexicon.encode(texts).to_lists()]
    )


def decode(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Decode `ids` into `decoded`. Unknown and null ids are skipped; a null array gives no text."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        return (
            [lexicon.vocabulary.value.decode(RaggedArray.of_lists(ids))]
            for ids in batches
        )

    return add_columns(df, "decoded string", decode_batches, array_compact("ids"))


def encode_and_decode(docs_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Apply `encode` and then `decode` in a single pass through the Python workers."""

    def round_trip(texts: pa.Array) -> Columns:
        ids = lexicon.encode(texts)
        return ids.to_lists(), lexicon.vocabulary.value.decode(ids)

    return add_text_derived_columns(
        docs_df, "ids array<int>, decoded string", round_trip
    )
