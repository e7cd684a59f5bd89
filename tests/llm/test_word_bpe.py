"""Tests for the transducer lexicon and BPE merges, using the `tokenizers` library as the reference."""

from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bookgauge.llm.merges import SHORT_WORD_LENGTH
from bookgauge.llm.queries import transducer_tokens
from bookgauge.llm.ragged import RaggedArray
from bookgauge.llm.tables import resolve_tokenizer_path
from bookgauge.llm.transducer import Transducer, compile_lexicon
from bookgauge.llm.word_bpe import Vocabulary, build_lexicon, decode, encode
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, add_conflicting_columns


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


def encode_and_decode(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def compile_transducer(tmp_path, lexicon):
    (tmp_path / "lexicon").write_bytes(compile_lexicon(lexicon))
    return Transducer.open(str(tmp_path / "lexicon"))


@pytest.mark.parametrize("size", [0, 1, 400])
def test_transducer_returns_ids_only_for_lexicon_words(tmp_path, size):
    rng = Random(size)
    words = [bytes(rng.choices(b"\x00ab\xc3", k=rng.randint(1, 6))) for _ in range(900)]
    lexicon = {
        word: rng.choices(range(3), k=rng.randint(1, 4)) for word in words[:size]
    }
    in_lexicon, ids = compile_transducer(tmp_path, lexicon).look_up(
        RaggedArray.of_bytes(pa.array(words))
    )
    assert in_lexicon.tolist() == [word in lexicon for word in words]
    assert ids.to_lists().to_pylist() == [
        lexicon[word] for word in words if word in lexicon
    ]


def test_shared_suffixes_are_stored_once(tmp_path):
    suffixes = {b"ing": 100, b"ed": 101}
    lexicon = {
        bytes([stem]) + suffix: [stem, i]
        for stem in b"abcde"
        for suffix, i in suffixes.items()
    }
    # Expect five stem arcs, five arcs for the suffix letters, and one shared end-of-word arc.
    assert len(compile_transducer(tmp_path, lexicon).keys) == 11


def test_split_and_merge_match_reference_on_arbitrary_unicode(path, library):
    rng, vocabulary = Random(0), Vocabulary.read(path)
    code_points = [
        *range(0x500),
        *range(0x2000, 0x2130),
        *rng.sample(range(0xE000, 0x20000), 2000),
    ]
    texts = [f"A{c}b {c}{c}1{c}.'S{c}" for c in map(chr, code_points)]
    lengths = (2, 7, SHORT_WORD_LENGTH, SHORT_WORD_LENGTH + 1, 700)
    for alphabet in ("a", "ab", "etaoinshr", "!.?-", "é漢😀"):
        texts += ["".join(rng.choices(alphabet, k=length)) for length in lengths * 5]
    words = vocabulary.split(pa.array(texts))
    token_ids = words.codes.expand(
        vocabulary.merge(RaggedArray.of_bytes(words.vocabulary))
    )
    assert token_ids.to_lists().to_pylist() == [
        encode_and_decode(library, text)[0] for text in texts
    ]


@pytest.mark.parametrize("max_words", [0, 100])
def test_edge_case_rows_match_reference_for_any_lexicon_size(
    odd_docs, path, library, max_words
):
    docs = add_conflicting_columns(odd_docs, "ids decoded word count")
    lexicon = build_lexicon(docs, path, max_words)
    actual_df = decode(encode(docs, lexicon), lexicon).select(
        "doc_id", "ids", "decoded"
    )
    expected = [
        (row.doc_id, *encode_and_decode(library, row.text)) for row in docs.collect()
    ]
    assert_same_rows(actual_df, expected)


def test_handles_empty_input_invalid_ids_and_unsupported_tokenizer(
    spark, no_docs, path
):
    lexicon = build_lexicon(no_docs, path)
    assert encode(no_docs, lexicon).collect() == []
    assert encode(documents(spark, [None]), lexicon).first().ids == []
    ids_df = spark.sql("VALUES (array(-1, 320, NULL, 999999)), (NULL) AS rows(ids)")
    assert_same_rows(decode(ids_df, lexicon).select("decoded"), [("a</w>",), ("",)])
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.read(resolve_tokenizer_path("byte_bpe_50k.json"))


def test_query_digests_match_reference(spark, sample_dir, sample_docs, library):
    expected = []
    for row in sample_docs.collect():
        ids, decoded = encode_and_decode(library, row.text)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert_same_rows(transducer_tokens(spark, sample_dir), expected)
