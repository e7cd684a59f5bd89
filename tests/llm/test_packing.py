"""Tests comparing sequence packing with the tokenizers library and a round-robin simulation."""

import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bookgauge.llm.packing import (
    MIN_QUANTUM,
    DeficitRoundRobin,
    pack_documents,
    build_sequences,
)
from bookgauge.llm.queries import mixture_packing
from bookgauge.llm.tables import resolve_tokenizer_path
from bookgauge.llm.token_ids import Encoder
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    add_conflicting_columns,
)
from tests.rows import table


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


def encode_with_library(tokenizer_path, texts):
    encodings = Tokenizer.from_file(str(tokenizer_path)).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def reconstruct_token_stream(segments, sequence_length):
    """Return the segments in token stream order, asserting that there are no gaps or overlaps."""
    ordered = sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    )
    position = 0
    for segment in ordered:
        assert divmod(position, sequence_length) == (
            segment.sequence_id,
            segment.offset,
        )
        assert 0 < segment.length <= sequence_length - segment.offset
        position += segment.length
    return ordered


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_library_for_varied_whitespace_and_unicode(name):
    rng = Random(0)
    fragments = [
        *"a1.é \n\t",
        " ",
        " ",
        "'s",
        "\u00a0",
        "\u2003",
        "<|endoftext|>",
        "the",
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    code_points = [*range(0x300), *range(0x2000, 0x2030)]
    texts += [f"A{c}b {c}{c}1{c}.  {c}'s{c}" for c in map(chr, code_points)]
    encoder = Encoder(resolve_tokenizer_path(name).read_text())
    actual = encoder.encode(pa.array(texts)).to_lists().to_pylist()
    assert actual == encode_with_library(resolve_tokenizer_path(name), texts)
    assert encoder.encode(pa.array(["", ""])).lengths.tolist() == [0, 0]


def test_closed_form_matches_simulated_deficit_round_robin():
    quanta = [Fraction(37, 4), Fraction(11, 2), Fraction(5, 4)]
    totals = np.array([370, 220, 50])
    stream, deficits = [], [0, 0, 0]
    for _ in range(40):
        for queue, quantum in enumerate(quanta):
            num_tokens, deficits[queue] = divmod(deficits[queue] + quantum, 1)
            stream += [queue] * num_tokens

    scheduler = DeficitRoundRobin.of(totals, totals.astype(float), 16)
    queues, positions, lengths = scheduler.turns(
        np.arange(3), np.zeros(3, np.int64), totals
    )
    order = np.argsort(positions)
    assert np.repeat(queues[order], lengths[order]).tolist() == stream


@pytest.mark.parametrize("seed", range(20))
def test_schedule_has_no_gaps_or_overlaps_for_random_weights(seed):
    rng = np.random.default_rng(seed)
    totals = np.append(rng.integers(1, 10 ** rng.integers(1, 5), 6), 0)
    weights = totals / 7 if seed % 2 else rng.random(7) * rng.integers(0, 2, 7)
    schedule = DeficitRoundRobin.of(totals, weights, 64).turns(
        np.arange(6), 0 * totals[:6], totals[:6]
    )
    _, positions, lengths = (values[np.argsort(schedule[1])] for values in schedule)
    assert (
        np.array_equal(positions, np.cumsum(lengths) - lengths)
        and lengths.sum() == totals.sum()
    )


def test_every_token_of_edge_case_rows_is_packed_exactly_once(odd_docs, path):
    rows = odd_docs.collect()
    packed_df = pack_documents(
        add_conflicting_columns(odd_docs, "ids start queue run place offset"),
        path,
        window=256,
    )
    segments = reconstruct_token_stream(packed_df.collect(), 256)
    actual = Counter(
        (segment.doc_id, segment.doc_tokens, position, token)
        for segment in segments
        for position, token in enumerate(
            np.frombuffer(segment.ids, "<u4").tolist(), segment.start
        )
    )
    encoded_rows = zip(
        rows, encode_with_library(path, [row.text or "" for row in rows])
    )
    assert actual == Counter(
        (row.doc_id, len(ids) + 1, *token)
        for row, ids in encoded_rows
        for token in enumerate([*ids, 0])
    )

    sequences = sorted(build_sequences(packed_df, window=256, pad_id=-1).collect())
    stream = np.frombuffer(
        b"".join(segment.ids for segment in segments), "<u4"
    ).tolist()
    assert [token_id for row in sequences for token_id in row.input_ids] == stream + [
        -1
    ] * (-len(stream) % 256)


def test_sequences_follow_mixture_weights_until_a_source_is_exhausted(at_scale, path):
    sources = ["books", "web", "web", "web", None]
    rows = [(i, prose(i, 60), None, source, 0) for i, source in enumerate(sources * 12)]
    docs = table(at_scale, DOCUMENTS_SCHEMA, rows).repartition(3, "doc_id")
    packed_df = pack_documents(
        docs, path, 128, {"books": 0.55, "web": 0.35, "absent": 0.5}, other_weight=0.1
    )
    counts_by_sequence = defaultdict(Counter)
    for segment in reconstruct_token_stream(packed_df.collect(), 128):
        counts_by_sequence[segment.sequence_id][segment.source] += segment.length

    mixed_sequences = [
        counts for counts in counts_by_sequence.values() if counts["books"]
    ][:-1]
    assert len(mixed_sequences) > 20
    for source, weight in (("books", 0.55), ("web", 0.35), (None, 0.1)):
        assert all(abs(counts[source] - 128 * weight) < 3 for counts in mixed_sequences)
        assert (
            abs(
                sum(counts[source] for counts in mixed_sequences)
                - 128 * weight * len(mixed_sequences)
            )
            < 3
        )
    assert (
        abs(counts_by_sequence[len(mixed_sequences) + 2]["web"] - 128 * 0.35 / 0.45) < 3
    )


@pytest.mark.parametrize(("hot_docs", "small_sources"), [(200, 200), (0, 100)])
def test_small_sources_are_interleaved_proportionally(
    at_scale, path, hot_docs, small_sources
):
    small_source_names = [None, "", *(f"site {i}" for i in range(2, small_sources))]
    sources = ["hot"] * hot_docs
    for i, source in enumerate(small_source_names):
        sources += [source] * (1 + i % 3 if hot_docs else 2)
    rows = [(i, prose(i, 60), None, source, 0) for i, source in enumerate(sources)]
    segments = reconstruct_token_stream(
        pack_documents(table(at_scale, DOCUMENTS_SCHEMA, rows), path).collect(), 1024
    )

    tokens_by_doc = defaultdict(list)
    positions_by_source = defaultdict(list)
    total_tokens = 0
    for segment in segments:
        assert segment.start == len(tokens_by_doc[segment.doc_id])
        tokens_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
        positions_by_source[segment.source] += range(
            total_tokens, total_tokens + segment.length
        )
        total_tokens += segment.length
    expected = encode_with_library(path, [row[1] for row in rows])
    assert tokens_by_doc == {i: [*ids, 0] for i, ids in enumerate(expected)}

    sequence_ends = np.arange(1024, total_tokens, 1024)
    for source, positions in positions_by_source.items():
        deficits = sequence_ends * len(positions) / total_tokens - np.searchsorted(
            positions, sequence_ends
        )
        assert np.abs(deficits).max() < (3 if source == "hot" else MIN_QUANTUM + 3)


def test_empty_input_produces_no_segments(no_docs, path):
    assert pack_documents(no_docs, path).collect() == []


def test_query_returns_correct_checksum_for_each_segment(
    spark, sample_dir, sample_docs, path
):
    texts = dict(sample_docs.select("doc_id", "text").collect())
    tokens_by_doc = dict(zip(texts, encode_with_library(path, list(texts.values()))))
    segments = reconstruct_token_stream(
        mixture_packing(spark, sample_dir).collect(), 1024
    )
    assert sum(segment.length for segment in segments) == sum(
        len(token_ids) + 1 for token_ids in tokens_by_doc.values()
    )
    for segment in segments:
        token_ids = [*tokens_by_doc[segment.doc_id], 0][
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4").tobytes())
