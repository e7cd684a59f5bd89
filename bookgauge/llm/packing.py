"""Pack documents into training windows that each hold a target mixture of sources.

Each source has a token queue. Deficit round-robin interleaves the queues into one stream, which is
split into windows. In each round a queue is credited its share of a window, emits as many whole
tokens as its credit allows, and carries the remainder (its deficit) into the next round.

Documents can be split anywhere, so the number of tokens a queue has emitted after any round is its
total credit rounded down. Each task can therefore compute the deficits at any round without
replaying earlier ones, and position its documents in the global stream without shuffling tokens.

Sources too small for a turn in every round share a pooled queue, scheduled by a second round-robin
in which each accumulates credit until it has a full turn. The number of such sources is unbounded,
so their totals and turns stay in Spark tables that are joined to their documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from bookgauge.llm.ragged import RaggedArray, concat_ranges
from bookgauge.llm.token_ids import Encoder
from bookgauge.llm.workers import (
    Columns,
    add_columns,
    map_batches,
    iter_slices,
    whole_text,
)
from bookgauge.operators.joins import get_shuffle_partitions, skew_join
from bookgauge.operators.ordering import with_running_sums
from bookgauge.sources.scratch import materialize, temporary_tables

# With the default mixture, a source due fewer tokens per round accumulates credit up to this many.
MIN_QUANTUM = 16


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    window: int = 1024,
    mixture: Mapping[str, float] | None = None,
    other_weight: float = 0.0,
    windows_per_round: int = 1,
    end_id: int = 0,
) -> DataFrame:
    """Split documents (`doc_id`, `source`, `text`) into chunks and assign them to windows.

    Each document is encoded as its token ids followed by `end_id`. Each chunk has the document's
    `doc_id`, `source` and `doc_tokens`, its `start` and `length` in the document, its window's
    `sequence_id` and its `offset` in that window, and its `ids` as little-endian 32-bit integers.
    Only the last window can be incomplete.

    `mixture` maps sources to weights; unlisted and null sources share `other_weight`. The default
    weights are each source's share of all tokens, the only mixture that exhausts no source early.
    No data is dropped: every queue gets at least about one token per round, and an exhausted
    queue's share is redistributed to the others. A larger `windows_per_round` gives longer chunks,
    and the mixture then holds over that many windows. Sources that share a weight divide it in
    proportion to their token counts, in turns of `MIN_QUANTUM` tokens.

    A null or empty text is encoded as just `end_id`, and a long text spans multiple windows.
    Duplicate rows and null ids are packed like any other row. Queues preserve the stored row
    order. Other columns are ignored, and empty input gives an empty result.
    """
    round_tokens = window * windows_per_round
    sources = (
        sorted(mixture)
        if mixture
        else _find_large_sources(docs, MIN_QUANTUM / round_tokens)
    )
    encoder = Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    id_type = "<u2" if max(end_id, encoder.largest_id()) < 1 << 16 else "<u4"
    queued = materialize(_tokenize_and_enqueue(docs, sources, encoder, end_id, id_type))

    # A run is one task's output for one queue, so this table is small and has no hot key.
    run_sizes = queued.groupBy("queue", "run").agg(F.sum("doc_tokens").alias("tokens"))
    running_total = F.sum("tokens").over(Window.partitionBy("queue").orderBy("run"))
    runs = materialize(run_sizes.withColumn("run_start", running_total - col("tokens")))
    totals = np.zeros(len(sources) + 1, np.int64)
    for queue, tokens in runs.groupBy("queue").sum("tokens").collect():
        totals[queue] = tokens

    weights = (
        [*(mixture[name] for name in sources), other_weight] if mixture else totals
    )
    scheduler = DeficitRoundRobin.of(
        totals, np.array(weights, np.float64), round_tokens
    )
    with_offsets = skew_join(queued, runs.select("run", "run_start"), "run", hot=[])
    with_offsets = with_offsets.withColumn("place", expr("run_start + place"))

    segmented = with_offsets.withColumns(
        {"firsts": array("place"), "lengths": array("doc_tokens")}
    )
    if totals[-1]:
        is_pooled = col("queue") == len(sources)
        pooled = with_offsets.where(is_pooled)
        segmented = segmented.where(~is_pooled).unionByName(
            pooled.join(_interleave_pooled_sources(pooled), "place")
        )
    return _split_into_windows(
        segmented.drop("run", "run_start", "place"), scheduler, window, id_type
    )


def build_sequences(
    chunks: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per window with padded `input_ids` and its chunks' `doc_ids` and `offsets`."""

    def concat_and_pad(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        for batch in batches:
            parts = RaggedArray.of_bytes(batch.flatten(), "<u4")
            ids = RaggedArray.of_lengths(
                np.arange(len(parts)), batch.value_lengths()
            ).expand(parts)
            padded = np.full((len(ids), window), pad_id, np.int32)
            padded[np.arange(window) < ids.lengths[:, None]] = ids.values
            yield [
                RaggedArray.of_lengths(
                    padded.ravel(), np.full(len(ids), window)
                ).to_lists()
            ]

    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    windows = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    return add_columns(
        windows, "input_ids array<int>", concat_and_pad, col("pieces.ids")
    ).selectExpr(
        "sequence_id",
        "n_tokens",
        "input_ids",
        "pieces.doc_id doc_ids",
        "pieces.offset offsets",
    )


@dataclass(frozen=True)
class DeficitRoundRobin:
    """A deficit round-robin schedule whose state can be computed directly for any round.

    Each queue's credit is `level * quantum` until it is exhausted. The shared level initially rises
    by one per round, then faster as queues are exhausted, which keeps the round size constant.
    """

    totals: np.ndarray
    quanta: np.ndarray
    round_tokens: int

    @classmethod
    def of(
        cls, totals: np.ndarray, weights: np.ndarray, round_tokens: int
    ) -> DeficitRoundRobin:
        """Build the schedule from each queue's token count and weight."""
        if not np.all(np.isfinite(weights) & (weights >= 0)):
            raise ValueError("the weights of a mixture must be finite and not negative")
        quanta = np.maximum(weights / (weights.sum() or 1) * round_tokens, 1)
        return cls(totals, quanta, round_tokens)

    def given_before(self, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted before each of the given rounds."""
        levels, credits = self._phases()
        total_credit = rounds * self.round_tokens
        emitted = (
            _interpolate(total_credit, credits, levels)[:, None] * self.quanta
        ).astype(np.int64)
        is_finished = total_credit[:, None] >= self.totals.sum()
        return np.where(is_finished, self.totals, np.minimum(emitted, self.totals))

    def turns(
        self, queues: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split queue segments into turns; return their segment index, stream position and length."""
        levels, credits = self._phases()
        first_round, last_round = (
            (
                _interpolate(offset / self.quanta[queues], levels, credits)
                // self.round_tokens
            )
            for offset in (starts, starts + lengths)
        )
        # Add one round at each end to absorb rounding error; the extra turns are empty.
        first_round = np.maximum(first_round - 1, 0).astype(np.int64)
        spans = (last_round + 2 - first_round).astype(np.int64)
        segment_idx = np.repeat(np.arange(len(queues)), spans)
        rounds, round_idx = np.unique(
            concat_ranges(first_round, spans), return_inverse=True
        )

        before = self.given_before(rounds)
        after = self.given_before(rounds + 1)
        turn_ends = before.sum(axis=1, keepdims=True) + np.cumsum(
            after - before, axis=1
        )
        turn_idx = round_idx, queues[segment_idx]
        start = np.maximum(before[turn_idx], starts[segment_idx])
        length = np.minimum(after[turn_idx], (starts + lengths)[segment_idx]) - start
        position = turn_ends[turn_idx] - (after[turn_idx] - start)
        return segment_idx[length > 0], position[length > 0], length[length > 0]

    def _phases(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the levels at which queues are exhausted and the total credit at each level."""
        levels = np.sort(np.append(self.totals / self.quanta, 0))
        credits = np.minimum(levels[:, None] * self.quanta, self.totals).sum(axis=1)
        credits, unique_idx = np.unique(credits, return_index=True)
        return levels[unique_idx], credits


def _interpolate(x: np.ndarray, xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Compute `np.interp` with unfused operations so rounding is identical on every executor."""
    left = np.clip(np.searchsorted(xs, x, "right") - 1, 0, len(xs) - 2)
    slopes = np.diff(ys) / np.diff(xs)
    return ys[left] + (np.minimum(x, xs[-1]) - xs[left]) * slopes[left]


def _find_large_sources(docs: DataFrame, min_share: float) -> list[str]:
    """Return the sources with at least `min_share` of the text (at most `1 / min_share` of them)."""
    size = F.sum(coalesce(octet_length("text"), lit(0)) + 1).alias("size")
    sizes = materialize(
        docs.groupBy(col("source").cast("string").alias("source")).agg(size)
    )
    min_size = sizes.select(F.sum("size") * min_share).scalar()
    large_sources = sizes.where(
        col("source").isNotNull() & (col("size") >= min_size)
    ).collect()
    return [
        row.source
        for row in sorted(large_sources, key=lambda row: (-row.size, row.source))
    ]


def _passthrough_ddl(docs: DataFrame) -> str:
    return docs.select("doc_id", "source").schema.toNullable().toDDL()


def _tokenize_and_enqueue(
    docs: DataFrame, sources: list[str], encoder: Encoder, end_id: int, id_type: str
) -> DataFrame:
    """Tokenize each document and assign its queue, run and offset within the run (`place`)."""
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(encoder)
    queue_count = len(sources) + 1

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        queue_sizes = np.zeros(queue_count, np.int64)
        # `spark_partition_id` would be 0 in every task for a DataFrame built from local rows.
        first_run = np.int64(TaskContext.get().partitionId()) * queue_count
        for rows in (
            batch[part] for batch in batches for part in iter_slices(batch["text"])
        ):
            ids = encoder_broadcast.value.encode(rows["text"]).append(end_id)
            queues = rows["queue"].to_numpy()
            offsets = np.empty(len(ids), np.int64)
            for queue in np.unique(queues):
                lengths = ids.lengths[queues == queue]
                offsets[queues == queue] = (
                    queue_sizes[queue] + np.cumsum(lengths) - lengths
                )
                queue_sizes[queue] += lengths.sum()
            serialized_ids = RaggedArray(
                ids.values.astype(id_type), ids.offsets
            ).to_binary()
            runs = first_run + queues
            yield *rows.drop_columns(
                "text"
            ).columns, runs, offsets, ids.lengths, serialized_ids

    queue_map = create_map(
        *(lit(part) for i, name in enumerate(sources) for part in (name, i))
    )
    dedicated_queue = queue_map.cast("map<string, int>")[col("source").cast("string")]
    queue = coalesce(dedicated_queue, lit(len(sources)))
    input_df = docs.select(
        "doc_id", "source", queue.alias("queue"), whole_text().alias("text")
    )
    added_ddl = "queue int, run bigint, place bigint, doc_tokens bigint, ids binary"
    return map_batches(
        input_df, f"{_passthrough_ddl(docs)}, {added_ddl}", tokenize_partition
    )


def _interleave_pooled_sources(pooled: DataFrame) -> DataFrame:
    """Return each document's pooled-queue segments as `firsts` and `lengths`, keyed by `place`.

    A source's quantum is proportional to its token count, so turns are ordered by the fraction of
    the source already emitted. Each source starts with a different fraction of a turn as credit.
    Without this jitter, all sources of the same size would be due at once and delay the others.
    """
    # Encode as JSON so that a null source is a regular join key.
    source_key = to_json(array(col("source").cast("string"))).alias("source")
    with temporary_tables(pooled.sparkSession) as persist_result:
        docs = materialize(pooled.select(source_key, "place", "doc_tokens"))
        totals = materialize(
            docs.groupBy("source").agg(F.sum("doc_tokens").alias("total"))
        )
        with_doc_ends = with_running_sums(
            skew_join(docs, totals, "source"),
            ["place"],
            ["source"],
            doc_end="doc_tokens",
        ).repartition(get_shuffle_partitions(pooled.sparkSession), "place")

        start = expr("doc_end - doc_tokens")
        end = col("doc_end")
        turn = col("turn")
        turns = sequence(start - start % MIN_QUANTUM, end - 1, lit(MIN_QUANTUM))
        jitter = pmod(xxhash64("source"), lit(1 << 20)) / (1 << 20)
        credit = turn + jitter * least(lit(MIN_QUANTUM), col("total") - turn)
        segments = with_doc_ends.withColumn("turn", explode(turns)).select(
            (credit / col("total")).alias("due"),
            "place",
            (least(turn + MIN_QUANTUM, end) - greatest(turn, start)).alias("length"),
        )
        scheduled = with_running_sums(segments, ["due", "place"], through="length")
        sorted_segments = expr(
            "sort_array(collect_list(struct(through - length AS first, length))) AS own"
        )
        segments_by_doc = scheduled.groupBy("place").agg(sorted_segments)
        return persist_result(
            segments_by_doc.selectExpr(
                "place", "own.first AS firsts", "own.length AS lengths"
            )
        )


def _split_into_windows(
    docs: DataFrame, scheduler: DeficitRoundRobin, window: int, id_type: str
) -> DataFrame:
    def split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in (
            batch[part] for batch in batches for part in iter_slices(batch["ids"])
        ):
            ids = RaggedArray.of_bytes(rows["ids"], id_type)
            starts = RaggedArray.of_lists(rows["firsts"])
            lengths = RaggedArray.of_lists(rows["lengths"])
            segment_docs = starts.owners()
            queues = rows["queue"].to_numpy()[segment_docs]
            segment_idx, position, length = scheduler.turns(
                queues, starts.values, lengths.values
            )
            doc_idx = segment_docs[segment_idx]

            spans = (position + length - 1) // window - position // window + 1
            sequence_id = concat_ranges(position // window, spans)
            doc_idx = np.repeat(doc_idx, spans)
            offset = np.maximum(np.repeat(position, spans) - sequence_id * window, 0)
            end = np.minimum(
                np.repeat(position + length, spans) - sequence_id * window, window
            )
            # Chunks cover their documents contiguously and in order, so only the boundaries change.
            chunks = RaggedArray.of_lengths(ids.values.astype("<u4"), end - offset)
            start = chunks.starts - ids.starts[doc_idx]
            doc_metadata = rows.select(["doc_id", "source", "doc_tokens"]).take(doc_idx)
            yield *doc_metadata.columns, start, chunks.lengths, sequence_id, offset, chunks.to_binary()

    added_ddl = (
        "start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"
    )
    return map_batches(
        docs,
        f"{_passthrough_ddl(docs)}, doc_tokens bigint, {added_ddl}",
        split_into_chunks,
    )
