"""Distributed training and evaluation of a character network on a table of labelled snippets.

The table must have the non-null columns `before`, `value`, `after` and `positive`.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, length, lit, pmod, xxhash64

from bookgauge.llm.char_network import CharNetwork, Snippet, fine_tune_network
from bookgauge.llm.words import to_python_strings
from bookgauge.llm.workers import Columns, map_batches, map_groups

# Approximate number of characters a task holds in memory at once. Larger tables get more shards.
SHARD_CHARACTERS = 1 << 18

# Learning rate for each training round. The per-shard networks are averaged after every round.
RATES = (0.01, 0.003)

# Fixed-point scale. Weights are averaged as integers so that summation order does not matter.
FIXED_POINT = 2.0**40

MARGIN_STEP = 1 / 256

Example = tuple[Snippet, bool]


def train_on_table(
    snippets_df: DataFrame, network: CharNetwork, shared_examples: list[Example]
) -> CharNetwork:
    """Fine-tune `network` on all rows. Every shard also trains on `shared_examples`.

    Rows are assigned to shards by hash, so the result does not depend on the input partitioning.
    """
    row_length = sum(length(field) + 1 for field in Snippet._fields)
    row_count, total_chars = snippets_df.agg(count("*"), F.sum(row_length)).first()
    if not row_count:
        return network
    row_hash = xxhash64(*Snippet._fields, "positive")
    num_shards = ceil(total_chars / SHARD_CHARACTERS)
    sharded_df = snippets_df.withColumns(
        {"draw": row_hash, "shard": pmod(row_hash, lit(num_shards))}
    )
    for learning_rate in RATES:
        network = _train_and_average_shards(
            sharded_df, row_count, network, shared_examples, learning_rate
        )
    return network


def compute_margin_histogram(
    snippets_df: DataFrame, network: CharNetwork
) -> list[np.ndarray]:
    """Return a histogram of all rows' margins as arrays of minimum margin, label and count per bin.

    Bins have width `MARGIN_STEP` and the weights bound the margins, so the number of bins does not
    grow with the table.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            (network.margins(_batch_to_snippets(batch)), batch["positive"])
            for batch in batches
        )

    margins_df = map_batches(
        snippets_df, "margin float, positive boolean", score_batches
    )
    by_bin = margins_df.groupBy("positive", floor(col("margin") / MARGIN_STEP))
    histogram = by_bin.agg(
        F.min("margin").alias("least"), count("*").alias("count")
    ).toArrow()
    sorted_histogram = histogram.sort_by(
        [("positive", "ascending"), ("least", "ascending")]
    )
    return [
        sorted_histogram[name].to_numpy() for name in ("least", "positive", "count")
    ]


def _train_and_average_shards(
    sharded_df: DataFrame,
    row_count: int,
    start: CharNetwork,
    shared_examples: list[Example],
    learning_rate: float,
) -> CharNetwork:
    def compute_weighted_delta(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard = pa.concat_batches(list(batches))
        snippets, labels = zip(
            *zip(_batch_to_snippets(shard), shard["positive"].to_pylist()),
            *shared_examples,
        )
        shard_network = fine_tune_network(
            start, snippets, np.array(labels), learning_rate
        )
        delta = np.concatenate(
            [(new - old).ravel() for new, old in zip(shard_network, start)], dtype=float
        )
        delta *= len(shard) / row_count
        yield np.arange(len(delta)), np.rint(delta * FIXED_POINT).astype(np.int64)

    deltas_df = map_groups(
        sharded_df, "shard", "draw", "weight int, change bigint", compute_weighted_delta
    )
    summed_deltas = (
        deltas_df.groupBy("weight").agg(F.sum("change").alias("change")).toArrow()
    )
    mean_delta = (
        summed_deltas.sort_by("weight")["change"].to_numpy() / FIXED_POINT
    ).astype(np.float32)
    layer_deltas = np.split(mean_delta, np.cumsum([layer.size for layer in start[:-1]]))
    return CharNetwork(
        *(
            layer + delta.reshape(layer.shape)
            for layer, delta in zip(start, layer_deltas)
        )
    )


def _batch_to_snippets(batch: pa.RecordBatch) -> list[Snippet]:
    return list(
        map(Snippet, *(to_python_strings(batch[field]) for field in Snippet._fields))
    )
