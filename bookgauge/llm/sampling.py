"""Deterministic, size-limited sampling for fitting small models."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from bookgauge.llm.workers import whole_text

# A column with more distinct values than this is not considered categorical.
MAX_LABELS = 1000

_HASH_RANGE = 1 << 62


@dataclass(frozen=True)
class Stratum:
    """The sampled values for one label, and that label's approximate population size."""

    values: list
    population: int


def sample_by_label(
    df: DataFrame, label: Column, key: Column, value: Column, limit: int
) -> dict[Any, Stratum]:
    """Sample `value` from up to `limit` rows per non-null label, deduplicated by `key`.

    Rows with the smallest key hashes are selected, in hash order. The sample is therefore
    independent of partitioning, and heavily duplicated rows are no more likely to be selected.
    """
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    hashed = df.select(
        label.alias("label"), key_hash.alias("draw"), value.alias("value")
    )
    counts = (
        hashed.dropna(subset="label")
        .groupBy("label")
        .agg(approx_count_distinct("draw"))
    )
    sizes = dict(counts.take(MAX_LABELS + 1))
    if len(sizes) > MAX_LABELS:
        raise ValueError(f"cannot learn more than {MAX_LABELS} distinct labels")
    if not sizes:
        return {}

    # Prefilter to a small multiple of the limit so that only a few rows are shuffled and ranked.
    map_args = (
        arg for name, size in sizes.items() for arg in (name, (2 * limit + 50) / size)
    )
    fraction = create_map(*map(lit, map_args))[col("label")]
    candidates = hashed.where(col("draw") / _HASH_RANGE < fraction).groupBy(
        "label", "draw"
    )
    rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    ranked = candidates.agg(F.min("value").alias("value")).withColumn("rank", rank)
    strata = {name: Stratum([], sizes[name]) for name in sorted(sizes)}
    for row in sorted(
        ranked.where(col("rank") <= limit).collect(), key=lambda row: row.draw
    ):
        strata[row.label].values.append(row.value)
    return strata


def sample(df: DataFrame, key: Column, value: Column, limit: int) -> list:
    """Sample `value` from up to `limit` rows, deduplicated by `key`."""
    strata = sample_by_label(df, lit(""), key, value, limit)
    return strata[""].values if strata else []


def sample_excerpt(max_chars: int) -> Column:
    """Return a substring of up to `max_chars` characters, at an offset set by the text's hash."""
    text = whole_text()
    num_offsets = greatest(length(text) - max_chars + 1, lit(1))
    return substring(text, (pmod(F.hash(text), num_offsets) + 1), lit(max_chars))
