"""Prefix filtering: bucket a group of sets by their rarest shingles without losing a similar pair.

Pages that share a long passage land in one group even though few of them are similar. Rank each
set's shingles from most to least frequent in its group. If two sets share k shingles, the rarest
of those has rank k or higher in both. At similarity t, k is at least t times the size of either
set, and 2t / (1 + t) times the size of the smaller (Xiao, Wang, Lin and Yu, 2008). Only sets that
share a shingle within these rank bounds (their prefixes) need to be compared, so the common passage
generates no candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, row_number, xxhash64

from bookgauge.llm.shingles import shingle_sets
from bookgauge.llm.workers import Columns, map_batches, iter_slices, whole_text
from bookgauge.operators.joins import skew_join
from bookgauge.sources.scratch import materialize


def assign_candidate_buckets(
    members: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Assign each member (`group`, `set_id`, `text`) to its candidate buckets (`circle`).

    Any two similar sets in a group share a bucket in which at least one has `is_inner` set, meaning
    that it was assigned through the shorter 2t / (1 + t) prefix. Prefix shingles with the same
    minimum inner `set_id` map to one bucket, so near-duplicates are compared once rather than once
    per shingle.
    """
    prefixes = materialize(_select_prefix_shingles(members, width, threshold))
    min_set_ids = (
        prefixes.where("is_inner")
        .groupBy("shingle")
        .agg(F.min("set_id").alias("least"))
    )
    joined = skew_join(prefixes, materialize(min_set_ids), "shingle")
    bucket_id = xxhash64("group", "least").alias("circle")
    assignments = joined.groupBy("group", "set_id", "n_shingles", bucket_id)
    return assignments.agg(F.max("is_inner").alias("is_inner"))


def _select_prefix_shingles(
    members: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each set's prefix shingles, flagging those in the shorter prefix as `is_inner`.

    Shingles unique to one set are not ranked, since they would rank last and produce no candidates.
    """
    occurrences = materialize(_explode_shingles(members, width))
    counts = occurrences.groupBy("shingle").agg(count("*").alias("holders"))
    shared = skew_join(occurrences, materialize(counts.where("holders > 1")), "shingle")
    frequency_window = Window.partitionBy("group", "set_id").orderBy(
        desc("holders"), "shingle"
    )
    ranked = shared.withColumn(
        "rank", row_number().over(frequency_window).cast("bigint")
    )
    in_prefix, is_inner = (
        col("rank") * min_overlap.denominator
        >= col("n_shingles") * min_overlap.numerator
        for min_overlap in (threshold, 2 * threshold / (1 + threshold))
    )
    return (
        ranked.where(in_prefix).withColumn("is_inner", is_inner).drop("holders", "rank")
    )


def _explode_shingles(members: DataFrame, width: int) -> DataFrame:
    """Return one row per member and shingle, with shingle hashes salted by group."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            sets = shingle_sets(chunk["text"], width)
            yield chunk["group"], chunk["set_id"], sets.lengths, sets.to_lists().view(
                int64_list_type
            )

    int64_list_type = pa.list_(pa.int64())
    texts = members.select("group", "set_id", whole_text().alias("text"))
    schema = "group bigint, set_id bigint, n_shingles bigint, shingle array<bigint>"
    exploded = map_batches(texts, schema, compute_shingles).withColumn(
        "shingle", explode("shingle")
    )
    return exploded.withColumn("shingle", xxhash64("group", "shingle"))
