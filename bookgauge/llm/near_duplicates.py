"""Cluster near-duplicate documents as connected components of a shingle similarity graph.

Identical shingle sets are deduplicated first. Chosen Path hashing over MinHash signatures generates
candidate groups of distinct sets, edges are verified on the full sets, and Spark computes the
components. Only candidate texts are shuffled, and no step enumerates all pairs in a cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from bookgauge.llm.chosen_paths import candidate_groups, encode_signatures
from bookgauge.llm.prefilter import flag_possible_matches
from bookgauge.llm.set_links import find_verified_edges
from bookgauge.llm.shingles import minhash_signatures, shingle_sets
from bookgauge.llm.workers import Columns, add_text_derived_columns
from bookgauge.operators.components import connected_components
from bookgauge.operators.joins import skew_join
from bookgauge.sources.scratch import materialize, temporary_tables


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their `width`-word shingles reaches `threshold`.

    `recall` is the probability of finding a worst-case pair: one at the threshold, in the deepest
    node. `leaf_size` is the maximum number of sets in a node that is compared, and `block_sets` is
    the approximate maximum in one exact comparison.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    leaf_size: int = 128
    block_sets: int = 128

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and a threshold lies above 0 and up to 1"
            )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, cluster `component_id` and `kept` flag.

    `component_id` is the smallest id in the cluster, and `kept` is true for rows with that id. A
    null text or one without words has an empty shingle set and matches nothing. Rows that share an
    id are clustered independently by their text. `component_id` is null only if all ids in the
    cluster are null. Other columns are ignored, and empty input gives an empty result.
    """
    component_id = coalesce("leader.doc_id", "identity.doc_id")
    return _assign_representatives(docs, config).select(
        "identity.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("identity.doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, unchanged and only once if repeated.

    Rows without words belong to no cluster and are all kept.
    """
    clustered = _assign_representatives(docs, config).dropna(subset="leader")
    key_counts = clustered.groupBy(
        "identity", expr("identity = leader AS leads")
    ).count()
    duplicate_keys = materialize(
        key_counts.where("NOT leads OR count > 1").drop("count")
    )

    keyed = docs.select(struct("*").alias("row"), _row_key())
    flagged = flag_possible_matches(keyed, duplicate_keys, "identity")
    candidates = skew_join(
        materialize(flagged.where("possible")), duplicate_keys, "identity", "left"
    )
    candidates = materialize(candidates.where("leads IS NOT FALSE"))
    parts = (
        flagged.where("NOT possible"),
        candidates.where("leads IS NULL"),
        candidates.where("leads").dropDuplicates(["identity"]),
    )
    non_candidates, false_positives, deduplicated = (
        part.select("row.*") for part in parts
    )
    return non_candidates.union(false_positives).union(deduplicated)


def _row_key() -> Column:
    """Build a key that distinguishes rows sharing an id by text. It sorts by id, nulls last."""
    fields = (
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    return struct(*fields).alias("identity")


def _assign_representatives(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `identity`, `n_shingles` and cluster `leader` (null for singletons)."""
    width, threshold = config.width, config.threshold

    def compute_sketches(texts: pa.Array) -> Columns:
        sets = shingle_sets(texts, width)
        fingerprints = [xxh3_128_digest(shingles) for shingles in sets.rows()]
        return sets.lengths, fingerprints, encode_signatures(minhash_signatures(sets))

    texts = docs.select(_row_key(), "text")
    schema = "n_shingles bigint, fingerprint binary, signature binary"
    with temporary_tables(docs.sparkSession) as persist_result:
        sketches = materialize(
            add_text_derived_columns(texts, schema, compute_sketches).drop("text")
        )
        sets = materialize(_deduplicate_shingle_sets(sketches))
        groups = candidate_groups(sets, threshold, config.recall, config.leaf_size)
        grouped = groups.repartition("set_id").groupBy("group", "set_id")
        leaves = grouped.agg(F.sum("leaves").alias("leaves"))
        candidates = materialize(
            leaves.join(sets.drop("signature", "copies"), "set_id")
        )
        prefiltered = (
            flag_possible_matches(texts, candidates, "identity")
            .where("possible")
            .drop("possible")
        )
        # Cast the join key to the stored table's type so deduplication and join share one shuffle.
        key_type = candidates.schema["identity"].dataType
        prefiltered = prefiltered.withColumn("identity", col("identity").cast(key_type))
        members = materialize(
            prefiltered.dropDuplicates(["identity"]).join(candidates, "identity")
        )
        edges = find_verified_edges(members, width, threshold, config.block_sets)

        components = connected_components(edges).withColumnRenamed("node", "set_id")
        clustered = materialize(candidates.join(components, "set_id"))
        component_leaders = clustered.groupBy("component").agg(
            F.min("identity").alias("leader")
        )
        near_dups = skew_join(clustered, component_leaders, "component").select(
            "fingerprint", "leader"
        )
        exact_dups = sets.where("copies > 1").select("fingerprint", "identity")
        leaders = (
            near_dups.union(exact_dups)
            .groupBy("fingerprint")
            .agg(F.min("leader").alias("leader"))
        )
        assigned = skew_join(sketches.drop("signature"), leaders, "fingerprint", "left")
        return persist_result(assigned.drop("fingerprint"))


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its `set_id`, `copies` and smallest `identity`."""
    sets = (
        sketches.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("identity").alias("identity"),
            count("*").alias("copies"),
            first("n_shingles").alias("n_shingles"),
            first("signature").alias("signature"),
        )
    )
    return sets.withColumn("set_id", monotonically_increasing_id())
