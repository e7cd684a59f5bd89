"""Chosen Path candidate generation for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

All sets start at the root of each of several trees. A node samples 1 / threshold MinHash positions
on average and, for each, routes every set to the child keyed by its token at that position. A pair
at the threshold therefore shares one child on average, while less similar pairs soon separate.
Nodes are split until they are small, then their members are compared exhaustively.

The sampled positions are derived from the node's hash, so each set descends independently and Spark
only computes node sizes. Near-duplicates never separate, so splitting stops at a depth sufficient
to separate all other sets. The remaining dense nodes are emitted without further splitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from bookgauge.llm.prefilter import flag_possible_matches
from bookgauge.llm.ragged import RaggedArray, concat_ranges, splitmix64
from bookgauge.llm.shingles import MINHASH_PERMUTATIONS
from bookgauge.llm.workers import Columns, map_batches
from bookgauge.operators.joins import fits_broadcast, find_hot_keys, skew_join
from bookgauge.operators.tables import append
from bookgauge.sources.scratch import materialize

# Number of levels to descend before node sizes are first computed. The stride doubles each round.
FIRST_STRIDE = 4

# Number of standard deviations by which a pair's token match rate may fall below the threshold.
SKETCH_DEVIATIONS = 4.5


def encode_signatures(tokens: np.ndarray) -> pa.Array:
    """Encode each row of tokens as bytes. The low bytes come first and double as a shorter sketch."""
    byte_planes = np.concatenate([tokens & 0xFF, tokens >> 8], axis=1).astype(np.uint8)
    return RaggedArray.of_lengths(
        byte_planes.ravel(), np.full(len(byte_planes), 2 * MINHASH_PERMUTATIONS)
    ).to_binary()


def trees_for_recall(threshold: float, depth: int, recall: float) -> int:
    """Return the number of trees needed to reach `recall` at `depth` for pairs at the threshold.

    A pair's shared nodes form a branching process, whose extinction probability is averaged over
    the number of tokens that the pair matches on. Recall is much higher for more similar pairs,
    and for the many pairs that reach a small node earlier.
    """
    match_counts = np.arange(MINHASH_PERMUTATIONS + 1)
    binomial_coeffs = np.array(
        [
            float(comb(MINHASH_PERMUTATIONS, count))
            for count in range(MINHASH_PERMUTATIONS + 1)
        ]
    )
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (MINHASH_PERMUTATIONS - match_counts)
    )
    min_children, extra_child_prob = divmod(1 / threshold, 1)
    extinction_prob = np.zeros(MINHASH_PERMUTATIONS + 1)
    for _ in range(depth):
        branch_miss_prob = 1 - match_counts / MINHASH_PERMUTATIONS * (
            1 - extinction_prob
        )
        extinction_prob = branch_miss_prob**min_children * (
            1 - extra_child_prob + extra_child_prob * branch_miss_prob
        )
    for num_trees in range(1, 1000):
        if match_pmf @ extinction_prob**num_trees <= 1 - recall:
            return num_trees
    raise ValueError(
        f"a recall of {recall} is out of reach at a similarity of {threshold}"
    )


def descend_tree(
    nodes: RaggedArray, tokens: np.ndarray, threshold: float, levels: int
) -> RaggedArray:
    """Return the nodes that each set reaches after descending `levels` from its current nodes."""
    set_indices = nodes.owners()
    paths = nodes.values.view(np.uint64)
    for _ in range(levels):
        child_counts = (1 / threshold + (paths >> 40) / 2.0**24).astype(np.int64)
        branch_ids = concat_ranges(np.ones(len(paths), np.int64), child_counts).view(
            np.uint64
        )
        set_indices = np.repeat(set_indices, child_counts)
        branch_hashes = np.repeat(paths, child_counts)
        branch_hashes = splitmix64(branch_hashes + branch_ids)
        paths = splitmix64(
            branch_hashes ^ tokens[set_indices, branch_hashes % MINHASH_PERMUTATIONS]
        )
    return RaggedArray.of_lengths(
        paths.view(np.int64), np.bincount(set_indices, minlength=len(nodes))
    )


def candidate_groups(
    sets_df: DataFrame, threshold: float, recall: float, leaf_size: int
) -> DataFrame:
    """Group sets (`set_id`, `signature`) so that each similar pair is likely to share a group.

    Summing `leaves` by `group` and `set_id` gives the number of the group's leaves containing the
    set. Leaves with the same minimum set id are merged into one group so they are verified once.
    """
    # Each level halves a node's size unless its sets share most of their shingles.
    depth = max(ceil(log2(max(sets_df.count() / leaf_size, 1))), FIRST_STRIDE)
    num_trees = trees_for_recall(threshold, depth, recall)
    roots = (
        splitmix64(np.arange(1, num_trees + 1, dtype=np.uint64)).view(np.int64).tolist()
    )
    signatures_df = sets_df.select("set_id", "signature")

    leaf_dfs = []
    frontier_df = signatures_df.withColumn("nodes", lit(roots))
    stride = FIRST_STRIDE
    while depth > 0:
        members_df = materialize(
            _descend_all(frontier_df, threshold, min(stride, depth))
        )
        sized_df = materialize(_with_node_sizes(members_df).where("size > 1"))
        leaf_dfs.append(
            sized_df.where(col("size") <= leaf_size).select("node", "set_id")
        )
        oversized_df = sized_df.where(col("size") > leaf_size)
        if oversized_df.isEmpty():
            break
        open_nodes_df = oversized_df.groupBy("set_id").agg(
            collect_list("node").alias("nodes")
        )
        prefiltered_df = (
            flag_possible_matches(signatures_df, oversized_df, "set_id")
            .where("possible")
            .drop("possible")
        )
        frontier_df = open_nodes_df.join(prefiltered_df, "set_id")
        depth = depth - stride
        stride = 2 * stride

    components_df = _compare_leaves(append(*leaf_dfs), signatures_df, threshold)
    # Merge a cluster's dense nodes, and the leaves that split off from them, into one group.
    group_lookup_df = materialize(
        oversized_df.groupBy("set_id").agg(F.min("least")).toDF("least", "home")
    )
    hot_keys = (
        [] if fits_broadcast(group_lookup_df) else find_hot_keys(oversized_df, "least")
    )
    leaves_df = components_df.union(
        oversized_df.selectExpr("least", "set_id", "1L AS leaves")
    )
    joined_df = skew_join(leaves_df, group_lookup_df, "least", "left", hot_keys)
    return joined_df.select(
        coalesce("home", "least").alias("group"), "set_id", "leaves"
    )


def connected_components(
    num_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each vertex with the smallest index in its component, locally within one task."""
    labels = np.arange(num_vertices)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels


def _descend_all(branching: DataFrame, threshold: float, levels: int) -> DataFrame:
    def assign_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            byte_planes = RaggedArray.of_bytes(batch["signature"]).values.reshape(
                -1, 2, MINHASH_PERMUTATIONS
            )
            tokens = byte_planes[:, 0] | byte_planes[:, 1].astype(np.uint16) << 8
            nodes = descend_tree(
                RaggedArray.of_lists(batch["nodes"]), tokens, threshold, levels
            )
            yield nodes.values, np.repeat(batch["set_id"].to_numpy(), nodes.lengths)

    return map_batches(branching, "node bigint, set_id bigint", assign_nodes)


def _with_node_sizes(members_df: DataFrame) -> DataFrame:
    """Add the `size` and minimum set id (`least`) of each member's node, in a single shuffle.

    Hot nodes are aggregated separately and broadcast to avoid skew. There are at most about two
    per partition, regardless of the number of sets.
    """
    aggregates = {"size": F.count("*"), "least": F.min("set_id")}
    is_hot = xxhash64("node").isin(find_hot_keys(members_df, "node"))
    hot_df = members_df.where(is_hot)
    node_window = Window.partitionBy("node")
    hot_stats_df = hot_df.groupBy("node").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    window_columns = {name: agg.over(node_window) for name, agg in aggregates.items()}
    sized_df = members_df.where(~is_hot).withColumns(window_columns)
    return sized_df.unionByName(hot_df.join(broadcast(hot_stats_df), "node"))


def _deduplicate_leaves(members_df: DataFrame) -> DataFrame:
    """Keep one node per distinct member list, counted in `leaves`; most trees repeat similar sets."""
    sorted_ids = sort_array(collect_list("set_id")).alias("ids")
    leaves_df = members_df.repartition("node").groupBy("node").agg(sorted_ids)
    distinct_df = leaves_df.groupBy("ids").agg(
        F.min("node").alias("node"), F.count("*").alias("leaves")
    )
    return distinct_df.select("node", "leaves", explode("ids").alias("set_id"))


def _compare_leaves(
    members_df: DataFrame, signatures_df: DataFrame, threshold: float
) -> DataFrame:
    """Compare sketches pairwise within each leaf and split it into components of candidate matches.

    Returns one row per member rather than per pair, with the component's minimum set id (`least`)
    and the number of identical `leaves` that it represents. Singleton components are dropped.
    """
    stddev = sqrt(threshold * (1 - threshold) * MINHASH_PERMUTATIONS)
    min_matches = threshold * MINHASH_PERMUTATIONS - SKETCH_DEVIATIONS * stddev

    def find_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            ids, sketches = batch["members"].flatten().flatten()
            leaves = RaggedArray.of_lengths(
                ids.to_numpy(), batch["members"].value_lengths().to_numpy()
            )
            sketches = RaggedArray.of_bytes(sketches).values.reshape(
                -1, MINHASH_PERMUTATIONS
            )
            labels = _similar_components(leaves, sketches, min_matches)
            has_match = np.bincount(labels)[labels] > 1
            leaf_counts = batch["leaves"].to_numpy()[leaves.owners()[has_match]]
            yield leaves.values[labels[has_match]], leaves.values[
                has_match
            ], leaf_counts

    sketches_df = signatures_df.select(
        "set_id", substring("signature", 1, MINHASH_PERMUTATIONS).alias("sketch")
    )
    sorted_members = sort_array(collect_list(struct("set_id", "sketch"))).alias(
        "members"
    )
    distinct_df = _deduplicate_leaves(members_df).join(sketches_df, "set_id")
    leaves_df = (
        distinct_df.repartition("node").groupBy("node", "leaves").agg(sorted_members)
    )
    return map_batches(
        leaves_df.drop("node"),
        "least bigint, set_id bigint, leaves bigint",
        find_components,
    )


def _similar_components(
    leaves: RaggedArray, sketches: np.ndarray, min_matches: float
) -> np.ndarray:
    """Label components of similar members, comparing one offset at a time across all leaves."""
    labels = members = np.arange(len(sketches))
    leaf_ends = np.repeat(leaves.offsets[1:], leaves.lengths)
    for offset in range(1, leaves.lengths.max()):
        members = members[members + offset < leaf_ends[members]]
        unmerged = members[labels[members] != labels[members + offset]]
        match_counts = np.count_nonzero(
            sketches[unmerged] == sketches[unmerged + offset], axis=1
        )
        similar = unmerged[match_counts >= min_matches]
        if len(similar):
            labels = connected_components(
                len(labels), labels[similar], labels[similar + offset]
            )[labels]
    return labels
