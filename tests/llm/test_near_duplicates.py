"""Tests comparing near-duplicate clustering with a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from bookgauge.llm import chosen_paths, near_duplicates
from bookgauge.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from bookgauge.llm.queries import chosen_path_duplicates
from bookgauge.llm.ragged import RaggedArray
from bookgauge.llm.set_links import intersection_sizes
from bookgauge.llm.shingles import minhash_signatures, shingle_sets
from bookgauge.sources.scratch import materialize
from tests.compare import assert_same_rows, plan_of
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
    tokenize_words,
)
from tests.rows import table


def get_shingles(text, width):
    words = tokenize_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def cluster_brute_force(docs, width, threshold):
    rows = docs.select("doc_id", "text").collect()
    min_jaccard = Fraction(threshold)
    sets, clusters = [get_shingles(row.text, width) for row in rows], list(
        range(len(rows))
    )
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if (
            overlap
            and Fraction(overlap, len(left) + len(right) - overlap) >= min_jaccard
        ):
            clusters = [
                clusters[i] if cluster == clusters[j] else cluster
                for cluster in clusters
            ]
    canonical_ids = {}
    for doc_id, cluster in sorted(
        (r.doc_id, c) for r, c in zip(rows, clusters) if r.doc_id is not None
    ):
        canonical_ids.setdefault(cluster, doc_id)
    return [
        (
            row.doc_id,
            len(shingles),
            canonical_ids.get(cluster),
            row.doc_id == canonical_ids.get(cluster),
        )
        for row, shingles, cluster in zip(rows, sets, clusters)
    ]


def apply_random_edits(words, num_edits, rng):
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"new{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


@pytest.mark.parametrize("width", [1, 3, 5])
def test_hashed_shingles_preserve_set_and_intersection_sizes(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "A b",
        "a  B",
        "a b c",
        EDGE_CASE_TEXTS[-1][:90_000],
    ]
    hashed_sets = shingle_sets(pa.array(texts), width)
    exact_sets = [get_shingles(text, width) for text in texts]
    assert hashed_sets.lengths.tolist() == list(map(len, exact_sets))
    overlaps = intersection_sizes(hashed_sets)
    for i, j in combinations(range(len(texts)), 2):
        assert overlaps[i, j] == overlaps[j, i] == len(exact_sets[i] & exact_sets[j])


@pytest.mark.parametrize("threshold", [0.8, 0.85])
def test_trees_meet_recall_target_for_pairs_at_threshold(threshold):
    rng = np.random.default_rng(0)
    num_pairs = 2000
    offset = round(100 * (1 - threshold))
    union = rng.integers(1 << 63, size=(num_pairs, 200), dtype=np.uint64)
    num_trees = chosen_paths.trees_for_recall(threshold, 8, 0.95)
    hashes = rng.integers(-(1 << 63), 1 << 63, num_pairs * num_trees)
    roots = RaggedArray.of_lengths(hashes, np.full(num_pairs, num_trees))

    def get_leaf_nodes(shingles):
        sets = RaggedArray.of_lengths(
            shingles.ravel(), np.full(num_pairs, shingles.shape[1])
        )
        return map(
            set,
            chosen_paths.descend_tree(
                roots, minhash_signatures(sets), threshold, 8
            ).rows(),
        )

    def compute_collision_rate(left, right):
        return np.mean(
            [bool(a & b) for a, b in zip(get_leaf_nodes(left), get_leaf_nodes(right))]
        )

    assert compute_collision_rate(union[:, offset:], union[:, :-offset]) >= 0.935
    assert compute_collision_rate(union[:, 70:], union[:, :-70]) < 0.02


def test_node_sizes_are_computed_in_one_shuffle(at_scale):
    members_df = at_scale.range(600).selectExpr("id % 300 AS node", "id AS set_id")
    result_df = chosen_paths._with_node_sizes(members_df)
    assert plan_of(result_df).count("Exchange") == 1
    assert_same_rows(result_df, [(i % 300, i, 2, i % 300) for i in range(600)])


def test_skewed_node_is_spread_across_partitions(at_scale):
    members_df = at_scale.range(0, 600, 1, 6).selectExpr(
        "least(id, 100) AS node", "id AS set_id"
    )
    result_df = chosen_paths._with_node_sizes(members_df)
    singleton_rows = [(i, i, 1, i) for i in range(100)]
    skewed_rows = [(100, i, 500, 100) for i in range(100, 600)]
    assert_same_rows(result_df, singleton_rows + skewed_rows)
    node_partition_counts = Counter(
        result_df.selectExpr("node", "spark_partition_id()").collect()
    )
    assert max(node_partition_counts.values()) <= 100


def test_leaves_with_identical_members_are_compared_once(at_scale):
    signatures = minhash_signatures(
        shingle_sets(pa.array([prose("a"), prose("a"), prose("b")]), 3)
    )
    signature_table = pa.table(
        {"set_id": [0, 1, 2], "signature": chosen_paths.encode_signatures(signatures)}
    )
    leaves = [(0, 1), (1, 0), (0, 1), (0, 1, 2), (1, 2)]
    rows = [(node, set_id) for node, leaf in enumerate(leaves) for set_id in leaf]
    members_df = table(at_scale, "node bigint, set_id bigint", rows)
    result_df = chosen_paths._compare_leaves(
        members_df, at_scale.createDataFrame(signature_table), 0.85
    )
    assert_same_rows(result_df, [(0, 0, 3), (0, 1, 3), (0, 0, 1), (0, 1, 1)])


def test_branching_shuffles_only_signatures_in_oversized_nodes(at_scale, monkeypatch):
    texts = [prose("crowd")] * 4 + [prose(i) for i in range(40)]
    signatures = chosen_paths.encode_signatures(
        minhash_signatures(shingle_sets(pa.array(texts), 3))
    )
    sets_df = at_scale.createDataFrame(
        pa.table({"set_id": range(44), "signature": signatures})
    )
    plans = []
    original_descend_all = chosen_paths._descend_all

    def descend_all_spy(branching_df, *args):
        plans.append(plan_of(branching_df))
        return original_descend_all(branching_df, *args)

    monkeypatch.setattr(chosen_paths, "_descend_all", descend_all_spy)
    groups_df = chosen_paths.candidate_groups(sets_df, 0.85, 0.99, leaf_size=2)
    assert_same_rows(
        groups_df.select("group", "set_id").distinct(), [(0, i) for i in range(4)]
    )
    stages = plans[1].split("Exchange hashpartitioning")
    assert any(stage.startswith("(set_id") and "_bits" in stage for stage in stages)


def test_candidate_texts_are_fetched_in_one_shuffle(at_scale, odd_dir, monkeypatch):
    plans = []

    def materialize_spy(df):
        if "text" in df.columns:
            plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(near_duplicates, "materialize", materialize_spy)
    docs = at_scale.read.parquet(f"{odd_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs = docs.union(docs.selectExpr("doc_id", "concat(text, ' more')"))
    assert_same_rows(cluster_near_duplicates(docs), cluster_brute_force(docs, 5, "0.8"))
    (plan,) = plans
    # Expect one shuffle for the texts and one for the table of candidate keys.
    assert (
        sum("Exchange" in line and "identity" in line for line in plan.splitlines())
        == 2
    )


def test_query_matches_brute_force_clusters(spark, sample_dir, sample_docs):
    expected = cluster_brute_force(sample_docs, 3, "0.85")
    assert_same_rows(chosen_path_duplicates(spark, sample_dir), expected)


def test_large_cluster_chain_and_threshold_boundary_with_small_leaves_and_blocks(
    at_scale,
):
    rng = Random(0)
    unique_words = [f"w{i}" for i in range(102)]
    large_cluster = [
        apply_random_edits(tokenize_words(prose("crowd")), rng.randint(0, 4), rng)
        for _ in range(150)
    ]
    large_cluster += [
        apply_random_edits(rng.choice(large_cluster), 2, rng) for _ in range(40)
    ]
    chain = [tokenize_words(prose("chain"))]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    shared_prefix = [
        tokenize_words(prose("passage", 70) + " " + prose(i, 30)) for i in range(60)
    ]
    boundary = [unique_words, unique_words[:87], unique_words[16:]]
    docs = documents(
        at_scale, map(" ".join, boundary + large_cluster + chain + shared_prefix)
    ).repartition(3)

    expected = cluster_brute_force(docs, 3, "0.85")
    assert sorted(expected)[:3] == [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 84, 2, True),
    ]
    assert max(Counter(row[2] for row in expected).values()) > 100
    result_df = cluster_near_duplicates(
        docs, SimilarityConfig(3, 0.85, 0.9999, leaf_size=8, block_sets=16)
    )
    assert_same_rows(result_df, expected)


def test_clusters_all_edge_case_rows(odd_docs):
    result_df = cluster_near_duplicates(
        add_conflicting_columns(odd_docs, "identity leader kept n_shingles set_id")
    )
    assert_same_rows(result_df, cluster_brute_force(odd_docs, 5, "0.8"))


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    text, other_text = prose("text"), prose("other")
    expected = [
        (2, text),
        (5, other_text),
        (6, None),
        (6, None),
        (7, ""),
        (8, prose("alone")),
    ]
    duplicates = [
        (3, text.upper()),
        (None, text),
        (4, text + " more"),
        (5, other_text),
        (8, other_text),
    ]
    docs = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, duplicates + expected),
        "row possible leads identity",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_has_no_clusters_and_zero_threshold_raises(no_docs):
    assert cluster_near_duplicates(no_docs).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
