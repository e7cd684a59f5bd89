"""Tests for exact similarity edges in one large group. Most synthetic pages share only a common passage."""

import re
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from bookgauge.llm import set_links
from bookgauge.llm.chosen_paths import connected_components
from bookgauge.llm.rare_shingles import assign_candidate_buckets
from bookgauge.sources.scratch import materialize
from tests.compare import plan_of
from tests.rows import table

MEMBERS_SCHEMA = (
    "group bigint, set_id bigint, n_shingles bigint, leaves bigint, text string"
)
JACCARD_THRESHOLD = Fraction(17, 20)
COMMON_WORDS = {f"common{i}" for i in range(85)}


def page(name, num_unique_words):
    return COMMON_WORDS | {f"{name}.{i}" for i in range(num_unique_words)}


def make_single_group(spark, sets):
    """Build a members DataFrame with all word sets in one group and the first set as its pivot."""
    rows = [
        (0, i, len(words), int(i == 0), " ".join(sorted(words)))
        for i, words in enumerate(sets)
    ]
    return materialize(table(spark, MEMBERS_SCHEMA, rows))


def find_similar_pairs(sets):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if len(a & b) >= JACCARD_THRESHOLD * len(a | b)
    ]


def classes(num_nodes, edges):
    return connected_components(
        num_nodes, *np.array(edges, np.int64).reshape(-1, 2).T
    ).tolist()


def test_similar_pairs_share_a_bucket_where_at_least_one_is_inner(spark):
    rng = Random(0)
    words = [f"w{i}" for i in range(24)]
    sets = [set(rng.sample(words, rng.randint(15, 21))) for _ in range(200)]
    sets += [{f"edge{i}" for i in range(size)} for size in (17, 20)] + [{"alone"}]
    buckets = [{} for _ in sets]
    for row in assign_candidate_buckets(
        make_single_group(spark, sets), 1, JACCARD_THRESHOLD
    ).collect():
        buckets[row.set_id][row.circle] = row.is_inner

    pairs = find_similar_pairs(sets)
    assert len(pairs) > 100 and (200, 201) in pairs
    for i, j in pairs:
        assert any(
            buckets[i][bucket] or buckets[j][bucket]
            for bucket in buckets[i].keys() & buckets[j]
        )
    assert not buckets[-1]


def test_text_is_reshuffled_only_for_groups_with_unmatched_sets(at_scale):
    sets = [
        page("pivot", 40),
        *(page(f"far{i}", num_words) for i in range(10) for num_words in (40, 44)),
    ]
    edges_df = set_links.find_verified_edges(
        make_single_group(at_scale, sets), 1, 0.85, block_sets=8
    )
    exchange_pattern = re.compile(r"Exchange hashpartitioning\(group#\d+L, set_id")
    plan_edges = pairwise(plan_of(edges_df).splitlines())
    shuffle_inputs = [
        child
        for node, child in plan_edges
        if exchange_pattern.search(node) and "text#" in child
    ]
    assert shuffle_inputs and all("lots#" in columns for columns in shuffle_inputs)
    assert classes(len(sets), edges_df.collect()) == classes(
        len(sets), find_similar_pairs(sets)
    )


@pytest.mark.parametrize(
    "pivot_words", [40, 6], ids=["far pivot", "pivot near the passage"]
)
def test_shared_passage_keeps_comparisons_linear_and_components_exact(
    at_scale, monkeypatch, pivot_words
):
    sets = [page("pivot", pivot_words), COMMON_WORDS]
    sets += [page(f"far{i}", 40) for i in range(200)]
    sets += [page(f"far{i}", 44) for i in range(100)]
    sets += [page(f"near{i}", 15) for i in range(100)]
    sets += [page(f"beyond{i}", 16) for i in range(100)]
    row_counts = []
    original_compare = set_links._compare

    def compare_spy(candidates_df, *args):
        row_counts.append(candidates_df.count())
        return original_compare(candidates_df, *args)

    monkeypatch.setattr(set_links, "_compare", compare_spy)
    edges = set_links.find_verified_edges(
        make_single_group(at_scale, sets), 1, 0.85, block_sets=8
    ).collect()
    assert classes(len(sets), edges) == classes(len(sets), find_similar_pairs(sets))
    assert sum(row_counts) < 5 * len(sets)
