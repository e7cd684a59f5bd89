"""Connected components by iterative graph contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from bookgauge.operators.joins import find_hot_keys, skew_join
from bookgauge.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` that has an edge (`node`, `other`) to another node.

    In each iteration, every node is labelled with the lowest-ranked node among itself and its
    neighbours, and nodes with the same label are merged. Ranks are hashes that change with each
    iteration, so a constant fraction of the nodes is eliminated regardless of id order. A path of
    n nodes takes about log n iterations, a star takes two, and the graph shrinks each time. See
    Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).

    Each component is identified by one of its nodes.
    """
    edges = materialize(_deduplicate_edges(input_edges))
    label_history = []
    for iteration in count():
        if edges.isEmpty():
            break
        label_history.append(materialize(_min_neighbour_labels(edges, iteration)))
        edges = materialize(_contract_edges(edges, label_history[-1]))
    if not label_history:
        return edges.selectExpr("node", "node AS component")

    labels = label_history.pop()
    for earlier_labels in reversed(label_history):
        later_labels = labels.selectExpr("node AS label", "label AS later_label")
        joined = skew_join(earlier_labels, later_labels, "label", "left")
        labels = joined.selectExpr("node", "coalesce(later_label, label) AS label")
    return labels.withColumnRenamed("label", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    sorted_endpoints = ("least(node, other) AS node", "greatest(node, other) AS other")
    return edges.where("node != other").selectExpr(*sorted_endpoints).distinct()


def _min_neighbour_labels(edges: DataFrame, iteration: int) -> DataFrame:
    ranks = xxhash64("node", lit(iteration)), xxhash64("other", lit(iteration))
    candidates = edges.select(
        explode(array("node", "other")).alias("end"),
        when(ranks[0] <= ranks[1], col("node")).otherwise(col("other")).alias("label"),
        least(*ranks).alias("rank"),
    )
    return candidates.groupBy(col("end").alias("node")).agg(
        min_by("label", "rank").alias("label")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = edges
    hot_keys = find_hot_keys(edges, "node", "other")
    for endpoint in ("node", "other"):
        lookup = labels.selectExpr(f"node AS {endpoint}", f"label AS {endpoint}_label")
        relabelled = skew_join(relabelled, lookup, endpoint, hot=hot_keys)
    return _deduplicate_edges(
        relabelled.selectExpr("node_label AS node", "other_label AS other")
    )
