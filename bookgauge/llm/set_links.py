"""Verify candidate groups by exact Jaccard similarity, in blocks of bounded size.

Each task compares all sets in its block and returns one edge per set rather than every pair. A
large group is partitioned into blocks, with its most central set, the pivot, replicated to each.
Sets connected to the pivot need no further comparison with each other. Only the remaining sets, the
outliers (`is_stray`), are then compared with the whole group, so connectivity is preserved and a
large cluster of near-duplicates takes linear time. When there are many outliers, prefix filtering
limits each to the sets with which it shares a rare shingle, which also preserves connectivity.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from bookgauge.llm.chosen_paths import connected_components
from bookgauge.llm.ragged import RaggedArray
from bookgauge.llm.rare_shingles import assign_candidate_buckets
from bookgauge.llm.shingles import shingle_sets
from bookgauge.llm.workers import Columns, map_groups
from bookgauge.operators.joins import skew_join
from bookgauge.sources.scratch import materialize

# Approximate maximum shingles per block, and shingle columns per matrix multiplication.
BLOCK_SHINGLES = 500_000
COLUMNS_AT_ONCE = 4096

# Up to this many outlier blocks (`lots`), comparing with the whole group is cheaper than counting
# shingles for prefix filtering. This affects only the execution plan, not the result.
FEW_LOTS = 32


def find_verified_edges(
    members: DataFrame, width: int, threshold: float, block_sets: int
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connectivity as each group's similar pairs.

    `members` must be materialized, with one row per `group` and `set_id`. Each row has the set's
    `text`, its `n_shingles`, and the number of the group's `leaves` that contain it.
    """
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    load = greatest(count("*") / block_sets, F.sum("n_shingles") / BLOCK_SHINGLES)
    num_blocks = least(ceil(load), count("*"))
    pivot = max_by("set_id", struct("leaves", "set_id")).alias("pivot")
    groups = members.groupBy("group").agg(num_blocks.alias("blocks"), pivot)
    large_groups = materialize(groups.where("blocks > 1"))
    sized_members = skew_join(members, large_groups, "group", "left").fillna(
        {"blocks": 1}
    )

    block_ids = when(expr("set_id = pivot"), _all_block_ids("blocks")).otherwise(
        _hashed_block_ids("blocks")
    )
    labelled = materialize(
        _compare(_replicate_to_tasks(sized_members, block_ids, lit([0])), width, ratio)
    )
    outliers = labelled.where("is_stray")
    if not outliers.isEmpty():
        outlier_tasks = _build_outlier_tasks(
            sized_members, outliers, width, ratio, num_blocks
        )
        labelled = labelled.union(_compare(outlier_tasks, width, ratio))
    return labelled.where("set_id != label").selectExpr(
        "set_id AS node", "label AS other"
    )


def intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Return a symmetric matrix of pairwise intersection sizes. The diagonal is not the set size."""
    order = np.argsort(sets.values, kind="stable")
    shingles = sets.values[order]
    rows = sets.owners()[order]
    is_repeat = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = is_repeat | np.roll(is_repeat, -1)
    columns = np.cumsum(~is_repeat[is_shared]) - 1
    rows = rows[is_shared]
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, COLUMNS_AT_ONCE):
        chunk = slice(*columns.searchsorted([start, start + COLUMNS_AT_ONCE]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes


def _build_outlier_tasks(
    members: DataFrame,
    outliers: DataFrame,
    width: int,
    ratio: Fraction,
    num_blocks: Column,
) -> DataFrame:
    """Build tasks that compare each outlier with every potentially similar set in its group."""
    block_counts = materialize(outliers.groupBy("group").agg(num_blocks.alias("lots")))
    small_groups = block_counts.where(col("lots") <= FEW_LOTS)
    large_groups = block_counts.where(col("lots") > FEW_LOTS)
    targets = skew_join(members, small_groups, "group")
    # Outliers are unique, so an inner join is safe. A semi-join would be pushed down and shuffle
    # the texts of all groups.
    tasks = _build_block_pair_tasks(
        targets, targets.join(outliers.select("group", "set_id"), ["group", "set_id"])
    )
    if large_groups.isEmpty():
        return tasks
    large_members = skew_join(members, large_groups, "group", "left_semi").drop(
        "blocks"
    )
    return tasks.union(
        _build_bucket_tasks(
            large_members,
            assign_candidate_buckets(large_members, width, ratio),
            outliers,
            num_blocks,
        )
    )


def _build_bucket_tasks(
    members: DataFrame, buckets: DataFrame, outliers: DataFrame, num_blocks: Column
) -> DataFrame:
    """Build the comparison tasks for each candidate bucket (`circle`).

    Outliers with `is_inner` set are compared with their whole bucket. Other outliers are compared
    only with the bucket's inner sets that are not outliers.
    """
    join_keys = ["group", "set_id"]
    flagged = buckets.join(
        outliers.select(*join_keys, "is_stray"), join_keys, "left"
    ).fillna(False)
    roles_expr = """stack(2,
        xxhash64(circle, 0), true, is_inner AND is_stray,
        xxhash64(circle, 1), is_inner AND NOT is_stray, is_stray AND NOT is_inner
    ) AS (party, is_host, is_guest)"""
    roles = materialize(
        flagged.selectExpr(*join_keys, "n_shingles", roles_expr).where(
            "is_host OR is_guest"
        )
    )
    target_blocks = (
        roles.where("is_host").groupBy("party").agg(num_blocks.alias("blocks"))
    )
    probe_blocks = (
        roles.where("is_guest").groupBy("party").agg(num_blocks.alias("lots"))
    )
    sized = skew_join(
        roles, materialize(target_blocks.join(probe_blocks, "party")), "party"
    )
    with_text = sized.join(members.select(*join_keys, "pivot", "text"), join_keys)
    with_text = materialize(with_text.withColumn("group", col("party")))
    return _build_block_pair_tasks(
        with_text.where("is_host"), with_text.where("is_guest")
    )


def _build_block_pair_tasks(targets: DataFrame, probes: DataFrame) -> DataFrame:
    """Build one task per pair of target block (`block`) and probe block (`lot`) in each group."""
    target_rows = _replicate_to_tasks(
        targets, _hashed_block_ids("blocks"), _all_block_ids("lots")
    )
    return target_rows.union(
        _replicate_to_tasks(probes, _all_block_ids("blocks"), _hashed_block_ids("lots"))
    )


def _hashed_block_ids(count_col: str) -> Column:
    return array(pmod(xxhash64("set_id"), col(count_col)))


def _all_block_ids(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _replicate_to_tasks(
    df: DataFrame, blocks: Column, probe_blocks: Column
) -> DataFrame:
    """Replicate each row to its group's task for each combination of `blocks` and `probe_blocks`."""
    exploded = df.withColumn("block", explode(blocks)).withColumn(
        "lot", explode(probe_blocks)
    )
    task_id = xxhash64("group", "block", "lot").alias("task")
    return exploded.select(
        task_id, "group", "set_id", expr("NOT set_id <=> pivot AS follows"), "text"
    )


def _compare(dealt: DataFrame, width: int, ratio: Fraction) -> DataFrame:
    """Label each set with the first set of its connected component in a task. Pivots sort first."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        block = pa.concat_batches(list(batches))
        sets = shingle_sets(block["text"], width)
        ids = block["set_id"]
        intersections = intersection_sizes(sets)
        unions = np.add.outer(sets.lengths, sets.lengths) - intersections
        similar_pairs = np.nonzero(
            ratio.denominator * intersections >= ratio.numerator * unions
        )
        roots = connected_components(len(sets), *similar_pairs)
        has_pivot = not block["follows"][0].as_py()
        yield block["group"], ids, sets.lengths, ids.take(roots), has_pivot & (
            roots > 0
        )

    schema = (
        "group bigint, set_id bigint, n_shingles bigint, label bigint, is_stray boolean"
    )
    return map_groups(dealt, "task", "follows", schema, label_components)
