"""Exact rank selection over the pairwise quotients within each key, without a cross join.

A key with a million numerators and a million denominators has 10^12 quotients. A *block* pairs one
denominator with a range of numerators, so its quotients are bounded by those of the range's
endpoints. The blocks' lower and upper bounds bracket the target quotient. Blocks outside the
bracket are resolved. Those that overlap it, typically a few per denominator, are split into smaller
ranges. This narrows the bracket, which converges in at most fifteen iterations. The approach is
based on selection in sorted matrices (Frederickson and Johnson, 1982).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    struct,
)

from bookgauge.functions.arithmetic import frequency_weighted_mean, safe_divide
from bookgauge.functions.tiles import magnitude_bucket
from bookgauge.operators.joins import skew_join
from bookgauge.operators.tables import append
from bookgauge.sources.scratch import materialize

# Replaces null quotients so that they sort last.
QUOTIENT_SENTINEL = 1e300

# A numerator range (the `stretch` column) holds the amounts whose values in cents share a bit
# prefix. Each iteration extends the prefix by this many bits.
_BITS_PER_STEP = 4
_BRACKET_BUCKETS = 4096


class QuotientCutoff(NamedTuple):
    """The size `n` and cutoff quotient `cut` of each `group`, plus blocks covering all pairs.

    Each block has its denominator's columns, its pair count (`copies`), its mean and minimum
    numerator (`mean`, `smallest`), and its quotient bounds (`low`, `high`). Either the block lies
    strictly on one side of the cutoff, or all its numerators are equal.
    """

    cuts: DataFrame
    blocks: DataFrame


def find_quotient_cutoffs(
    numerators_df: DataFrame,
    denominators_df: DataFrame,
    precomputed_df: DataFrame,
    rank: str,
) -> QuotientCutoff:
    """Find each group's quotient at the 1-based `rank`, a SQL expression over `n` and `group`.

    Expected columns:
        numerators_df     key, numerator (monetary amount), copies
        denominators_df   key, denominator, matches (its frequency), group, and any others
        precomputed_df    quotient, copies, group (additional quotients to include in the ranking)

    `numerators_df` and `precomputed_df` are scanned on every iteration and should be materialized.
    """
    quotient = coalesce("quotient", lit(QUOTIENT_SENTINEL))
    precomputed_bounds = [
        precomputed_df.select(
            "group", "copies", quotient.alias("low"), quotient.alias("high")
        )
    ]
    max_abs_numerator = numerators_df.agg(F.max(F.abs("numerator"))).first()[0] or 0
    num_bits = max(int(max_abs_numerator * 100).bit_length(), 1)

    unresolved_df = denominators_df.withColumn(
        "stretch", expr("explode(array(0L, -1L, NULL))")
    )
    resolved_dfs, brackets_df = [], None
    for shift in reversed(range(0, num_bits, _BITS_PER_STEP)):
        blocks_df = materialize(_split_blocks(unresolved_df, numerators_df, shift))
        brackets_df = _narrow_brackets(
            brackets_df, [*precomputed_bounds, *resolved_dfs, blocks_df], rank
        )
        joined_df = skew_join(blocks_df, brackets_df, "group")
        needs_split = expr(
            "(smallest < largest AND high >= floor AND low <= ceiling) IS TRUE"
        )
        unresolved_df = joined_df.where(needs_split).select(
            *denominators_df.columns, "stretch"
        )
        resolved_dfs.append(joined_df.where(~needs_split).select(*blocks_df.columns))
        if unresolved_df.isEmpty():
            break
    while not brackets_df.where("floor < ceiling").isEmpty():
        brackets_df = _narrow_brackets(
            brackets_df, [*precomputed_bounds, *resolved_dfs], rank
        )
    return QuotientCutoff(
        brackets_df.selectExpr("`group`", "n", "floor AS cut"), append(*resolved_dfs)
    )


def _split_blocks(
    blocks_df: DataFrame, numerators_df: DataFrame, shift: int
) -> DataFrame:
    range_prefix = expr(f"shiftright(bigint(numerator * 100), {shift}) AS stretch")
    ranges_df = numerators_df.groupBy("key", range_prefix).agg(
        F.sum("copies").alias("copies"),
        frequency_weighted_mean("numerator", "copies").alias("mean"),
        F.min("numerator").alias("smallest"),
        F.max("numerator").alias("largest"),
    )
    parent_key = struct("key", shiftright("stretch", _BITS_PER_STEP).alias("stretch"))
    split_df = skew_join(
        blocks_df.withColumn("parent", struct("key", "stretch")).drop("stretch"),
        ranges_df.withColumn("parent", parent_key).drop("key"),
        "parent",
    )

    def compute_quotient(numerator_col: str) -> Column:
        return coalesce(
            safe_divide(numerator_col, "denominator"), lit(QUOTIENT_SENTINEL)
        )

    endpoints = compute_quotient("smallest"), compute_quotient("largest")
    return split_df.withColumns(
        {
            "copies": expr("copies * matches"),
            "low": least(*endpoints),
            "high": greatest(*endpoints),
        }
    )


def _narrow_brackets(
    brackets_df: DataFrame | None, block_dfs: list[DataFrame], rank: str
) -> DataFrame:
    """Compute each group's `floor` and `ceiling` from histograms of block lower and upper bounds.

    Each histogram has a few thousand rows, with the finest buckets inside the previous bracket.
    """
    bounds_df = append(
        *(df.select("group", "copies", "low", "high") for df in block_dfs)
    )
    bucket_sql = "0"
    if brackets_df is not None:
        bounds_df = skew_join(bounds_df, brackets_df.drop("n"), "group")
        inner_bucket_sql = (
            f"floor(try_divide(value - floor, ceiling - floor) * {_BRACKET_BUCKETS})"
        )
        bucket_sql = f"""
            CASE WHEN value < floor THEN -1 WHEN value > ceiling THEN {_BRACKET_BUCKETS + 1}
                 ELSE coalesce({inner_bucket_sql}, 0) END"""
    magnitude_band = expr(f"{magnitude_bucket('value')} AS band")
    histograms_df = (
        bounds_df.selectExpr(
            "*", "stack(2, false, low, true, high) AS (is_high, value)"
        )
        .groupBy("group", "is_high", magnitude_band, expr(f"{bucket_sql} AS bucket"))
        .agg(
            expr("sum(copies) AS size"), expr("min(value) low"), expr("max(value) high")
        )
    )
    partition_clause = "PARTITION BY `group`, is_high"
    target_buckets_df = histograms_df.selectExpr(
        "*",
        f"sum(size) OVER ({partition_clause} ORDER BY band, bucket) AS through",
        f"sum(size) OVER ({partition_clause}) AS n",
    ).where(f"{rank} BETWEEN through - size + 1 AND through")
    return materialize(
        target_buckets_df.groupBy("group", "n").agg(
            expr("min(low) FILTER (WHERE NOT is_high) AS floor"),
            expr("max(high) FILTER (WHERE is_high) AS ceiling"),
        )
    )
