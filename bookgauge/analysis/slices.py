"""Metrics for all portfolio segments at once. Inputs are spine rows, optionally weighted by `copies`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bookgauge.dashboard.panels import overview
from bookgauge.functions.arithmetic import safe_divide
from bookgauge.functions.formatting import MISSING_PLACEHOLDER
from bookgauge.operators.distribution import (
    compute_concentration,
    partition_by_band,
    filter_valid_balances,
)
from bookgauge.operators.joins import join_aggregates
from bookgauge.operators.sketches import percentiles_from_summary, quantile_summary
from bookgauge.operators.tables import create_small_table
from bookgauge.operators.totals import total_aggregates, totals
from bookgauge.schema import DIMENSIONS


def scorecard(spine: DataFrame, group_cols: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Compute headline metrics, top-decile share and Gini per segment. `spine` is scanned twice."""
    concentration = compute_concentration(spine, group_cols).select(
        *group_cols, "top_10_balance", "top_10_share", "gini", "band"
    )
    return join_aggregates(
        overview(spine, group_cols), concentration, group_cols
    ).fillna({"band": MISSING_PLACEHOLDER})


def overview_cube(df: DataFrame) -> DataFrame:
    """Compute headline metrics for every grouping set of the dimensions.

    `grouped_by` distinguishes a null value from a rolled-up dimension. The cube is built on
    pre-aggregated segment totals, so each account is aggregated once instead of eight times.
    """
    segment_totals = totals(df, DIMENSIONS)
    grouping_exprs = (
        f"if(grouping({name}) = 0, '{name}', NULL)" for name in DIMENSIONS
    )
    cube = segment_totals.cube(*DIMENSIONS).agg(
        expr(f"concat_ws(',', {', '.join(grouping_exprs)}) AS grouped_by"),
        *total_aggregates(segment_totals),
    )
    # A cube over empty input has no rows, so add a placeholder to guarantee a grand total row.
    grand_total_row = create_small_table(df.sparkSession, [("",)], "grouped_by string")
    padded = cube.unionByName(grand_total_row, allowMissingColumns=True)
    return overview(padded, ["grouped_by", *DIMENSIONS]).replace(
        "", "all", "grouped_by"
    )


def gini_decomposition(
    spine: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Decompose the portfolio's Gini into within, between and overlap components per dimension.

    The coefficient sums the absolute differences between all pairs of balances. Pairs in the same
    group give the within-group component, differences between group means give the between-group
    component, and the residual comes from overlap between the groups' balance distributions.
    """
    stack_args = ", ".join(f"'{name}', {name}" for name in dimensions)
    # Each row is replicated once per dimension and once for the portfolio, but only after the shuffle.
    replication_factor = len(dimensions) + 1
    stacked = partition_by_band(spine, dimensions, replication_factor).selectExpr(
        "*",
        f"stack({replication_factor}, {stack_args}, NULL, NULL) AS (dimension, value)",
    )
    # From here on there is one row per group, so the windows span only a few dozen rows.
    window_by_mean = (
        "PARTITION BY dimension ORDER BY double(total_balance) / accounts, value"
    )
    group_stats = compute_concentration(
        stacked, ["dimension", "value"], partitioned=True
    ).selectExpr(
        "*",
        f"sum(accounts) OVER ({window_by_mean}) AS through",
        "max(if(dimension IS NULL, struct(accounts, total_balance, gini_numerator), NULL)) "
        "OVER () AS book",
    )
    components = group_stats.groupBy("dimension").agg(
        expr("max(book.total_balance * book.accounts) AS denominator"),
        expr("max(book.gini_numerator) AS whole"),
        expr("sum(gini_numerator) AS inside"),
        expr("sum(total_balance * (2 * through - accounts - book.accounts)) AS across"),
    )
    dimension_names = create_small_table(
        spine.sparkSession, [(name,) for name in dimensions], "dimension string"
    )
    return dimension_names.join(components, "dimension", "left").select(
        "dimension",
        safe_divide("whole", "denominator").alias("gini"),
        safe_divide("inside", "denominator").alias("within_part"),
        safe_divide("across", "denominator").alias("between_part"),
        safe_divide(expr("whole - inside - across"), "denominator").alias(
            "overlap_part"
        ),
    )


def approx_decile_bounds(spine: DataFrame) -> DataFrame:
    """Estimate the nine balance decile boundaries, overall and per region, within 0.1% rank error."""
    regional_summary = quantile_summary(
        filter_valid_balances(spine), "balance", ["region"]
    )
    scoped_summary = regional_summary.selectExpr(
        "stack(2, 'region', region, 'book', NULL) AS (scope, region)", "value", "weight"
    )
    bounds = percentiles_from_summary(
        scoped_summary, ["scope", "region"], range(10, 100, 10)
    )
    return bounds.withColumnRenamed("value", "balance_bound")
