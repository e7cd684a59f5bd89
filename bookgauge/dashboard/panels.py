"""Numeric panels of the portfolio dashboard.

Each function takes spine rows, optionally weighted by a `copies` column, and computes its panel
per `by` group (over all rows by default). Additive panels also accept pre-aggregated totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from bookgauge.operators.distribution import (
    summarize_tiles,
    top_decile_share,
    filter_valid_balances,
)
from bookgauge.operators.tables import measure_order, risk_tier_order, with_position
from bookgauge.operators.totals import figures, headline_metrics, totals


def overview(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute account count, balance, credit exposure, weighted rate and net contributions."""
    return totals(df, by).select(*by, *headline_metrics())


def net_flow_by_dimension(
    df: DataFrame, dimension: str, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate net contributions by dimension value, ranked in descending order."""
    flows_df = totals(df, [*by, dimension]).select(
        *by, dimension, *figures("total_net_flow", "accounts", "total_balance")
    )
    return with_position(
        flows_df, dimension, measure_order("total_net_flow", dimension), by
    )


def risk_breakdown(df: DataFrame) -> DataFrame:
    """Compute account count, balance, credit exposure and mean net flow per risk tier.

    Tiers are numbered in business order.
    """
    tiers_df = totals(df, ["risk_tolerance"]).select(
        "risk_tolerance",
        *figures("accounts", "total_balance", "total_loan_amount", "avg_net_flow"),
    )
    return with_position(tiers_df, "risk_tolerance", risk_tier_order())


def risk_in_context(portfolio_df: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Return the portfolio-wide `risk_breakdown` for each selection, flagging its selected tiers.

    The metrics intentionally ignore the filters. If no tier is selected, all are flagged.
    """
    tiers_df = risk_breakdown(portfolio_df)
    # The panel has only one row per tier, so attach it to every selection as a scalar subquery.
    tiers_array = tiers_df.agg(collect_list(struct("*"))).scalar()
    is_selected = """
        coalesce(array_size(risk_tolerances), 0) = 0
        OR array_contains(risk_tolerances, risk_tolerance) IS TRUE"""
    return (
        selections_df.withColumn("panel", tiers_array)
        .selectExpr("selection_id", "risk_tolerances", "inline(panel)")
        .selectExpr("selection_id", *tiers_df.columns, f"{is_selected} AS is_selected")
    )


def decile_profile(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize valid balances by decile, with bounds. Decile 1 has the highest balances."""
    return summarize_tiles(filter_valid_balances(df), by).withColumnRenamed(
        "tile", "decile"
    )


def top_share(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the top decile's balance and share, omitting groups with no valid balances."""
    shares_df = top_decile_share(summarize_tiles(filter_valid_balances(df), by), by)
    return shares_df.where("total_balance IS NOT NULL")
