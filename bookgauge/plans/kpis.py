"""The four KPI tables.

Unlike the dashboard, they cover every row: the deciles include negative and null balances, and the
interest rate is weighted by loan amount rather than by balance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bookgauge.functions.arithmetic import frequency_weighted_mean
from bookgauge.functions.tiles import QUARTILES
from bookgauge.operators.counted import with_copies
from bookgauge.operators.distribution import summarize_tiles, top_decile_share
from bookgauge.operators.ordering import with_tile
from bookgauge.operators.tables import key_order, with_position
from bookgauge.operators.totals import figures
from bookgauge.plans.star import StarSchema

# A null ratio (e.g. from zero income) sorts last, so it is treated as the highest leverage.
LEVERAGE_ORDER = ("loan_to_income", "account_id", "risk_tolerance")
LEVERAGE_COLUMNS = (*LEVERAGE_ORDER, "income_level", "loan_amount")


def portfolio_by_risk(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute account count, balance, exposure, net flow and loan-weighted rate per risk tier.

    Exposure includes pending and rejected loans; see `loan_exposure_by_status` for a breakdown.
    """
    tier_totals_df = StarSchema(fact, customers).totals(["risk_tolerance"])
    return _with_tier_position(
        tier_totals_df.select(
            "risk_tolerance",
            *figures("accounts", "total_balance", "avg_balance", "total_loan_amount"),
            *figures("avg_net_flow", weighted_avg_interest_rate="loan_weighted_rate"),
        )
    )


def leverage_by_risk(spine: DataFrame) -> DataFrame:
    """Compute mean income, loan amount and leverage, and the top-quartile share, per risk tier.

    The share is the fraction of the tier's rows in the portfolio-wide top leverage quartile. Mean
    leverage is a mean of ratios. `spine` should be materialized and may be frequency-weighted.
    """
    weighted_df = with_copies(spine).select(*LEVERAGE_COLUMNS, "copies")
    in_top_quartile = expr(f"int(tile = {QUARTILES})")
    return _with_tier_position(
        with_tile(weighted_df, LEVERAGE_ORDER, QUARTILES)
        .groupBy("risk_tolerance")
        .agg(
            F.sum("copies").alias("accounts"),
            frequency_weighted_mean("income_level", "copies").alias("avg_income"),
            frequency_weighted_mean("loan_amount", "copies").alias("avg_loan_amount"),
            frequency_weighted_mean("loan_to_income", "copies").alias(
                "avg_loan_to_income"
            ),
            frequency_weighted_mean(in_top_quartile, "copies").alias(
                "pct_top_quartile_leverage"
            ),
        )
    )


def balance_deciles(fact: DataFrame) -> DataFrame:
    """Summarize the fact table by balance decile; decile 1 is the highest and nulls sort last."""
    return summarize_tiles(fact).selectExpr(
        "tile AS balance_decile", "accounts", "total_balance", "avg_balance"
    )


def wealth_concentration(fact: DataFrame) -> DataFrame:
    """Return the top decile's share of total balance as one row. Overdrafts can push it above 1."""
    return top_decile_share(summarize_tiles(fact))


def _with_tier_position(tiers_df: DataFrame) -> DataFrame:
    return with_position(tiers_df, "risk_tolerance", key_order("risk_tolerance"))
