"""Queries that train and apply each model on the data in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookgauge.learning import anomalies, forecast, predictions, segments
from bookgauge.sources.dataset import read_extract, read_postings


def loan_status_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each loan's approval probability, for weighting pending exposure."""
    scored_df = predictions.score_approvals(_read_accounts(spark, data_dir))
    return scored_df.select(
        "account_id", "held_out", "loan_status", "approval_probability"
    )


def expected_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each risk tier's reported exposure with that expected after pending decisions."""
    return predictions.expected_exposure(
        predictions.score_approvals(read_extract(spark, data_dir))
    )


def interest_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each loan's interest rate, for imputing null or invalid rates."""
    scored_df = predictions.estimate_rates(_read_accounts(spark, data_dir))
    return scored_df.select("account_id", "held_out", "interest_rate", "predicted_rate")


def risk_tolerance_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null or invalid risk tiers so that the per-tier KPIs can cover all customers."""
    return predictions.impute_risk_tiers(_read_accounts(spark, data_dir)).select(
        "account_id", "held_out", "risk_tolerance", "predicted_tier", "filled_tier"
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by age, income, balance, investments and loan amount."""
    return segments.customer_segments(read_extract(spark, data_dir))


def daily_flow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast daily deposits and withdrawals for the last four weeks."""
    return forecast.backtest_daily_flows(read_postings(spark, data_dir))


def unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validated account's anomaly score against its peers, and the measure behind it."""
    return anomalies.score_anomalies(read_extract(spark, data_dir))


def _read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir).dropna(subset="account_id")
