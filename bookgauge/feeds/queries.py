"""Entry points that run the feed jobs on a data directory, writing tables to a scratch schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookgauge.feeds import bridge, editions, history, monthly, postings
from bookgauge.feeds.snapshot import Snapshot
from bookgauge.sources.dataset import read_extract, read_postings, read_updates
from bookgauge.sources.warehouse import Warehouse


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the extract as a snapshot, upsert the updates in monthly batches, and return it."""
    snapshot = Snapshot(
        Warehouse.scratch(spark), "accounts", read_extract(spark, data_dir)
    )
    return monthly.merge_by_month(snapshot, read_updates(spark, data_dir))


def incremental_portfolio_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the risk-tier KPIs for each month in which updates arrived."""
    extract = read_extract(spark, data_dir)
    updates = read_updates(spark, data_dir)
    return editions.update_monthly_risk_kpis(extract, updates, Warehouse.scratch(spark))


def monthly_concentration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio's top-decile share and Gini coefficient at each month end."""
    return monthly.concentration_trend(
        read_extract(spark, data_dir), read_updates(spark, data_dir)
    )


def balance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each region's balance change by opened, closed, moved and retained accounts."""
    extract = read_extract(spark, data_dir)
    updates = read_updates(spark, data_dir)
    return bridge.balance_bridge(extract, updates, "region")


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD2 history of each account's risk tier, region and product."""
    periods = history.account_history(read_updates(spark, data_dir))
    return Warehouse.scratch(spark).write("account_history", periods)


def snapshot_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the period's postings to the extract and write a new snapshot fact table."""
    next_snapshot = postings.roll_forward(
        read_extract(spark, data_dir), read_postings(spark, data_dir)
    )
    return Warehouse.scratch(spark).write("next_account_snapshot", next_snapshot)


def running_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deposit and withdrawal with the account's cumulative net flow."""
    return postings.running_net_flow(read_postings(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active accounts per day and over a trailing 30-day window."""
    return postings.approx_active_accounts(read_postings(spark, data_dir))
