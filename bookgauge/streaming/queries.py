"""Run each streaming job to completion on a data directory, writing to a scratch schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookgauge.sources.archive import RESTORED_CSV_FORMAT, restore_deliveries
from bookgauge.sources.dataset import read_extract
from bookgauge.sources.warehouse import Warehouse
from bookgauge.streaming.arrivals import (
    read_file_path_stream,
    compute_files_per_batch,
    replay_feed,
)
from bookgauge.streaming.deliveries import CsvIngest
from bookgauge.streaming.postings import DailyNetFlow, ThresholdAlerts
from bookgauge.streaming.updates import LiveAccounts, QualityMonitor, SegmentOverview

# Results do not depend on how the backlog is split into micro-batches.
BACKLOG_BATCHES = 3


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered CSV files into staging and return totals by file and risk tier."""
    folder = restore_deliveries(spark, data_dir)
    paths_df = read_file_path_stream(
        spark, folder, compute_files_per_batch(spark, folder, BACKLOG_BATCHES)
    )
    return CsvIngest(Warehouse.scratch(spark), RESTORED_CSV_FORMAT).catch_up(paths_df)


def stream_account_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state, net flow and ratios of each open account in the update stream."""
    job = LiveAccounts(Warehouse.scratch(spark))
    return job.catch_up(
        replay_feed(spark, data_dir, "account_updates", BACKLOG_BATCHES)
    )


def stream_segment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline metrics by risk tier and product after applying all account updates."""
    job = SegmentOverview(Warehouse.scratch(spark), read_extract(spark, data_dir))
    return job.catch_up(
        replay_feed(spark, data_dir, "account_updates", BACKLOG_BATCHES)
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine updates that fail a staging check and return counts by received date."""
    job = QualityMonitor(Warehouse.scratch(spark))
    return job.catch_up(
        replay_feed(spark, data_dir, "account_updates", BACKLOG_BATCHES)
    )


def stream_daily_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the posting stream into daily net contributions by product."""
    job = DailyNetFlow(Warehouse.scratch(spark), read_extract(spark, data_dir))
    return job.catch_up(
        replay_feed(spark, data_dir, "account_postings", BACKLOG_BATCHES)
    )


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each posting that exceeds its account's transaction threshold."""
    job = ThresholdAlerts(Warehouse.scratch(spark), read_extract(spark, data_dir))
    return job.catch_up(
        replay_feed(spark, data_dir, "account_postings", BACKLOG_BATCHES)
    )
