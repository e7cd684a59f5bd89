"""Test that streaming jobs recover from a failure after writing a batch but before Spark commits it."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bookgauge.feeds.snapshot import Snapshot
from bookgauge.sources.dataset import read_extract, read_updates
from bookgauge.sources.deliveries import CsvFormat
from bookgauge.sources.warehouse import Warehouse
from bookgauge.streaming import sql
from bookgauge.streaming.arrivals import (
    DeduplicatedFeedTable,
    read_feed_stream,
    read_file_path_stream,
)
from bookgauge.streaming.deliveries import CsvIngest
from bookgauge.streaming.postings import (
    AccountAttributeLookup,
    DailyNetFlow,
    ThresholdAlerts,
)
from bookgauge.streaming.queries import stream_account_metrics
from bookgauge.streaming.updates import LiveAccounts, QualityMonitor, SegmentOverview
from tests.compare import assert_matches_sql, assert_same_rows, list_files_recursively
from tests.rows import account, csv_records, extract, table, make_update, write_csv


def stop_after_first_batch(job, stream_df):
    original_process = job.process

    def process_and_stop(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise InterruptedError("stopped on purpose")

    job.process = process_and_stop
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.catch_up(stream_df)


@pytest.mark.parametrize(
    ("job_type", "needs_extract", "feed", "statement"),
    [
        (LiveAccounts, False, "account_updates", sql.STREAM_ACCOUNT_METRICS),
        (SegmentOverview, True, "account_updates", sql.STREAM_SEGMENT_OVERVIEW),
        (QualityMonitor, False, "account_updates", sql.STREAM_QUALITY_MONITOR),
        (DailyNetFlow, True, "account_postings", sql.STREAM_DAILY_NET_FLOW),
        (ThresholdAlerts, True, "account_postings", sql.STREAM_THRESHOLD_ALERTS),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_restarted_job_processes_records_exactly_once(
    spark, warehouse, awkward_dir, tmp_path, job_type, needs_extract, feed, statement
):
    job_args = (
        [warehouse, read_extract(spark, awkward_dir)] if needs_extract else [warehouse]
    )
    feed_table = pq.read_table(Path(awkward_dir, f"{feed}.parquet"))
    pq.write_table(feed_table[:200], tmp_path / "first.parquet")
    stop_after_first_batch(
        job_type(*job_args), read_feed_stream(spark, str(tmp_path), feed, 1)
    )

    pq.write_table(feed_table[150:], tmp_path / "second.parquet")
    result_df = job_type(*job_args).catch_up(
        read_feed_stream(spark, str(tmp_path), feed, 1)
    )
    assert_matches_sql(result_df, awkward_dir, statement)


def test_multi_file_feed_is_replayed_in_place(spark, awkward_dir, tmp_path):
    updates_df = read_updates(spark, awkward_dir).repartition(4)
    updates_df.write.parquet(str(tmp_path / "account_updates.parquet"))
    result_df = stream_account_metrics(spark, str(tmp_path))
    assert_matches_sql(result_df, awkward_dir, sql.STREAM_ACCOUNT_METRICS)


def test_csv_records_are_staged_or_quarantined_exactly_once(spark, warehouse, tmp_path):
    write_csv(tmp_path / "first [1] 5%.csv", [*csv_records([account(1)]), "cut off"])
    stop_after_first_batch(
        CsvIngest(warehouse), read_file_path_stream(spark, str(tmp_path), 1)
    )
    write_csv(tmp_path / "second.csv", csv_records([account(2)]))
    CsvIngest(warehouse).catch_up(read_file_path_stream(spark, str(tmp_path), 1))

    staged_df = warehouse.read("live_staging").select("file_name", "account_id")
    assert_same_rows(staged_df, [("first [1] 5%.csv", 101), ("second.csv", 102)])
    assert_same_rows(warehouse.read("live_rejects").select("text"), [("cut off",)])


def test_csv_stream_handles_empty_file(spark, warehouse, tmp_path):
    write_csv(tmp_path / "empty.csv", [])
    assert (
        CsvIngest(warehouse)
        .catch_up(read_file_path_stream(spark, str(tmp_path), 1))
        .collect()
        == []
    )


def test_invalid_update_is_quarantined_once_and_reported_after_each_batch(
    spark, warehouse
):
    monitor = QualityMonitor(warehouse)
    invalid_update = make_update(1, None, "2025-01-01", balance=-1)
    for batch_id, expected_checked_count in enumerate([2, 3]):
        rows = [
            invalid_update,
            invalid_update,
            make_update(2 + batch_id, 101, "2025-01-01"),
        ]
        monitor.process(table(spark, "account_updates", rows), batch_id)
        report_df = warehouse.read("daily_quality").drop("received_on")
        assert_same_rows(report_df, [(expected_checked_count, 1, 0, 1, 1)])
    assert_same_rows(warehouse.read("failing_updates").select("update_id"), [(1,)])


def test_deduplication_reads_only_batches_with_overlapping_ids(spark, warehouse):
    dedup_table = DeduplicatedFeedTable(warehouse, "seen", "id bigint", "id")
    first_batch_df = dedup_table.admit(0, spark.range(0, 10))
    dedup_table.admit(1, spark.range(10, 20))
    for file in first_batch_df.inputFiles():
        # Corrupt the first batch so that any attempt to reread it fails the test.
        Path(file.removeprefix("file:")).write_text("not Parquet")
    assert_same_rows(dedup_table.admit(2, spark.range(18, 22)), [(20,), (21,)])


def test_small_batch_prunes_files_by_account_id(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "20")
    extract_df = extract(session, *map(account, range(400)))
    batch_df = table(
        session, "account_updates", [make_update(1, 105, "2025-01-01", balance=3)]
    )

    enriched_df = AccountAttributeLookup(extract_df, "age").added_to(batch_df)
    assert len(enriched_df.inputFiles()) == 1
    assert_same_rows(enriched_df.select("age"), [(40,)])

    snapshot = Snapshot(Warehouse.scratch(session), "accounts", extract_df)
    snapshot.merge(0, batch_df)
    changes_df = snapshot.movements(0)
    assert sum("accounts_bases" in file for file in changes_df.inputFiles()) == 1
    assert_same_rows(changes_df.select("copies", "balance"), [(1, 3), (-1, 10)])


def test_stream_cleans_up_intermediate_tables_after_batch(spark, tmp_path):
    session = spark.newSession()
    warehouse = Warehouse.open(session, "tidy_stream", str(tmp_path / "tables"))
    write_csv(tmp_path / "inbox" / "large.csv", csv_records([account(1)]))
    files_before = list_files_recursively(spark.conf.get("spark.checkpoint.dir"))
    job = CsvIngest(warehouse, CsvFormat(whole_file_bytes=0))
    assert (
        job.catch_up(read_file_path_stream(session, str(tmp_path / "inbox"), 1)).count()
        == 1
    )
    assert (
        list_files_recursively(spark.conf.get("spark.checkpoint.dir")) == files_before
    )
