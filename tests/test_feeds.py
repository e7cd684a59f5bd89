"""Tests for snapshot upserts and monthly KPI editions under late data, replays and failures."""

from datetime import date
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from bookgauge.feeds import monthly, sql
from bookgauge.feeds.editions import update_monthly_risk_kpis
from bookgauge.feeds.snapshot import Snapshot
from bookgauge.sources.batches import BatchPartitionedTable, VersionedTable
from bookgauge.sources.dataset import read_extract, read_updates
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    list_files_recursively,
    plan_of,
)
from tests.rows import account, extract, table, make_update

BEFORE_MID_FEBRUARY = "received_at < '2025-02-15'"


def updates(spark, *rows):
    return table(spark, "account_updates", rows)


def read_balances(snapshot):
    return snapshot.read().select("account_id", "balance", "last_update_id")


@pytest.mark.parametrize("compact_after", [1, 99])
def test_late_and_replayed_batches_do_not_overwrite_newer_state(
    spark, warehouse, compact_after
):
    initial_df = extract(
        spark, account(1), account(1), account(2), account(3, account_id=None)
    )
    snapshot = Snapshot(warehouse, "accounts", initial_df, compact_after)
    newer_df = updates(
        spark,
        make_update(1, 101, "2025-02-01", balance=1),
        make_update(2, 101, "2025-02-01", balance=None),
        make_update(3, 102, "2025-02-01", change_type="delete"),
        make_update(4, None, "2025-02-01"),
    )
    late_df = updates(
        spark, make_update(5, 101, "2025-01-01"), make_update(6, 102, "2025-01-01")
    )
    for batch_id, batch_df in [
        (0, newer_df),
        (1, late_df),
        (0, newer_df),
        (2, late_df),
    ]:
        snapshot.merge(batch_id, batch_df)
    assert_same_rows(read_balances(snapshot), [(101, None, 2), (None, 10, None)])

    snapshot.merge(3, updates(spark, make_update(7, 102, "2025-03-01", balance=7)))
    assert_same_rows(
        read_balances(snapshot), [(101, None, 2), (102, 7, 7), (None, 10, None)]
    )
    assert snapshot.movements(2).collect() == []
    assert_same_rows(snapshot.movements(3).select("account_id", "copies"), [(102, 1)])


def test_failed_batch_leaves_snapshot_readable_and_can_be_retried(spark, warehouse):
    snapshot = Snapshot(warehouse, "accounts", extract(spark, account(1)))
    batch_df = warehouse.write(
        "feed", updates(spark, make_update(1, 101, "2025-01-01", balance=5))
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        snapshot.merge(
            5, batch_df.withColumn("region", raise_error("region").cast("string"))
        )
    (warehouse.folder / "accounts_changes" / "batch_id=5").mark(
        "part-unfinished.parquet"
    )

    reopened = Snapshot(warehouse, "accounts")
    assert_same_rows(read_balances(reopened), [(101, 10, None)])
    reopened.merge(5, batch_df)
    assert_same_rows(read_balances(reopened), [(101, 5, 1)])
    with pytest.raises(ValueError, match="later than 4"):
        reopened.merge(4, batch_df)
    reopened.compact()
    assert "Exchange" not in plan_of(reopened.read())


def test_mid_month_merge_loses_no_updates(spark, warehouse, awkward_dir):
    extract_df = read_extract(spark, awkward_dir)
    updates_df = read_updates(spark, awkward_dir)
    for batch_df in (updates_df.where(BEFORE_MID_FEBRUARY), updates_df, updates_df):
        merged_df = monthly.merge_by_month(
            Snapshot(warehouse, "accounts", extract_df), batch_df
        )
    assert_matches_sql(merged_df, awkward_dir, sql.SNAPSHOT_UPSERT)


def test_restart_appends_editions_without_rewriting_completed_ones(
    spark, warehouse, awkward_dir
):
    extract_df = read_extract(spark, awkward_dir)
    updates_df = read_updates(spark, awkward_dir)
    first_run_df = update_monthly_risk_kpis(
        extract_df, updates_df.where(BEFORE_MID_FEBRUARY), warehouse
    )
    assert first_run_df.agg(F.max("batch_month")).first()[0] == date(2025, 2, 1)
    first_run_files = list_files_recursively(warehouse.folder.path)

    editions_df = update_monthly_risk_kpis(extract_df, updates_df, warehouse)
    assert_matches_sql(editions_df, awkward_dir, sql.INCREMENTAL_PORTFOLIO_BY_RISK)
    all_files = list_files_recursively(warehouse.folder.path)
    assert first_run_files < all_files
    update_monthly_risk_kpis(extract_df, updates_df, warehouse)
    assert list_files_recursively(warehouse.folder.path) == all_files


def test_out_of_order_overlapping_batches_match_single_run(
    spark, warehouse, awkward_dir
):
    extract_df = read_extract(spark, awkward_dir)
    update_rows = read_updates(spark, awkward_dir).collect()
    Random(0).shuffle(update_rows)
    for batch_rows in (update_rows[:50], update_rows[:120], update_rows[100:]):
        batch_df = updates(spark, *batch_rows)
        merged_df = monthly.merge_by_month(
            Snapshot(warehouse, "accounts", extract_df), batch_df
        )
        editions_df = update_monthly_risk_kpis(extract_df, batch_df, warehouse)
    assert_matches_sql(merged_df, awkward_dir, sql.SNAPSHOT_UPSERT)
    assert_matches_sql(editions_df, awkward_dir, sql.INCREMENTAL_PORTFOLIO_BY_RISK)


def test_late_arriving_update_restates_monthly_editions(spark, warehouse, monkeypatch):
    def run_pipeline(*rows):
        monthly.merge_by_month(
            Snapshot(warehouse, "accounts", extract_df), updates(spark, *rows)
        )
        editions_df = update_monthly_risk_kpis(
            extract_df, updates(spark, *rows), warehouse
        )
        return {
            row.batch_month.month: row.total_balance for row in editions_df.collect()
        }

    def fail_before_march(editions_table, batch_id, compute):
        if len(editions_table.finished) == 3:
            raise InterruptedError("stopped on purpose")
        BatchPartitionedTable.write_once(editions_table, batch_id, compute)

    extract_df = extract(spark, account(1), account(2, balance=100))
    initial_updates = make_update(1, 101, "2025-01-10", balance=20), make_update(
        2, 102, "2025-03-01", balance=300
    )
    assert run_pipeline(*initial_updates) == {1: 120, 3: 320}

    same_timestamp_update = make_update(3, 101, "2025-01-10", balance=5000)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "write_once", fail_before_march)
        run_pipeline(*initial_updates, same_timestamp_update)
    assert run_pipeline() == {1: 5100, 3: 5300}
    assert_same_rows(
        read_balances(Snapshot(warehouse, "accounts")), [(101, 5000, 3), (102, 300, 2)]
    )

    null_key_update = make_update(4, None, "2025-02-01")
    april_update = make_update(5, 101, "2025-04-01", balance=7)
    assert run_pipeline(null_key_update, april_update) == {
        1: 5100,
        2: 5100,
        3: 5300,
        4: 307,
    }
