"""Streaming jobs that consume the account updates feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from bookgauge.feeds.running_totals import RunningTotals
from bookgauge.feeds.snapshot import Snapshot
from bookgauge.feeds.state import IS_OPEN
from bookgauge.operators.totals import headline_metrics
from bookgauge.plans.star import RATIOS, with_net_flow, with_ratios
from bookgauge.quality.checks import AcceptedRange, AcceptedValues, NotNull, RowCheck
from bookgauge.quality.report import offends_any
from bookgauge.quality.rules import get_declared_checks
from bookgauge.schema import ACCOUNT_STATE_COLUMNS, ID_COLUMNS, UPDATE_SCHEMA
from bookgauge.sources.batches import BatchPartitionedTable, VersionedTable
from bookgauge.sources.warehouse import Warehouse
from bookgauge.streaming.arrivals import DeduplicatedFeedTable
from bookgauge.streaming.job import StreamJob

# Maps each failure count in the daily quality report to its staging check type.
CHECK_TYPES_BY_METRIC = {
    "not_null_failures": NotNull,
    "value_failures": AcceptedValues,
    "range_failures": AcceptedRange,
    "failed": RowCheck,
}


class LiveAccounts(StreamJob):
    """Maintains `live_accounts`, with one row per open account seen in the stream."""

    name = "live_accounts"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.snapshot = Snapshot(warehouse, self.name)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.snapshot.merge(batch_id, batch_df)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        self.start(stream_df).awaitTermination()
        self.snapshot.compact()
        return self.result()

    def result(self) -> DataFrame:
        """Return the open accounts with their net flow, ratios and last update ID."""
        accounts_df = with_ratios(with_net_flow(self.snapshot.read()))
        return accounts_df.selectExpr(
            *ID_COLUMNS, *ACCOUNT_STATE_COLUMNS, "net_flow", *RATIOS, "last_update_id"
        )


class SegmentOverview(StreamJob):
    """Publishes headline metrics by risk tier and product to `segment_overview` after each batch.

    Totals are updated incrementally: when an account is updated, changes segment or closes, its old
    row is subtracted and its new row, if any, is added.
    """

    name = "segment_overview"

    def __init__(self, warehouse: Warehouse, extract_df: DataFrame) -> None:
        super().__init__(warehouse)
        self.snapshot = Snapshot(warehouse, "segment_accounts", extract_df)
        group_cols = ("risk_tolerance", "account_type")
        self.figures = RunningTotals(
            warehouse, self.name, extract_df, group_cols, headline_metrics()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.snapshot.merge(batch_id, batch_df)
        self.figures.advance(batch_id, lambda: self.snapshot.movements(batch_id))

    def result(self) -> DataFrame:
        return self.figures.current()


class QualityMonitor(StreamJob):
    """Applies the row-level staging checks to all updates except deletes.

    Failing updates are written to `failing_updates` and counted by received date in `daily_quality`.
    """

    name = "daily_quality"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        counts_ddl = ", ".join(
            f"{name} bigint" for name in ("checked", *CHECK_TYPES_BY_METRIC)
        )
        self.checked = DeduplicatedFeedTable(
            warehouse, "checked_updates", UPDATE_SCHEMA, "update_id"
        )
        self.failing = BatchPartitionedTable(
            warehouse, "failing_updates", UPDATE_SCHEMA
        )
        self.report = VersionedTable(
            warehouse, self.name, f"received_on date, {counts_ddl}"
        )
        self._fails = {
            name: _fails(check_type)
            for name, check_type in CHECK_TYPES_BY_METRIC.items()
        }

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_updates_df = self.checked.admit(batch_id, batch_df.where(IS_OPEN))
        self.failing.write_once(
            batch_id, lambda: new_updates_df.where(self._fails["failed"])
        )
        counts_df = new_updates_df.select(
            expr("date(received_at) AS received_on"),
            lit(1).alias("checked"),
            *(
                condition.cast("int").alias(name)
                for name, condition in self._fails.items()
            ),
        )
        self.report.add(batch_id, counts_df, by=["received_on"])

    def result(self) -> DataFrame:
        return self.report.latest()


def _fails(check_type: type[RowCheck]) -> Column:
    """Build a predicate for updates that fail a `check_type` staging check on any column they have."""
    checks = get_declared_checks("staging", check_type)
    return offends_any(
        [
            check
            for check in checks
            if check.column in (*ID_COLUMNS, *ACCOUNT_STATE_COLUMNS)
        ]
    )
