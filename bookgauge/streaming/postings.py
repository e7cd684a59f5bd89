"""Streaming jobs that consume the postings feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from bookgauge.feeds.postings import contributions
from bookgauge.operators.joins import fits_broadcast, skew_join
from bookgauge.plans.star import with_net_flow
from bookgauge.schema import MONEY_TYPE, MONEY_TOTAL_TYPE
from bookgauge.sources.account_files import (
    AccountFileIndex,
    AffectedBuckets,
    cluster_by_account,
)
from bookgauge.sources.batches import VersionedTable
from bookgauge.sources.scratch import materialize
from bookgauge.sources.warehouse import Warehouse
from bookgauge.streaming.arrivals import DeduplicatedFeedTable
from bookgauge.streaming.job import StreamJob

_CONTRIBUTION_SCHEMA = f"posting_id bigint, account_id bigint, posted_on date, kind string, amount {MONEY_TYPE}"
_DAILY_FLOW_SCHEMA = (
    "posted_on date, account_type string, postings bigint, "
    f"deposits {MONEY_TOTAL_TYPE}, withdrawals {MONEY_TOTAL_TYPE}, net_flow {MONEY_TOTAL_TYPE}"
)
_ALERT_SCHEMA = (
    f"posting_id bigint, account_id bigint, kind string, amount {MONEY_TYPE}, "
    f"transaction_threshold {MONEY_TYPE}, excess decimal(19,2)"
)


class AccountAttributeLookup:
    """A lookup table for one account attribute, materialized once and joined to every batch.

    If an account has conflicting values in the extract, the minimum is used. Each batch reads only
    the files that contain its accounts.
    """

    def __init__(self, extract_df: DataFrame, column: str) -> None:
        grouped = extract_df.dropna(subset=["account_id", column]).groupBy("account_id")
        lookup_df = grouped.agg(F.min(column).alias(column))
        self._files = AccountFileIndex(materialize(cluster_by_account(lookup_df)))

    def added_to(self, postings_df: DataFrame) -> DataFrame:
        """Left-join the attribute onto a batch of postings; it is null for unmatched accounts."""
        account_ids_df = postings_df.select("account_id")
        lookup_df = self._files.read(AffectedBuckets(account_ids_df))
        if fits_broadcast(account_ids_df) and not fits_broadcast(lookup_df):
            # Prefilter with a broadcast semi join to avoid shuffling the lookup for a small batch.
            lookup_df = lookup_df.join(
                broadcast(account_ids_df), "account_id", "left_semi"
            )
        return skew_join(postings_df, lookup_df, "account_id", "left")


class DailyNetFlow(StreamJob):
    """Publishes `daily_net_flow` by day and product. Late postings update their posting date."""

    name = "daily_net_flow"
    columns = ("posting_id", "account_id", "posted_at", "kind", "amount")

    def __init__(self, warehouse: Warehouse, extract_df: DataFrame) -> None:
        super().__init__(warehouse)
        self._products = AccountAttributeLookup(extract_df, "account_type")
        self.counted = DeduplicatedFeedTable(
            warehouse, "contributions", _CONTRIBUTION_SCHEMA, "posting_id"
        )
        self.flows = VersionedTable(warehouse, self.name, _DAILY_FLOW_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        contributions_df = contributions(batch_df).selectExpr(
            "posting_id", "account_id", "date(posted_at) AS posted_on", "kind", "amount"
        )
        flows_df = self._products.added_to(
            self.counted.admit(batch_id, contributions_df)
        ).selectExpr(
            "posted_on",
            "account_type",
            "1 AS postings",
            "if(kind = 'deposit', amount, 0) AS deposits",
            "if(kind = 'withdrawal', amount, 0) AS withdrawals",
        )
        self.flows.add(
            batch_id, with_net_flow(flows_df), by=["posted_on", "account_type"]
        )

    def result(self) -> DataFrame:
        return self.flows.latest()


class ThresholdAlerts(StreamJob):
    """Appends one row to `threshold_alerts` per posting that exceeds its account's threshold."""

    name = "threshold_alerts"
    columns = ("posting_id", "account_id", "kind", "amount")

    def __init__(self, warehouse: Warehouse, extract_df: DataFrame) -> None:
        super().__init__(warehouse)
        self._limits = AccountAttributeLookup(extract_df, "transaction_threshold")
        self.alerts = DeduplicatedFeedTable(
            warehouse, self.name, _ALERT_SCHEMA, "posting_id"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.admit(batch_id, batch_df, self._over_limit)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _over_limit(self, batch_df: DataFrame) -> DataFrame:
        enriched_df = self._limits.added_to(batch_df)
        excess = expr("amount - transaction_threshold")
        return enriched_df.withColumn("excess", excess).where("excess > 0")
