"""Versioned monthly risk-tier KPIs, maintained incrementally from out-of-order updates.

A month's KPIs describe the portfolio after all updates received by the end of that month. The feed
is only roughly ordered, so a run can include late rows for a month that is already published, which
is then restated. Progress is tracked by the updates applied, not by a time watermark. Each run
writes these tables, in order:

    applied     the latest update per account and month, if newer than any already applied
    changes     the resulting deltas to the totals for each month and tier
    editions    a new version of the KPIs for every affected month

Each write is idempotent and keyed by run ID, so the next run completes an interrupted one.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from bookgauge.feeds import state
from bookgauge.operators.joins import skew_join
from bookgauge.operators.tables import append, create_small_table
from bookgauge.operators.totals import figures, totals
from bookgauge.sources.batches import BatchPartitionedTable, VersionedTable
from bookgauge.sources.scratch import materialize, temporary_tables
from bookgauge.sources.warehouse import Warehouse

TABLE_NAME = "monthly_portfolio_by_risk"
INITIAL_RUN_ID = -1

# Months are indexed from year 0. A version ID is run_id * _MONTHS + month.
_MONTHS = 1_000_000
_GROUP_KEYS = ("month", "risk_tolerance")


def update_monthly_risk_kpis(
    extract: DataFrame, updates: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Apply new updates from a full or partial feed and return the latest KPIs for each month."""
    monthly_kpis = MonthlyRiskKpis(warehouse, extract)
    monthly_kpis.apply(updates)
    return monthly_kpis.read()


class MonthlyRiskKpis:
    """Versioned monthly KPIs stored in a warehouse and initialized from `extract`."""

    def __init__(self, warehouse: Warehouse, extract: DataFrame) -> None:
        self._spark = warehouse.spark
        self._opening = state.initial_versions(extract).withColumn("month", lit(0))
        initial_totals = totals(self._opening, _GROUP_KEYS)
        self._applied = BatchPartitionedTable(
            warehouse, f"{TABLE_NAME}_applied", self._opening.schema
        )
        self._changes = BatchPartitionedTable(
            warehouse,
            f"{TABLE_NAME}_changes",
            totals(initial_totals, _GROUP_KEYS).schema,
        )
        self._editions = VersionedTable(
            warehouse, TABLE_NAME, _compute_kpis(initial_totals).schema
        )
        self._changes.write_once(INITIAL_RUN_ID, lambda: initial_totals)

    def apply(self, updates: DataFrame) -> None:
        """Apply updates idempotently, skipping any that were already applied."""
        last_run_id = max(self._applied.finished, default=INITIAL_RUN_ID)
        with temporary_tables(self._spark):
            if last_run_id != INITIAL_RUN_ID:
                self._complete(last_run_id)
            new_updates = materialize(self._unapplied(updates))
            if not new_updates.isEmpty():
                self._applied.write_once(last_run_id + 1, lambda: new_updates)
                self._complete(last_run_id + 1)

    def read(self) -> DataFrame:
        """Return the latest KPIs for each month, with the month's first day as `batch_month`."""
        latest_by_month = {
            version_id % _MONTHS: version_id for version_id in self._editions.finished
        }
        months = create_small_table(
            self._spark, latest_by_month.items(), "month int, batch_id bigint"
        )
        batch_month_expr = "make_date(month div 12, month % 12 + 1, 1) AS batch_month"
        batch_months = months.selectExpr(batch_month_expr, "batch_id")
        return batch_months.join(
            self._spark.table(self._editions.table), "batch_id"
        ).drop("batch_id")

    def _unapplied(self, updates: DataFrame) -> DataFrame:
        """Return the latest update per account and month, unless it was already applied.

        Null account IDs form a group too: a month with only such updates must still be published.
        """
        month_expr = "year(received_at) * 12 + month(received_at) - 1 AS month"
        incoming = updates.selectExpr(
            *state.VERSION_COLUMNS, month_expr, "false AS is_applied"
        )
        combined = append(
            incoming, self._applied.read().withColumn("is_applied", lit(True))
        )
        changed_at, update_id, *other_columns = state.VERSION_COLUMNS
        max_version = F.max(
            struct(changed_at, update_id, "is_applied", *other_columns)
        ).alias("last")
        latest = (
            combined.groupBy("account_id", "month")
            .agg(max_version)
            .select("month", "last.*")
        )
        return latest.where("NOT is_applied").drop("is_applied")

    def _complete(self, run_id: int) -> None:
        self._changes.write_once(run_id, partial(self._changes_of, run_id))
        run_months = {
            month
            for (month,) in self._applied.read([run_id])
            .select("month")
            .distinct()
            .collect()
        }
        published_months = {
            version_id % _MONTHS for version_id in self._editions.finished
        }
        changes = self._changes.read()
        for month in sorted(
            month for month in run_months | published_months if month >= min(run_months)
        ):
            changes_to_date = changes.where(col("month") <= month)
            self._editions.write_once(
                run_id * _MONTHS + month, partial(_compute_kpis, changes_to_date)
            )

    def _changes_of(self, run_id: int) -> DataFrame:
        """Return a run's deltas: its accounts' movements after the run minus those before it."""

        def compute_movements(monthly_updates: DataFrame) -> DataFrame:
            batches = monthly_updates.dropna(subset="account_id").withColumnRenamed(
                "month", "batch_id"
            )
            movements = state.movements(self._opening.drop("month"), batches)
            return movements.withColumnRenamed("batch_id", "month")

        new_updates = self._applied.read([run_id])
        if run_id == self._applied.finished[0]:
            return totals(compute_movements(new_updates), _GROUP_KEYS)
        prior_updates = self._spark.table(self._applied.table).where(
            col("batch_id") < run_id
        )
        account_ids = new_updates.select("account_id").distinct()
        affected_updates = skew_join(
            prior_updates.drop("batch_id"), account_ids, "account_id", "left_semi"
        )
        before = materialize(affected_updates)
        after = materialize(
            state.latest_updates(append(before, new_updates), ["month"])
        )
        retractions = compute_movements(before).withColumn("copies", -col("copies"))
        return totals(append(compute_movements(after), retractions), _GROUP_KEYS)


def _compute_kpis(parts: DataFrame) -> DataFrame:
    kpis = figures(
        *("accounts", "total_balance", "total_loan_amount", "avg_net_flow"),
        weighted_avg_interest_rate="loan_weighted_rate",
    )
    return (
        totals(parts, ["risk_tolerance"])
        .where("row_count > 0")
        .select("risk_tolerance", *kpis)
    )
