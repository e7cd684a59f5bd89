"""Processing of the update feed by calendar month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lead, lit

from bookgauge.feeds import state
from bookgauge.feeds.snapshot import Snapshot
from bookgauge.functions.columns import month_start
from bookgauge.operators.distribution import (
    compute_concentration,
    filter_valid_balances,
)
from bookgauge.operators.joins import skew_join
from bookgauge.operators.tables import append, create_small_table
from bookgauge.sources.scratch import materialize, temporary_tables


def merge_by_month(snapshot: Snapshot, updates: DataFrame) -> DataFrame:
    """Merge updates in one batch per arrival month, then compact and return the snapshot.

    `updates` may be a full or partial feed. An update is merged if it is newer than the account's
    stored version, regardless of arrival time, so out-of-order runs cannot lose updates.
    """
    monthly_updates = state.latest_updates(
        updates.withColumn("month", month_start("received_at")), ["month"]
    )
    with temporary_tables(updates.sparkSession):
        # Sort by month so that each batch's scan can skip the data of other months.
        new_updates = materialize(
            snapshot.not_yet_held(monthly_updates).sortWithinPartitions("month")
        )
        for (month,) in sorted(new_updates.select("month").distinct().collect()):
            snapshot.merge(
                snapshot.next_batch, new_updates.where(col("month") == month)
            )
    snapshot.compact()
    return snapshot.read()


def concentration_trend(extract: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the month-end top-decile share and Gini coefficient for each month with changes.

    Each balance is assigned a validity interval. Rows with the same balance and interval are
    pre-aggregated before being exploded by month, which avoids rebuilding the portfolio per month.
    """
    months = sorted(
        row[0] for row in updates.select(month_start("changed_at")).distinct().collect()
    )
    monthly_updates = state.latest_updates(
        updates.withColumn("since", month_start("changed_at")), ["since"]
    )
    account_window = Window.partitionBy("account_id").orderBy("since")
    updated = monthly_updates.withColumn(
        "until", lead("since").over(account_window)
    ).where(state.IS_OPEN)

    first_changes = updates.groupBy("account_id").agg(
        month_start(F.min("changed_at")).alias("until")
    )
    balances = filter_valid_balances(extract).select("account_id", "balance")
    opening_balances = skew_join(balances, first_changes, "account_id", "left")

    intervals = append(
        filter_valid_balances(updated).select("balance", "since", "until"),
        opening_balances.selectExpr("balance", "NULL AS since", "until"),
    )
    monthly_balances = (
        intervals.groupBy("balance", "since", "until")
        .agg(count("*").alias("copies"))
        .withColumn("month_start", explode(lit(months).cast("array<date>")))
        .where("(month_start < since OR month_start >= until) IS NOT TRUE")
    )
    calendar = create_small_table(
        extract.sparkSession, [(month,) for month in months], "month_start date"
    )
    trend = calendar.join(
        compute_concentration(monthly_balances, ["month_start"]), "month_start", "left"
    )
    return trend.fillna({"accounts": 0}).select(
        "month_start", "accounts", "total_balance", "top_10_share", "gini"
    )
