"""Change data capture (CDC) logic for applying the update feed to the portfolio.

An update is either an account's full new state or a delete. The update with the greatest
`changed_at`, then `update_id`, replaces all of the account's extract rows. This rule is independent
of arrival order and batching, so duplicate and late-arriving updates need no special handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, expr

from bookgauge.operators.joins import skew_join
from bookgauge.operators.tables import append
from bookgauge.schema import ACCOUNT_STATE_COLUMNS

STATE_COLUMNS = ("account_id", "customer_id", *ACCOUNT_STATE_COLUMNS)

# The leading columns are the sort key for an account's versions. They are null in extract rows.
VERSION_COLUMNS = ("changed_at", "update_id", "change_type", *STATE_COLUMNS)
IS_OPEN = "change_type IS DISTINCT FROM 'delete'"
SNAPSHOT_COLUMNS = (*STATE_COLUMNS, "update_id AS last_update_id")


def initial_versions(extract: DataFrame) -> DataFrame:
    """Convert extract rows to initial versions that any update supersedes."""
    return extract.selectExpr(
        "cast(NULL AS timestamp_ntz) AS changed_at",
        "bigint(NULL) AS update_id",
        "string(NULL) AS change_type",
        *STATE_COLUMNS,
    )


def latest_updates(updates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest update, including deletes, for each account and `by` group.

    Updates with a null account ID are ignored. Rows are partially aggregated before the shuffle.
    """
    max_version = expr(f"max(struct({', '.join(VERSION_COLUMNS)})) AS last")
    grouped = updates.where("account_id IS NOT NULL").groupBy("account_id", *by)
    return grouped.agg(max_version).select(*by, "last.*")


def latest_versions(versions: DataFrame) -> DataFrame:
    """Drop superseded versions, keeping deletes as tombstones to override older, late updates."""
    updates = versions.where("update_id IS NOT NULL")
    initial_rows = versions.where("update_id IS NULL")
    updated_ids = updates.select("account_id").distinct()
    return append(
        latest_updates(updates),
        skew_join(initial_rows, updated_ids, "account_id", "left_anti"),
    )


def current_state(extract: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the portfolio after all updates. `last_update_id` is null in remaining extract rows."""
    versions = append(initial_versions(extract), updates.selectExpr(*VERSION_COLUMNS))
    return latest_versions(versions).where(IS_OPEN).selectExpr(*SNAPSHOT_COLUMNS)


def movements(versions: DataFrame, batches: DataFrame) -> DataFrame:
    """Return each batch's delta rows: additions (`copies` 1) and retractions (`copies` -1).

    `versions` holds all versions from before the first batch. `batches` is a materialized table of
    `latest_updates` per increasing `batch_id`. Only the affected accounts are shuffled, and each
    account's window partition has at most one row per batch.
    """
    affected_ids = batches.select("account_id").distinct()
    updates = versions.where("update_id IS NOT NULL")
    prior_updates = skew_join(updates, affected_ids, "account_id", "left_semi")
    history = batches.unionByName(
        latest_updates(prior_updates), allowMissingColumns=True
    ).selectExpr(
        "account_id", "batch_id", f"struct({', '.join(VERSION_COLUMNS)}) AS offered"
    )
    window = Window.partitionBy("account_id").orderBy(asc_nulls_first("batch_id"))
    previous_version = F.max("offered").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    effective_updates = history.withColumn("held", previous_version).where(
        "batch_id IS NOT NULL AND (held IS NULL OR offered > held)"
    )
    deltas = (
        effective_updates.selectExpr(
            "batch_id", "stack(2, 1L, offered, -1L, held) AS (copies, version)"
        )
        .where("version IS NOT NULL")
        .select("batch_id", "copies", "version.*")
    )
    first_updates = effective_updates.where("held IS NULL").selectExpr(
        "account_id", "batch_id", "-1L copies"
    )
    initial_retractions = skew_join(
        versions.where("update_id IS NULL"), first_updates, "account_id"
    )
    return (
        append(deltas, initial_retractions)
        .where(IS_OPEN)
        .selectExpr("batch_id", "copies", *STATE_COLUMNS)
    )
