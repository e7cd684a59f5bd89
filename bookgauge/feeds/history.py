"""Account attribute history as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from bookgauge.feeds.state import IS_OPEN
from bookgauge.operators.ordering import RangePartitionedWindow
from bookgauge.schema import ACCOUNT_ATTRIBUTE_COLUMNS


def account_history(updates: DataFrame) -> DataFrame:
    """Return the validity periods of each account's risk tier, region and product.

    A period ends at the next update that changes any of the three or deletes the account. Ties on
    timestamp are resolved by the highest `update_id`. The window is range-partitioned, so skewed
    accounts are split across tasks.
    """
    attributes_expr = (
        f"struct({IS_OPEN} AS is_open, {', '.join(ACCOUNT_ATTRIBUTE_COLUMNS)})"
    )
    deduplicated = (
        updates.where("account_id IS NOT NULL")
        .groupBy("account_id", col("changed_at").alias("valid_from"))
        .agg(expr(f"max_by({attributes_expr}, update_id) AS traits"))
    )
    window = RangePartitionedWindow(deduplicated, ["valid_from"], by=["account_id"])
    changes = window.over(window.rows, previous={"earlier": "traits"}).where(
        "traits IS DISTINCT FROM earlier"
    )
    periods = window.over(
        changes,
        sums={"version_no": expr("int(traits.is_open)")},
        following={"valid_to": "valid_from"},
    )
    return periods.where("traits.is_open").selectExpr(
        "account_id",
        "int(version_no) AS version_no",
        *(f"traits.{name}" for name in ACCOUNT_ATTRIBUTE_COLUMNS),
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
