"""Wealth tiers by head/tail breaks (Jiang, 2013), which suit heavy tails better than deciles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, size

from bookgauge.functions.arithmetic import safe_divide
from bookgauge.operators.distribution import filter_valid_balances
from bookgauge.sources.scratch import materialize


def balance_tiers(df: DataFrame) -> DataFrame:
    """Bucket valid balances into tiers by repeatedly splitting at the mean.

    Balances at or below the mean form a tier, and the rest are split again until none remain.
    The distinct balances are materialized in sorted order, so each iteration can skip the data
    below the previous threshold.
    """
    balance_counts = (
        filter_valid_balances(df).groupBy("balance").agg(count("*").alias("copies"))
    )
    balance_counts = materialize(balance_counts.sortWithinPartitions("balance"))
    thresholds = [Decimal(-1)]
    while (
        threshold := _truncated_mean(
            balance_counts.where(col("balance") > thresholds[-1])
        )
    ) is not None:
        thresholds.append(threshold)

    tier = size(F.filter(lit(thresholds), lambda threshold: threshold < col("balance")))
    tier_stats = (
        balance_counts.withColumn("tier", tier)
        .groupBy("tier")
        .agg(
            expr("sum(copies) AS accounts"),
            expr("min(balance) AS min_balance"),
            expr("max(balance) AS max_balance"),
            expr("sum(balance * copies) AS total_balance"),
        )
    )
    # These unpartitioned windows are cheap because there is only one row per tier.
    cumulative_window = Window.orderBy(desc("tier"))
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    balance_sum = F.sum("total_balance")
    return tier_stats.select(
        "tier",
        safe_divide(
            balance_sum.over(cumulative_window),
            F.sum("accounts").over(cumulative_window),
        ).alias("cut"),
        *tier_stats.drop("tier").columns,
        safe_divide("total_balance", balance_sum.over(global_window)).alias(
            "balance_share"
        ),
    )


def _truncated_mean(balance_counts: DataFrame) -> Decimal | None:
    """Return the mean balance truncated to cents, or None if the input is empty.

    Balances are whole cents, so the truncated mean splits them the same way as the exact mean.
    """
    return balance_counts.selectExpr(
        "(sum(balance * copies) * 100 div sum(copies)) * 0.01"
    ).first()[0]
