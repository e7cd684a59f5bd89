"""Aggregations over the postings feed of individual transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from bookgauge.operators.joins import skew_join
from bookgauge.operators.ordering import with_running_sums
from bookgauge.operators.sketches import approx_rolling_distinct
from bookgauge.schema import ID_COLUMNS, MONEY_TOTAL_TYPE

# Maps each posting kind to the fact table measure that it contributes to.
MEASURE_BY_KIND = {
    "deposit": "deposits",
    "withdrawal": "withdrawals",
    "transfer": "transfers",
    "international_transfer": "international_transfers",
    "investment": "investments",
}


def deduplicate_postings(postings: DataFrame, *columns: str) -> DataFrame:
    """Select `posting_id` and `columns`, dropping redeliveries, which are exact duplicate rows."""
    return postings.select("posting_id", *columns).distinct()


def contributions(postings: DataFrame) -> DataFrame:
    """Filter to postings that affect net flow: deposits and withdrawals with a non-null amount."""
    return postings.where("kind IN ('deposit', 'withdrawal') AND amount IS NOT NULL")


def roll_forward(fact: DataFrame, postings: DataFrame) -> DataFrame:
    """Build the next snapshot by adding each account's postings to its fact row measures.

    As with net flow, only deposits and withdrawals affect the balance. A null measure stays null.
    """
    measures = MEASURE_BY_KIND.values()
    sum_exprs = (
        f"sum(if(kind = '{k}', amount, 0)) AS new_{m}"
        for k, m in MEASURE_BY_KIND.items()
    )
    period_totals = (
        deduplicate_postings(postings, "account_id", "kind", "amount")
        .groupBy("account_id")
        .agg(count("*").alias("postings"), *map(expr, sum_exprs))
    )
    deltas = {name: f"coalesce(new_{name}, 0)" for name in measures}
    deltas = {"balance": f"{deltas['deposits']} - {deltas['withdrawals']}", **deltas}
    joined = skew_join(
        fact.select(*ID_COLUMNS, *deltas), period_totals, "account_id", "left"
    )
    return joined.selectExpr(
        *ID_COLUMNS,
        "coalesce(postings, 0) AS postings",
        *(
            f"cast({name} + {delta} AS {MONEY_TOTAL_TYPE}) AS {name}"
            for name, delta in deltas.items()
        ),
    )


def running_net_flow(postings: DataFrame) -> DataFrame:
    """Return each deposit and withdrawal with the account's cumulative net flow.

    A settlement account can hold a large share of all postings, so the running sum is
    range-partitioned to spread skewed accounts across tasks.
    """
    flows = (
        contributions(postings)
        .where("account_id IS NOT NULL")
        .withColumn("flow", expr("if(kind = 'deposit', amount, -amount)"))
    )
    statements = with_running_sums(
        deduplicate_postings(flows, "account_id", "posted_at", "flow"),
        ["posted_at", "posting_id"],
        by=["account_id"],
        entry_no=lit(1),
        so_far="flow",
    )
    cum_net_flow = col("so_far").cast(MONEY_TOTAL_TYPE).alias("cum_net_flow")
    return statements.select(
        "posting_id", "account_id", "entry_no", "flow", cum_net_flow
    )


def approx_active_accounts(postings: DataFrame) -> DataFrame:
    """Estimate the distinct accounts with a posting per day and over a trailing 30-day window."""
    activity = postings.selectExpr("date(posted_at) AS posted_on", "account_id")
    estimates = approx_rolling_distinct(activity, "account_id", "posted_on", days=30)
    return estimates.toDF("posted_on", "active_day", "active_30_days")
