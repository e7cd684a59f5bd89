"""Analyses that rank individual accounts across the whole portfolio."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    when,
)

from bookgauge.functions.arithmetic import safe_divide
from bookgauge.functions.tiles import DECILES, QUARTILES, tile_for_position
from bookgauge.operators.counted import with_copies
from bookgauge.operators.distribution import (
    compute_concentration,
    filter_valid_balances,
)
from bookgauge.operators.joins import join_aggregates
from bookgauge.operators.ordering import (
    Descending,
    RangePartitionedWindow,
    with_row_number,
    with_tile,
)
from bookgauge.operators.tables import append
from bookgauge.plans.kpis import LEVERAGE_ORDER
from bookgauge.schema import ID_COLUMNS, MONEY_TOTAL_TYPE
from bookgauge.session import run_concurrently
from bookgauge.sources.scratch import materialize

BALANCE_DESC_ORDER = (Descending("balance"), "account_id")


def balance_ranking(spine: DataFrame) -> DataFrame:
    """Return each valid balance with its rank, decile, running total and portfolio totals."""
    balances = filter_valid_balances(spine).select(
        "account_id", "customer_id", "balance"
    )
    window = RangePartitionedWindow(balances, [*BALANCE_DESC_ORDER, "customer_id"])
    ranked = window.over(window.rows, sums={"rn": lit(1), "cum_balance": "balance"})
    return ranked.withColumn("n", lit(window.count).cast("bigint")).select(
        "rn",
        *balances.columns,
        expr(tile_for_position("rn", DECILES)).alias("decile"),
        col("cum_balance").cast(MONEY_TOTAL_TYPE),
        "n",
        window.rows.agg(F.sum("balance"))
        .scalar()
        .cast(MONEY_TOTAL_TYPE)
        .alias("total_balance"),
    )


def leverage_quartiles(spine: DataFrame) -> DataFrame:
    """Assign each spine row a portfolio-wide loan-to-income quartile; null ratios rank highest."""
    ratios = materialize(spine.select(*ID_COLUMNS, "risk_tolerance", "loan_to_income"))
    tiled = with_tile(ratios, [*LEVERAGE_ORDER, "customer_id"], QUARTILES)
    return tiled.withColumnRenamed("tile", "leverage_quartile")


def top_accounts(spine: DataFrame, dimension: str, top_n: int = 10) -> DataFrame:
    """Return the `top_n` largest valid balances per group, with their shares of the group total.

    `spine` is scanned twice and may be weighted by `copies`. Spark applies a filter on row number
    within each task before the shuffle, so large groups do not cause skew.
    """
    balances = with_copies(filter_valid_balances(spine))
    rank_window = Window.partitionBy(dimension).orderBy(desc("balance"), "account_id")

    def filter_top_n(candidates: DataFrame) -> DataFrame:
        ranked = candidates.withColumn("position", row_number().over(rank_window))
        return ranked.where(col("position") <= top_n)

    copy_index = expr(f"explode(sequence(1, least(copies, {top_n})))")
    group_totals = balances.groupBy(dimension).agg(
        expr("sum(balance * copies) AS group_total")
    )
    top = join_aggregates(
        filter_top_n(filter_top_n(balances).withColumn("copy", copy_index)),
        group_totals,
        [dimension],
    )
    running_total = F.sum("balance").over(
        Window.partitionBy(dimension).orderBy("position")
    )
    return top.select(
        dimension,
        "position",
        "account_id",
        "balance",
        safe_divide("balance", "group_total").alias("balance_share"),
        safe_divide(running_total, "group_total").alias("cum_share"),
    )


def exit_impact(spine: DataFrame) -> DataFrame:
    """Compute the loss per region and product if the portfolio's top-decile accounts left."""
    group_cols = ("region", "account_type")
    balances = with_copies(filter_valid_balances(spine)).select(
        *group_cols, "account_id", "balance", "copies"
    )
    return (
        with_tile(materialize(balances), [*BALANCE_DESC_ORDER, *group_cols], DECILES)
        .withColumn("leaving", expr("if(tile = 1, copies, 0)"))
        .groupBy(*group_cols)
        .agg(
            expr("sum(copies) AS accounts"),
            expr("sum(balance * copies) AS total_balance"),
            expr("sum(leaving) AS leaving_accounts"),
            expr("sum(balance * leaving) AS leaving_balance"),
        )
        .withColumn("leaving_share", safe_divide("leaving_balance", "total_balance"))
    )


def aggregate_account_balances(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per account with its maximum valid balance and any extra `aggregates`."""
    grouped = (
        filter_valid_balances(df).where("account_id IS NOT NULL").groupBy("account_id")
    )
    return grouped.agg(F.max("balance").alias("balance"), *aggregates)


def customer_concentration(extract: DataFrame) -> DataFrame:
    """Compute balance concentration by account and by customer, who may hold many accounts.

    Each account is counted once, at its maximum valid balance. An account with several holders is
    attributed to the smallest customer id, and one with no holder is treated as its own customer,
    so both levels have the same total balance.
    """
    accounts = materialize(
        aggregate_account_balances(extract, F.min("customer_id").alias("holder"))
    )
    fallback_key = when(isnull("holder"), col("account_id"))
    customers = accounts.groupBy("holder", fallback_key).agg(
        F.sum("balance").alias("balance")
    )
    unit_balances = append(
        accounts.selectExpr("'account' AS unit", "balance"),
        customers.selectExpr("'customer' AS unit", "balance"),
    )
    return compute_concentration(unit_balances, ["unit"]).selectExpr(
        "unit", "accounts AS units", "total_balance", "top_10_share", "gini", "band"
    )


def top_decile_accounts(accounts: DataFrame) -> DataFrame:
    """Return the top decile of accounts by balance, each with its exact `balance_rank`.

    `accounts` should be the materialized output of `aggregate_account_balances`. The quantile
    sketch has a rank error of at most 0.01%, so its 89th percentile is a safe lower bound for the
    top decile, and rows below it do not need to be sorted.
    """
    account_count, lower_bound = accounts.selectExpr(
        "count(*)", "percentile_approx(double(balance), 0.89)"
    ).first()
    candidates = accounts.where(col("balance") >= lit(lower_bound))
    ranked = with_row_number(candidates, BALANCE_DESC_ORDER, name="balance_rank")
    return ranked.where((col("balance_rank") - 1) * DECILES < account_count)


def dormant_top_accounts(
    extract: DataFrame, postings: DataFrame, min_idle_days: int = 90
) -> DataFrame:
    """Return the top-decile accounts with no postings in the feed's last `min_idle_days` days."""
    top_decile = top_decile_accounts(materialize(aggregate_account_balances(extract)))
    last_posting_date = F.max("posted_at").cast("date")
    last_activity = postings.groupBy("account_id").agg(
        last_posting_date.alias("last_posted_on")
    )
    idle_days = datediff(postings.agg(last_posting_date).scalar(), "last_posted_on")
    return (
        top_decile.join(last_activity, "account_id", "left")
        .where(coalesce(idle_days, lit(min_idle_days)) >= min_idle_days)
        .select("account_id", "balance", "balance_rank", "last_posted_on")
    )


def decile_migration(opening: DataFrame, closing: DataFrame) -> DataFrame:
    """Compute the transition matrix of balance deciles between two snapshots.

    The decile is null for a snapshot in which the account is unranked.
    """

    def assign_deciles(df: DataFrame, balance_col: str, decile_col: str) -> DataFrame:
        tiled = with_tile(
            materialize(aggregate_account_balances(df)), BALANCE_DESC_ORDER, DECILES
        )
        return tiled.withColumnsRenamed({"balance": balance_col, "tile": decile_col})

    opening_deciles, closing_deciles = run_concurrently(
        opening.sparkSession,
        [
            partial(assign_deciles, opening, "opening_balance", "from_decile"),
            partial(assign_deciles, closing, "closing_balance", "to_decile"),
        ],
    )
    return (
        opening_deciles.join(closing_deciles, "account_id", "full")
        .groupBy("from_decile", "to_decile")
        .agg(
            count("*").alias("accounts"),
            F.sum("opening_balance").cast(MONEY_TOTAL_TYPE).alias("opening_balance"),
            F.sum("closing_balance").cast(MONEY_TOTAL_TYPE).alias("closing_balance"),
        )
    )
