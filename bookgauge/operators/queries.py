"""Standalone queries that apply each generic operator to a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookgauge.functions.arithmetic import weighted_avg
from bookgauge.functions.tiles import DECILES
from bookgauge.operators import distribution, ordering, tables
from bookgauge.operators.ordering import Descending
from bookgauge.operators.totals import figures, totals
from bookgauge.schema import ACCOUNT_STATE_COLUMNS, ID_COLUMNS, MONEY_TOTAL_TYPE
from bookgauge.sources.dataset import read_extract, read_updates


def valid_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract rows with a non-negative balance, as used for concentration metrics."""
    return distribution.filter_valid_balances(read_extract(spark, data_dir)).select(
        *ID_COLUMNS, "balance"
    )


def key_lookup(
    spark: SparkSession, data_dir: str, status: str = "pending"
) -> DataFrame:
    """Return the loan applications with the given status (pending by default)."""
    loans_df = tables.filter_equals(
        read_extract(spark, data_dir), "loan_status", status
    )
    return loans_df.select(
        *ID_COLUMNS, "loan_amount", "loan_purpose", "loan_term", "interest_rate"
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the extract with the update feed's non-delete records, keeping duplicates."""
    updates_df = read_updates(spark, data_dir).where("change_type != 'delete'")
    return tables.append(
        read_extract(spark, data_dir).selectExpr(
            "'extract' AS origin", *ID_COLUMNS, *ACCOUNT_STATE_COLUMNS
        ),
        updates_df.selectExpr(
            "'update' AS origin", *ID_COLUMNS, *ACCOUNT_STATE_COLUMNS
        ),
    )


def weighted_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loan-weighted and balance-weighted average interest rate per loan purpose."""
    return (
        read_extract(spark, data_dir)
        .groupBy("loan_purpose")
        .agg(
            weighted_avg("interest_rate", "loan_amount").alias("loan_weighted_rate"),
            weighted_avg("interest_rate", "balance").alias("balance_weighted_rate"),
        )
    )


def global_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each loan in the extract a global row number, by amount descending."""
    return ordering.with_row_number(
        _loans(spark, data_dir), [Descending("loan_amount"), *ID_COLUMNS]
    )


def global_ntile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each extract row the same balance decile as the KPI table does."""
    balances_df = read_extract(spark, data_dir).select(*ID_COLUMNS, "balance")
    deciles_df = ordering.with_tile(
        balances_df, [Descending("balance"), *ID_COLUMNS], DECILES
    )
    return deciles_df.withColumnRenamed("tile", "balance_decile")


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the overall row count and total credit exposure to each loan in the extract."""
    return ordering.with_totals(_loans(spark, data_dir), "loan_amount").selectExpr(
        *ID_COLUMNS, "loan_amount", "n", f"cast(total AS {MONEY_TOTAL_TYPE}) AS total"
    )


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative sum of the extract's valid balances, in ascending balance order."""
    balances_df = valid_balances(spark, data_dir)
    return ordering.with_running_sums(
        balances_df, ["balance", *ID_COLUMNS], cum_balance="balance"
    ).selectExpr(
        *ID_COLUMNS,
        "balance",
        f"cast(cum_balance AS {MONEY_TOTAL_TYPE}) AS cum_balance",
    )


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's credit exposure per loan purpose, ranked alphabetically."""
    exposure_df = _exposure_by(spark, data_dir, "loan_purpose")
    return tables.with_position(
        exposure_df, "loan_purpose", tables.key_order("loan_purpose")
    )


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's credit exposure per borrower sector, ranked by exposure descending."""
    sort_order = tables.measure_order("total_loan_amount", "sector")
    return tables.with_position(
        _exposure_by(spark, data_dir, "sector"), "sector", sort_order
    )


def sort_by_risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's credit exposure per risk tier, ranked Low to High, without joins."""
    exposure_df = _exposure_by(spark, data_dir, "risk_tolerance")
    return tables.with_position(exposure_df, "risk_tolerance", tables.risk_tier_order())


def _loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir).select(*ID_COLUMNS, "loan_amount")


def _exposure_by(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    totals_df = totals(read_extract(spark, data_dir), [key])
    return totals_df.select(key, *figures("accounts", "total_loan_amount"))
