"""Queries that build the models from a data directory. Tables are written to a scratch schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookgauge.operators.tables import append
from bookgauge.plans import intake, kpis, star
from bookgauge.plans.large_customers import leverage_rows
from bookgauge.plans.models import get_models_in_layers
from bookgauge.plans.views import create_views
from bookgauge.schema import EXTRACT_SCHEMA, ID_COLUMNS
from bookgauge.session import run_concurrently
from bookgauge.sources.archive import RESTORED_CSV_FORMAT, restore_deliveries
from bookgauge.sources.dataset import read_extract, read_input, register_extract
from bookgauge.sources.scratch import materialize
from bookgauge.sources.warehouse import Warehouse


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging model: all extract rows, with the second customer ID column dropped."""
    return star.stage(read_extract(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension."""
    customers_df = star.dim_customer(staging(spark, data_dir))
    return Warehouse.scratch(spark).write("dim_customer", customers_df)


def dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the account dimension."""
    accounts_df = star.dim_account(staging(spark, data_dir))
    return Warehouse.scratch(spark).write("dim_account", accounts_df)


def account_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table."""
    fact_df = star.account_snapshot(staging(spark, data_dir))
    return Warehouse.scratch(spark).write("account_snapshot", fact_df)


def account_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the spine: the fact table joined to both dimensions, plus net flow and three ratios."""
    return Warehouse.scratch(spark).write(
        "account_metrics", star.read_spine(spark, data_dir)
    )


def net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deposits, withdrawals and net flow for each fact row."""
    flows_df = read_extract(spark, data_dir).select(
        *ID_COLUMNS, "deposits", "withdrawals"
    )
    return star.with_net_flow(flows_df)


def account_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three ratios for each extract row from its own columns, without joins."""
    return star.with_ratios(read_extract(spark, data_dir)).select(
        *ID_COLUMNS, *star.RATIOS
    )


def fact_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each loan and balance to its customer's risk tier, as used by the risk-tier KPIs."""
    star_schema = star.read_star_schema(spark, data_dir)
    return star.with_customer(
        star_schema.fact.select(
            *ID_COLUMNS, "balance", "loan_amount", "interest_rate", "loan_status"
        ),
        star_schema.customers.select("customer_id", "risk_tolerance"),
    )


def account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spine rows that match each staff account lookup request."""
    star_schema = star.read_star_schema(spark, data_dir)
    requests_df = read_input(spark, data_dir, "lookup_requests")
    return star.lookup_accounts(
        requests_df, star_schema.fact, star_schema.customers, star_schema.accounts
    )


def portfolio_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balances, credit exposure, net flow and the loan-weighted rate per risk tier."""
    star_schema = star.read_star_schema(spark, data_dir)
    return kpis.portfolio_by_risk(star_schema.fact, star_schema.customers)


def leverage_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each risk tier's leverage and the share of its rows in the top leverage quartile."""
    return kpis.leverage_by_risk(leverage_rows(star.read_star_schema(spark, data_dir)))


def balance_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole book in ten equal groups by balance, richest first."""
    return kpis.balance_deciles(star.account_snapshot(read_extract(spark, data_dir)))


def wealth_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top balance decile's share of the total balance."""
    return kpis.wealth_concentration(
        star.account_snapshot(read_extract(spark, data_dir))
    )


def stage_csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files and write their staging table."""
    input_dir = restore_deliveries(spark, data_dir)
    return intake.stage_csv_files(
        input_dir, Warehouse.scratch(spark), RESTORED_CSV_FORMAT
    )


def csv_to_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate all models from the delivered CSV files, and return the KPI metrics."""
    input_dir = restore_deliveries(spark, data_dir)
    return intake.build_from_csv_files(
        input_dir, Warehouse.scratch(spark), RESTORED_CSV_FORMAT
    )


def append_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered CSV files to the staged extract and summarize the combined portfolio."""
    warehouse = Warehouse.scratch(spark)
    warehouse.write("staging", staging(spark, data_dir))
    input_dir = restore_deliveries(spark, data_dir)
    return intake.summarize_combined_book(
        intake.append_csv_files(input_dir, warehouse, RESTORED_CSV_FORMAT)
    )
