"""Entry points that run each portfolio analysis against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookgauge.analysis import exposure, rankings, series, slices, tiers
from bookgauge.feeds.state import current_state
from bookgauge.operators.distribution import lorenz_grid
from bookgauge.operators.totals import MEASURE_INPUTS
from bookgauge.plans.large_customers import LargeCustomerSplit
from bookgauge.plans.star import read_spine, read_star_schema
from bookgauge.schema import DIMENSIONS
from bookgauge.sources.dataset import read_extract, read_postings, read_updates
from bookgauge.sources.scratch import materialize
from bookgauge.sources.warehouse import Warehouse


def balance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by balance, with their decile, running total and portfolio totals."""
    return rankings.balance_ranking(read_spine(spark, data_dir))


def account_leverage_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account a portfolio-wide leverage quartile, to identify the most indebted."""
    return rankings.leverage_quartiles(read_spine(spark, data_dir))


def top_accounts_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest accounts per region, with their share of the regional balance."""
    spine = read_star_schema(spark, data_dir).counted("region", "account_id", "balance")
    return rankings.top_accounts(materialize(spine), "region")


def top_decile_exit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss per region and product if the portfolio's top-decile accounts left."""
    columns = ("region", "account_type", "account_id", "balance")
    return rankings.exit_impact(read_star_schema(spark, data_dir).counted(*columns))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare balance concentration at the customer and account levels."""
    return rankings.customer_concentration(read_extract(spark, data_dir))


def dormant_top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-decile accounts with no postings in the last 90 days of the feed."""
    extract = read_extract(spark, data_dir)
    postings = read_postings(spark, data_dir)
    return rankings.dormant_top_accounts(extract, postings)


def decile_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance decile transition matrix from the extract to the current state."""
    extract = read_extract(spark, data_dir)
    return rankings.decile_migration(
        extract, current_state(extract, read_updates(spark, data_dir))
    )


def segment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline metrics, top-decile share and Gini by risk tier, region and product."""
    spine = read_star_schema(spark, data_dir).counted(*DIMENSIONS, *MEASURE_INPUTS)
    return slices.scorecard(materialize(spine))


def lorenz_grid_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's Lorenz curve as 101 exact points, small enough to chart."""
    spine = read_star_schema(spark, data_dir).counted("region", "balance")
    return lorenz_grid(materialize(spine), ["region"])


def overview_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute headline metrics for every combination of at most one value per filter."""
    return slices.overview_cube(read_star_schema(spark, data_dir).totals(DIMENSIONS))


def gini_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the Gini coefficient within and between risk tiers, regions and products."""
    return slices.gini_decomposition(
        read_star_schema(spark, data_dir).counted(*DIMENSIONS, "balance")
    )


def approx_decile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate balance decile boundaries for the whole portfolio and for each region."""
    return slices.approx_decile_bounds(
        read_star_schema(spark, data_dir).counted("region", "balance")
    )


def approx_leverage_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each risk tier's loan-to-income quartiles, which are robust to outliers."""
    return LargeCustomerSplit.of(
        read_star_schema(spark, data_dir)
    ).leverage_percentiles((25, 50, 75))


def balance_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wealth tiers with head/tail breaks, to show the structure within the top decile."""
    return tiers.balance_tiers(read_extract(spark, data_dir))


def loan_exposure_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each risk tier's reported exposure into approved, pending and rejected loans."""
    star_schema = read_star_schema(spark, data_dir)
    return exposure.exposure_by_status(star_schema.fact, star_schema.customers)


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that are linked by mismatched ids or shared accounts."""
    return exposure.linked_customer_groups(read_extract(spark, data_dir))


def series_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the fact's list columns into a table of dated entries, quarantining invalid rows."""
    return series.unpack_series(read_extract(spark, data_dir), Warehouse.scratch(spark))


def series_monthly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net transactions per region and product from the fact's list columns."""
    return series.monthly_flow(read_extract(spark, data_dir))


def repayment_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount repaid and the longest run of missed payments for each approved loan."""
    return series.repayment_progress(read_extract(spark, data_dir))
