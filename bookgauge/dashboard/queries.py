"""Portfolio dashboard queries, run on a data folder for all of its saved selections at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookgauge.dashboard import panels, selections, text
from bookgauge.dashboard.refresh import refresh_page
from bookgauge.dashboard.selections import BY_SELECTION, Selection
from bookgauge.operators import distribution
from bookgauge.operators.totals import MEASURE_INPUTS
from bookgauge.plans.star import read_spine, read_star_schema
from bookgauge.schema import DIMENSIONS, ID_COLUMNS
from bookgauge.sources.dataset import read_input
from bookgauge.sources.scratch import materialize
from bookgauge.sources.warehouse import Warehouse

CONSERVATIVE_SELECTION = Selection(
    risk_tolerances=("Low", "Medium"),
    account_types=("checking", "savings", "investment"),
)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available values for each of the three filters."""
    return selections.filter_options(
        read_star_schema(spark, data_dir).counted(*DIMENSIONS)
    )


def segment_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spine rows that match each saved selection."""
    spine_df = read_spine(spark, data_dir).select(
        *ID_COLUMNS, *DIMENSIONS, "balance", "net_flow"
    )
    return selections.selected_rows(
        materialize(spine_df), _read_saved_selections(spark, data_dir)
    )


def portfolio_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six headline metrics per saved selection, including those matching no rows."""
    overview_df = panels.overview(_selected_totals(spark, data_dir), BY_SELECTION)
    return text.join_panels_to_selections(
        _read_saved_selections(spark, data_dir).select(*BY_SELECTION), overview_df
    )


def flow_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by net contributions within each saved selection, largest first."""
    return panels.net_flow_by_dimension(
        _selected_totals(spark, data_dir), "account_type", BY_SELECTION
    )


def flow_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by net contributions within each saved selection, largest first."""
    return panels.net_flow_by_dimension(
        _selected_totals(spark, data_dir), "region", BY_SELECTION
    )


def risk_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full spine by risk tier, numbered in business order."""
    return panels.risk_breakdown(
        read_star_schema(spark, data_dir).totals(["risk_tolerance"])
    )


def risk_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unfiltered risk breakdown per saved selection, flagging its selected tiers."""
    tiers_df = read_star_schema(spark, data_dir).totals(["risk_tolerance"])
    return panels.risk_in_context(tiers_df, _read_saved_selections(spark, data_dir))


def top_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-decile balance share per saved selection, excluding overdrawn accounts."""
    return panels.top_share(_selected_rows(spark, data_dir, "balance"), BY_SELECTION)


def decile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance deciles and their bounds for each saved selection."""
    return panels.decile_profile(
        _selected_rows(spark, data_dir, "balance"), BY_SELECTION
    )


def concentration_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient and its concentration band for each saved selection."""
    concentration_df = distribution.compute_concentration(
        _selected_rows(spark, data_dir, "balance"), BY_SELECTION
    )
    metrics_df = text.join_panels_to_selections(
        _read_saved_selections(spark, data_dir), concentration_df
    )
    return metrics_df.select(*BY_SELECTION, "gini", "band")


def approx_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Gini and top-decile share per saved selection to within 0.004, without sorting."""
    spine_df = read_star_schema(spark, data_dir).counted(*DIMENSIONS, "balance")
    histogram_df = materialize(distribution.balance_histogram(spine_df, DIMENSIONS))
    selected_df = selections.selected_segments(
        histogram_df, _read_saved_selections(spark, data_dir)
    )
    return distribution.approx_concentration(selected_df, BY_SELECTION)


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine formatted KPI cards for each saved selection."""
    return text.kpi_cards(_page_figures(spark, data_dir))


def portfolio_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's text summary for each saved selection."""
    return text.build_narrative(_page_figures(spark, data_dir))


def decile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the formatted decile table for the unfiltered dashboard."""
    balances_df = distribution.filter_valid_balances(
        read_star_schema(spark, data_dir).counted("balance")
    )
    return text.decile_report(panels.decile_profile(materialize(balances_df)))


def gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gini coefficient of the full spine as a single row."""
    return distribution.compute_concentration(
        read_star_schema(spark, data_dir).counted("balance")
    ).select("gini")


def lorenz_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative account and balance shares at each account, by ascending balance."""
    return distribution.lorenz_points(read_spine(spark, data_dir))


def lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio's full Lorenz curve: the origin plus one point per account."""
    return distribution.lorenz_curve(read_spine(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, selection: Selection = CONSERVATIVE_SELECTION
) -> DataFrame:
    """Write the spine, refresh the dashboard for one selection, and return the panel metrics."""
    warehouse = Warehouse.scratch(spark)
    warehouse.write("account_metrics", read_spine(spark, data_dir))
    return refresh_page(warehouse.qualified("account_metrics"), selection, warehouse)


def _read_saved_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "saved_selections")


def _selected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    segments_df = materialize(read_star_schema(spark, data_dir).totals(DIMENSIONS))
    return selections.selected_segments(
        segments_df, _read_saved_selections(spark, data_dir)
    )


def _selected_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return selections.selected_facts(
        read_star_schema(spark, data_dir),
        _read_saved_selections(spark, data_dir),
        *columns,
    )


def _page_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    selected_df = _selected_rows(spark, data_dir, *MEASURE_INPUTS)
    return text.page_figures(
        _read_saved_selections(spark, data_dir),
        panels.overview(selected_df, BY_SELECTION),
        distribution.compute_concentration(selected_df, BY_SELECTION),
    )
