"""Full refresh of the dashboard tables for a single filter selection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bookgauge.dashboard import panels, text
from bookgauge.dashboard.selections import Selection, filter_options
from bookgauge.operators.distribution import compute_concentration, lorenz_curve
from bookgauge.operators.tables import unpivot_summaries
from bookgauge.operators.totals import totals
from bookgauge.schema import DIMENSIONS
from bookgauge.session import run_concurrently
from bookgauge.sources.scratch import materialize
from bookgauge.sources.warehouse import Warehouse, read_table

# Maps each of the seven numeric panels to its key column (None for single-row panels).
PANEL_ITEMS = {
    "portfolio_overview": None,
    "top_share": None,
    "concentration_band": None,
    "decile_profile": "decile",
    "flow_by_product": "account_type",
    "flow_by_region": "region",
    "risk_in_context": "risk_tolerance",
}


def refresh_page(
    spine_table: str, selection: Selection, target: Warehouse
) -> DataFrame:
    """Overwrite all dashboard tables in `target` and return the metrics of the seven panels.

    The spine table is not modified. A single scan computes the segment totals, which feed the
    filter options and all additive panels. The remaining panels scan only the selected balances.
    """
    spine_df = read_table(target.spark, spine_table)
    segments_df = materialize(totals(spine_df, DIMENSIONS))
    predicate = selection.predicate(segments_df)
    selected_df = segments_df.where(predicate)
    balances_df = spine_df.where(predicate).select("balance")
    selection_df = selection.as_table(target.spark)

    def write_segment_panels() -> None:
        target.write_all(
            filter_options=filter_options(segments_df),
            flow_by_product=panels.net_flow_by_dimension(selected_df, "account_type"),
            flow_by_region=panels.net_flow_by_dimension(selected_df, "region"),
            risk_in_context=panels.risk_in_context(segments_df, selection_df).drop(
                "selection_id"
            ),
        )

    def write_kpi_panels() -> None:
        overview_df = target.write("portfolio_overview", panels.overview(selected_df))
        concentration_df = materialize(compute_concentration(balances_df))
        keyed_dfs = (
            df.selectExpr("0L AS selection_id", "*")
            for df in (overview_df, concentration_df)
        )
        metrics_df = text.page_figures(selection_df, *keyed_dfs)
        target.write_all(
            top_share=concentration_df.where("accounts > 0").select(
                "total_balance", "top_10_balance", "top_10_share"
            ),
            concentration_band=concentration_df.select("gini", "band"),
            kpi_cards=text.kpi_cards(metrics_df).drop("selection_id"),
            portfolio_narrative=text.build_narrative(metrics_df).drop("selection_id"),
        )

    def write_deciles() -> None:
        deciles_df = target.write("decile_profile", panels.decile_profile(balances_df))
        target.write("decile_report", text.decile_report(deciles_df))

    def write_lorenz_curve() -> None:
        target.write("lorenz_curve", lorenz_curve(balances_df))

    run_concurrently(
        target.spark,
        [write_segment_panels, write_kpi_panels, write_deciles, write_lorenz_curve],
    )
    panel_tables = {
        name: (target.read(name), key_column)
        for name, key_column in PANEL_ITEMS.items()
    }
    return unpivot_summaries("panel", panel_tables)
