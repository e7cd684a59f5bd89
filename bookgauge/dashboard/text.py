"""Formatted text for the portfolio dashboard: KPI cards, narrative summary and decile table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    concat,
    concat_ws,
    expr,
    format_string,
    isnotnull,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    when,
)

from bookgauge.functions.formatting import (
    MISSING_PLACEHOLDER,
    count_text,
    format_gini,
    money_text,
    percent_text,
)
from bookgauge.schema import FILTERS, DashboardFilter

# Sentence templates for the narrative summary.
SIZE_SENTENCE = (
    "The portfolio currently holds %s accounts with a combined balance of %s."
)
FLOW_SENTENCE = "On average, accounts are %s - net contributions are %s per account."
CONCENTRATION_SENTENCE = (
    "Balance distribution shows %s: the top 10%% of accounts hold %s of total assets."
)
FILTERED_SENTENCE = "You are viewing a filtered subset of the portfolio."


def join_panels_to_selections(
    selections_df: DataFrame, *panel_dfs: DataFrame
) -> DataFrame:
    """Left join single-row panels on `selection_id`, keeping selections that match no accounts."""
    for panel_df in panel_dfs:
        selections_df = selections_df.join(panel_df, "selection_id", "left")
    defaults = {"accounts": 0, "band": MISSING_PLACEHOLDER}
    return selections_df.fillna(
        {k: v for k, v in defaults.items() if k in selections_df.columns}
    )


def page_figures(
    selections_df: DataFrame, overview_df: DataFrame, concentration_df: DataFrame
) -> DataFrame:
    """Return one row per selection with all metrics used by the KPI cards and the summary."""
    concentration_metrics_df = concentration_df.select(
        "selection_id", "top_10_balance", "top_10_share", "gini", "band"
    )
    return join_panels_to_selections(
        selections_df, overview_df, concentration_metrics_df
    )


def kpi_cards(metrics_df: DataFrame) -> DataFrame:
    """Build nine labelled, formatted KPI cards for each row of `page_figures`."""
    # Formatted values keyed by card label, in display order.
    cards = {
        "Total accounts": count_text("accounts"),
        "Total balance": money_text("total_balance"),
        "Total credit exposure": money_text("total_loan_amount"),
        "Balance-weighted product rate": percent_text("weighted_avg_interest_rate"),
        "Total net contributions": money_text("total_net_flow"),
        "Avg net contributions": money_text("avg_net_flow"),
        "Top 10% of accounts hold": percent_text("top_10_share"),
        "Their combined balance": money_text("top_10_balance"),
        "Gini coefficient": format_gini("gini", "band"),
    }
    cards_map = map_from_arrays(lit(list(cards)), array(*cards.values()))
    return metrics_df.select("selection_id", posexplode(cards_map)).selectExpr(
        "selection_id", "pos + 1 AS position", "key AS label", "value"
    )


def build_narrative(metrics_df: DataFrame) -> DataFrame:
    """Build a text summary of size, growth and concentration for each row of `page_figures`.

    A zero or null mean flow is reported as shrinking. A filter list that covers every value
    excludes no rows, but is still reported as an active filter.
    """
    labelled_df = metrics_df.withColumns(
        {
            "flow_direction": expr("if(avg_net_flow > 0, 'growing', 'shrinking')"),
            "active_filters": concat_ws("; ", *map(_active_filter_text, FILTERS)),
        }
    )
    share_text = percent_text("top_10_share")
    summary = concat_ws(
        " ",
        format_string(
            SIZE_SENTENCE, count_text("accounts"), money_text("total_balance")
        ),
        format_string(FLOW_SENTENCE, "flow_direction", money_text("avg_net_flow")),
        when(
            isnotnull("top_10_share"),
            format_string(CONCENTRATION_SENTENCE, lower("band"), share_text),
        ),
        when(expr("active_filters != ''"), FILTERED_SENTENCE),
    )
    return labelled_df.select(
        "selection_id", "flow_direction", "active_filters", summary.alias("summary")
    )


def decile_report(deciles_df: DataFrame) -> DataFrame:
    """Format a `decile_profile` for display.

    `tier` sets the chart emphasis: 1 for D1, 2 for D2 and D3, and 3 for the rest.
    """
    amount_columns = ("min_balance", "avg_balance", "max_balance", "total_balance")
    return deciles_df.withColumnRenamed("decile", "position").select(
        expr("concat('D', position) AS decile"),
        "position",
        "accounts",
        *(money_text(name).alias(name) for name in amount_columns),
        expr(
            "CASE WHEN position = 1 THEN 1 WHEN position <= 3 THEN 2 ELSE 3 END AS tier"
        ),
    )


def _active_filter_text(chosen: DashboardFilter) -> Column:
    filter_text = concat(lit(f"{chosen.label}: "), array_join(chosen.list_column, ", "))
    return when(array_size(chosen.list_column) > 0, filter_text)
