"""Tests for refreshing the portfolio dashboard page from a persisted spine table."""

from bookgauge.dashboard.refresh import refresh_page
from bookgauge.dashboard.selections import Selection, filter_segments
from bookgauge.plans import star
from tests.compare import assert_same_rows, list_files_recursively, plan_of
from tests.rows import account, extract


def write_spine_table(warehouse):
    rows = [
        account(1, balance=1500, deposits=1010),
        account(2, balance=8500, interest_rate=0.1),
        account(3, risk_tolerance="High"),
    ]
    star_schema = star.build_star_schema(extract(warehouse.spark, *rows))
    warehouse.write(
        "spine",
        star.account_metrics(
            star_schema.fact, star_schema.customers, star_schema.accounts
        ),
    )
    return warehouse.qualified("spine")


def read_kpi_card_values(warehouse):
    return [
        row.value for row in warehouse.read("kpi_cards").orderBy("position").collect()
    ]


def test_refresh_overwrites_page_tables_without_modifying_spine(warehouse):
    spine_table = write_spine_table(warehouse)
    spine_files = list_files_recursively((warehouse.folder / "spine").path)

    refresh_page(spine_table, Selection(risk_tolerances=["Low"]), warehouse)
    assert read_kpi_card_values(warehouse) == [
        *("2", "$10,000", "$20", "9.25%", "$1,000", "$500"),
        *("85.00%", "$8,500", "0.350 - Moderate concentration"),
    ]
    expected_summary = (
        "The portfolio currently holds 2 accounts with a combined balance of $10,000. "
        "On average, accounts are growing - net contributions are $500 per account. "
        "Balance distribution shows moderate concentration: the top 10% of accounts hold 85.00% "
        "of total assets. You are viewing a filtered subset of the portfolio."
    )
    narrative_df = warehouse.read("portfolio_narrative")
    assert_same_rows(
        narrative_df, [("growing", "Risk appetite: Low", expected_summary)]
    )
    lorenz_df = warehouse.read("lorenz_curve")
    assert_same_rows(lorenz_df, [(0, 2, 0, 0), (1, 2, 0.5, 0.15), (2, 2, 1, 1)])
    risk_context_df = warehouse.read("risk_in_context").select(
        "risk_tolerance", "accounts", "is_selected"
    )
    assert_same_rows(risk_context_df, [("Low", 2, True), ("High", 1, False)])

    refresh_page(spine_table, Selection(regions=["Nowhere"]), warehouse)
    assert read_kpi_card_values(warehouse) == ["0", *["-"] * 8]
    assert all(
        warehouse.read(t).isEmpty()
        for t in ("lorenz_curve", "top_share", "decile_report")
    )
    assert warehouse.read("filter_options").count() == 4
    assert list_files_recursively((warehouse.folder / "spine").path) == spine_files


def test_selection_filter_is_pushed_down_to_scan(warehouse):
    spine_df = warehouse.spark.table(write_spine_table(warehouse))
    plan = plan_of(
        filter_segments(spine_df, Selection(risk_tolerances=["Low", "Medium"]))
    )
    assert "PushedFilters: [In(risk_tolerance, [Low,Medium])]" in plan
