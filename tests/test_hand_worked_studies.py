"""Tests for the analyses on small datasets with hand-calculated expected results."""

from datetime import datetime

from bookgauge.analysis.rankings import customer_concentration
from bookgauge.analysis.slices import gini_decomposition
from bookgauge.feeds.bridge import balance_bridge
from bookgauge.feeds.history import account_history
from bookgauge.plans.star import build_star_schema
from bookgauge.quality.impact import compute_kpi_impact
from bookgauge.schema import DIMENSIONS, MONEY_TOTAL_TYPE
from bookgauge.sources.dataset import read_updates
from tests.compare import assert_same_rows
from tests.rows import account, extract, table, make_update, write_data_folder


def get_column_types(df):
    return [data_type for _, data_type in df.dtypes]


def test_balance_bridge_attributes_each_change_to_its_cause(spark):
    north_accounts = [
        account(i, region="N", balance=x) for i, x in enumerate([100, 200, 400, 800], 1)
    ]
    updates = [
        make_update(1, 101, "2025-01-01", region="N", balance=130),
        make_update(2, 102, "2025-01-01", region="S", balance=250),
        make_update(3, 103, "2025-01-01", change_type="delete"),
        make_update(4, 999, "2025-01-01", region="S", balance=7),
    ]
    updates_df = table(spark, "account_updates", updates)
    bridge_df = balance_bridge(extract(spark, *north_accounts), updates_df, "region")
    assert get_column_types(bridge_df) == ["string", *[MONEY_TOTAL_TYPE] * 7]
    # Columns: region, opening, opened, closed, moved in, moved out, revalued, closing.
    expected = [("N", 1500, 0, -400, 0, -200, 30, 930), ("S", 0, 7, 0, 250, 0, 0, 257)]
    assert_same_rows(bridge_df, expected)


def test_duplicated_row_counts_four_times_in_kpis(spark):
    rows = [account(1, balance=100), account(2, balance=50), account(2, balance=50)]
    impact_df = compute_kpi_impact(extract(spark, *rows))
    assert get_column_types(impact_df) == [
        "string",
        "string",
        "double",
        "double",
        "double",
    ]
    assert_same_rows(
        impact_df.where("metric LIKE '%balance' OR metric = 'accounts'"),
        [
            ("Low", "accounts", 5, 1, 4),
            ("Low", "total_balance", 300, 100, 2),
            ("Low", "avg_balance", 60, 100, -0.4),
        ],
    )


def test_concentration_differs_between_account_and_customer_level(spark):
    rows = [account(i, customer_id=1 if i < 4 else 2, balance=25) for i in range(1, 5)]
    concentration_df = customer_concentration(extract(spark, *rows)).drop("band")
    assert get_column_types(concentration_df) == [
        "string",
        "bigint",
        MONEY_TOTAL_TYPE,
        "double",
        "double",
    ]
    assert_same_rows(
        concentration_df,
        [("account", 4, 100, 0.25, 0), ("customer", 2, 100, 0.75, 0.25)],
    )


def test_gini_decomposes_into_within_and_between_group_components(spark):
    # The six pairwise differences of 1, 2, 3 and 4 sum to 10; 4 accounts * total balance 10 = 40.
    segments = [("Low", "N"), ("Low", "S"), ("High", "N"), ("High", "S")]
    rows = [
        account(i, balance=i, risk_tolerance=t, region=r)
        for i, (t, r) in enumerate(segments, 1)
    ]
    decomposition_df = gini_decomposition(extract(spark, *rows))
    assert get_column_types(decomposition_df) == ["string", *["double"] * 4]
    assert_same_rows(
        decomposition_df,
        [
            ("risk_tolerance", 10 / 40, 2 / 40, 8 / 40, 0),
            ("region", 10 / 40, 4 / 40, 4 / 40, 2 / 40),
            ("account_type", 10 / 40, 10 / 40, 0, 0),
        ],
    )


def test_gini_decomposition_handles_duplicate_ids_null_groups_and_invalid_balances(
    at_scale,
):
    # The duplicated row fans out to eight rows. With balances 1000 and 1003, the pairwise
    # differences sum to 8 + 16 + 3.
    rows = [account(1, balance=1001, region=None)] * 2
    rows += [account(2, balance=1000, region="N"), account(3, balance=1003, region="N")]
    rows += [
        account(4, balance=-1),
        account(5, balance=None),
        account(6, customer_id=None),
    ]
    spine_df = build_star_schema(extract(at_scale, *rows)).counted(
        *DIMENSIONS, "balance"
    )
    scale = 1 / (10 * 10_011)
    assert_same_rows(
        gini_decomposition(spine_df),
        [
            ("risk_tolerance", 27 * scale, 27 * scale, 0, 0),
            ("region", 27 * scale, 3 * scale, 8 * scale, 16 * scale),
            ("account_type", 27 * scale, 27 * scale, 0, 0),
        ],
    )


def test_gini_decomposition_is_null_without_positive_balances(spark):
    for rows in ([], [account(1, balance=0), account(2, balance=-3)]):
        decomposition_df = gini_decomposition(extract(spark, *rows))
        assert_same_rows(
            decomposition_df, [(name, None, None, None, None) for name in DIMENSIONS]
        )


def test_account_history_closes_period_on_segment_change_or_delete(spark, tmp_path):
    updates = [
        make_update(1, 7, "2025-01-01", region="N"),
        make_update(2, 7, "2025-01-02", region="N", balance=99),
        make_update(3, 7, "2025-01-03", region="overruled at the same instant"),
        make_update(4, 7, "2025-01-03", region="S"),
        make_update(5, 7, "2025-01-04", change_type="delete"),
        make_update(6, 7, "2025-01-05", region="S"),
    ]
    data_dir = write_data_folder(tmp_path, account_updates=updates[::-1] * 2)
    history_df = account_history(read_updates(spark, data_dir))
    periods_df = history_df.drop("account_id", "risk_tolerance", "account_type")
    assert get_column_types(periods_df) == [
        "int",
        "string",
        "timestamp_ntz",
        "timestamp_ntz",
        "boolean",
    ]
    jan_1, _, jan_3, jan_4, jan_5 = (datetime(2025, 1, day) for day in range(1, 6))
    assert_same_rows(
        periods_df,
        [
            (1, "N", jan_1, jan_3, False),
            (2, "S", jan_3, jan_4, False),
            (3, "S", jan_5, None, True),
        ],
    )
