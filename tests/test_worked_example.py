"""Check metrics against hand-calculated values for a portfolio of thirteen accounts."""

import pytest
from pyspark.sql.functions import concat, lit

from bookgauge.analysis.rankings import leverage_quartiles
from bookgauge.analysis.slices import scorecard
from bookgauge.dashboard import panels
from bookgauge.dashboard.selections import Selection, filter_segments
from bookgauge.operators.distribution import compute_concentration, lorenz_curve
from bookgauge.plans import kpis, star
from tests.rows import account, extract

COLUMNS = (
    "risk_tolerance region account_type balance deposits withdrawals investments loan_amount "
    "interest_rate income_level"
).split()
ROWS = [
    ("Low", "North", "checking", 0, 100, 50, 0, 1000, 0.05, 50000),
    ("Low", "North", "savings", 100, 200, 50, 10, 2000, 0.04, 40000),
    ("Low", "South", "savings", 100, 0, 100, 20, 3000, 0.06, 30000),
    ("Low", "South", "credit", 200, 300, 300, 0, 4000, 0.10, 20000),
    ("Medium", "North", "checking", 300, 500, 100, 30, 5000, 0.08, 20000),
    ("Medium", "O'Hare", "investment", 400, 100, 400, 200, 6000, 0.07, 20000),
    ("Medium", "South", "savings", 500, 250, 50, 50, 8000, 0.03, 20000),
    ("Medium", None, "credit", 600, 0, 200, 60, 10000, 0.12, 20000),
    ("High", "North", "investment", 800, 900, 100, 400, 12000, 0.09, 20000),
    ("High", "South", "checking", 2000, 400, 900, 100, 15000, 0.11, 20000),
    ("High", "North", "investment", 5000, 1000, 0, 2500, 20000, 0.02, 20000),
    ("Low", "South", "credit", -500, 0, 300, 0, 7000, 0.15, 0),
    ("Medium", "North", "checking", None, 50, 50, 0, 9000, 0.05, 60000),
]


@pytest.fixture(scope="module")
def book(spark):
    rows = (
        account(i, **dict(zip(COLUMNS, row))) for i, row in enumerate(ROWS, start=1)
    )
    return star.build_star_schema(star.stage(extract(spark, *rows)))


@pytest.fixture(scope="module")
def spine(book):
    return star.account_metrics(book.fact, book.customers, book.accounts)


def collect_rounded(df, *sort_cols):
    sorted_df = df.orderBy(*sort_cols) if sort_cols else df
    return [
        tuple(round(v, 6) if isinstance(v, float) else v for v in r)
        for r in sorted_df.collect()
    ]


def test_overview_weights_interest_rate_by_balance(spine):
    assert collect_rounded(panels.overview(spine)) == [
        (13, 9500, 102000, 0.051158, 92.307692, 1200)
    ]


def test_portfolio_by_risk_weights_interest_rate_by_loan_amount(book):
    assert collect_rounded(
        kpis.portfolio_by_risk(book.fact, book.customers), "position"
    ) == [
        ("High", 1, 3, 7800, 2600, 47000, 433.333333, 0.066596),
        ("Low", 2, 5, -100, -20, 17000, -40, 0.103529),
        ("Medium", 3, 5, 1800, 450, 38000, 20, 0.071316),
    ]


def test_null_region_is_grouped_separately(spine):
    assert collect_rounded(
        panels.net_flow_by_dimension(spine, "region"), "position"
    ) == [
        ("North", 1, 2400, 6, 6200),
        (None, 2, -200, 1, 600),
        ("O'Hare", 3, -300, 1, 400),
        ("South", 4, -700, 5, 2300),
    ]


def test_kpi_tables_include_negative_and_null_balances(book):
    deciles = collect_rounded(kpis.balance_deciles(book.fact), "balance_decile")
    assert [row[1] for row in deciles] == [2, 2, 2, 1, 1, 1, 1, 1, 1, 1]
    assert [row[2] for row in deciles] == [
        7000,
        1400,
        900,
        300,
        200,
        100,
        100,
        0,
        -500,
        None,
    ]
    assert collect_rounded(kpis.wealth_concentration(book.fact)) == [
        (9500, 7000, 0.736842)
    ]


def test_dashboard_excludes_negative_and_null_balances(spine):
    deciles = collect_rounded(panels.decile_profile(spine), "decile")
    assert [row[-1] for row in deciles] == [
        7000,
        800,
        600,
        500,
        400,
        300,
        200,
        100,
        100,
        0,
    ]
    assert collect_rounded(panels.top_share(spine)) == [(10000, 7000, 0.7)]


def test_zero_income_ranks_as_highest_leverage(spine):
    top_quartile_df = leverage_quartiles(spine).where("leverage_quartile = 4")
    assert {row.account_id for row in top_quartile_df.collect()} == {110, 111, 112}
    assert collect_rounded(kpis.leverage_by_risk(spine), "position") == [
        ("High", 1, 3, 20000, 15666.666667, 0.783333, 0.666667),
        ("Low", 2, 5, 28000, 3400, 0.0925, 0.2),
        ("Medium", 3, 5, 28000, 7600, 0.32, 0),
    ]


def test_supports_string_join_keys(book, spine):
    string_keys = {
        name: concat(lit("#"), name) for name in ("customer_id", "account_id")
    }
    tables = (book.fact, book.customers, book.accounts)
    rekeyed_dfs = (
        df.withColumns({k: v for k, v in string_keys.items() if k in df.columns})
        for df in tables
    )
    actual_df = kpis.leverage_by_risk(star.account_metrics(*rekeyed_dfs))
    assert collect_rounded(actual_df, "position") == collect_rounded(
        kpis.leverage_by_risk(spine), "position"
    )


def test_gini_equals_one_minus_twice_area_under_lorenz_curve(spine):
    cumulative_shares = [row[-1] for row in collect_rounded(lorenz_curve(spine), "rn")]
    assert cumulative_shares == [
        0,
        0,
        0.01,
        0.02,
        0.04,
        0.07,
        0.11,
        0.16,
        0.22,
        0.3,
        0.5,
        1,
    ]
    area = (sum(cumulative_shares) - 0.5) / 11
    concentration = compute_concentration(spine).first()
    assert (concentration.gini, concentration.band) == (
        pytest.approx(1 - 2 * area),
        "High concentration",
    )


@pytest.mark.parametrize(
    ("regions", "kept"),
    [
        ([], 13),
        (["North", "South"], 11),
        (["O'Hare"] * 3, 1),
        (["North", "South", "Unknown"], 11),
        (["North", "South", "O'Hare"], 13),
    ],
)
def test_filter_includes_null_region_only_when_no_or_all_regions_selected(
    spine, regions, kept
):
    assert filter_segments(spine, Selection(regions=regions)).count() == kept


def test_scorecard_slice_matches_filtered_dashboard(spine):
    north_metrics = (6, 6200, 49000, 0.032258, 400, 2400)
    assert collect_rounded(
        panels.overview(filter_segments(spine, Selection(regions=["North"])))
    ) == [north_metrics]
    assert collect_rounded(scorecard(spine, ["region"]).where("region = 'North'")) == [
        ("North", *north_metrics, 5000, 0.806452, 0.690323, "High concentration")
    ]
