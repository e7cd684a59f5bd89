"""What the page's queries return, stated as plain DuckDB SQL. The tests compare the two."""

from bookgauge.operators.sql import BALANCE_WEIGHTED_RATE, BUSINESS_ORDER
from bookgauge.plans.sql import MODELS, unpivot_sql
from bookgauge.schema import DIMENSIONS

HEADLINE_FIGURES = f"""
    sum(balance) AS total_balance, sum(loan_amount) AS total_loan_amount,
    {BALANCE_WEIGHTED_RATE} AS weighted_avg_interest_rate,
    sum(net_flow) / count(net_flow) AS avg_net_flow, sum(net_flow) AS total_net_flow"""

GINI_BAND = """
    CASE WHEN gini >= 0.70 THEN 'Extreme concentration' WHEN gini >= 0.55 THEN 'High concentration'
         WHEN gini >= 0.35 THEN 'Moderate concentration'
         WHEN gini >= 0 THEN 'Relatively even distribution' ELSE '-' END"""


def concentration_sql(table: str, by: str) -> str:
    """Each group's `n`, `total`, top-tenth balance and share, and Gini, by ranking every row."""
    return f"""
        SELECT {by}, n, sum(balance) AS total,
               sum(balance) FILTER ((n - i) * 10 < n) AS top_10_balance,
               top_10_balance / nullif(total, 0) AS top_10_share,
               sum((2 * i - n - 1) * balance) / nullif(n * total, 0) AS gini
        FROM (
            SELECT *, row_number() OVER (PARTITION BY {by} ORDER BY balance) AS i,
                   count(*) OVER (PARTITION BY {by}) AS n
            FROM {table} WHERE balance >= 0
        ) GROUP BY {by}, n"""


def _format_money_sql(figure: str) -> str:
    return f"coalesce('$' || format('{{:,.0f}}', {figure}::DOUBLE), '-')"


def _format_percent_sql(figure: str) -> str:
    return f"coalesce(format('{{:.2f}}%', {figure} * 100), '-')"


def _flow_by_sql(key: str) -> str:
    order = f"PARTITION BY selection_id ORDER BY sum(net_flow) DESC, {key}"
    return f"""
        SELECT selection_id, {key}, row_number() OVER ({order})::INT AS position,
               sum(net_flow) AS total_net_flow, count(*) AS accounts, sum(balance) AS total_balance
        FROM kept GROUP BY selection_id, {key}"""


_SELECTION_PREDICATE = " AND ".join(
    f"""(coalesce(len({name}s), 0) = 0 OR list_contains({name}s, {name})
         OR list_has_all({name}s, (SELECT list(DISTINCT {name}) FROM account_metrics)))"""
    for name in DIMENSIONS
)

_PANEL_CTES = f"""
    {MODELS},
    kept AS (SELECT selection_id, m.* FROM selections, account_metrics m WHERE {_SELECTION_PREDICATE}),
    spread AS ({concentration_sql("kept", "selection_id")}),
    portfolio_overview AS (
        SELECT selection_id, count(account_id) AS accounts, {HEADLINE_FIGURES}
        FROM selections LEFT JOIN kept USING (selection_id) GROUP BY selection_id
    ), top_share AS (
        SELECT selection_id, total AS total_balance, top_10_balance, top_10_share FROM spread
    ), concentration_band AS (
        SELECT selection_id, gini, {GINI_BAND} AS band
        FROM selections LEFT JOIN spread USING (selection_id)
    ), decile_profile AS (
        SELECT selection_id, tile::INT AS decile, count(*) AS accounts, min(balance) AS min_balance,
               sum(balance) / count(*) AS avg_balance, max(balance) AS max_balance,
               sum(balance) AS total_balance
        FROM (
            SELECT *, ntile(10) OVER (PARTITION BY selection_id ORDER BY balance DESC) AS tile
            FROM kept WHERE balance >= 0
        ) GROUP BY selection_id, tile
    ),
    flow_by_product AS ({_flow_by_sql("account_type")}),
    flow_by_region AS ({_flow_by_sql("region")}),
    risk_breakdown AS (
        SELECT risk_tolerance, row_number() OVER (ORDER BY {BUSINESS_ORDER})::INT AS position,
               accounts, total_balance, total_loan_amount, avg_net_flow
        FROM (
            SELECT risk_tolerance, count(*) AS accounts, {HEADLINE_FIGURES}
            FROM account_metrics GROUP BY risk_tolerance
        )
    ), risk_in_context AS (
        SELECT selection_id, risk_breakdown.*,
               coalesce(len(risk_tolerances), 0) = 0
                   OR coalesce(list_contains(risk_tolerances, risk_tolerance), false) AS is_selected
        FROM selections, risk_breakdown
    ), figures AS (
        SELECT * FROM selections
        JOIN portfolio_overview USING (selection_id) JOIN concentration_band USING (selection_id)
        LEFT JOIN (SELECT * EXCLUDE (total_balance) FROM top_share) USING (selection_id)
    )"""


def _page_ctes(risk_tolerances: list[str], account_types: list[str]) -> str:
    return f"""
        WITH selections AS (
            SELECT 0 AS selection_id, {risk_tolerances}::VARCHAR[] AS risk_tolerances,
                   []::VARCHAR[] AS regions, {account_types}::VARCHAR[] AS account_types
        ), {_PANEL_CTES}"""


_SAVED_PAGES = f"WITH selections AS (SELECT * FROM saved_selections), {_PANEL_CTES}"
_UNFILTERED_PAGE = _page_ctes([], [])

PORTFOLIO_OVERVIEW = f"{_SAVED_PAGES} SELECT * FROM portfolio_overview"
FLOW_BY_PRODUCT = f"{_SAVED_PAGES} SELECT * FROM flow_by_product"
FLOW_BY_REGION = f"{_SAVED_PAGES} SELECT * FROM flow_by_region"
RISK_BREAKDOWN = f"{_SAVED_PAGES} SELECT * FROM risk_breakdown"
RISK_IN_CONTEXT = f"{_SAVED_PAGES} SELECT * FROM risk_in_context"
TOP_SHARE = f"{_SAVED_PAGES} SELECT * FROM top_share"
DECILE_PROFILE = f"{_SAVED_PAGES} SELECT * FROM decile_profile"
CONCENTRATION_BAND = f"{_SAVED_PAGES} SELECT * FROM concentration_band"
GINI = f"{_UNFILTERED_PAGE} SELECT gini FROM concentration_band"

# The figures that `approx_concentration` estimates.
EXACT_CONCENTRATION = f"""
    {_SAVED_PAGES}
    SELECT selection_id, n AS accounts, total AS total_balance, gini, top_10_share FROM spread"""

SEGMENT_FILTER = f"""
    {_SAVED_PAGES}
    SELECT selection_id, customer_id, account_id, risk_tolerance, region, account_type, balance,
           net_flow
    FROM kept"""

FILTER_OPTIONS = f"WITH {MODELS} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension, {name} AS value,
               row_number() OVER (ORDER BY {name})::INT AS position
        FROM account_metrics WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in DIMENSIONS
)

KPI_CARDS = f"{_SAVED_PAGES} " + " UNION ALL ".join(
    f"SELECT selection_id, {i} AS position, '{label}' AS label, {value} AS value FROM figures"
    for i, label, value in (
        (1, "Total accounts", "format('{:,}', accounts)"),
        (2, "Total balance", _format_money_sql("total_balance")),
        (3, "Total credit exposure", _format_money_sql("total_loan_amount")),
        (
            4,
            "Balance-weighted product rate",
            _format_percent_sql("weighted_avg_interest_rate"),
        ),
        (5, "Total net contributions", _format_money_sql("total_net_flow")),
        (6, "Avg net contributions", _format_money_sql("avg_net_flow")),
        (7, "Top 10% of accounts hold", _format_percent_sql("top_10_share")),
        (8, "Their combined balance", _format_money_sql("top_10_balance")),
        (9, "Gini coefficient", "coalesce(format('{:.3f} - {}', gini, band), '-')"),
    )
)

PORTFOLIO_NARRATIVE = f"""
    {_SAVED_PAGES}
    SELECT selection_id, if(avg_net_flow > 0, 'growing', 'shrinking') AS flow_direction,
        concat_ws('; ',
            CASE WHEN len(risk_tolerances) > 0
                 THEN concat('Risk appetite: ', array_to_string(risk_tolerances, ', ')) END,
            CASE WHEN len(regions) > 0 THEN concat('Region: ', array_to_string(regions, ', ')) END,
            CASE WHEN len(account_types) > 0
                 THEN concat('Product: ', array_to_string(account_types, ', ')) END
        ) AS active_filters,
        concat_ws(' ',
            'The portfolio currently holds', format('{{:,}}', accounts),
            'accounts with a combined balance of', {_format_money_sql("total_balance")} || '.',
            'On average, accounts are', flow_direction,
            '- net contributions are', {_format_money_sql("avg_net_flow")}, 'per account.',
            CASE WHEN top_10_share IS NOT NULL
                 THEN 'Balance distribution shows ' || lower(band)
                      || ': the top 10% of accounts hold ' || {_format_percent_sql("top_10_share")}
                      || ' of total assets.' END,
            CASE WHEN active_filters != ''
                 THEN 'You are viewing a filtered subset of the portfolio.' END
        ) AS summary
    FROM figures"""

DECILE_REPORT = f"""
    {_UNFILTERED_PAGE}
    SELECT 'D' || p.decile AS decile, p.decile AS position, accounts,
           {_format_money_sql("min_balance")} AS min_balance, {_format_money_sql("avg_balance")} AS avg_balance,
           {_format_money_sql("max_balance")} AS max_balance, {_format_money_sql("total_balance")} AS total_balance,
           1 + (p.decile > 1)::INT + (p.decile > 3)::INT AS tier
    FROM decile_profile p"""

LORENZ_POINTS = f"""
    WITH {MODELS}
    SELECT count(*) OVER poorer AS rn, count(*) OVER () AS n, rn / n AS cum_pop_share,
           sum(balance) OVER poorer / nullif(sum(balance) OVER (), 0) AS cum_wealth_share
    FROM account_metrics WHERE balance >= 0
    WINDOW poorer AS (ORDER BY balance ROWS UNBOUNDED PRECEDING)"""

LORENZ_CURVE = f"""
    WITH points AS ({LORENZ_POINTS})
    SELECT * FROM points UNION ALL SELECT DISTINCT 0, n, 0, 0 FROM points"""

_PANEL_FIGURES = " UNION ALL ".join(
    unpivot_sql("panel", name, item, metrics)
    for name, item, metrics in (
        (
            "portfolio_overview",
            "NULL",
            "accounts total_balance total_loan_amount weighted_avg_interest_rate avg_net_flow "
            "total_net_flow",
        ),
        ("top_share", "NULL", "total_balance top_10_balance top_10_share"),
        ("concentration_band", "NULL", "gini"),
        (
            "decile_profile",
            "decile",
            "accounts min_balance avg_balance max_balance total_balance",
        ),
        ("flow_by_product", "account_type", "total_net_flow accounts total_balance"),
        ("flow_by_region", "region", "total_net_flow accounts total_balance"),
        (
            "risk_in_context",
            "risk_tolerance",
            "accounts total_balance total_loan_amount avg_net_flow",
        ),
    )
)

DASHBOARD_REFRESH = (
    _page_ctes(["Low", "Medium"], ["checking", "savings", "investment"])
    + _PANEL_FIGURES
)
