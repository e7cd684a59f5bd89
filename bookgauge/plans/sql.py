"""What the models and builds return, stated as plain DuckDB SQL. The tests compare the two.

The statements use whole joins and global windows, so they share no algorithm with the library.
DuckDB sorts nulls last in both directions.
"""

from bookgauge.operators.sql import LOAN_WEIGHTED_RATE
from bookgauge.plans.models import MODEL_NAMES
from bookgauge.plans.star import (
    ACCOUNT_COLUMNS,
    CUSTOMER_COLUMNS,
    FACT_COLUMNS,
    STAGED_COLUMNS,
)
from bookgauge.schema import ACCOUNT_STATE_COLUMNS
from bookgauge.sources.sql import PARSED_RECORDS_CTE

_STAGED_SELECT_LIST = ", ".join(STAGED_COLUMNS)

RATIOS = """
    loan_amount::DOUBLE / nullif(income_level, 0)::DOUBLE AS loan_to_income,
    loan_amount::DOUBLE / nullif(balance, 0)::DOUBLE AS loan_to_balance,
    investments::DOUBLE / nullif(balance, 0)::DOUBLE AS investment_to_balance"""

_DOWNSTREAM_MODEL_CTES = f"""
    dim_customer AS (SELECT {", ".join(CUSTOMER_COLUMNS)} FROM staging),
    dim_account AS (SELECT {", ".join(ACCOUNT_COLUMNS)} FROM staging),
    account_snapshot AS (SELECT {", ".join(FACT_COLUMNS)} FROM staging),
    account_metrics AS (
        SELECT customer_id, account_id, {", ".join(ACCOUNT_STATE_COLUMNS)},
               deposits::DECIMAL(19,2) - withdrawals AS net_flow, {RATIOS}
        FROM account_snapshot
        JOIN dim_customer USING (customer_id) JOIN dim_account USING (account_id)
    ), portfolio_by_risk AS (
        SELECT risk_tolerance, row_number() OVER (ORDER BY risk_tolerance)::INT AS position,
               count(*) AS accounts, sum(balance) AS total_balance,
               sum(balance) / count(balance) AS avg_balance, sum(loan_amount) AS total_loan_amount,
               sum(deposits - withdrawals) / count(deposits - withdrawals) AS avg_net_flow,
               {LOAN_WEIGHTED_RATE} AS weighted_avg_interest_rate
        FROM account_snapshot JOIN dim_customer USING (customer_id) GROUP BY risk_tolerance
    ), leverage_by_risk AS (
        SELECT risk_tolerance, row_number() OVER (ORDER BY risk_tolerance)::INT AS position,
               count(*) AS accounts, sum(income_level) / count(income_level) AS avg_income,
               sum(loan_amount) / count(loan_amount) AS avg_loan_amount,
               avg(loan_to_income) AS avg_loan_to_income,
               count(*) FILTER (tile = 4) / count(*) AS pct_top_quartile_leverage
        FROM (
            SELECT *, ntile(4) OVER (ORDER BY loan_to_income, account_id, risk_tolerance) AS tile
            FROM account_metrics
        ) GROUP BY risk_tolerance
    ), balance_deciles AS (
        SELECT tile::INT AS balance_decile, count(*) AS accounts, sum(balance) AS total_balance,
               sum(balance) / count(balance) AS avg_balance
        FROM (SELECT *, ntile(10) OVER (ORDER BY balance DESC) AS tile FROM account_snapshot)
        GROUP BY tile
    ), wealth_concentration AS (
        SELECT sum(balance) AS total_balance, sum(if(is_top, balance, 0)) AS top_10_balance,
               top_10_balance / nullif(total_balance, 0) AS top_10_share
        FROM (
            SELECT *, (row_number() OVER (ORDER BY balance DESC) - 1) * 10 < count(*) OVER () is_top
            FROM account_snapshot
        )
    )"""

# Defines the nine models under their names.
MODELS = f"staging AS (SELECT {_STAGED_SELECT_LIST} FROM account_extract), {_DOWNSTREAM_MODEL_CTES}"

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS model, count(*) AS row_count FROM {name}"
    for name in MODEL_NAMES
)


def unpivot_sql(label: str, table: str, item: str, metrics: str) -> str:
    """The space-separated metrics of a table as (`label`, item, metric, value)."""
    pairs = ", ".join(
        f"{{'metric': '{m}', 'value': {m}::DOUBLE}}" for m in metrics.split()
    )
    return f"""
        SELECT '{table}' AS {label}, {item}::VARCHAR AS item, unnest([{pairs}], recursive := true)
        FROM {table}"""


_KPI_METRICS = " UNION ALL ".join(
    unpivot_sql("model", name, item, metrics)
    for name, item, metrics in (
        (
            "portfolio_by_risk",
            "risk_tolerance",
            "accounts total_balance avg_balance total_loan_amount avg_net_flow "
            "weighted_avg_interest_rate",
        ),
        (
            "leverage_by_risk",
            "risk_tolerance",
            "accounts avg_income avg_loan_amount avg_loan_to_income pct_top_quartile_leverage",
        ),
        ("balance_deciles", "balance_decile", "accounts total_balance avg_balance"),
        ("wealth_concentration", "NULL", "total_balance top_10_balance top_10_share"),
    )
)


def kpi_metrics_sql(staging: str) -> str:
    """The figures of the four KPI tables, built from the rows of a statement."""
    return f"WITH staging AS ({staging}), {_DOWNSTREAM_MODEL_CTES} {_KPI_METRICS}"


STAGING = f"WITH {MODELS} SELECT * FROM staging"
DIM_CUSTOMER = f"WITH {MODELS} SELECT * FROM dim_customer"
DIM_ACCOUNT = f"WITH {MODELS} SELECT * FROM dim_account"
ACCOUNT_SNAPSHOT = f"WITH {MODELS} SELECT * FROM account_snapshot"
ACCOUNT_METRICS = f"WITH {MODELS} SELECT * FROM account_metrics"
PORTFOLIO_BY_RISK = f"WITH {MODELS} SELECT * FROM portfolio_by_risk"
LEVERAGE_BY_RISK = f"WITH {MODELS} SELECT * FROM leverage_by_risk"
BALANCE_DECILES = f"WITH {MODELS} SELECT * FROM balance_deciles"
WEALTH_CONCENTRATION = f"WITH {MODELS} SELECT * FROM wealth_concentration"
PUBLISH_MARTS = f"WITH {MODELS} {ROW_COUNTS}"
REFRESH_KPIS = f"WITH {MODELS} {_KPI_METRICS}"

NET_FLOW = """
    SELECT customer_id, account_id, deposits, withdrawals,
           deposits::DECIMAL(19,2) - withdrawals AS net_flow
    FROM account_extract"""

ACCOUNT_RATIOS = f"SELECT customer_id, account_id, {RATIOS} FROM account_extract"

FACT_WITH_CUSTOMER = f"""
    WITH {MODELS}
    SELECT customer_id, account_id, balance, loan_amount, interest_rate, loan_status, risk_tolerance
    FROM account_snapshot JOIN dim_customer USING (customer_id)"""

ACCOUNT_LOOKUP = f"""
    WITH {MODELS}
    SELECT request_id, account_metrics.*
    FROM lookup_requests JOIN account_metrics USING (account_id)"""

PUBLISH_VIEWS = f"""
    SELECT model, (model = 'wealth_concentration')::BIGINT AS rows_before, row_count AS rows_after
    FROM ({PUBLISH_MARTS})"""

STAGE_CSV_EXTRACT = (
    f"WITH {PARSED_RECORDS_CTE} SELECT {_STAGED_SELECT_LIST} FROM loaded"
)

CSV_TO_KPIS = kpi_metrics_sql(STAGE_CSV_EXTRACT)

APPEND_EXTRACTS = f"""
    WITH {PARSED_RECORDS_CTE}, combined AS (
        SELECT account_type, account_id, balance, false AS is_new FROM account_extract
        UNION ALL
        SELECT account_type, account_id, balance, true FROM loaded
    )
    SELECT account_type, count(*) FILTER (NOT is_new) AS existing_rows,
           count(*) FILTER (is_new) AS appended_rows,
           count(DISTINCT account_id) AS distinct_accounts,
           count(*) - count(account_id) AS null_account_rows, sum(balance) AS total_balance
    FROM combined GROUP BY account_type"""
