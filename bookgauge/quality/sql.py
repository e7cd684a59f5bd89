"""What the check queries return, stated as plain DuckDB SQL. The tests compare the two."""

from bookgauge.plans.sql import MODELS, REFRESH_KPIS, kpi_metrics_sql

_ID_COLUMNS = ("customer_id", "account_id")
_NOT_NULL_COLUMNS = {
    "staging": (*_ID_COLUMNS, "loan_amount", "interest_rate"),
    "dim_customer": ("customer_id",),
    "dim_account": ("account_id",),
    "account_snapshot": _ID_COLUMNS,
    "account_metrics": (*_ID_COLUMNS, "loan_to_income", "investment_to_balance"),
    "portfolio_by_risk": ("risk_tolerance",),
    "leverage_by_risk": ("risk_tolerance",),
    "balance_deciles": ("balance_decile",),
    "wealth_concentration": ("total_balance", "top_10_share"),
}
_INVALID_VALUE_CONDITIONS = {
    "account_type": "account_type NOT IN ('checking', 'savings', 'credit', 'investment')",
    "risk_tolerance": "risk_tolerance NOT IN ('Low', 'Medium', 'High')",
    "loan_status": "loan_status NOT IN ('approved', 'pending', 'rejected')",
}
_OUT_OF_RANGE_CONDITIONS = {
    "balance": "balance < 0",
    "deposits": "deposits < 0",
    "withdrawals": "withdrawals < 0",
    "transfers": "transfers < 0",
    "international_transfers": "international_transfers < 0",
    "investments": "investments < 0",
    "loan_amount": "loan_amount <= 0",
    "interest_rate": "interest_rate NOT BETWEEN 0 AND 1",
}
_DIMENSION_KEYS = (("dim_customer", "customer_id"), ("dim_account", "account_id"))
_MODELS_WITH_GRAIN = ("staging", "account_snapshot", "account_metrics")


def _duplicate_keys_sql(table: str, key: str) -> str:
    return f"FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"


def _duplicate_pairs_sql(table: str) -> str:
    return f"FROM {table} GROUP BY customer_id, account_id HAVING count(*) > 1"


def _orphan_rows_sql(parent: str, key: str) -> str:
    return f"FROM account_snapshot ANTI JOIN {parent} USING ({key}) WHERE {key} IS NOT NULL"


_VIOLATIONS = (
    *(
        (m, "not_null", c, f"FROM {m} WHERE {c} IS NULL")
        for m in _NOT_NULL_COLUMNS
        for c in _NOT_NULL_COLUMNS[m]
    ),
    *(
        ("staging", "unique", key, _duplicate_keys_sql("staging", key))
        for key in _ID_COLUMNS
    ),
    *(
        (model, "unique", key, _duplicate_keys_sql(model, key))
        for model, key in _DIMENSION_KEYS
    ),
    *(
        (m, "unique_combination", ",".join(_ID_COLUMNS), _duplicate_pairs_sql(m))
        for m in _MODELS_WITH_GRAIN
    ),
    *(
        ("account_snapshot", "relationships", key, _orphan_rows_sql(m, key))
        for m, key in _DIMENSION_KEYS
    ),
    *(
        (
            "staging",
            "accepted_values",
            column,
            f"FROM staging WHERE {offends} GROUP BY {column}",
        )
        for column, offends in _INVALID_VALUE_CONDITIONS.items()
    ),
    *(
        ("staging", "accepted_range", column, f"FROM staging WHERE {offends}")
        for column, offends in _OUT_OF_RANGE_CONDITIONS.items()
    ),
)
_FAILURE_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{check}' AS check_name, '{column}' AS column_name,
               count(*) AS failures, count(*) = 0 AS passed
        FROM (SELECT 1 {violations})"""
    for model, check, column, violations in _VIOLATIONS
)

QUALITY_REPORT = f"WITH {MODELS} {_FAILURE_COUNTS_SQL}"

CHECK_NOT_NULL = f"WITH {MODELS} " + " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{column}' AS column_name, customer_id, account_id
        FROM {model} WHERE {column} IS NULL"""
    for model in ("staging", "account_metrics")
    for column in _NOT_NULL_COLUMNS[model]
)

CHECK_UNIQUE = " UNION ALL ".join(
    f"""SELECT '{key}' AS column_name, {key} AS value, count(*) AS n_records
        {_duplicate_keys_sql("account_extract", key)}""" for key in _ID_COLUMNS
)

CHECK_ACCEPTED_VALUES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column} AS value, count(*) AS n_records
        FROM account_extract WHERE {offends} GROUP BY {column}"""
    for column, offends in _INVALID_VALUE_CONDITIONS.items()
)

CHECK_ACCEPTED_RANGE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, customer_id, account_id, {column}::DECIMAL(22,6) AS value
        FROM account_extract WHERE {offends}"""
    for column, offends in _OUT_OF_RANGE_CONDITIONS.items()
)

CHECK_UNIQUE_COMBINATION = f"WITH {MODELS} " + " UNION ALL ".join(
    f"SELECT '{m}' AS model, customer_id, account_id, count(*) AS n_records {_duplicate_pairs_sql(m)}"
    for m in _MODELS_WITH_GRAIN
)

CHECK_RELATIONSHIPS = " UNION ALL ".join(
    f"""SELECT '{table}' AS child_table, '{key}' AS column_name, {row_id} AS row_id, {key} AS value
        FROM {table} ANTI JOIN account_extract USING ({key}) WHERE {key} IS NOT NULL"""
    for table, key, row_id in (
        ("account_updates", "customer_id", "update_id"),
        ("account_updates", "account_id", "update_id"),
        ("account_postings", "account_id", "posting_id"),
    )
)

CHECK_COLUMNS_MATCH = """
    SELECT account_id, customer_id, activity_customer_id
    FROM account_extract WHERE customer_id IS DISTINCT FROM activity_customer_id"""

_FAILURE_REASONS_SQL = ", ".join(
    f"CASE WHEN {offends} THEN '{check}:{column}' END"
    for check, conditions in {
        "not_null": {
            column: f"{column} IS NULL" for column in _NOT_NULL_COLUMNS["staging"]
        },
        "unique": {
            key: f"count({key}) OVER (PARTITION BY {key}) > 1" for key in _ID_COLUMNS
        },
        "accepted_values": _INVALID_VALUE_CONDITIONS,
        "accepted_range": _OUT_OF_RANGE_CONDITIONS,
    }.items()
    for column, offends in conditions.items()
)

QUARANTINE_EXTRACT = f"""
    SELECT customer_id, account_id, balance, array_to_string(list_sort(found), ',') AS reasons
    FROM (SELECT *, [{_FAILURE_REASONS_SQL}] AS found FROM account_extract)
    WHERE list_count(found) > 0"""

_ACCEPTED_ROWS_SQL = (
    f"SELECT * FROM account_extract QUALIFY list_count([{_FAILURE_REASONS_SQL}]) = 0"
)

KPI_QUALITY_IMPACT = f"""
    SELECT d.item AS risk_tolerance, d.metric, d.value AS delivered, a.value AS accepted,
           (delivered - accepted) / nullif(abs(accepted), 0) AS distortion
    FROM ({REFRESH_KPIS}) d
    LEFT JOIN ({kpi_metrics_sql(_ACCEPTED_ROWS_SQL)}) a
        ON a.model = d.model AND a.metric = d.metric AND a.item IS NOT DISTINCT FROM d.item
    WHERE d.model = 'portfolio_by_risk'"""

SPINE_RECONCILIATION = """
    SELECT CASE WHEN c * a = 0 THEN 'null_id' WHEN c * a = 1 THEN 'single'
                WHEN a = 1 THEN 'repeated_customer' WHEN c = 1 THEN 'repeated_account'
                ELSE 'repeated_both' END AS cause,
           count(*) AS fact_rows, sum(c * a)::BIGINT AS spine_rows,
           coalesce(sum(balance), 0) AS fact_balance,
           coalesce(sum(balance * (c * a)), 0) AS spine_balance
    FROM (
        SELECT balance, count(customer_id) OVER (PARTITION BY customer_id) AS c,
               count(account_id) OVER (PARTITION BY account_id) AS a
        FROM account_extract
    ) GROUP BY cause"""
