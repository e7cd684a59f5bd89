"""What the operator queries return, stated as plain DuckDB SQL. The tests compare the two."""

from bookgauge.schema import ACCOUNT_STATE_COLUMNS

_STATE = ", ".join(("customer_id", "account_id", *ACCOUNT_STATE_COLUMNS))
_EXPOSURE = "count(*) AS accounts, sum(loan_amount) AS total_loan_amount"

BUSINESS_ORDER = (
    "list_position(['Low', 'Medium', 'High'], risk_tolerance), risk_tolerance"
)
LOAN_WEIGHTED_RATE = (
    "sum(interest_rate::DECIMAL(20,6) * loan_amount) / nullif(sum(loan_amount), 0)"
)
BALANCE_WEIGHTED_RATE = (
    "sum(interest_rate::DECIMAL(20,6) * balance) / nullif(sum(balance), 0)"
)

VALID_BALANCES = (
    "SELECT customer_id, account_id, balance FROM account_extract WHERE balance >= 0"
)

KEY_LOOKUP = """
    SELECT customer_id, account_id, loan_amount, loan_purpose, loan_term, interest_rate
    FROM account_extract WHERE loan_status = 'pending'"""

UNION_ALL = f"""
    SELECT 'extract' AS origin, {_STATE} FROM account_extract
    UNION ALL
    SELECT 'update', {_STATE} FROM account_updates WHERE change_type != 'delete'"""

WEIGHTED_RATE = f"""
    SELECT loan_purpose, {LOAN_WEIGHTED_RATE} AS loan_weighted_rate,
           {BALANCE_WEIGHTED_RATE} AS balance_weighted_rate
    FROM account_extract GROUP BY loan_purpose"""

GLOBAL_ROW_NUMBER = """
    SELECT customer_id, account_id, loan_amount,
           row_number() OVER (ORDER BY loan_amount DESC, customer_id, account_id) AS rn
    FROM account_extract"""

GLOBAL_NTILE = """
    SELECT customer_id, account_id, balance,
           ntile(10) OVER (ORDER BY balance DESC, customer_id, account_id)::INT AS balance_decile
    FROM account_extract"""

GLOBAL_TOTALS = """
    SELECT customer_id, account_id, loan_amount, count(*) OVER () AS n,
           sum(loan_amount) OVER () AS total
    FROM account_extract"""

RUNNING_TOTAL = f"""
    SELECT *, sum(balance) OVER (ORDER BY balance, customer_id, account_id ROWS UNBOUNDED PRECEDING)
                  AS cum_balance
    FROM ({VALID_BALANCES})"""

SORT_BY_KEY = f"""
    SELECT loan_purpose, row_number() OVER (ORDER BY loan_purpose)::INT AS position, {_EXPOSURE}
    FROM account_extract GROUP BY loan_purpose"""

SORT_BY_MEASURE = f"""
    SELECT sector, row_number() OVER (ORDER BY sum(loan_amount) DESC, sector)::INT AS position,
           {_EXPOSURE}
    FROM account_extract GROUP BY sector"""

SORT_BY_RISK_TIER = f"""
    SELECT risk_tolerance, row_number() OVER (ORDER BY {BUSINESS_ORDER})::INT AS position,
           {_EXPOSURE}
    FROM account_extract GROUP BY risk_tolerance"""
