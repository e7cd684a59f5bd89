"""DuckDB reference queries that the tests compare with the final output of each streaming job."""

from bookgauge.dashboard.sql import HEADLINE_FIGURES
from bookgauge.feeds.sql import DISTINCT_POSTINGS, SNAPSHOT_UPSERT
from bookgauge.plans.sql import RATIOS
from bookgauge.schema import ACCOUNT_STATE_COLUMNS
from bookgauge.sources.sql import PARSED_RECORDS_CTE

_CURRENT_ACCOUNTS_SQL = f"(SELECT *, deposits::DECIMAL(19,2) - withdrawals AS net_flow FROM ({SNAPSHOT_UPSERT}))"

STREAM_CSV_INGEST = f"""
    WITH {PARSED_RECORDS_CTE}
    SELECT file_name, risk_tolerance, count(*) AS accounts, sum(balance) AS total_balance,
           sum(deposits - withdrawals) AS total_net_flow
    FROM loaded GROUP BY file_name, risk_tolerance"""

STREAM_ACCOUNT_METRICS = f"""
    SELECT customer_id, account_id, {", ".join(ACCOUNT_STATE_COLUMNS)}, net_flow, {RATIOS}, last_update_id
    FROM {_CURRENT_ACCOUNTS_SQL} WHERE last_update_id IS NOT NULL"""

STREAM_SEGMENT_OVERVIEW = f"""
    SELECT risk_tolerance, account_type, count(*) AS accounts, {HEADLINE_FIGURES}
    FROM {_CURRENT_ACCOUNTS_SQL} GROUP BY risk_tolerance, account_type"""

STREAM_QUALITY_MONITOR = """
    SELECT received_at::DATE AS received_on, count(*) AS checked,
           count(*) FILTER (lacking) AS not_null_failures,
           count(*) FILTER (unlisted) AS value_failures,
           count(*) FILTER (outside) AS range_failures,
           count(*) FILTER (lacking OR unlisted OR outside) AS failed
    FROM (
        SELECT DISTINCT update_id, received_at,
               customer_id IS NULL OR account_id IS NULL OR loan_amount IS NULL
                   OR interest_rate IS NULL AS lacking,
               account_type NOT IN ('checking', 'savings', 'credit', 'investment')
                   OR risk_tolerance NOT IN ('Low', 'Medium', 'High') AS unlisted,
               least(balance, deposits, withdrawals, investments) < 0 OR loan_amount <= 0
                   OR interest_rate NOT BETWEEN 0 AND 1 AS outside
        FROM account_updates WHERE change_type != 'delete'
    ) GROUP BY received_on"""

STREAM_DAILY_NET_FLOW = f"""
    SELECT posted_at::DATE AS posted_on, account_type, count(*) AS postings,
           sum(if(kind = 'deposit', amount, 0)) AS deposits,
           sum(if(kind = 'withdrawal', amount, 0)) AS withdrawals,
           sum(if(kind = 'deposit', amount, -amount)) AS net_flow
    FROM {DISTINCT_POSTINGS}
    LEFT JOIN (
        SELECT account_id, min(account_type) AS account_type FROM account_extract GROUP BY ALL
    ) USING (account_id)
    WHERE amount IS NOT NULL AND kind IN ('deposit', 'withdrawal')
    GROUP BY posted_on, account_type"""

STREAM_THRESHOLD_ALERTS = f"""
    SELECT posting_id, account_id, kind, amount, lowest AS transaction_threshold,
           amount::DECIMAL(19,2) - lowest AS excess
    FROM {DISTINCT_POSTINGS}
    JOIN (
        SELECT account_id, min(transaction_threshold) AS lowest FROM account_extract GROUP BY ALL
    ) USING (account_id)
    WHERE amount > lowest"""
