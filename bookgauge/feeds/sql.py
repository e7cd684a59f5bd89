"""What the feed queries return, stated as plain DuckDB SQL. The tests compare the two."""

from bookgauge.dashboard.sql import concentration_sql
from bookgauge.feeds.bridge import CHANGE_CATEGORIES
from bookgauge.operators.sql import LOAN_WEIGHTED_RATE
from bookgauge.schema import ACCOUNT_STATE_COLUMNS

_STATE_COLUMNS_SQL = ", ".join(("account_id", "customer_id", *ACCOUNT_STATE_COLUMNS))
_ORDER_BY_LATEST = "ORDER BY changed_at DESC, update_id DESC"

DISTINCT_POSTINGS = "(SELECT DISTINCT * FROM account_postings)"

SNAPSHOT_UPSERT = f"""
    SELECT {_STATE_COLUMNS_SQL}, update_id AS last_update_id FROM account_updates WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id {_ORDER_BY_LATEST}) = 1
        AND change_type != 'delete'
    UNION ALL
    SELECT {_STATE_COLUMNS_SQL}, NULL FROM account_extract ANTI JOIN account_updates USING (account_id)"""


def _monthly_states_ctes(moment: str) -> str:
    """Defines `months`, and `states`: the whole book as of each month's end by that timestamp."""
    return f"""
        months AS (SELECT DISTINCT date_trunc('month', {moment})::DATE AS m FROM account_updates),
        known AS (
            SELECT * FROM months, account_updates
            WHERE {moment} < m + INTERVAL 1 MONTH AND account_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY m, account_id {_ORDER_BY_LATEST}) = 1
        ), states AS (
            SELECT m, {_STATE_COLUMNS_SQL} FROM known WHERE change_type != 'delete'
            UNION ALL
            SELECT m, {_STATE_COLUMNS_SQL}
            FROM (SELECT * FROM months, account_extract) ANTI JOIN known USING (m, account_id)
        )"""


INCREMENTAL_PORTFOLIO_BY_RISK = f"""
    WITH {_monthly_states_ctes("received_at")}
    SELECT m AS batch_month, risk_tolerance, count(*) AS accounts, sum(balance) AS total_balance,
           sum(loan_amount) AS total_loan_amount,
           sum(deposits - withdrawals) / count(deposits - withdrawals) AS avg_net_flow,
           {LOAN_WEIGHTED_RATE} AS weighted_avg_interest_rate
    FROM states GROUP BY m, risk_tolerance"""

MONTHLY_CONCENTRATION_TREND = f"""
    WITH {_monthly_states_ctes("changed_at")}
    SELECT m AS month_start, coalesce(n, 0) AS accounts, total AS total_balance, top_10_share, gini
    FROM months LEFT JOIN ({concentration_sql("states", "m")}) USING (m)"""

BALANCE_BRIDGE = f"""
    WITH closing AS ({SNAPSHOT_UPSERT}), lines AS (
        SELECT region, balance AS was, NULL AS now, CASE
            WHEN account_id IS NULL THEN 'revalued'
            WHEN NOT EXISTS (FROM closing c WHERE c.account_id = e.account_id) THEN 'closed'
            WHEN NOT EXISTS (FROM closing c WHERE c.account_id = e.account_id
                             AND c.region IS NOT DISTINCT FROM e.region) THEN 'moved_out'
            ELSE 'revalued' END AS cause
        FROM account_extract e
        UNION ALL
        SELECT region, NULL, balance, CASE
            WHEN account_id IS NULL THEN 'revalued'
            WHEN NOT EXISTS (FROM account_extract e WHERE c.account_id = e.account_id) THEN 'opened'
            WHEN NOT EXISTS (FROM account_extract e WHERE c.account_id = e.account_id
                             AND c.region IS NOT DISTINCT FROM e.region) THEN 'moved_in'
            ELSE 'revalued' END
        FROM closing c
    )
    SELECT region, coalesce(sum(was), 0) AS opening_balance,
           {", ".join(f"sum(if(cause = '{name}', change, 0)) AS {name}" for name in CHANGE_CATEGORIES)},
           coalesce(sum(now), 0) AS closing_balance
    FROM (SELECT *, coalesce(now, 0) - coalesce(was, 0) AS change FROM lines) GROUP BY region"""

ACCOUNT_HISTORY = """
    WITH instants AS (
        SELECT *, (change_type = 'delete', risk_tolerance, region, account_type) AS traits
        FROM account_updates WHERE account_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY update_id DESC) = 1
    ), linked AS (
        SELECT *, traits IS DISTINCT FROM lag(traits) OVER timeline AS starts,
               lead(changed_at) OVER timeline AS next_change
        FROM instants WINDOW timeline AS (PARTITION BY account_id ORDER BY changed_at)
    ), numbered AS (
        SELECT *, sum(starts::INT) OVER (PARTITION BY account_id ORDER BY changed_at) AS run
        FROM linked WHERE change_type != 'delete'
    )
    SELECT account_id, run::INT AS version_no, risk_tolerance, region, account_type,
           min(changed_at) AS valid_from, last(next_change ORDER BY changed_at) AS valid_to,
           count(next_change) < count(*) AS is_current
    FROM numbered GROUP BY ALL"""

SNAPSHOT_ROLL_FORWARD = f"""
    WITH period AS (
        SELECT account_id, count(*) AS n,
               sum(amount) FILTER (kind = 'deposit') AS paid_in,
               sum(amount) FILTER (kind = 'withdrawal') AS paid_out,
               sum(amount) FILTER (kind = 'transfer') AS sent,
               sum(amount) FILTER (kind = 'international_transfer') AS sent_abroad,
               sum(amount) FILTER (kind = 'investment') AS invested
        FROM {DISTINCT_POSTINGS} GROUP BY account_id
    )
    SELECT customer_id, account_id, coalesce(n, 0) AS postings,
           balance + coalesce(paid_in, 0) - coalesce(paid_out, 0) AS balance,
           deposits + coalesce(paid_in, 0) AS deposits,
           withdrawals + coalesce(paid_out, 0) AS withdrawals,
           transfers + coalesce(sent, 0) AS transfers,
           international_transfers + coalesce(sent_abroad, 0) AS international_transfers,
           investments + coalesce(invested, 0) AS investments
    FROM account_extract LEFT JOIN period USING (account_id)"""

RUNNING_NET_FLOW = f"""
    SELECT posting_id, account_id, row_number() OVER statement AS entry_no, flow,
           sum(flow) OVER statement AS cum_net_flow
    FROM (
        SELECT *, CASE kind WHEN 'deposit' THEN amount WHEN 'withdrawal' THEN -amount END AS flow
        FROM {DISTINCT_POSTINGS}
    )
    WHERE account_id IS NOT NULL AND flow IS NOT NULL
    WINDOW statement AS (PARTITION BY account_id ORDER BY posted_at, posting_id)"""

# The counts that `approx_active_accounts` estimates.
EXACT_ACTIVE_ACCOUNTS = """
    WITH active AS (
        SELECT DISTINCT posted_at::DATE AS d, account_id
        FROM account_postings WHERE account_id IS NOT NULL
    )
    SELECT posted_on, count(*) FILTER (d = posted_on) AS active_day,
           count(DISTINCT account_id) AS active_30_days
    FROM (SELECT DISTINCT d AS posted_on FROM active)
    JOIN active ON d BETWEEN posted_on - 29 AND posted_on
    GROUP BY posted_on"""
