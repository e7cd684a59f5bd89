"""What the studies return, stated as plain DuckDB SQL. The tests compare the two."""

from bookgauge.dashboard.sql import GINI_BAND, HEADLINE_FIGURES, concentration_sql
from bookgauge.feeds.sql import SNAPSHOT_UPSERT
from bookgauge.operators.sql import BALANCE_WEIGHTED_RATE, LOAN_WEIGHTED_RATE
from bookgauge.plans.sql import MODELS
from bookgauge.schema import DIMENSIONS

_SEGMENT = ", ".join(DIMENSIONS)
_VALID_BALANCES_CTE = (
    f"{MODELS}, valid AS (SELECT *, 1 AS book FROM account_metrics WHERE balance >= 0)"
)

BALANCE_RANKING = f"""
    WITH {_VALID_BALANCES_CTE}
    SELECT row_number() OVER richest AS rn, account_id, customer_id, balance,
           (ntile(10) OVER richest)::INT AS decile,
           sum(balance) OVER (richest ROWS UNBOUNDED PRECEDING) AS cum_balance,
           count(*) OVER () AS n, sum(balance) OVER () AS total_balance
    FROM valid WINDOW richest AS (ORDER BY balance DESC, account_id, customer_id)"""

ACCOUNT_LEVERAGE_QUARTILES = f"""
    WITH {MODELS}
    SELECT customer_id, account_id, risk_tolerance, loan_to_income,
           ntile(4) OVER (ORDER BY loan_to_income, account_id, risk_tolerance, customer_id)::INT
               AS leverage_quartile
    FROM account_metrics"""

TOP_ACCOUNTS_BY_REGION = f"""
    WITH {_VALID_BALANCES_CTE}
    SELECT region, (count(*) OVER so_far)::INT AS position, account_id, balance,
           balance / nullif(sum(balance) OVER whole, 0) AS balance_share,
           sum(balance) OVER so_far / nullif(sum(balance) OVER whole, 0) AS cum_share
    FROM valid
    WINDOW whole AS (PARTITION BY region), so_far AS (
        PARTITION BY region ORDER BY balance DESC, account_id ROWS UNBOUNDED PRECEDING
    )
    QUALIFY position <= 10"""

TOP_DECILE_EXIT_IMPACT = f"""
    WITH {_VALID_BALANCES_CTE}
    SELECT region, account_type, count(*) AS accounts, sum(balance) AS total_balance,
           count(*) FILTER (tile = 1) AS leaving_accounts,
           sum(if(tile = 1, balance, 0)) AS leaving_balance,
           leaving_balance / nullif(total_balance, 0) AS leaving_share
    FROM (
        SELECT *, ntile(10) OVER (ORDER BY balance DESC, account_id, region, account_type) AS tile
        FROM valid
    ) GROUP BY region, account_type"""


def _ranked_accounts_sql(table: str) -> str:
    return f"""
        SELECT account_id, max(balance) AS held, row_number() OVER richest AS place,
               (ntile(10) OVER richest)::INT AS decile
        FROM {table} WHERE account_id IS NOT NULL GROUP BY account_id HAVING held >= 0
        WINDOW richest AS (ORDER BY max(balance) DESC, account_id)"""


DORMANT_TOP_ACCOUNTS = f"""
    SELECT account_id, held AS balance, place AS balance_rank,
           max(posted_at)::DATE AS last_posted_on
    FROM ({_ranked_accounts_sql("account_extract")}) LEFT JOIN account_postings USING (account_id)
    WHERE decile = 1 GROUP BY account_id, held, place
    HAVING last_posted_on IS NULL
        OR last_posted_on < (SELECT max(posted_at)::DATE - 89 FROM account_postings)"""

CUSTOMER_CONCENTRATION = f"""
    WITH accounts AS (
        SELECT max(balance) AS balance, coalesce('c' || min(customer_id), 'a' || account_id) AS who
        FROM account_extract WHERE balance >= 0 AND account_id IS NOT NULL GROUP BY account_id
    ), holdings AS (
        SELECT 'account' AS unit, balance FROM accounts
        UNION ALL
        SELECT 'customer', sum(balance) FROM accounts GROUP BY who
    )
    SELECT unit, n AS units, total AS total_balance, top_10_share, gini, {GINI_BAND} AS band
    FROM ({concentration_sql("holdings", "unit")})"""

DECILE_MIGRATION = f"""
    SELECT o.decile AS from_decile, c.decile AS to_decile, count(*) AS accounts,
           sum(o.held) AS opening_balance, sum(c.held) AS closing_balance
    FROM ({_ranked_accounts_sql("account_extract")}) o
    FULL JOIN ({_ranked_accounts_sql(f"({SNAPSHOT_UPSERT})")}) c USING (account_id)
    GROUP BY o.decile, c.decile"""

SEGMENT_SCORECARD = f"""
    WITH {MODELS}
    SELECT h.*, top_10_balance, top_10_share, gini, {GINI_BAND} AS band
    FROM (
        SELECT {_SEGMENT}, count(*) AS accounts, {HEADLINE_FIGURES}
        FROM account_metrics GROUP BY {_SEGMENT}
    ) h
    LEFT JOIN ({concentration_sql("account_metrics", _SEGMENT)}) c
        ON {" AND ".join(f"h.{name} IS NOT DISTINCT FROM c.{name}" for name in DIMENSIONS)}"""

LORENZ_GRID_BY_REGION = f"""
    WITH {_VALID_BALANCES_CTE}
    SELECT region, p::INT AS pop_percent, n AS accounts,
           sum(balance * least(greatest(p * n - 100 * (i - 1), 0), 100))
               / nullif(100 * sum(balance), 0) AS cum_wealth_share
    FROM (
        SELECT region, balance, row_number() OVER (PARTITION BY region ORDER BY balance) AS i,
               count(*) OVER (PARTITION BY region) AS n
        FROM valid
    ), range(101) AS percents(p)
    GROUP BY region, p, n"""

_GROUPED_DIMENSIONS = ", ".join(
    f"CASE WHEN grouping({name}) = 0 THEN '{name}' END" for name in DIMENSIONS
)

OVERVIEW_CUBE = f"""
    WITH {MODELS}
    SELECT coalesce(nullif(concat_ws(',', {_GROUPED_DIMENSIONS}), ''), 'all') AS grouped_by, {_SEGMENT},
           count(*) AS accounts, {HEADLINE_FIGURES}
    FROM account_metrics GROUP BY CUBE ({_SEGMENT})"""


def _gini_components_sql(name: str) -> str:
    means = (
        f"(SELECT book, avg(balance) OVER (PARTITION BY {name}) AS balance FROM valid)"
    )
    return f"""
        SELECT '{name}' AS dimension,
               (SELECT gini FROM ({concentration_sql("valid", "book")})) AS gini,
               (SELECT sum(gini * n * total) / sum(n) / sum(total)
                FROM ({concentration_sql("valid", name)})) AS within_part,
               (SELECT gini FROM ({concentration_sql(means, "book")})) AS between_part"""


GINI_DECOMPOSITION = f"""
    WITH {_VALID_BALANCES_CTE}
    SELECT *, gini - within_part - between_part AS overlap_part
    FROM ({" UNION ALL ".join(map(_gini_components_sql, DIMENSIONS))})"""

BALANCE_TIERS = """
    WITH RECURSIVE remaining AS (
        SELECT 1 AS tier, balance FROM account_extract WHERE balance >= 0
        UNION ALL
        SELECT tier + 1, balance FROM remaining
        QUALIFY balance * count(*) OVER () > sum(balance) OVER ()
    ), means AS (
        SELECT tier, count(*) AS n, sum(balance) AS held FROM remaining GROUP BY tier
    )
    SELECT tier, held / n AS cut, count(*) AS accounts, min(balance) AS min_balance,
           max(balance) AS max_balance, sum(balance) AS total_balance,
           sum(balance) / (SELECT nullif(held, 0) FROM means WHERE tier = 1) AS balance_share
    FROM remaining JOIN means USING (tier) WHERE balance * n <= held GROUP BY tier, held, n"""

LOAN_EXPOSURE_BY_STATUS = f"""
    WITH {MODELS}
    SELECT risk_tolerance, loan_status, count(*) AS accounts, sum(loan_amount) AS total_loan_amount,
           sum(loan_amount) / nullif(sum(sum(loan_amount)) OVER (PARTITION BY risk_tolerance), 0)
               AS share_of_tier,
           {LOAN_WEIGHTED_RATE} AS loan_weighted_rate,
           {BALANCE_WEIGHTED_RATE} AS balance_weighted_rate
    FROM account_snapshot JOIN dim_customer USING (customer_id)
    GROUP BY risk_tolerance, loan_status"""

LINKED_CUSTOMER_GROUPS = """
    WITH RECURSIVE mentions AS (
        SELECT * FROM (
            SELECT account_id, coalesce(customer_id, activity_customer_id) AS owner,
                   unnest([customer_id, activity_customer_id]) AS id
            FROM account_extract
        ) WHERE id IS NOT NULL
    ), links AS (
        SELECT id, owner AS other FROM mentions
        UNION SELECT owner, id FROM mentions
        UNION SELECT a.id, b.id FROM mentions a JOIN mentions b USING (account_id)
    ), reached AS (
        SELECT id, other FROM links
        UNION SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id
    ), owed AS (
        SELECT coalesce(customer_id, activity_customer_id) AS other, sum(loan_amount) AS loan
        FROM account_extract GROUP BY other
    )
    SELECT id AS customer_id, min(other) AS group_id, count(*) AS group_size,
           sum(loan) AS group_loan_amount
    FROM reached LEFT JOIN owed USING (other) GROUP BY id"""


def _parse_list_sql(column: str) -> str:
    return rf"""
        CASE WHEN regexp_full_match({column}, '\[\s*\]') THEN []
             WHEN {column} LIKE '[%]' THEN string_split({column}[2:-2], ',') END"""


def _parse_amount_sql(item: str) -> str:
    return (
        rf"try_cast(regexp_extract(trim({item}), '^-?\d+(\.\d\d?)?$') AS DECIMAL(18,2))"
    )


_ENTRIES_CTE = rf"""
    usable AS MATERIALIZED (
        SELECT *, row_number() OVER () AS source_row, {_parse_list_sql("ts_dates")} AS ds,
               {_parse_list_sql("ts_transactions")} AS ts, {_parse_list_sql("ts_repayments")} AS rs
        FROM account_extract WHERE len(ds) = len(ts) AND len(ds) = len(rs)
    ), entries AS (
        SELECT source_row, customer_id, account_id, region, account_type, i::INT AS entry_no,
               try_cast(regexp_extract(trim(ds[i]), '^[''"](\d{{4}}-\d\d-\d\d)[''"]$', 1) AS DATE)
                   AS entry_date,
               {_parse_amount_sql("ts[i]")} AS transaction_amount, {_parse_amount_sql("rs[i]")} AS repayment_amount
        FROM (SELECT *, unnest(generate_series(1, len(ds))) AS i FROM usable)
    )"""

SERIES_UNPACK = f"WITH {_ENTRIES_CTE} SELECT * EXCLUDE (source_row, region, account_type) FROM entries"

SERIES_MONTHLY_FLOW = f"""
    WITH {_ENTRIES_CTE}, months AS (
        SELECT date_trunc('month', entry_date)::DATE AS month_start, region, account_type,
               count(*) AS entries, sum(greatest(transaction_amount, 0)) AS inflow,
               sum(greatest(-transaction_amount, 0)) AS outflow, sum(transaction_amount) AS net_flow
        FROM entries WHERE entry_date IS NOT NULL AND transaction_amount IS NOT NULL GROUP BY ALL
    )
    SELECT m.*, m.net_flow - p.net_flow AS net_flow_change
    FROM months m LEFT JOIN months p
        ON p.month_start + INTERVAL 1 MONTH = m.month_start
        AND p.region IS NOT DISTINCT FROM m.region
        AND p.account_type IS NOT DISTINCT FROM m.account_type"""

REPAYMENT_PROGRESS = f"""
    WITH {_ENTRIES_CTE}, paid AS (
        SELECT source_row, sum(repayment_amount) AS total FROM entries GROUP BY source_row
    ), lapses AS (
        SELECT source_row, sum(length) AS zeros, max(length) AS longest
        FROM (
            SELECT source_row, run, count(*) AS length
            FROM (
                SELECT source_row,
                       entry_no - row_number() OVER (PARTITION BY source_row ORDER BY entry_no) run
                FROM entries WHERE repayment_amount = 0
            ) GROUP BY ALL
        ) GROUP BY source_row
    )
    SELECT customer_id, account_id, loan_amount, len(ds)::INT AS entries,
           coalesce(total, 0) AS repaid, repaid / nullif(loan_amount, 0) AS repaid_share,
           coalesce(zeros, 0)::INT AS missed, coalesce(longest, 0)::INT AS longest_lapse
    FROM usable LEFT JOIN paid USING (source_row) LEFT JOIN lapses USING (source_row)
    WHERE loan_status = 'approved'"""
