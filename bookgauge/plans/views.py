"""Define the nine models as catalog views, which store no data and always reflect the latest load.

A view is static SQL and cannot inspect the data in advance, so the ranked models partition their
work by fixed buckets of the sort key, and the spine finds its hot keys in a subquery.
"""

from __future__ import annotations

from collections.abc import Sequence

from bookgauge.functions.arithmetic import safe_divide_sql
from bookgauge.functions.tiles import (
    DECILES,
    NULL_BUCKET,
    QUARTILES,
    row_count_in_tile,
    magnitude_bucket,
    tile_end_position,
    tiles_spanned,
)
from bookgauge.operators.fan_out import HOT_KEYS_PER_PARTITION, SPLITS_PER_PARTITION
from bookgauge.operators.joins import get_shuffle_partitions
from bookgauge.plans import star
from bookgauge.plans.models import MODEL_NAMES
from bookgauge.schema import ID_COLUMNS, MONEY_TOTAL_TYPE, SPINE_COLUMNS
from bookgauge.sources.warehouse import Warehouse, read_table

# Ratios are nearly all distinct, so they use much narrower buckets than monetary amounts.
_RATIO_BAND = "floor(signum(loan_to_income) * log1p(abs(loan_to_income) * 1e6) * 2e4)"
_TIER_POSITION = "row_number() OVER (ORDER BY risk_tolerance NULLS LAST) AS position"

# Number of dimension rows per salt value for a hot key.
_ROWS_PER_SALT = 16


def _skew_join_sql(
    left_sql: str, dimension: str, key: str, columns: Sequence[str]
) -> str:
    """Return SQL for an inner join that salts the dimension's most frequent keys.

    The explicit partition count stops AQE from coalescing partitions based on their small input.
    """
    hot_keys_sql = f"""
        SELECT {key},
               least(size div {_ROWS_PER_SALT}, {SPLITS_PER_PARTITION} * {{partitions}}) AS salts
        FROM (SELECT {key}, count({key}) AS size FROM {dimension} GROUP BY {key})
        WHERE size >= {2 * _ROWS_PER_SALT}
        ORDER BY size DESC, {key} LIMIT {HOT_KEYS_PER_PARTITION} * {{partitions}}"""

    def add_salt(side_sql: str, salt_expr: str) -> str:
        return f"""
            SELECT /*+ REPARTITION({{partitions}}, {key}, salt) */ * FROM (
                SELECT /*+ BROADCAST(repeated) */ * EXCEPT (salts), {salt_expr} AS salt
                FROM ({side_sql}) LEFT JOIN ({hot_keys_sql}) AS repeated USING ({key}))"""

    hashed_salt = (
        f"pmod(xxhash64({', '.join(ID_COLUMNS)}, balance), coalesce(salts, 1))"
    )
    exploded_salts = "explode(sequence(0L, coalesce(salts, 1) - 1))"
    dimension_sql = (
        f"SELECT {', '.join([key, *_spine_columns(columns)])} FROM {dimension}"
    )
    return f"""
        SELECT * EXCEPT (salt) FROM ({add_salt(left_sql, hashed_salt)})
        JOIN ({add_salt(dimension_sql, exploded_salts)}) USING ({key}, salt)"""


def _spine_columns(columns: Sequence[str]) -> list[str]:
    return [name for name in SPINE_COLUMNS if name in columns]


_MEASURES = f"""
    SELECT {", ".join([*ID_COLUMNS, *_spine_columns(star.FACT_COLUMNS)])} FROM {{account_snapshot}}"""
_WITH_CUSTOMERS = _skew_join_sql(
    _MEASURES, "{dim_customer}", "customer_id", star.CUSTOMER_COLUMNS
)
_WITH_ACCOUNTS = _skew_join_sql(
    _WITH_CUSTOMERS, "{dim_account}", "account_id", star.ACCOUNT_COLUMNS
)

_ACCOUNT_METRICS = f"""
    SELECT customer_id, account_id, {", ".join(SPINE_COLUMNS)},
           deposits - withdrawals AS net_flow,
           {", ".join(f"{safe_divide_sql(*operands)} AS {name}" for name, operands in star.RATIOS.items())}
    FROM ({_WITH_ACCOUNTS})"""

_PORTFOLIO_BY_RISK = f"""
    WITH holdings AS (
        SELECT customer_id, count(*) AS facts, sum(balance) AS balance, count(balance) AS balances,
               sum(loan_amount) AS loan, sum(loan_amount * interest_rate) * 100 AS interest_cents,
               sum(deposits - withdrawals) AS flow, count(deposits - withdrawals) AS flows
        FROM {{account_snapshot}} GROUP BY customer_id
    ), tiers AS (
        SELECT customer_id, risk_tolerance, count(*) AS copies FROM {{dim_customer}} GROUP BY ALL
    )
    SELECT risk_tolerance, {_TIER_POSITION},
           sum(facts * copies) AS accounts,
           sum(balance * copies) AS total_balance,
           {safe_divide_sql("sum(balance * copies)", "sum(balances * copies)")} AS avg_balance,
           sum(loan * copies) AS total_loan_amount,
           {safe_divide_sql("sum(flow * copies)", "sum(flows * copies)")} AS avg_net_flow,
           {safe_divide_sql("sum(interest_cents * copies)", "sum(loan * copies) * 100")}
               AS weighted_avg_interest_rate
    FROM holdings JOIN tiers USING (customer_id)
    GROUP BY risk_tolerance"""

_BELOW_TOP_QUARTILE = tile_end_position(str(QUARTILES - 1), QUARTILES)

# The leverage sort key, split into levels. Each longer prefix subdivides a cell of the previous
# level into few enough cells to fit in a single window partition.
_LEVERAGE_KEY = (
    f"coalesce({_RATIO_BAND}, {NULL_BUCKET}) AS band",
    "coalesce(loan_to_income, 0) AS ratio, shiftright(account_id, 42) AS high_bits",
    "shiftright(account_id, 21) AS middle_bits",
    "account_id, risk_tolerance IS NULL AS has_no_tier, coalesce(risk_tolerance, '') AS tier",
)


def _leverage_cells_sql(level: int, extra_select_sql: str = "") -> str:
    """Return SQL that groups the spine into cells ordered by a prefix of the leverage sort key.

    Each cell has its row count (`copies`), preceding row count (`ahead`) and total row count (`n`).
    Only the previous level's cell containing the top-quartile boundary is subdivided. The rows on
    each side of it are collapsed, so each level is one aggregation of the spine with a small result.
    """
    cell_expr = f"struct({', '.join(_LEVERAGE_KEY[: level + 1])})"
    with_side_sql = "SELECT *, 0 AS side FROM {account_metrics}"
    if level:
        boundary_cell_sql = f"""
            SELECT max(cell) FROM ({_leverage_cells_sql(level - 1)})
            WHERE {_BELOW_TOP_QUARTILE} BETWEEN ahead AND ahead + copies - 1"""
        with_side_sql = f"""
            SELECT *, int(coarser > cut) - int(coarser < cut) AS side
            FROM (SELECT *, struct({", ".join(_LEVERAGE_KEY[:level])}) AS coarser, ({boundary_cell_sql}) AS cut
                  FROM {{account_metrics}})"""
    return f"""
        SELECT *, sum(copies) OVER (ORDER BY side, cell ROWS UNBOUNDED PRECEDING) - copies AS ahead,
               sum(copies) OVER () AS n
        FROM (SELECT side, if(side = 0, {cell_expr}, NULL) AS cell, {extra_select_sql} count(*) AS copies
              FROM ({with_side_sql}) GROUP BY ALL)"""


_TIER_SUMS = """
    risk_tolerance, sum(income_level) AS income, count(income_level) AS incomes,
    sum(loan_amount) AS loan, count(loan_amount) AS loans,
    sum(loan_to_income) AS leverage, count(loan_to_income) AS leverages,"""

_LEVERAGE_BY_RISK = f"""
    SELECT risk_tolerance, {_TIER_POSITION}, sum(copies) AS accounts,
           {safe_divide_sql("sum(income)", "sum(incomes)")} AS avg_income,
           {safe_divide_sql("sum(loan)", "sum(loans)")} AS avg_loan_amount,
           {safe_divide_sql("sum(leverage)", "sum(leverages)")} AS avg_loan_to_income,
           sum(least(greatest(ahead + copies - {_BELOW_TOP_QUARTILE}, 0), copies)) / sum(copies)
               AS pct_top_quartile_leverage
    FROM ({_leverage_cells_sql(len(_LEVERAGE_KEY) - 1, _TIER_SUMS)}) GROUP BY risk_tolerance"""

# Each window covers only the balances in one bucket, or one row per bucket.
_BALANCE_DECILES = f"""
    WITH balances AS (
        SELECT balance, coalesce(-{magnitude_bucket("balance")}, {NULL_BUCKET}) AS band,
               count(*) AS copies
        FROM {{account_snapshot}} GROUP BY balance
    ), bands AS (
        SELECT band, sum(sum(copies)) OVER (ORDER BY band) - sum(copies) AS start,
               sum(sum(copies)) OVER () AS n
        FROM balances GROUP BY band
    ), placed AS (
        SELECT *, start + sum(copies) OVER (PARTITION BY band ORDER BY balance DESC) - copies ahead
        FROM balances JOIN bands USING (band)
    ), shares AS (
        SELECT tile, balance, {row_count_in_tile("tile", DECILES)} AS held
        FROM (SELECT *, explode({tiles_spanned(DECILES)}) AS tile FROM placed)
    )
    SELECT tile AS balance_decile, sum(held) AS accounts,
           cast(sum(balance * held) AS {MONEY_TOTAL_TYPE}) AS total_balance,
           {safe_divide_sql("sum(balance * held)", "sum(if(balance IS NULL, 0, held))")} AS avg_balance
    FROM shares GROUP BY tile"""

_WEALTH_CONCENTRATION = f"""
    SELECT *, {safe_divide_sql("top_10_balance", "total_balance")} AS top_10_share
    FROM (
        SELECT sum(total_balance) AS total_balance,
               sum(if(balance_decile = 1, total_balance, 0)) AS top_10_balance
        FROM {{balance_deciles}}
    )"""

# Braces are placeholders for qualified view names and the number of shuffle partitions.
_VIEW_DEFINITIONS = {
    "dim_customer": f"SELECT {', '.join(star.CUSTOMER_COLUMNS)} FROM {{staging}}",
    "dim_account": f"SELECT {', '.join(star.ACCOUNT_COLUMNS)} FROM {{staging}}",
    "account_snapshot": f"SELECT {', '.join(star.FACT_COLUMNS)} FROM {{staging}}",
    "account_metrics": _ACCOUNT_METRICS,
    "portfolio_by_risk": _PORTFOLIO_BY_RISK,
    "leverage_by_risk": _LEVERAGE_BY_RISK,
    "balance_deciles": _BALANCE_DECILES,
    "wealth_concentration": _WEALTH_CONCENTRATION,
}


def create_views(source_table: str, warehouse: Warehouse) -> None:
    """Create or replace the nine views over `source_table`, given as a qualified name.

    The views use the model names, so the warehouse must not also contain the models as tables.
    """
    if missing := [
        name for name in MODEL_NAMES if name not in ("staging", *_VIEW_DEFINITIONS)
    ]:
        raise NotImplementedError(f"no view is defined for {', '.join(missing)}")
    select_list = ", ".join(
        star.staging_select_exprs(read_table(warehouse.spark, source_table).columns)
    )
    warehouse.define_view("staging", f"SELECT {select_list} FROM {source_table}")
    qualified_names = {name: warehouse.qualified(name) for name in MODEL_NAMES}
    num_partitions = get_shuffle_partitions(warehouse.spark)
    for name, definition in _VIEW_DEFINITIONS.items():
        warehouse.define_view(
            name, definition.format(partitions=num_partitions, **qualified_names)
        )
