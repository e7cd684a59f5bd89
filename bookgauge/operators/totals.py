"""Additive totals of accounts, and the portfolio figures that follow from them.

Totals are exact sums and counts. They can be merged, weighted and subtracted, so one scan of the
book serves every coarser grouping, and a change to an account corrects them without a rescan.
Loans count whatever their status, and negative balances count as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from bookgauge.functions.arithmetic import safe_divide_sql
from bookgauge.operators.counted import is_counted
from bookgauge.schema import MONEY_TOTAL_TYPE

# The columns that `totals` reads.
MEASURE_INPUTS = ("balance", "deposits", "withdrawals", "loan_amount", "interest_rate")

# Interest is kept in cents: it then has six decimals, all of which a wide decimal product keeps.
_MEASURES = {
    "balance": "balance",
    "loan": "loan_amount",
    "flow": "deposits - withdrawals",
    "balance_interest": "cast(interest_rate * balance * 100 AS decimal(30,6))",
    "loan_interest": "cast(interest_rate * loan_amount * 100 AS decimal(30,6))",
}
_TOTALS = (
    "row_count",
    *(f"{name}_{part}" for name in _MEASURES for part in ("sum", "count")),
)


def _sum(measure: str) -> str:
    """Null without values, also when all of them have been subtracted again."""
    return f"if({measure}_count > 0, {measure}_sum, NULL)"


_METRICS = {
    "accounts": "coalesce(row_count, 0)",
    "total_balance": f"cast({_sum('balance')} AS {MONEY_TOTAL_TYPE})",
    "total_loan_amount": f"cast({_sum('loan')} AS {MONEY_TOTAL_TYPE})",
    "total_net_flow": f"cast({_sum('flow')} AS {MONEY_TOTAL_TYPE})",
    "avg_balance": safe_divide_sql("balance_sum", "balance_count"),
    "avg_net_flow": safe_divide_sql("flow_sum", "flow_count"),
    "balance_weighted_rate": safe_divide_sql(
        _sum("balance_interest"), "balance_sum * 100"
    ),
    "loan_weighted_rate": safe_divide_sql(_sum("loan_interest"), "loan_sum * 100"),
}


def totals(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The totals of each group, from account rows or from the totals of finer groups.

    Either may be counted, and negative copies subtract.
    """
    return rows.groupBy(*by).agg(*total_aggregates(rows))


def total_aggregates(rows: DataFrame) -> list[Column]:
    """The aggregates behind `totals`, for use with other groupings such as a cube."""
    copies, weight = ("copies", " * copies") if is_counted(rows) else ("1", "")
    if set(_TOTALS) <= set(rows.columns):
        return [expr(f"sum({name}{weight}) AS {name}") for name in _TOTALS]
    sums = [f"sum({copies}) AS row_count"]
    for name, value in _MEASURES.items():
        sums.append(f"sum(({value}){weight}) AS {name}_sum")
        sums.append(f"sum(if(({value}) IS NULL, 0, {copies})) AS {name}_count")
    return [expr(text) for text in sums]


def figures(*names: str, **renamed: str) -> list[Column]:
    """Figures to select from totals, by name or as `column_name="figure"`.

    Sums and means skip nulls and are null without values. In the weighted rates, a row without a
    rate still weighs in the denominator.
    """
    wanted = {**{name: name for name in names}, **renamed}
    return [
        expr(f"{_METRICS[figure]} AS {column}") for column, figure in wanted.items()
    ]


def headline_metrics() -> list[Column]:
    """The six figures that describe any slice of the book. Its rate is weighted by balance."""
    return [
        *figures("accounts", "total_balance", "total_loan_amount"),
        *figures(weighted_avg_interest_rate="balance_weighted_rate"),
        *figures("avg_net_flow", "total_net_flow"),
    ]
