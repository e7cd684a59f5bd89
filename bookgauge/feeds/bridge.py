"""Balance bridge that breaks down each segment's change from the extract to the current state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from bookgauge.feeds.state import IS_OPEN, latest_updates
from bookgauge.functions.arithmetic import sum_where
from bookgauge.schema import MONEY_TOTAL_TYPE

CHANGE_CATEGORIES = ("opened", "closed", "moved_in", "moved_out", "revalued")

# An account's opening balance is subtracted from its old group; its new balance is added to its new group.
_OUTFLOW_CATEGORY = f"""
    CASE WHEN update_id IS NULL THEN NULL WHEN NOT ({IS_OPEN}) THEN 'closed'
         WHEN stays THEN 'revalued' ELSE 'moved_out' END"""
_INFLOW_CATEGORY = "CASE WHEN known IS NULL THEN 'opened' WHEN stays THEN 'revalued' ELSE 'moved_in' END"


def balance_bridge(extract: DataFrame, updates: DataFrame, dimension: str) -> DataFrame:
    """Return each group's opening balance, five signed change categories and closing balance.

    `revalued` is the change in accounts that stayed in the group. A null balance counts as 0. The
    extract is pre-aggregated by account and group to keep the number of rows per join key small.
    """
    opening_balances = extract.groupBy(
        "account_id", col(dimension).alias("old_group")
    ).agg(F.sum("balance").alias("old_balance"), lit(True).alias("known"))
    joined = (
        opening_balances.join(latest_updates(updates), "account_id", "full")
        .withColumn("stays", col("old_group").eqNullSafe(col(dimension)))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY account_id ORDER BY stays DESC) AS place",
        )
    )
    entries = joined.selectExpr(f"""stack(3,
            old_group, if(known, 'opening_balance', NULL), old_balance,
            old_group, if(known, {_OUTFLOW_CATEGORY}, NULL), -old_balance,
            {dimension}, if(place = 1 AND change_type != 'delete', {_INFLOW_CATEGORY}, NULL),
                cast(balance AS decimal(28,2))
        ) AS ({dimension}, line, amount)""").where("line IS NOT NULL")
    conditions = {
        name: col("line") == name for name in ("opening_balance", *CHANGE_CATEGORIES)
    }
    conditions["closing_balance"] = lit(True)
    return entries.groupBy(dimension).agg(
        *(
            sum_where(cond, "amount").cast(MONEY_TOTAL_TYPE).alias(name)
            for name, cond in conditions.items()
        )
    )
