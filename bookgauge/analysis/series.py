"""Parse and analyze the time series stored in each fact row as three parallel string-encoded lists.

A row is valid if all three lists are well-formed and of equal length. Items at the same index form
an entry, and an item that cannot be parsed as a date or amount is null. Parsing needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    arrays_zip,
    col,
    count,
    expr,
    greatest,
    lit,
    month,
    posexplode,
    size,
    struct,
    transform,
    when,
    year,
)

from bookgauge.functions.arithmetic import safe_divide, sum_where
from bookgauge.functions.columns import evaluate_once, month_start
from bookgauge.functions.lists import item_amount, item_date, list_items
from bookgauge.operators.tables import filter_equals
from bookgauge.schema import ID_COLUMNS, MONEY_TOTAL_TYPE
from bookgauge.sources.warehouse import Warehouse

ENTRIES_TABLE = "series_entries"
QUARANTINE_TABLE = "unusable_series"

LIST_COLUMNS = ("ts_dates", "ts_transactions", "ts_repayments")
_IS_VALID_SERIES = """(array_size(items.ts_dates) = array_size(items.ts_transactions)
    AND array_size(items.ts_dates) = array_size(items.ts_repayments)) IS TRUE"""


def entries(fact: DataFrame, *columns: str) -> DataFrame:
    """Explode each valid row into one row per entry, with `columns` before the entry fields."""
    zipped = arrays_zip(*(col(f"items.{name}").alias(name) for name in LIST_COLUMNS))
    return (
        _with_parsed_lists(fact)
        .where(_IS_VALID_SERIES)
        .select(*columns, posexplode(zipped).alias("place", "entry"))
        .select(
            *columns,
            expr("place + 1 AS entry_no"),
            item_date("entry.ts_dates").alias("entry_date"),
            item_amount("entry.ts_transactions").alias("transaction_amount"),
            item_amount("entry.ts_repayments").alias("repayment_amount"),
        )
    )


def invalid_series_rows(fact: DataFrame) -> DataFrame:
    """Return the ids and raw lists of rows whose lists are missing, truncated or unequal in length."""
    return (
        _with_parsed_lists(fact)
        .where(f"NOT ({_IS_VALID_SERIES})")
        .select(*ID_COLUMNS, *LIST_COLUMNS)
    )


def unpack_series(fact: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the entries table and the quarantine table of invalid rows; return the entries."""
    tables = {
        ENTRIES_TABLE: entries(fact, *ID_COLUMNS),
        QUARANTINE_TABLE: invalid_series_rows(fact),
    }
    return warehouse.write_all(**tables)[ENTRIES_TABLE]


def monthly_flow(extract: DataFrame) -> DataFrame:
    """Compute monthly inflow, outflow and month-over-month net flow change by region and product.

    The change is null where the segment has no entry in the previous calendar month.
    """
    group_cols = ("region", "account_type")
    entry_struct = struct(
        month_start("entry_date").alias("month_start"), "transaction_amount"
    )
    amount = col("transaction_amount")
    monthly_totals = (
        entries(extract, *group_cols)
        .select(*group_cols, evaluate_once(entry_struct).alias("entry"))
        .select(*group_cols, "entry.*")
        .dropna(subset=["month_start", "transaction_amount"])
        .groupBy("month_start", *group_cols)
        .agg(
            count("*").alias("entries"),
            sum_where(amount > 0, amount).cast(MONEY_TOTAL_TYPE).alias("inflow"),
            sum_where(amount < 0, -amount).cast(MONEY_TOTAL_TYPE).alias("outflow"),
            F.sum(amount).cast(MONEY_TOTAL_TYPE).alias("net_flow"),
        )
    )
    month_index = year("month_start") * 12 + month("month_start")
    prev_month_window = (
        Window.partitionBy(*group_cols).orderBy(month_index).rangeBetween(-1, -1)
    )
    change = col("net_flow") - F.max("net_flow").over(prev_month_window)
    return monthly_totals.withColumn("net_flow_change", change)


def repayment_progress(fact: DataFrame) -> DataFrame:
    """Compute the amount repaid and missed payments for each approved loan with a valid series.

    A repayment of zero counts as missed. A null repayment does not, and ends a run of missed payments.
    """
    repayments = transform("items.ts_repayments", item_amount)
    zero = lit(0).cast(MONEY_TOTAL_TYPE)
    total_repaid = aggregate(
        array_compact("repayments"), zero, lambda acc, amount: acc + amount
    )
    return (
        _with_parsed_lists(filter_equals(fact, "loan_status", "approved"))
        .where(_IS_VALID_SERIES)
        .select(*ID_COLUMNS, "loan_amount", repayments.alias("repayments"))
        .withColumn("repaid", total_repaid)
        .select(
            *ID_COLUMNS,
            "loan_amount",
            size("repayments").alias("entries"),
            "repaid",
            safe_divide("repaid", "loan_amount").alias("repaid_share"),
            size(F.filter("repayments", lambda amount: amount == 0)).alias("missed"),
            _longest_zero_run("repayments").alias("longest_lapse"),
        )
    )


def _with_parsed_lists(fact: DataFrame) -> DataFrame:
    parsed_lists = struct(*(list_items(name).alias(name) for name in LIST_COLUMNS))
    return fact.withColumn("items", evaluate_once(parsed_lists))


def _longest_zero_run(amounts_col: str) -> Column:
    def update_run_lengths(acc: Column, amount: Column) -> Column:
        current = when(amount == 0, acc["current"] + 1).otherwise(0)
        longest = greatest(acc["longest"], current)
        return struct(current.alias("current"), longest.alias("longest"))

    return aggregate(
        amounts_col, expr("struct(0 AS current, 0 AS longest)"), update_run_lengths
    )["longest"]
