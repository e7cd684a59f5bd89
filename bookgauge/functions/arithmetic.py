"""Ratios and means. Monetary values are summed exactly as decimals and divided once, as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit, try_divide, when

from bookgauge.functions.columns import ColumnOrName, as_column


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null for a null operand or a zero denominator."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Return the SQL equivalent of `safe_divide` for two SQL expressions."""
    return f"try_divide(double({numerator}), double({denominator}))"


def weighted_avg(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate function: return the sum of `value * weight` divided by the sum of `weight`.

    A row with a null value still contributes its weight to the denominator, so a loan with a null
    rate is treated as earning zero interest.
    """
    return safe_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight))


def frequency_weighted_mean(value: ColumnOrName, frequency: ColumnOrName) -> Column:
    """Aggregate function: return the mean of the non-null values, weighted by `frequency`."""
    return weighted_avg(value, when(isnotnull(value), as_column(frequency)))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate function: sum `value` over the rows matching `condition`, defaulting to 0."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))
