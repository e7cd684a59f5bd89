"""Small helpers for composing column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, trunc

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(value: Column) -> Column:
    """Evaluate `value` once per row, however many downstream filters reference it.

    Predicate pushdown inlines an aliased expression into every filter that references it, which
    repeats expensive parsing. Wrapping it in a generator acts as an optimization barrier.
    """
    return explode(array(value))


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timezone-naive timestamp to the first day of its month."""
    return trunc(as_column(timestamp).cast("date"), "month")
