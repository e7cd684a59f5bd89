"""Display formatting for numbers. Rounding is half-even, and missing values appear as a dash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_number,
    isnan,
    isnull,
    lit,
    translate,
    when,
)

from bookgauge.functions.columns import ColumnOrName, as_column

CURRENCY = "$"
MISSING_PLACEHOLDER = "-"

# Gini coefficient bands as (exclusive upper bound in hundredths, label) pairs.
GINI_BANDS = (
    (35, "Relatively even distribution"),
    (55, "Moderate concentration"),
    (70, "High concentration"),
)
TOP_GINI_BAND = "Extreme concentration"


def _or_placeholder(value: ColumnOrName, formatted: Column) -> Column:
    return when(isnull(value) | isnan(value), MISSING_PLACEHOLDER).otherwise(formatted)


def count_text(count: ColumnOrName) -> Column:
    """Format a count with thousands separators, e.g. 1500 as `1,500`."""
    return _or_placeholder(count, format_number(count, 0))


def money_text(amount: ColumnOrName) -> Column:
    """Format an amount as currency, e.g. 1234.6 as `$1,235` and -1234.6 as `$-1,235`."""
    return _or_placeholder(amount, concat(lit(CURRENCY), format_number(amount, 0)))


def percent_text(fraction: ColumnOrName, decimals: int = 2) -> Column:
    """Format a fraction as a percentage without thousands separators, e.g. 0.08 as `8.00%`."""
    digits = translate(format_number(as_column(fraction) * 100, decimals), ",", "")
    return _or_placeholder(fraction, concat(digits, lit("%")))


def format_gini(gini: ColumnOrName, band: ColumnOrName) -> Column:
    """Three decimals and the band: `0.649 - High concentration`."""
    return _or_placeholder(gini, concat_ws(" - ", format_number(gini, 3), band))


def gini_band(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the band label for the Gini coefficient `numerator / denominator`.

    The comparison cross-multiplies instead of dividing, so a coefficient exactly on a boundary
    always falls in the higher band.
    """
    scaled_numerator = as_column(numerator) * 100
    denominator = as_column(denominator)
    band = when(denominator.isNull() | (denominator == 0), MISSING_PLACEHOLDER)
    for upper_bound, label in GINI_BANDS:
        band = band.when(scaled_numerator < denominator * upper_bound, label)
    return band.otherwise(TOP_GINI_BAND)
