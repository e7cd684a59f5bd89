"""Parsing of the extract's string-encoded lists, such as `['2024-11-19']` or `[85.2, None]`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    length,
    regexp_extract,
    split,
    substring,
    trim,
    when,
)

from bookgauge.functions.columns import ColumnOrName
from bookgauge.schema import MONEY_TYPE

_DATE_ITEM = r"""\A\s*(['"])(\d{4}-\d{2}-\d{2})\1\s*\z"""
_AMOUNT_ITEM = r"\A\s*(-?\d+(?:\.\d{1,2})?)\s*\z"


def list_items(text: ColumnOrName) -> Column:
    """Split a comma-separated list into items, returning null if it is not enclosed in brackets."""
    text = trim(text)
    contents = substring(text, 2, length(text) - 2)
    items = when(text.rlike(r"\A\[\s*\]\z"), array()).otherwise(split(contents, ","))
    return when(text.startswith("[") & text.endswith("]"), items)


def item_date(item: ColumnOrName) -> Column:
    """Parse a quoted yyyy-mm-dd item, returning null for other formats and invalid dates."""
    return regexp_extract(item, _DATE_ITEM, 2).try_cast("date")


def item_amount(item: ColumnOrName) -> Column:
    """Parse a plain number with at most two decimals, returning null for `None`, `nan`, etc."""
    return regexp_extract(item, _AMOUNT_ITEM, 1).try_cast(MONEY_TYPE)
