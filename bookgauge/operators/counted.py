"""Helpers for counted (frequency-weighted) rows, where one row represents several duplicates.

Duplicate ids cause fan-out in the star schema joins. Jobs that only aggregate track the
multiplicity in a `copies` column instead of materializing the duplicates. Operators accept
DataFrames with or without that column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from bookgauge.functions.tiles import row_count_in_tile, tiles_spanned


def is_counted(df: DataFrame) -> bool:
    """Return whether `df` has a `copies` column."""
    return "copies" in df.columns


def with_copies(df: DataFrame) -> DataFrame:
    """Add a `copies` column set to 1 if `df` does not already have one."""
    return df if is_counted(df) else df.selectExpr("*", "1L AS copies")


def row_count(df: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate that counts rows, weighted by `copies` and optionally filtered."""
    if not is_counted(df):
        return count("*") if condition is None else count_if(condition)
    copies = col("copies")
    return coalesce(
        F.sum(copies if condition is None else when(condition, copies)), lit(0)
    )


def split_into_tiles(df: DataFrame, num_tiles: int) -> DataFrame:
    """Add `tile` to counted rows, given their row offset `ahead` and the total row count `n`.

    A row that spans a tile boundary is split into one row per tile, with `copies` set to the
    number of copies in that tile.
    """
    exploded = df.selectExpr("*", f"explode({tiles_spanned(num_tiles)}) AS tile")
    return exploded.withColumn("copies", expr(row_count_in_tile("tile", num_tiles)))
