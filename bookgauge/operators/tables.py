"""Helpers to union, filter, sort and reshape DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    from_json,
    inline,
    lit,
    nullif,
    row_number,
)
from pyspark.sql.types import ArrayType, NumericType, StructType

from bookgauge.schema import RISK_TIERS


def append(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and nulls."""
    return reduce(DataFrame.unionByName, dfs)


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return the rows where `column` equals `value`. Nulls never match."""
    return df.where(col(column) == lit(value))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters or results that is read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its name (`model`) and `row_count`."""
    return append(
        *(
            df.agg(lit(name).alias("model"), count("*").alias("row_count"))
            for name, df in tables.items()
        )
    )


def key_order(key: str) -> list[Column]:
    """Return an ascending sort order on `key`, with strings by code point and nulls last."""
    return [asc_nulls_last(key)]


def measure_order(measure: str, key: str) -> list[Column]:
    """Return a descending sort order on `measure`, with nulls last and `key` as the tiebreaker."""
    return [desc_nulls_last(measure), *key_order(key)]


def risk_tier_order() -> list[Column]:
    """Return the risk tier sort order: Low, Medium, High, other values by code point, then null."""
    tier_index = array_position(lit(list(RISK_TIERS)), col("risk_tolerance"))
    return [nullif(tier_index, lit(0)).asc_nulls_last(), *key_order("risk_tolerance")]


def with_position(
    summary_df: DataFrame,
    key: str,
    sort_order: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number as a `position` column, placed after `key`.

    Intended for summaries with one row per category. Use `ordering` to rank account-level data.
    """
    position = (
        row_number()
        .over(Window.partitionBy(*by).orderBy(*sort_order))
        .alias("position")
    )
    other_cols = [name for name in summary_df.columns if name not in (*by, key)]
    return summary_df.select(*by, key, position, *other_cols)


def unpivot_summaries(
    label_col: str, tables: Mapping[str, tuple[DataFrame, str | None]]
) -> DataFrame:
    """Unpivot and union summaries with different schemas into (`label_col`, item, metric, value).

    Each summary is paired with the column that identifies its rows, or None if it has a single row.
    Every other numeric column except `position` becomes a metric. Null values are kept.
    """

    def unpivot_summary(
        name: str, summary_df: DataFrame, item_col: str | None
    ) -> DataFrame:
        metric_exprs = [
            f"double({field.name}) AS {field.name}"
            for field in summary_df.schema
            if isinstance(field.dataType, NumericType)
            and field.name not in (item_col, "position")
        ]
        wide_df = summary_df.selectExpr(
            f"string({item_col or 'NULL'}) AS item", *metric_exprs
        )
        return wide_df.unpivot("item", None, "metric", "value").select(
            lit(name).alias(label_col), "*"
        )

    return append(*(unpivot_summary(name, *table) for name, table in tables.items()))
