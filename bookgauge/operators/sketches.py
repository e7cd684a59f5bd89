"""Approximate percentiles and distinct counts from mergeable sketches, in one scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    isnotnull,
    lit,
    sequence,
)

from bookgauge.operators.counted import with_copies

# A percentile's rank error is at most 1 / SKETCH_ACCURACY + 0.5 / SUMMARY_POINTS of the row count.
SKETCH_ACCURACY = 10_000
SUMMARY_POINTS = 1_000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def quantile_summary(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Summarize each group's distribution as a few thousand weighted points (`value`, `weight`).

    Spark's sketch does not support weights, so a frequency-weighted row is added to one sketch per
    set bit of `copies`, and each sketch's points are weighted accordingly. Summaries are mergeable:
    the union of several groups' summaries is a summary of their combined rows.
    """
    set_bits_sql = "filter(sequence(0, length(bin(copies)) - 1), digit -> getbit(copies, digit) = 1)"
    exploded_df = with_copies(df.where(isnotnull(value_col))).select(
        *group_cols,
        value_col,
        expr(f"explode(if(copies = 1, array(0), {set_bits_sql})) AS digit"),
    )
    midpoints = ", ".join(
        f"{(i + 0.5) / SUMMARY_POINTS}D" for i in range(SUMMARY_POINTS)
    )
    sketches_df = exploded_df.groupBy(*group_cols, "digit").agg(
        expr(
            f"percentile_approx(double({value_col}), array({midpoints}), {SKETCH_ACCURACY}) points"
        ),
        expr("cast(shiftleft(count(*), digit) AS decimal(19,0)) AS weight"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    )
    # Clamp to the observed range: the sketch stores doubles, which can round out of range for
    # high-precision decimals.
    clamp_sql = f"""
        CASE WHEN point <= low THEN low WHEN point >= high THEN high
             ELSE cast(point AS {df.schema[value_col].dataType.simpleString()}) END"""
    points_df = sketches_df.withColumn("point", explode("points")).withColumn(
        "value", expr(clamp_sql)
    )
    return (
        points_df.groupBy(*group_cols, "digit", "value")
        .agg(F.sum("weight").alias("weight"))
        .drop("digit")
    )


def percentiles_from_summary(
    summary_df: DataFrame, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate integer percentiles from a `quantile_summary`; `accounts` is the exact group size."""
    group_window = Window.partitionBy(*group_cols)
    cumulative_df = summary_df.select(
        *group_cols,
        "value",
        F.sum("weight").over(group_window.orderBy("value")).alias("reached"),
        F.sum("weight").over(group_window).alias("whole"),
    )
    return (
        cumulative_df.withColumn("percentile", explode(lit(list(percentiles))))
        .where("reached * 100 >= whole * percentile")
        .groupBy(*group_cols, "percentile")
        .agg(
            expr(f"max(whole) div {SUMMARY_POINTS} AS accounts"),
            F.min("value").alias("value"),
        )
    )


def approx_rolling_distinct(
    df: DataFrame, key: str, date_col: str, days: int
) -> DataFrame:
    """Estimate distinct keys per day (`on_day`) and over the trailing `days` days (`in_window`).

    One HyperLogLog sketch is built per day and merged into every window that includes that day.
    """
    daily_sketches_df = (
        df.where(isnotnull(key))
        .groupBy(date_col)
        .agg(hll_sketch_agg(key, DISTINCT_SKETCH_BITS).alias("sketch"))
    )
    exploded_df = daily_sketches_df.withColumn(
        "age", explode(sequence(lit(0), lit(days - 1)))
    )
    windows_df = exploded_df.groupBy(date_add(date_col, "age").alias(date_col)).agg(
        expr("max(if(age = 0, hll_sketch_estimate(sketch), NULL)) AS on_day"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS in_window"),
    )
    observed_days_df = windows_df.where("on_day IS NOT NULL")
    return observed_days_df.withColumn("in_window", greatest("on_day", "in_window"))
