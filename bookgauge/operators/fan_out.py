"""Many-to-many inner joins, balanced across tasks by estimated output size.

A key with a few thousand rows on each side is small as input, which is all that Spark's built-in
skew handling considers, yet it produces millions of rows in a single task. This module estimates
each key's output first and salts the key proportionally. No matches are dropped or duplicated.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from bookgauge.operators.joins import fits_broadcast, get_shuffle_partitions
from bookgauge.operators.tables import create_small_table

# These settings affect only partitioning, not results. A key is salted if its output is at least a
# quarter of a partition and `MIN_HOT_KEY_OUTPUT_ROWS` rows. Each partition receives many splits.
HOT_KEYS_PER_PARTITION = 4
SPLITS_PER_PARTITION = 32
MIN_HOT_KEY_OUTPUT_ROWS = 10_000

# Expected number of sampled rows for the smallest key that could be hot.
SAMPLED_ROWS_PER_KEY = 30

# Caps the partition count for small tables at just enough to keep every core busy.
TASKS_PER_CORE = 4


def fan_out_join(df: DataFrame, **lookups: DataFrame) -> DataFrame:
    """Inner-join `df` with each lookup in order, using the lookup's keyword as the join key.

    Triggers Spark jobs on the key columns unless all inputs are small enough to broadcast. Prune
    unneeded columns from all inputs first.
    """
    df = df.dropna(subset=list(lookups))
    if all(map(fits_broadcast, (df, *lookups.values()))):
        return _repartitioned_join(df, lookups)
    salt_counts = _compute_salt_counts(df, lookups)
    # An explicit partition count stops AQE from coalescing partitions based on their input size.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    for key, lookup in lookups.items():
        if fits_broadcast(lookup):
            repartitioned = df.repartition(num_partitions) if salt_counts[key] else df
            df = repartitioned.join(broadcast(lookup), key)
        elif salt_counts[key]:
            df = _salted_join(df, lookup, key, salt_counts[key])
        else:
            repartitioned = (
                df.repartition(num_partitions, key) if any(salt_counts.values()) else df
            )
            df = repartitioned.join(lookup, key)
    return df


def _repartitioned_join(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Repartition before each broadcast join, which for small tables is cheaper than a skew check."""
    spark = df.sparkSession
    num_partitions = min(
        get_shuffle_partitions(spark),
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    for key, lookup in lookups.items():
        df = df.repartition(num_partitions).join(broadcast(lookup), key)
    return df


def _compute_salt_counts(
    df: DataFrame, lookups: Mapping[str, DataFrame]
) -> dict[str, list[tuple[int, int]]]:
    """Return (key hash, salt count) pairs for the hot values of each join key.

    A row's output size is the product of its match counts across all lookups. Only a few keys per
    partition are broadcast or collected, regardless of table size.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_rows = df.count()
    max_hot_keys = HOT_KEYS_PER_PARTITION * num_partitions
    fraction = min(SAMPLED_ROWS_PER_KEY / sqrt(max(num_rows / max_hot_keys, 1)), 1.0)
    sample = (
        df.select(*lookups)
        .sample(fraction, seed=0)
        .withColumn("output", lit(1 / fraction))
    )
    for key, lookup in lookups.items():
        key_counts = (
            lookup.select(key).dropna().sample(fraction, seed=1).groupBy(key).count()
        )
        duplicate_keys = (
            key_counts.where("count > 1")
            .orderBy(desc("count"), key)
            .limit(max_hot_keys)
        )
        output_rows = col("output") * coalesce(col("count") / fraction, lit(1))
        sample = sample.join(broadcast(duplicate_keys), key, "left").withColumn(
            "output", output_rows
        )
        sample = sample.drop("count")

    # The entry with a null key holds the grand total.
    stack_args = ", ".join(f"'{key}', xxhash64({key})" for key in lookups)
    stack_expr = (
        f"stack({len(lookups) + 1}, NULL, NULL, {stack_args}) AS (key, key_hash)"
    )
    grouped = sample.selectExpr(stack_expr, "output").groupBy("key", "key_hash")
    estimates = grouped.agg(
        F.sum("output").alias("output"), (count("*") / fraction).alias("size")
    )
    top_keys = estimates.orderBy(isnotnull("key"), desc("output")).take(
        max_hot_keys * len(lookups) + 1
    )

    salt_counts: dict[str, list[tuple[int, int]]] = {key: [] for key in lookups}
    for key, key_hash, output_rows, input_rows in top_keys[1:]:
        if output_rows >= max(
            top_keys[0].output / max_hot_keys, MIN_HOT_KEY_OUTPUT_ROWS
        ):
            num_splits = (
                output_rows / top_keys[0].output * SPLITS_PER_PARTITION * num_partitions
            )
            salt_counts[key].append((key_hash, ceil(min(num_splits, input_rows))))
    return salt_counts


def _salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_counts: list[tuple[int, int]]
) -> DataFrame:
    spark = df.sparkSession
    key_hash = xxhash64(col(key).try_cast(df.schema[key].dataType))
    hot_keys = broadcast(
        create_small_table(spark, salt_counts, "_key_hash bigint, _salts bigint")
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        joined = side.withColumn("_key_hash", key_hash).join(
            hot_keys, "_key_hash", "left"
        )
        return joined.fillna({"_salts": 1}).drop("_key_hash")

    # Salting by row id spreads duplicate rows. Sort first so the ids are deterministic on retry.
    sorted_df = with_salt_count(df).sortWithinPartitions(*df.columns)
    salt = pmod(xxhash64(monotonically_increasing_id()), col("_salts"))
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    left, right = (
        side.drop("_salts").repartition(get_shuffle_partitions(spark), key, "_salt")
        for side in (
            sorted_df.withColumn("_salt", salt),
            with_salt_count(lookup).withColumn("_salt", all_salts),
        )
    )
    return left.join(right, [key, "_salt"]).drop("_salt")
