"""Skew-aware equi-joins that salt hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

# Sample size for hot key detection. It affects only partitioning, not results.
SAMPLED_ROWS_PER_PARTITION = 200


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, based on file sizes. Does not run a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def find_hot_keys(rows: DataFrame, *keys: str, with_null: bool = False) -> list[int]:
    """Return the hashes of key values frequent enough to fill half a shuffle partition.

    Nulls are counted only if `with_null` is set, for joins that keep unmatched rows. Each column
    has at most about two hot values per partition, regardless of table size. Triggers Spark jobs
    on the key columns unless the table is too small for skew to matter.
    """
    if fits_broadcast(rows):
        return []
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    num_rows = rows.count()
    sample_size = min(SAMPLED_ROWS_PER_PARTITION * num_partitions, num_rows)
    sample = rows.select(*keys).sample(sample_size / max(num_rows, 1), seed=0)
    hash_cols = (when(isnotnull(key) | with_null, xxhash64(key)) for key in keys)
    hashes = sample.select(explode(array(*hash_cols)).alias("key_hash")).dropna()
    threshold = max(sample_size / (2 * num_partitions), len(keys))
    hot_keys = hashes.groupBy("key_hash").count().where(col("count") > threshold)
    return sorted(row.key_hash for row in hot_keys.collect())


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join `rows` with `lookup` on `key`, salting the hot keys of `rows` across all partitions.

    `how` must be inner, left, left_semi or left_anti. A lookup known to be small is broadcast.
    Otherwise only its hot-key rows are replicated. AQE's skew handling cannot do this when one
    side comes directly from an aggregation, which is the usual case here.

    If `rows` is expensive to compute, call `find_hot_keys` on its source table and pass the result
    as `hot`. The salt hashes every column of `rows`, so prune unneeded columns first.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the replicated lookup rows")
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)
    if hot is None:
        hot = find_hot_keys(rows, key, with_null=how in ("left", "left_anti"))
    if not hot:
        return rows.join(lookup, key, how)

    num_salts = get_shuffle_partitions(rows.sparkSession)
    is_hot = xxhash64(col(key).try_cast(rows.schema[key].dataType)).isin(*hot)
    # The partition id spreads duplicate rows and, unlike a random salt, is deterministic on retry.
    salt = pmod(F.hash("*", spark_partition_id()), lit(num_salts))
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    salted = rows.withColumn("_salt", when(is_hot, salt).otherwise(0))
    replicated = lookup.withColumn("_salt", explode(all_salts))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def join_aggregates(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left-join two aggregated DataFrames on their group columns, using null-safe equality."""
    group_key = struct(*by).alias("_group")
    metrics = right.select(
        group_key, *(name for name in right.columns if name not in by)
    )
    return left.select("*", group_key).join(metrics, "_group", "left").drop("_group")
