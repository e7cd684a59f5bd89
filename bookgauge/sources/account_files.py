"""File pruning for tables clustered by account, so that a small batch reads only a few files.

Accounts are assigned to buckets (slots) by a hash of `account_id`. Each bucket is written to one
file, or to a few if it is skewed, and a small index maps each file to the buckets it contains.
"""

from __future__ import annotations

from functools import cached_property
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from bookgauge.sources.folders import escape_glob

# Bounds both the index size and the number of rows collected to the driver per batch.
NUM_ACCOUNT_BUCKETS = 1 << 18


def cluster_by_account(df: DataFrame) -> DataFrame:
    """Rebalance and sort rows by account bucket so `AccountFileIndex` can prune the written files."""
    bucketed_df = df.withColumn("_slot", _slot()).hint("rebalance", "_slot")
    return bucketed_df.sortWithinPartitions("_slot").drop("_slot")


class AffectedBuckets:
    """The hash buckets of the accounts in a batch, computed lazily."""

    def __init__(self, batch_df: DataFrame) -> None:
        self._batch = batch_df

    @cached_property
    def slots(self) -> np.ndarray:
        """Boolean mask indexed by bucket, true where the batch has at least one account."""
        buckets_df = self._batch.dropna(subset="account_id").select(_slot()).distinct()
        return np.isin(
            np.arange(NUM_ACCOUNT_BUCKETS),
            [bucket for (bucket,) in buckets_df.collect()],
        )


class AccountFileIndex:
    """A file-to-bucket index over an immutable table written with `cluster_by_account`."""

    def __init__(self, table_df: DataFrame) -> None:
        self._stored = table_df
        self._has_choice = len(table_df.inputFiles()) > 1

    def read(self, affected: AffectedBuckets) -> DataFrame:
        """Read all rows of the affected accounts, plus any other rows in the same files."""
        if not self._has_choice:
            return self._stored
        paths = [path for path, buckets in self._index if affected.slots[buckets].any()]
        return self._stored.sparkSession.read.schema(self._stored.schema).parquet(
            *paths
        )

    @cached_property
    def _index(self) -> list[tuple[str, np.ndarray]]:
        files_df = self._stored.groupBy("_metadata.file_path").agg(collect_set(_slot()))
        return [
            (escape_glob(unquote(uri)), np.int32(buckets))
            for uri, buckets in files_df.collect()
        ]


def _slot() -> Column:
    return pmod(xxhash64(col("account_id").cast("bigint")), lit(NUM_ACCOUNT_BUCKETS))
