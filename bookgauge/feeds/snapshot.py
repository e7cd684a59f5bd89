"""A merge-on-read account snapshot that supports batch upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.types import StructType

from bookgauge.feeds import state
from bookgauge.operators.joins import estimate_size_bytes
from bookgauge.operators.tables import append
from bookgauge.schema import UPDATE_SCHEMA
from bookgauge.sources.account_files import (
    AccountFileIndex,
    AffectedBuckets,
    cluster_by_account,
)
from bookgauge.sources.batches import BatchPartitionedTable
from bookgauge.sources.warehouse import Warehouse

INITIAL_BATCH_ID = -1

# Auto-compaction runs only once the pending batches reach this fraction of the base's size.
COMPACTION_RATIO = 0.1

_VERSION_COLUMNS_SQL = ", ".join(state.VERSION_COLUMNS)
_OPEN_ACCOUNTS = (
    f"SELECT {', '.join(state.SNAPSHOT_COLUMNS)} FROM newest WHERE {state.IS_OPEN}"
)
_BASE_VIEW = f"WITH newest AS (SELECT * FROM {{bases}} WHERE batch_id = {{base}}) {_OPEN_ACCOUNTS}"
_MERGE_ON_READ_VIEW = f"""
    WITH versions AS (
        SELECT {_VERSION_COLUMNS_SQL} FROM {{bases}} WHERE batch_id = {{base}}
        UNION ALL
        SELECT {_VERSION_COLUMNS_SQL} FROM {{changes}} WHERE batch_id > {{base}}
    ), updates AS (
        SELECT * FROM versions WHERE update_id IS NOT NULL
    ), newest AS (
        SELECT last.* FROM (SELECT max(struct(*)) AS last FROM updates GROUP BY account_id)
        UNION ALL
        SELECT {_VERSION_COLUMNS_SQL} FROM versions ANTI JOIN updates USING (account_id) WHERE update_id IS NULL
    )
    {_OPEN_ACCOUNTS}"""


class Snapshot:
    """A snapshot of the open accounts, exposed as the SQL view `name`.

    Merging a batch writes only its latest update per account, so the cost is independent of the
    portfolio size. Reads combine the base, a full copy of the portfolio, with all later batches.
    `compact` rewrites them as a new base. Compaction also runs automatically once `compact_after`
    batches are pending and they are large enough to justify the rewrite. Nothing is modified in
    place, so a failure at any point leaves the previous snapshot readable.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        initial_df: DataFrame | None = None,
        compact_after: int = 24,
    ) -> None:
        """Open the snapshot, writing `initial_df` as the first base if none exists."""
        self._warehouse = warehouse
        self._name = name
        self._compact_after = compact_after
        update_schema = StructType.fromDDL(UPDATE_SCHEMA)
        schema = StructType([update_schema[column] for column in state.VERSION_COLUMNS])
        self._bases = BatchPartitionedTable(warehouse, f"{name}_bases", schema)
        self._changes = BatchPartitionedTable(warehouse, f"{name}_changes", schema)
        self._files: dict[tuple[BatchPartitionedTable, int], AccountFileIndex] = {}
        if initial_df is not None and not self._bases.finished:
            _write_batch(
                self._bases, INITIAL_BATCH_ID, state.initial_versions(initial_df)
            )
        self._publish()

    @property
    def next_batch(self) -> int:
        """The batch ID that follows the latest merged batch."""
        return max(self._changes.finished[-1:], default=INITIAL_BATCH_ID) + 1

    def read(self) -> DataFrame:
        """Return the open accounts, with each row's source update in `last_update_id`."""
        return self._warehouse.read(self._name)

    def not_yet_held(self, updates: DataFrame) -> DataFrame:
        """Filter to updates newer than the stored version. Expects few updates per account."""
        if not self._changes.finished:
            return updates
        version = struct("changed_at", "update_id")
        merged_updates = self._versions().where("update_id IS NOT NULL")
        stored_versions = merged_updates.groupBy("account_id").agg(
            F.max(version).alias("held")
        )
        joined = updates.join(stored_versions, "account_id", "left")
        return joined.where(isnull("held") | (version > col("held"))).drop("held")

    def merge(self, batch_id: int, updates: DataFrame) -> None:
        """Upsert a batch of updates. Batch IDs increase from 0, and replaying one is a no-op."""
        _write_batch(self._changes, batch_id, state.latest_updates(updates))
        if self._pending == [batch_id]:
            self._publish()
        if len(self._pending) >= self._compact_after and self._is_worth_compacting():
            self.compact()

    def compact(self) -> None:
        """Rewrite the base and pending batches as a new base, so that reads are a plain scan."""
        if self._pending:
            _write_batch(
                self._bases, self._pending[-1], state.latest_versions(self._versions())
            )
            self._publish()

    def movements(self, batch_id: int) -> DataFrame:
        """Return the signed delta rows that a merged batch added to or removed from the portfolio.

        The base and intervening batches are pruned to the files that contain the batch's accounts.
        """
        batch = self._changes.read([batch_id]).withColumn("batch_id", lit(batch_id))
        self._files = {
            (table, i): self._files.get((table, i)) or AccountFileIndex(table.read([i]))
            for table, batch_ids in self._parts_before(batch_id).items()
            for i in batch_ids
        }
        affected_buckets = AffectedBuckets(batch)
        versions = (
            file_index.read(affected_buckets) for file_index in self._files.values()
        )
        return state.movements(append(self._bases.read([]), *versions), batch)

    @property
    def _base(self) -> int:
        return max(self._bases.finished, default=INITIAL_BATCH_ID)

    @property
    def _pending(self) -> list[int]:
        base_id = self._base
        return [batch_id for batch_id in self._changes.finished if batch_id > base_id]

    def _is_worth_compacting(self) -> bool:
        base = self._bases.latest()
        pending = self._changes.read(self._pending)
        return estimate_size_bytes(pending) >= COMPACTION_RATIO * estimate_size_bytes(
            base
        )

    def _parts_before(self, batch_id: int) -> dict[BatchPartitionedTable, list[int]]:
        base_ids = [i for i in self._bases.finished if i < batch_id][-1:]
        last_compacted_id = max(base_ids, default=INITIAL_BATCH_ID)
        change_ids = [
            i for i in self._changes.finished if last_compacted_id < i < batch_id
        ]
        return {self._bases: base_ids, self._changes: change_ids}

    def _versions(self) -> DataFrame:
        batch_ids_by_table = self._parts_before(self.next_batch)
        return append(
            *(table.read(batch_ids) for table, batch_ids in batch_ids_by_table.items())
        )

    def _publish(self) -> None:
        tables = {"bases": self._bases.table, "changes": self._changes.table}
        view_template = _MERGE_ON_READ_VIEW if self._pending else _BASE_VIEW
        self._warehouse.define_view(
            self._name, view_template.format(base=self._base, **tables)
        )


def _write_batch(
    table: BatchPartitionedTable, batch_id: int, versions: DataFrame
) -> None:
    table.write_once(batch_id, lambda: cluster_by_account(versions))
