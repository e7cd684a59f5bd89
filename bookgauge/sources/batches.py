"""Append-only tables partitioned by batch ID, with exactly-once writes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bookgauge.sources.warehouse import (
    SUCCESS_MARKER,
    Warehouse,
    create_overwrite_writer,
    to_sql_literal,
)


class BatchPartitionedTable:
    """A catalog table with one partition per batch, written in ascending batch ID order.

    A batch is committed, and becomes visible, only once its partition directory is complete.
    Writes are idempotent: a retry overwrites a partial batch and skips a committed one, so a job
    can always replay its last step after a restart. Concurrent writers are not supported.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: StructType | str
    ) -> None:
        self._spark = warehouse.spark
        self.table = warehouse.qualified(name)
        self._folder = warehouse.folder / name
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._schema = struct_type.toNullable()
        success_markers = self._folder.matches(f"batch_id=*/{SUCCESS_MARKER}")
        self._finished = {
            int(partition.partition("=")[2]) for partition, _ in success_markers
        }
        # An existing catalog table can only be missing the batch whose publication was interrupted.
        unpublished_ids = self.finished[-1:] if warehouse.has(name) else self.finished
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} "
            f"({self._schema.toDDL()}, batch_id bigint) "
            f"USING parquet PARTITIONED BY (batch_id) LOCATION {to_sql_literal(self._folder.path)}"
        )
        if unpublished_ids:
            self._publish(unpublished_ids)

    @property
    def finished(self) -> list[int]:
        """Committed batch IDs in ascending order."""
        return sorted(self._finished)

    def write_once(
        self, batch_id: int, compute_batch: Callable[[], DataFrame]
    ) -> DataFrame:
        """Compute and write a batch unless it is already committed, then return its stored rows."""
        if batch_id not in self._finished:
            if batch_id < max(self._finished, default=batch_id):
                raise ValueError(
                    f"{self.table} already has batches later than {batch_id}"
                )
            create_overwrite_writer(compute_batch().to(self._schema)).save(
                self._path(batch_id)
            )
            self._finished.add(batch_id)
            self._publish([batch_id])
        return self.read([batch_id])

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        if batch_ids is None:
            return self._spark.table(self.table).drop("batch_id")
        return self._spark.read.schema(self._schema).parquet(
            *map(self._path, batch_ids)
        )

    def latest(self) -> DataFrame:
        """Read the latest committed batch, or return an empty DataFrame if there is none."""
        return self.read(self.finished[-1:])

    def _path(self, batch_id: int) -> str:
        return (self._folder / f"batch_id={batch_id}").path

    def _publish(self, batch_ids: Iterable[int]) -> None:
        partition_specs = " ".join(f"PARTITION (batch_id = {i})" for i in batch_ids)
        self._spark.sql(f"ALTER TABLE {self.table} ADD IF NOT EXISTS {partition_specs}")


class VersionedTable(BatchPartitionedTable):
    """A table in which every batch is a full snapshot.

    All versions are retained in `<name>_editions`. The view `<name>` points to the latest version
    and switches only after the next one is committed.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: StructType | str
    ) -> None:
        self._warehouse = warehouse
        self._view = name
        super().__init__(warehouse, f"{name}_editions", schema)

    def add(self, batch_id: int, delta_df: DataFrame, by: Sequence[str]) -> None:
        """Publish a new version: the latest plus `delta_df`, grouped on `by` with other columns summed."""
        sum_exprs = [
            F.sum(name).alias(name) for name in self._schema.names if name not in by
        ]
        self.write_once(
            batch_id,
            lambda: self.latest().unionByName(delta_df).groupBy(*by).agg(*sum_exprs),
        )

    def _publish(self, batch_ids: Iterable[int]) -> None:
        super()._publish(batch_ids)
        self._warehouse.define_view(
            self._view,
            f"SELECT * EXCEPT (batch_id) FROM {self.table} WHERE batch_id = {self.finished[-1]}",
        )
