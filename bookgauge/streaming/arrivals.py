"""File stream sources and deduplication of redelivered records."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from bookgauge.schema import TABLE_SCHEMAS
from bookgauge.sources.batches import BatchPartitionedTable
from bookgauge.sources.dataset import read_input, get_table_path
from bookgauge.sources.scratch import new_scratch_path
from bookgauge.sources.warehouse import Warehouse

# Default maximum number of files per micro-batch.
FILES_PER_BATCH = 1000

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_feed_stream(
    spark: SparkSession, folder: str, feed: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory using the feed's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[feed])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def read_file_path_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the `path` of each new file under `folder`, recursively, without opening the files."""
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    files_df = spark.readStream.load(folder, "binaryFile", _LISTING_SCHEMA, **options)
    return files_df.select("path", lit(folder).alias("folder"))


def compute_files_per_batch(spark: SparkSession, folder: str, min_batches: int) -> int:
    """Return a files-per-batch limit that splits a backlog into at least `min_batches` batches."""
    return min(max(1, _count_files(spark, folder) // min_batches), FILES_PER_BATCH)


def replay_feed(
    spark: SparkSession, data_dir: str, feed: str, min_batches: int
) -> DataFrame:
    """Replay a stored feed as a stream of micro-batches to backfill a job.

    The file source batches whole files, so a feed with too few is first split into smaller files.
    """
    folder = get_table_path(data_dir, feed)
    if _count_files(spark, folder) < min_batches:
        df = read_input(spark, data_dir, feed)
        folder = new_scratch_path(spark, feed)
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / min_batches)
        ).parquet(folder)
    return read_feed_stream(
        spark, folder, feed, compute_files_per_batch(spark, folder, min_batches)
    )


def _count_files(spark: SparkSession, folder: str) -> int:
    return spark.read.load(folder, "binaryFile", recursiveFileLookup=True).count()


class DeduplicatedFeedTable(BatchPartitionedTable):
    """A feed table deduplicated by ID, with each record stored in the first batch that had it.

    Duplicates can arrive arbitrarily late, so a state store would grow without bound. New batches
    are anti-joined against the table instead. IDs are assigned on arrival, so each batch covers a
    narrow ID range. That range is recorded, and only batches that overlap the new one are scanned.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: str, key: str) -> None:
        super().__init__(warehouse, name, schema)
        self._key = key
        self._span_folder = warehouse.folder / name / "_spans"
        range_markers = self._span_folder.matches("[0-9]*")
        self._spans = {
            tuple(map(int, marker.split("_"))) for (marker,) in range_markers
        }

    def admit(
        self,
        batch_id: int,
        batch_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Transform a batch, then write and return the distinct rows whose integer ID is new."""

        def deduplicate() -> DataFrame:
            existing_ids_df = self._ids_in_span_of(batch_id, batch_df)
            return (
                transform(batch_df)
                .distinct()
                .join(existing_ids_df, self._key, "left_anti")
            )

        return self.write_once(batch_id, deduplicate)

    def _ids_in_span_of(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        min_id, max_id = batch_df.agg(F.min(self._key), F.max(self._key)).first()
        overlapping_batches = set()
        if min_id is not None:
            overlapping_batches = {
                i for i, start, end in self._spans if start <= max_id and end >= min_id
            }
            self._span_folder.mark(f"{batch_id}_{min_id}_{max_id}")
            self._spans.add((batch_id, min_id, max_id))
        existing_ids_df = self.read(
            overlapping_batches.intersection(self.finished)
        ).select(self._key)
        return existing_ids_df.where(col(self._key).between(min_id, max_id))
