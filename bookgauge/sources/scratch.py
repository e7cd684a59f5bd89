"""Intermediate tables materialized to shared storage so that they survive executor loss.

Tables are written to a per-run directory under `spark.checkpoint.dir`, and only that directory is
deleted when the application exits. Use `temporary_tables` to clean them up earlier.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bookgauge.errors import ScratchFolderError
from bookgauge.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to the temp directory."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster"):
        return tempfile.gettempdir()
    raise ScratchFolderError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch directory, valid until the run ends."""
    return f"{_get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to Parquet and return a DataFrame that scans the written files.

    This truncates lineage and guarantees that later reads see the same rows. Unlike caching, it
    also gives the optimizer accurate size statistics and enables column pruning and row group
    skipping.
    """
    return _write_table(_block_folder.get(), rows)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables that `materialize` writes inside this context when it exits.

    Yields a variant of `materialize` that writes to the enclosing scope, for results that must
    outlive the context.
    """
    materialize_in_outer_scope = partial(_write_table, _block_folder.get())
    with Folder(spark, _get_run_folder(spark)).short_lived("block") as folder:
        token = _block_folder.set(folder.path)
        try:
            yield materialize_in_outer_scope
        finally:
            _block_folder.reset(token)


def _get_run_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    with _run_folders_lock:
        if checkpoint_dir not in _run_folders:
            _run_folders[checkpoint_dir] = (
                Folder(spark, checkpoint_dir).new_temporary("bookgauge").path
            )
    return _run_folders[checkpoint_dir]


def _write_table(folder: str | None, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder or _get_run_folder(spark)}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
