"""Helpers for reading corpus tables, assigning documents to folds and locating tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from bookgauge.sources.dataset import get_table_path


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `pages` or `embeddings`."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string maps to `fold`; always true for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(True))


def resolve_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file. The directory defaults to `$TOKENIZER_DIR`.

    The file is read on the driver, so it does not need to exist on the executors.
    """
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
