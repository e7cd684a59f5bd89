"""Utilities for running NumPy and Arrow code on executors in size-bounded batches."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bookgauge.functions.columns import ColumnOrName, as_column
from bookgauge.sources.folders import Folder
from bookgauge.sources.scratch import new_scratch_path
from bookgauge.sources.warehouse import quoted

# Target size of each slice of texts. A single text larger than this is never split.
SLICE_BYTES = 2 << 20

BATCH_SIZE_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | list]
BatchMapper = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def whole_text(text: ColumnOrName = "text") -> Column:
    """Return the text with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(as_column(text), lit("")))


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of a string or binary array, each about `SLICE_BYTES` in size."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64) + 1
    num_slices = max(round(sizes.sum() / SLICE_BYTES), 1)
    return _iter_key_slices(
        (np.cumsum(sizes) - sizes) * num_slices // max(sizes.sum(), 1)
    )


def add_text_derived_columns(
    df: DataFrame, schema: str, func: Callable[[pa.Array], Columns], text: str = "text"
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to each slice of the text column.

    Only the text column is sent to Python. Existing columns with the same names are replaced.
    """

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        return (
            func(texts[text_slice])
            for texts in batches
            for text_slice in iter_slices(texts)
        )

    return add_columns(df, schema, process_slices, whole_text(text))


def add_columns(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.Array]], Iterable[Columns]],
    input_col: Column,
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to `input_col`. It must preserve row order."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_structs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            batch.to_struct_array()
            for batch in _to_record_batches(func(batches), arrow_schema)
        )

    other_cols = [
        quoted(name) for name in df.columns if name.lower() not in spark_schema.names
    ]
    # Wrapping the UDF in a generator stops Spark from re-evaluating it for each downstream filter.
    return df.select(
        *other_cols, inline(array(arrow_udf(compute_structs, spark_schema)(input_col)))
    )


def map_batches(df: DataFrame, schema: str, func: BatchMapper) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and return the columns it yields."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(func(batches), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def map_groups(
    df: DataFrame, key: str, sort_col: str, schema: str, func: BatchMapper
) -> DataFrame:
    """Group by an integer key and call `func` with each group as a stream of sorted batches.

    Unlike `applyInArrow`, this sorts each group and lets many small groups share one transfer.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        keyed_batches = (
            (batch[key][key_slice.start].as_py(), batch[key_slice])
            for batch in batches
            for key_slice in _iter_key_slices(batch[key].to_numpy())
        )
        for _, group in groupby(keyed_batches, itemgetter(0)):
            yield from func(map(itemgetter(1), group))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, sort_col), schema, process_groups
    )


def ship_file(spark: SparkSession, content: bytes) -> str:
    """Distribute a file to every executor and return its name for `SparkFiles.get`."""
    filename = f"bookgauge-{uuid.uuid4().hex}.bin"
    spark.sparkContext.addFile(
        Folder(spark, new_scratch_path(spark, "file")).put(filename, content)
    )
    return filename


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        # A package imported from an archive was already submitted with the job.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, new_scratch_path(spark, "library"))
        sc.addPyFile(folder.put(f"bookgauge-{uuid.uuid4().hex}.zip", buffer.getvalue()))
        _shipped_app_ids.add(sc.applicationId)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package and set the Arrow batch size to `SLICE_BYTES` unless already configured.

    Spark's default is about 30x larger, and the JVM and Python each hold several copies of a batch.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_SIZE_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_SIZE_CONFIG_KEY, SLICE_BYTES)


def _iter_key_slices(keys: np.ndarray) -> Iterator[slice]:
    bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return (slice(start, end) for start, end in pairwise(bounds) if start < end)


def _to_record_batches(
    results: Iterable[Columns], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in results:
        arrays = [
            (
                values.cast(dtype)
                if isinstance(values, pa.Array)
                else pa.array(values, dtype)
            )
            for values, dtype in zip(columns, schema.types, strict=True)
        ]
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)
    # Workers are reused across tasks, and NumPy cannot use memory retained by Arrow's pool.
    pa.default_memory_pool().release_unused()
