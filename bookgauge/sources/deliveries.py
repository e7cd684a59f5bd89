"""Ingest delivered CSV extracts, mapping columns by each file's own header.

Files may differ in column order, have missing or unknown columns, and contain line breaks inside
quoted fields. A small file is split into records by the task that reads it. A large file is read
as lines in parallel and its multiline records are reassembled, so no single task has to read the
whole file.

A delivery's name is its path relative to the delivery directory. A delivery restored from the
archive, possibly as several part files, keeps its archived name.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    count,
    exists,
    expr,
    get,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    struct,
    substring,
    transform,
    url_decode,
    when,
)

from bookgauge.functions import csv_text
from bookgauge.functions.columns import evaluate_once
from bookgauge.operators.joins import skew_join
from bookgauge.operators.ordering import RangePartitionedWindow
from bookgauge.operators.tables import append
from bookgauge.schema import MONEY_TOTAL_TYPE, SOURCE_COLUMNS
from bookgauge.sources.folders import Folder, escape_glob
from bookgauge.sources.scratch import materialize, temporary_tables
from bookgauge.sources.warehouse import Warehouse, quoted, to_sql_literal

SOURCE_TABLE = "source"
REJECTS_TABLE = "rejected_records"
REJECTS_SCHEMA = "file_name string, text string, reason string"

# Part files of a restored delivery are stored under the partition directory `archived=_<name>`.
ARCHIVED_NAME_COLUMN = "archived"

_SCHEME_AND_HOST_PATTERN = "^[^/]*(?://[^/]*)?/"


@dataclass(frozen=True)
class CsvFormat:
    """Read options for CSV deliveries.

    A `line_ending` of LF also accepts CRLF. With CRLF, a bare line feed never terminates a record,
    so even a multiline record with malformed quoting stays intact. Files up to `whole_file_bytes`
    are each read by a single task; set it to 0 for large compressed files.
    """

    line_ending: str = csv_text.LF
    whole_file_bytes: int = 32 * 2**20


class ParsedRecords(NamedTuple):
    """The result of parsing deliveries. Each record is in exactly one of the two DataFrames.

    `loaded` has the 34 typed columns, named by their CSV headers, plus `file_name`. `rejected` has
    `file_name`, the raw record `text` and a `reason`: `malformed` for invalid quoting or a wrong
    field count, otherwise `bad_number` for a numeric field that cannot be cast losslessly.
    """

    loaded: DataFrame
    rejected: DataFrame


def list_delivered_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the `file_name` and `path` of files in `input_dir` without reading them."""
    return _list_files(spark, input_dir).select(
        _get_delivery_name(spark, input_dir), "path"
    )


def read_deliveries(
    spark: SparkSession,
    input_dir: str,
    csv_format: CsvFormat = CsvFormat(),
    only: Sequence[str] | None = None,
) -> ParsedRecords:
    """Parse the CSV files under `input_dir`, or just the paths in `only`, and materialize the result."""
    paths = input_dir if only is None else [escape_glob(path) for path in only]
    file_name_col = _get_delivery_name(spark, input_dir)

    def read_text(size_filter: str, **options: object) -> DataFrame:
        text_df = spark.read.text(paths, recursiveFileLookup=True, **options)
        return text_df.where(f"_metadata.file_size {size_filter}").select(
            file_name_col, "_metadata.file_path", "_metadata.file_block_start", "value"
        )

    size_limit = csv_format.whole_file_bytes
    line_ending = csv_format.line_ending
    records_df = _split_files_into_records(
        read_text(f"<= {size_limit}", wholetext=True), line_ending
    )
    if (
        not _list_files(spark, paths)
        .where(f"length > {size_limit}")
        .select("path")
        .isEmpty()
    ):
        lines_df = read_text(f"> {size_limit}", lineSep=line_ending)
        records_df = append(
            records_df, _assemble_records_from_lines(lines_df, line_ending)
        )
    return _parse_records(records_df)


def load_deliveries(
    input_dir: str, warehouse: Warehouse, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Overwrite the source and quarantine tables from `input_dir` and return a per-file load report."""
    with temporary_tables(warehouse.spark):
        loaded_df, rejected_df = read_deliveries(warehouse.spark, input_dir, csv_format)
        tables = warehouse.write_all(
            **{SOURCE_TABLE: loaded_df, REJECTS_TABLE: rejected_df}
        )
    files_df = list_delivered_files(warehouse.spark, input_dir)
    outcomes_df = append(
        tables[SOURCE_TABLE].selectExpr(
            "file_name", "'loaded' AS outcome", "`Account Activity.balance` AS balance"
        ),
        tables[REJECTS_TABLE].selectExpr(
            "file_name", "reason AS outcome", "NULL AS balance"
        ),
        files_df.selectExpr("file_name", "NULL AS outcome", "NULL AS balance"),
    )
    return outcomes_df.groupBy("file_name").agg(
        count("outcome").alias("records"),
        expr("count_if(outcome = 'loaded') AS loaded"),
        expr("count_if(outcome = 'malformed') AS malformed"),
        expr("count_if(outcome = 'bad_number') AS bad_number"),
        F.sum("balance").cast(MONEY_TOTAL_TYPE).alias("total_balance"),
    )


def _list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return spark.read.option("recursiveFileLookup", True).load(paths, "binaryFile")


def _get_delivery_name(spark: SparkSession, input_dir: str) -> Column:
    """Return a file's archived name, or else its path relative to the non-glob prefix of `input_dir`."""

    def percent_decode(encoded: Column) -> Column:
        return url_decode(replace(encoded, lit("+"), lit("%2B")))

    segments = re.sub(
        _SCHEME_AND_HOST_PATTERN, "", Folder(spark, input_dir).absolute()
    ).split("/")
    prefix_depth = len(
        list(takewhile(re.compile(r"(?:\\.|[^*?\[{])+").fullmatch, segments))
    )
    path = regexp_replace("_metadata.file_path", _SCHEME_AND_HOST_PATTERN, "")
    relative_path = percent_decode(
        regexp_replace(path, f"^(?:[^/]+/){{0,{prefix_depth}}}", "")
    )
    partition_value = regexp_extract(
        "_metadata.file_path", f"/{ARCHIVED_NAME_COLUMN}=(_[^/]*)/", 1
    )
    archived_name = percent_decode(
        percent_decode(substring(partition_value, 2, length(partition_value)))
    )
    return (
        when(partition_value == "", relative_path)
        .otherwise(archived_name)
        .alias("file_name")
    )


def _parse_header_layout(header: Column) -> Column:
    """Return the header's field count and each source column's 1-based position (0 if missing)."""
    header_without_bom = regexp_replace(
        csv_text.unescape_record(header), r"\A\uFEFF", ""
    )
    actual_names = transform(
        csv_text.split_fields(header_without_bom), csv_text.field_value
    )
    expected_names = expr(
        f"array({', '.join(to_sql_literal(column.header) for column in SOURCE_COLUMNS)})"
    )
    positions = transform(
        expected_names, lambda name: array_position(actual_names, name).cast("int")
    )
    layout = struct(size(actual_names).alias("width"), positions.alias("places"))
    return evaluate_once(layout).alias("layout")


def _split_files_into_records(files_df: DataFrame, line_ending: str) -> DataFrame:
    records = evaluate_once(csv_text.split_records("value", line_ending))
    return (
        files_df.select("file_name", records.alias("records"))
        .select("file_name", "records", _parse_header_layout(get("records", 0)))
        .selectExpr(
            "file_name", "layout", "explode(slice(records, 2, size(records))) AS text"
        )
    )


def _assemble_records_from_lines(lines_df: DataFrame, line_ending: str) -> DataFrame:
    """Group lines into chunks aligned with record boundaries, then split each like a small file.

    A line can continue the previous record only if it follows a line that opens a quoted field,
    up to and including the line that closes it, with nothing in between that would end the field.
    """
    is_quote_boundary = ~csv_text.stays_quoted("value")
    flagged_df = lines_df.withColumns(
        {
            "line": monotonically_increasing_id(),
            "opens": when(is_quote_boundary, csv_text.opens_quote("value")),
            "closes": when(is_quote_boundary, csv_text.closes_quote("value")),
        }
    )
    window = RangePartitionedWindow(
        flagged_df, ["file_block_start", "line"], by=["file_path"]
    )
    continuation_flags_df = window.over(
        window.rows, previous={"opened": "opens"}, following={"closed": "closes"}
    ).withColumn("attached", expr("(opened AND coalesce(closes, closed)) IS TRUE"))
    chunked_lines_df = window.over(
        continuation_flags_df, sums={"chunk": expr("int(NOT attached)")}
    )

    sorted_lines = expr(
        "sort_array(collect_list(struct(file_block_start, line, value))).value"
    )
    chunk_text = concat(array_join(sorted_lines, line_ending), lit(line_ending))
    chunks_df = chunked_lines_df.groupBy("file_path", "file_name", "chunk").agg(
        chunk_text.alias("value")
    )
    exploded_records = posexplode(csv_text.split_records("value", line_ending)).alias(
        "place", "text"
    )
    records_df = materialize(
        chunks_df.select("*", exploded_records).selectExpr(
            "file_path", "file_name", "text", "chunk = 1 AND place = 0 AS is_header"
        )
    )
    layouts_df = records_df.where("is_header").select(
        "file_path", _parse_header_layout(col("text"))
    )
    joined_df = skew_join(
        records_df.where("NOT is_header"), materialize(layouts_df), "file_path"
    )
    return joined_df.select("file_name", "layout", "text")


def _parse_records(records_df: DataFrame) -> ParsedRecords:
    ordered_values = transform(
        "layout.places",
        lambda position: csv_text.field_value(get("fields", position - 1)),
    )
    is_well_formed = csv_text.is_well_quoted("text", "fields") & expr(
        "size(fields) = layout.width"
    )
    reject_reason = when(~is_well_formed, "malformed")
    for sql_type in sorted({column.sql_type for column in SOURCE_COLUMNS} - {"string"}):
        reject_reason = reject_reason.when(_has_invalid_number(sql_type), "bad_number")
    validated_df = (
        records_df.withColumn("fields", evaluate_once(csv_text.split_fields("text")))
        .withColumn("cells", evaluate_once(ordered_values))
        .withColumn("reason", evaluate_once(reject_reason))
    )
    cast_exprs = (
        f"try_cast(cells[{i}] AS {column.sql_type}) AS {quoted(column.header)}"
        for i, column in enumerate(SOURCE_COLUMNS)
    )
    rejected_text = when(
        isnotnull("reason"), csv_text.unescape_record(col("text"))
    ).alias("text")
    parsed_df = materialize(
        validated_df.select(
            *map(expr, cast_exprs), "file_name", rejected_text, "reason"
        )
    )
    return ParsedRecords(
        loaded=parsed_df.where("reason IS NULL").drop("text", "reason"),
        rejected=parsed_df.where("reason IS NOT NULL").select(
            "file_name", "text", "reason"
        ),
    )


def _has_invalid_number(sql_type: str) -> Column:
    cell_exprs = (
        f"cells[{i}]" for i, c in enumerate(SOURCE_COLUMNS) if c.sql_type == sql_type
    )
    return exists(
        expr(f"array({', '.join(cell_exprs)})"),
        lambda cell: cell.isNotNull()
        & csv_text.parse_exact_number(cell, sql_type).isNull(),
    )
