"""Restore CSV deliveries from the archive table, which has one row per CSV record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bookgauge.functions.csv_text import CRLF, escape_malformed_record
from bookgauge.operators.joins import skew_join
from bookgauge.sources.dataset import read_input
from bookgauge.sources.deliveries import ARCHIVED_NAME_COLUMN, CsvFormat
from bookgauge.sources.scratch import new_scratch_path

# Restored files use CRLF line endings, per RFC 4180.
RESTORED_CSV_FORMAT = CsvFormat(line_ending=CRLF)


def restore_files(
    records_df: DataFrame,
    output_dir: str,
    part_bytes: int = RESTORED_CSV_FORMAT.whole_file_bytes * 3 // 4,
) -> None:
    """Write archived records as CSV files under `output_dir/archived=_<name>`.

    `output_dir` must not exist yet. A file larger than `part_bytes` is split into parts written by
    multiple tasks; each part repeats the header and preserves record order. A record with malformed
    quoting is escaped so that it is quarantined intact, without affecting adjacent records.
    """
    file_stats_df = records_df.groupBy("file_name").agg(
        expr("min(record_id) AS header_id"),
        expr(f"sum(octet_length(csv_text)) div {part_bytes} + 1 AS parts"),
    )
    part_ids_sql = "if(record_id = header_id, sequence(0, parts - 1), array(pmod(hash(record_id), parts)))"
    (
        skew_join(records_df, file_stats_df, "file_name")
        .selectExpr(
            "*",
            f"concat('_', file_name) AS {ARCHIVED_NAME_COLUMN}",
            f"explode({part_ids_sql}) AS part",
        )
        .repartition(ARCHIVED_NAME_COLUMN, "part")
        .sortWithinPartitions(ARCHIVED_NAME_COLUMN, "part", "record_id")
        .select(ARCHIVED_NAME_COLUMN, "part", escape_malformed_record("csv_text"))
        .write.partitionBy(ARCHIVED_NAME_COLUMN, "part")
        .text(output_dir, lineSep=RESTORED_CSV_FORMAT.line_ending)
    )


def restore_deliveries(spark: SparkSession, data_dir: str) -> str:
    """Restore the archive in `data_dir` to a scratch directory and return its path."""
    output_dir = new_scratch_path(spark, "deliveries")
    restore_files(read_input(spark, data_dir, "csv_records"), output_dir)
    return output_dir
