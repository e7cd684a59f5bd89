"""Ingestion of delivered CSV files into the models."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    pmod,
    xxhash64,
)

from bookgauge.plans.build import build, check_stored_models, kpi_figures
from bookgauge.plans.star import stage
from bookgauge.schema import MONEY_TOTAL_TYPE
from bookgauge.sources.deliveries import (
    REJECTS_TABLE,
    SOURCE_TABLE,
    CsvFormat,
    ParsedRecords,
    list_delivered_files,
    load_deliveries,
    read_deliveries,
)
from bookgauge.sources.scratch import materialize, temporary_tables
from bookgauge.sources.warehouse import Warehouse

# New files are appended in batches of roughly this size to bound the path list on the driver.
MAX_FILES_PER_BATCH = 10_000


def stage_csv_files(
    input_dir: str, warehouse: Warehouse, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Load a directory of CSV files and overwrite the staging table with their rows."""
    load_deliveries(input_dir, warehouse, csv_format)
    return warehouse.write("staging", stage(warehouse.read(SOURCE_TABLE)))


def build_from_csv_files(
    input_dir: str, warehouse: Warehouse, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Load a directory of CSV files, build and validate all models, and return the KPI metrics.

    All outputs are overwritten. Failed checks go to `quality_report` and do not fail the build.
    """
    load_deliveries(input_dir, warehouse, csv_format)
    build(warehouse.qualified(SOURCE_TABLE), warehouse)
    check_stored_models(warehouse)
    return kpi_figures(warehouse)


def append_csv_files(
    input_dir: str, warehouse: Warehouse, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Incrementally append new CSV files to the staging table and return the table.

    Appended rows record their path relative to `input_dir` in `file_name`, which makes reruns
    idempotent; pre-existing rows have a null `file_name`. Rejected records are appended to the
    quarantine table, also once per file.
    """
    spark = warehouse.spark
    if "file_name" not in warehouse.read("staging").columns:
        spark.sql(
            f"ALTER TABLE {warehouse.qualified('staging')} ADD COLUMN file_name string"
        )
    with temporary_tables(spark):
        loaded_files_df = _loaded_file_names(warehouse, "staging")
        new_files_df = list_delivered_files(spark, input_dir).join(
            loaded_files_df, "file_name", "left_anti"
        )
        # Pass explicit paths so that the scan does not open files that are already loaded.
        paths_agg = collect_list("path").alias("paths")
        deliveries_df = materialize(new_files_df.groupBy("file_name").agg(paths_agg))
        num_batches = ceil(deliveries_df.count() / MAX_FILES_PER_BATCH)
        for batch_id in range(num_batches):
            batch_df = deliveries_df.where(
                pmod(xxhash64("file_name"), lit(num_batches)) == batch_id
            )
            if paths := [
                path for delivery in batch_df.collect() for path in delivery.paths
            ]:
                with temporary_tables(spark):
                    _append_to_staging(
                        read_deliveries(spark, input_dir, csv_format, only=paths),
                        warehouse,
                    )
    return warehouse.read("staging")


def summarize_combined_book(staging_df: DataFrame) -> DataFrame:
    """Summarize existing and appended rows, account counts and total balance per account type."""
    return staging_df.groupBy("account_type").agg(
        expr("count_if(file_name IS NULL) AS existing_rows"),
        count("file_name").alias("appended_rows"),
        count_distinct("account_id").alias("distinct_accounts"),
        expr("count_if(account_id IS NULL) AS null_account_rows"),
        F.sum("balance").cast(MONEY_TOTAL_TYPE).alias("total_balance"),
    )


def _append_to_staging(parsed: ParsedRecords, warehouse: Warehouse) -> None:
    if warehouse.has(REJECTS_TABLE):
        quarantined_files_df = _loaded_file_names(warehouse, REJECTS_TABLE)
        warehouse.append(
            REJECTS_TABLE,
            parsed.rejected.join(quarantined_files_df, "file_name", "left_anti"),
        )
    else:
        warehouse.write(REJECTS_TABLE, parsed.rejected)
    warehouse.append("staging", stage(parsed.loaded, keep=["file_name"]))


def _loaded_file_names(warehouse: Warehouse, table_name: str) -> DataFrame:
    return materialize(
        warehouse.read(table_name).select("file_name").dropna().distinct()
    )
