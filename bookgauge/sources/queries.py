"""Ingestion and publishing queries over a data directory. Tables are written to a scratch schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookgauge.schema import ID_COLUMNS
from bookgauge.sources.archive import RESTORED_CSV_FORMAT, restore_deliveries
from bookgauge.sources.dataset import read_extract, register_extract
from bookgauge.sources.deliveries import load_deliveries
from bookgauge.sources.warehouse import Warehouse, register_temp_view, read_table

LOAN_COLUMNS = (
    *ID_COLUMNS,
    "loan_amount",
    "loan_purpose",
    "loan_term",
    "interest_rate",
    "loan_status",
)


def raw_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files, quarantine unparseable records and return a per-file load report."""
    deliveries_dir = restore_deliveries(spark, data_dir)
    return load_deliveries(
        deliveries_dir, Warehouse.scratch(spark), RESTORED_CSV_FORMAT
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the extract in the catalog and read it by its schema-qualified name."""
    return read_table(spark, register_extract(Warehouse.scratch(spark), data_dir))


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract's loan applications to the `loan_applications` table."""
    loans_df = read_extract(spark, data_dir).select(*LOAN_COLUMNS)
    return Warehouse.scratch(spark).write("loan_applications", loans_df)


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the extract's loan applications as the temporary view `loan_applications`."""
    return register_temp_view(
        read_extract(spark, data_dir).select(*LOAN_COLUMNS), "loan_applications"
    )
