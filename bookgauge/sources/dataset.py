"""Readers for the input tables, each stored as `<name>.parquet` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookgauge.schema import TABLE_SCHEMAS
from bookgauge.sources.warehouse import Warehouse


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the denormalized, unvalidated extract of customers, accounts and loans."""
    return read_input(spark, data_dir, "account_extract")


def register_extract(warehouse: Warehouse, data_dir: str) -> str:
    """Register the extract as an external warehouse table and return its qualified name."""
    return warehouse.register(
        "account_extract", get_table_path(data_dir, "account_extract")
    )


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the account change feed, where each row is an account's full new state or a delete."""
    return read_input(spark, data_dir, "account_updates")


def read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the postings feed, which has one row per transaction."""
    return read_input(spark, data_dir, "account_postings")
