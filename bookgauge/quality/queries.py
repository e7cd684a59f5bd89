"""Queries that run the data quality checks against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bookgauge.operators.tables import append
from bookgauge.plans.star import read_star_schema
from bookgauge.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
)
from bookgauge.quality.impact import compute_kpi_impact
from bookgauge.quality.rules import (
    CUSTOMER_ID_MATCH_CHECK,
    GRAIN_CHECK,
    get_declared_checks,
)
from bookgauge.quality.source_checks import run_source_checks, get_spine_rows_with_nulls
from bookgauge.schema import ID_COLUMNS
from bookgauge.sources.dataset import read_extract, read_input
from bookgauge.sources.warehouse import Warehouse

# Foreign keys from the feeds to the extract, as (feed table, foreign key column, row id column).
FEED_FOREIGN_KEYS = (
    ("account_updates", "customer_id", "update_id"),
    ("account_updates", "account_id", "update_id"),
    ("account_postings", "account_id", "posting_id"),
)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each of the 37 declared checks."""
    return run_source_checks(read_extract(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate customer and account ids, which cause join fan-out in the spine."""
    return _get_violations_by_column(read_extract(spark, data_dir), Unique)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categorical values outside the accepted lists, with their row counts."""
    return _get_violations_by_column(read_extract(spark, data_dir), AcceptedValues)


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (customer, account) pairs that violate the grain of staging, the fact or the spine."""
    star_schema = read_star_schema(spark, data_dir)
    # The fact table keeps every staged row, so one aggregation covers both models.
    fact_violations_df = GRAIN_CHECK.violations(star_schema.fact).selectExpr(
        "explode(array('staging', 'account_snapshot')) AS model", "*"
    )
    spine_violations_df = GRAIN_CHECK.violations(
        star_schema.counted(*ID_COLUMNS)
    ).selectExpr("'account_metrics' AS model", "*")
    return append(fact_violations_df, spine_violations_df)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates and postings whose customer or account is missing from the extract."""
    parent_tables = {"account_extract": read_extract(spark, data_dir)}

    def find_orphans(table: str, column: str, row_id_column: str) -> DataFrame:
        child_df = read_input(spark, data_dir, table).select(row_id_column, column)
        orphans_df = Relationship(column, "account_extract", column).violations(
            child_df, parent_tables
        )
        labeled_df = orphans_df.select(lit(table), lit(column), row_id_column, column)
        return labeled_df.toDF("child_table", "column_name", "row_id", "value")

    return append(*(find_orphans(*foreign_key) for foreign_key in FEED_FOREIGN_KEYS))


def check_columns_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extract rows whose two customer ids differ; staging would silently drop one id."""
    mismatched_df = CUSTOMER_ID_MATCH_CHECK.violations(read_extract(spark, data_dir))
    return mismatched_df.select("account_id", "customer_id", "activity_customer_id")


def kpi_quality_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each risk-tier metric when rows that fail checks are excluded."""
    return compute_kpi_impact(read_extract(spark, data_dir))


def _get_violations_by_column(staging: DataFrame, check_type: type[Check]) -> DataFrame:
    violation_dfs = (
        check.violations(staging).select(lit(check.column).alias("column_name"), "*")
        for check in get_declared_checks("staging", check_type)
    )
    return append(*violation_dfs)
