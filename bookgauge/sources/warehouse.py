"""Warehouse of Parquet tables in a Spark catalog schema, used as the sink for all job output."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from bookgauge.errors import ForeignTableError, MissingTableError
from bookgauge.session import run_concurrently
from bookgauge.sources.folders import Folder
from bookgauge.sources.scratch import new_scratch_path

SUCCESS_MARKER = "_SUCCESS"
_VERSION_PREFIX = "version-"


def quoted(identifier: str) -> str:
    """Backtick-quote a SQL identifier so it can safely contain dots or spaces."""
    return "`" + identifier.replace("`", "``") + "`"


def to_sql_literal(value: str) -> str:
    """Escape a string literal for non-parameterized SQL, preventing `${...}` substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"


def create_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Create an overwrite-mode Parquet writer that writes a `_SUCCESS` marker on completion."""
    writer = df.write.format("parquet").mode("overwrite")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table or view by its schema-qualified name."""
    if not spark.catalog.tableExists(name):
        raise MissingTableError(f"table {name} does not exist; load or build it first")
    return spark.table(name)


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as a session-scoped temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


@dataclass(frozen=True)
class Warehouse:
    """A catalog schema and the directory that stores its tables."""

    spark: SparkSession
    schema: str
    folder: Folder

    @classmethod
    def open(
        cls, spark: SparkSession, schema: str, location: str | None = None
    ) -> Warehouse:
        """Open a schema, creating it at `location` if it is not in the catalog.

        Without a metastore, table metadata is lost when the session ends, so any committed tables
        found in the directory of a newly created schema are re-registered.
        """
        schema_exists = spark.catalog.databaseExists(quoted(schema))
        if not schema_exists:
            _create_schema(spark, schema, location)
        schema_info_df = spark.sql(f"DESCRIBE SCHEMA {quoted(schema)}")
        folder = Folder(
            spark, schema_info_df.where("info_name = 'Location'").first().info_value
        )
        warehouse = cls(spark, schema, folder)
        if not schema_exists:
            table_dirs = {
                name: folder / name for name, _ in folder.matches(f"*/{SUCCESS_MARKER}")
            }
            versions = folder.matches(f"*/{_VERSION_PREFIX}*/{SUCCESS_MARKER}")
            for name, version, _ in sorted(versions):
                table_dirs[name] = folder / name / version
            for name, latest_dir in table_dirs.items():
                warehouse.register(name, latest_dir.path, mergeSchema="true")
        return warehouse

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary schema whose files last for the application's lifetime."""
        schema = f"bookgauge_{uuid.uuid4().hex}"
        location = new_scratch_path(spark, "schema")
        _create_schema(spark, schema, location)
        return cls(spark, schema, Folder(spark, location))

    def qualified(self, name: str) -> str:
        """Return the quoted, schema-qualified name of a table."""
        return f"{quoted(self.schema)}.{quoted(name)}"

    def has(self, name: str) -> bool:
        """Return whether the table or view exists in this schema."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        """Read a table or view, raising `MissingTableError` if it does not exist."""
        return read_table(self.spark, self.qualified(name))

    def register(self, name: str, path: str, **options: str) -> str:
        """Register existing Parquet files as an external table and return its qualified name."""
        table = self.qualified(name)
        location = Folder(self.spark, path).absolute()
        if self.has(name):
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION {to_sql_literal(location)}"
            )
        else:
            self.spark.catalog.createTable(table, location, "parquet", **options)
        return table

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its new contents.

        Data is written to a new version directory, and the table location changes only after the
        write succeeds, so a failed write leaves the previous version readable. Old versions are
        never deleted.
        """
        table = self.qualified(name)
        table_dir = self.folder / name
        exists = self.has(name)
        if exists and self.spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ForeignTableError(
                f"{table} is a view or a managed table; drop it to replace it"
            )
        versions = table_dir.matches(f"{_VERSION_PREFIX}[0-9]*")
        max_version = max(
            (int(version.removeprefix(_VERSION_PREFIX)) for (version,) in versions),
            default=0,
        )
        location = (table_dir / f"{_VERSION_PREFIX}{max_version + 1:09d}").absolute()
        create_overwrite_writer(df).mode("errorifexists").save(location)

        if exists and self.spark.table(table).dtypes == df.dtypes:
            self.register(name, location)
            return self.spark.table(table)
        if exists:
            self.spark.sql(f"DROP TABLE {table}")
        return self.spark.catalog.createTable(
            table, location, "parquet", df.schema.toNullable()
        )

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite independent tables concurrently and return their new contents by name."""
        write_tasks = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, write_tasks)))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, matching columns by name, and return the full table."""
        df.select(*map(quoted, self.read(name).columns)).write.insertInto(
            self.qualified(name)
        )
        return self.spark.table(self.qualified(name))

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a permanent view, visible to all sessions that share the catalog."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")


def _create_schema(spark: SparkSession, schema: str, location: str | None) -> None:
    clause = (
        f" LOCATION {to_sql_literal(Folder(spark, location).absolute())}"
        if location
        else ""
    )
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)}{clause}")
