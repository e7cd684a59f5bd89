"""Tests for the storage of intermediate and warehouse tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from bookgauge.errors import ForeignTableError, ScratchFolderError
from bookgauge.session import run_concurrently
from bookgauge.sources.batches import VersionedTable
from bookgauge.sources.scratch import materialize, get_checkpoint_dir, temporary_tables
from bookgauge.sources.warehouse import Warehouse, to_sql_literal
from tests.compare import assert_same_rows


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files = [
        Path(file.removeprefix("file:"))
        for file in materialize(spark.range(3)).inputFiles()
    ]
    assert files and all(file.is_relative_to(checkpoint_dir) for file in files)


def test_temporary_tables_cleans_up_only_tables_in_its_scope(spark):
    existing_df = materialize(spark.range(1))
    with temporary_tables(spark) as retain:
        (temp_df,) = run_concurrently(spark, [lambda: materialize(spark.range(2))])
        files = [Path(file.removeprefix("file:")) for file in temp_df.inputFiles()]
        retained_df = retain(temp_df)
    assert files and not any(file.exists() for file in files)
    assert (existing_df.count(), retained_df.count()) == (1, 2)


def test_missing_checkpoint_dir_raises_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ScratchFolderError):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_reopened_warehouse_discovers_only_committed_tables(spark, tmp_path):
    location = str(tmp_path / "it's here")
    original = Warehouse.open(spark, "before_restart", location)
    original.write("whole", spark.range(2))
    VersionedTable(original, "live", "id bigint").write_once(0, lambda: spark.range(1))
    (original.folder / "half_written").mark("part-unfinished.parquet")

    reopened = Warehouse.open(spark, "after_restart", location)
    assert_same_rows(reopened.read("whole"), [(0,), (1,)])
    assert not reopened.has("half_written")
    assert VersionedTable(reopened, "live", "id bigint").finished == [0]
    assert_same_rows(reopened.read("live"), [(0,)])


def test_failed_overwrite_preserves_existing_rows(spark, tmp_path):
    warehouse = Warehouse.open(spark, "before_failure", str(tmp_path))
    warehouse.write("numbers", spark.range(1).toDF("other_name"))
    warehouse.write("numbers", spark.range(2))
    failing_df = spark.range(0, 9, 1, 3).selectExpr(
        "if(id = 8, raise_error('on purpose'), id) AS id"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        warehouse.write("numbers", failing_df)
    for reader in (warehouse, Warehouse.open(spark, "after_failure", str(tmp_path))):
        assert_same_rows(reader.read("numbers"), [(0,), (1,)])
    assert_same_rows(
        warehouse.write("numbers", warehouse.read("numbers").where("id = 1")), [(1,)]
    )


def test_overwriting_view_with_table_raises(spark, warehouse):
    warehouse.define_view("numbers", "SELECT 1 AS id")
    with pytest.raises(ForeignTableError):
        warehouse.write("numbers", spark.range(2))


def test_sql_literal_round_trips_special_characters(spark):
    text = "it's \\n ${env:HOME} \n é %_"
    assert spark.sql(f"SELECT {to_sql_literal(text)}").first()[0] == text


def test_concurrent_jobs_complete_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
