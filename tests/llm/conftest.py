"""Shared document corpus fixtures."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import DOCUMENTS_SCHEMA, LANGUAGES, EDGE_CASE_ROWS, prose
from tests.rows import table, write_rows


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory with 60 valid documents in two languages, plus the edge-case rows."""
    valid_rows = [
        (i, prose(i, 120, lang), lang, lang, 0)
        for i, lang in enumerate([*LANGUAGES] * 30)
    ]
    folder = tmp_path_factory.mktemp("odd_corpus")
    write_rows(
        folder / "documents.parquet" / "sound.parquet", DOCUMENTS_SCHEMA, valid_rows
    )
    write_rows(
        folder / "documents.parquet" / "odd.parquet", DOCUMENTS_SCHEMA, EDGE_CASE_ROWS
    )
    return str(folder)


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession, odd_dir: str) -> DataFrame:
    return spark.read.parquet(f"{odd_dir}/documents.parquet")


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return table(spark, DOCUMENTS_SCHEMA, [])


@pytest.fixture(scope="session")
def sample_docs(spark: SparkSession, sample_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sample_dir}/documents.parquet")
