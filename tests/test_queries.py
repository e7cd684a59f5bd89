"""Compare each exact query with its reference SQL on the sample, edge-case and empty datasets."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql import SparkSession

from bookgauge.directory import PACKAGES, get_all_queries, get_package_queries
from tests.compare import assert_matches_sql, plan_of

QUERIES = get_all_queries()
REFERENCE_SQL = {
    name: statement
    for package in PACKAGES
    if find_spec(f"bookgauge.{package}.sql")
    for name in get_package_queries(package)
    if (
        statement := getattr(
            import_module(f"bookgauge.{package}.sql"), name.upper(), None
        )
    )
}

# Map each dataset to the names of its Spark session and data directory fixtures.
DATASET_FIXTURES = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("at_scale", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


def check_query(spark: SparkSession, data_dir: str, name: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan_of(result_df))
    assert_matches_sql(result_df, data_dir, REFERENCE_SQL[name])


@pytest.fixture(scope="module")
def outcomes(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, since small Spark jobs spend most time waiting."""
    selected_items = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for item in selected_items:
        dataset = item.callspec.params["book"]
        name = item.callspec.params["name"]
        spark, data_dir = map(request.getfixturevalue, DATASET_FIXTURES[dataset])
        futures[dataset, name] = pool.submit(check_query, spark, data_dir, name)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("book", DATASET_FIXTURES)
def test_query_matches_reference_sql(outcomes, book, name):
    outcomes[book, name].result()
