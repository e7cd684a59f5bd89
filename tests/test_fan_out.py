"""Tests that join fan-out from duplicate IDs is balanced across partitions or avoided."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from bookgauge.dashboard.selections import selected_facts, selected_rows
from bookgauge.plans import star
from bookgauge.plans.views import create_views
from bookgauge.quality.source_checks import get_spine_rows_with_nulls
from bookgauge.schema import DIMENSIONS, ID_COLUMNS
from bookgauge.sources.dataset import read_input
from bookgauge.sources.scratch import materialize
from bookgauge.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.rows import account, extract

SIZE, PARTITIONS = 60_000, 8


def make_extract(session, **column_exprs):
    """Materialize a `SIZE`-row extract, overriding columns with SQL over the row number `i`."""
    df = extract(session, account(1)).selectExpr(
        "*", f"explode(sequence(1, {SIZE})) AS i"
    )
    column_exprs = dict.fromkeys(ID_COLUMNS, "i") | column_exprs
    typed_columns = {
        name: F.expr(expr).cast(df.schema[name].dataType)
        for name, expr in column_exprs.items()
    }
    return materialize(df.withColumns(typed_columns).drop("i"))


def assert_balanced_partitions(df, expected_count):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == expected_count
    assert max(partition_sizes) <= 2 * expected_count / PARTITIONS


@pytest.mark.parametrize("session", ["spark", "at_scale"])
@pytest.mark.parametrize(
    ("ids", "repeats", "pairs"),
    [
        (["customer_id"], 2000, 2000**2),
        (["account_id"], 2000, 2000**2),
        (ID_COLUMNS, 100, 100**3),
    ],
    ids=["one customer", "one account", "one row"],
)
def test_fan_out_is_balanced_across_partitions(request, session, ids, repeats, pairs):
    id_exprs = dict.fromkeys(ids, f"greatest(i, {repeats})")
    star_schema = star.build_star_schema(
        make_extract(request.getfixturevalue(session), **id_exprs)
    )
    spine_df = star.account_metrics(
        star_schema.fact, star_schema.customers, star_schema.accounts
    )
    assert_balanced_partitions(spine_df, SIZE - repeats + pairs)


def test_planning_small_spine_triggers_no_spark_jobs(spark, sample_dir):
    star_schema = star.read_star_schema(spark, sample_dir)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "planning")
    try:
        star.account_metrics(
            star_schema.fact, star_schema.customers, star_schema.accounts
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup("planning") == []


@pytest.mark.parametrize("key", ID_COLUMNS)
def test_spine_view_balances_fan_out_across_partitions(at_scale, key):
    warehouse = Warehouse.scratch(at_scale)
    warehouse.write("source", make_extract(at_scale, **{key: "greatest(i, 2000)"}))
    create_views(warehouse.qualified("source"), warehouse)
    assert_balanced_partitions(warehouse.read("account_metrics"), SIZE - 2000 + 2000**2)


def test_null_check_joins_only_failing_rows(spark):
    invalid_exprs = {"loan_amount": "nullif(i, 1)", "income_level": "i - 2"}
    star_schema = star.build_star_schema(
        make_extract(spark, customer_id="1", **invalid_exprs)
    )
    assert (
        get_spine_rows_with_nulls(star_schema, ["loan_to_income"]).count()
        == 2 * SIZE - 1
    )
    assert get_spine_rows_with_nulls(star_schema, ID_COLUMNS).count() == 0


def test_multi_profile_customer_yields_one_row_per_fact_and_selection(
    spark, sample_dir
):
    skewed_customer_id = F.expr("if(account_id % 3 = 0, 1, account_id)")
    extract_df = read_input(spark, sample_dir, "account_extract").dropDuplicates(
        ["account_id"]
    )
    star_schema = star.build_star_schema(
        materialize(extract_df.withColumn("customer_id", skewed_customer_id))
    )
    selections_df = read_input(spark, sample_dir, "saved_selections")
    actual_df = selected_facts(star_schema, selections_df, "account_id")
    baseline_df = selected_rows(
        materialize(star_schema.counted(*DIMENSIONS, "account_id")), selections_df
    )
    assert_same_rows(
        actual_df,
        baseline_df.groupBy("selection_id", "account_id").sum("copies").collect(),
    )
