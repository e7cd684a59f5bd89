"""Tests for salted joins, count-weighted joins and connected components."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence, spark_partition_id

from bookgauge.dashboard.panels import overview
from bookgauge.operators.components import connected_components
from bookgauge.operators.joins import find_hot_keys, skew_join
from bookgauge.plans import star
from bookgauge.sources.scratch import materialize
from tests.compare import assert_same_rows, plan_of
from tests.rows import account, extract, table


def make_skewed_df(session, num_rows=3000):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return session.range(0, num_rows, 1, 16).selectExpr(key_expr, "id % 2 AS payload")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(at_scale, how):
    skewed_df = make_skewed_df(at_scale)
    lookup_df = table(
        at_scale, "key int, label string", [(7, "a"), (7, "b"), (4, "c"), (None, "d")]
    )
    joined_df = skew_join(skewed_df, lookup_df, "key", how)
    assert "_salt" in plan_of(joined_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how).collect())


def test_find_hot_keys_returns_only_skewed_keys_and_optionally_null(at_scale):
    assert len(find_hot_keys(make_skewed_df(at_scale), "key")) == 1
    assert len(find_hot_keys(make_skewed_df(at_scale), "key", with_null=True)) == 2
    assert find_hot_keys(at_scale.range(3000), "id") == []


def test_hot_key_with_duplicate_rows_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    joined_df = skew_join(
        make_skewed_df(session), session.range(3000).toDF("key"), "key", "left"
    )
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 3000 / 4


def test_lookup_is_broadcast_only_within_threshold(spark, at_scale):
    for session, is_broadcast in ((spark, True), (at_scale, False)):
        joined_df = skew_join(
            make_skewed_df(session), session.range(10).toDF("key"), "key"
        )
        assert ("Broadcast" in plan_of(joined_df)) == is_broadcast


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(make_skewed_df(spark), make_skewed_df(spark), "key", "full")


def test_duplicated_row_fans_out_to_eight_spine_rows(spark):
    star_schema = star.build_star_schema(
        extract(spark, account(1), account(1), account(2, account_id=None))
    )
    assert (
        star.account_metrics(
            star_schema.fact, star_schema.customers, star_schema.accounts
        ).count()
        == 8
    )
    assert star.with_customer(star_schema.fact, star_schema.customers).count() == 5


def test_large_customer_is_aggregated_without_fan_out(at_scale):
    num_accounts = 300_000
    accounts_df = extract(at_scale, account(1)).withColumn(
        "account_id", explode(sequence(lit(1), lit(num_accounts)))
    )
    metrics = overview(
        star.build_star_schema(materialize(accounts_df)).totals(["region"])
    ).first()
    assert (metrics.accounts, metrics.total_balance) == (
        num_accounts**2,
        10 * num_accounts**2,
    )


def test_connected_components_finds_long_chain_hub_and_cycle(at_scale):
    chain = list(range(400))
    hub = list(range(1000, 1300))
    cycle = [2000, 2001, 2002]
    edges = [
        *zip(chain, chain[1:]),
        *((hub[-1], n) for n in hub),
        *zip(cycle, cycle[1:] + cycle),
    ]
    edges += [(5, None), (3000, 3000), *edges[:20]]
    edges_df = table(
        at_scale, "node bigint, other bigint", Random(0).sample(edges, len(edges))
    )
    nodes_by_component = {}
    for node, component in connected_components(edges_df).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [chain, hub, cycle]
