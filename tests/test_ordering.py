"""Tests that range-partitioned windows match native windows and keep each partition small."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from bookgauge.analysis.rankings import top_decile_accounts
from bookgauge.operators.ordering import (
    Descending,
    RangePartitionedWindow,
    with_row_number,
    with_tile,
)
from bookgauge.schema import MONEY_TYPE
from tests.compare import assert_same_rows
from tests.rows import table


@pytest.mark.parametrize("partitions", [1, 3, 64])
@pytest.mark.parametrize("by", [[], ["owner"]])
def test_range_partitioned_window_matches_native_window(spark, partitions, by):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    rng = Random(partitions)

    def make_row(i):
        owner = rng.choice(["hot", "hot", None, "", f'"é{i % 40}'])
        return (
            i,
            owner,
            rng.choice([None, 0.0, 0.0, rng.random()]),
            rng.choice([None] * 5 + [i]),
        )

    df = table(
        session,
        "id int, owner string, value double, mark int",
        map(make_row, range(600)),
    )
    window = RangePartitionedWindow(df, [Descending("value"), "id"], by)
    result_df = window.over(
        window.rows,
        sums={"so_far": "mark"},
        previous={"last": "mark"},
        following={"next": "mark"},
    )
    window_spec = f"{'PARTITION BY owner' if by else ''} ORDER BY value DESC NULLS LAST, id ROWS BETWEEN"
    expected_df = df.selectExpr(
        "*",
        f"coalesce(sum(mark) OVER ({window_spec} UNBOUNDED PRECEDING AND CURRENT ROW), 0)",
        f"last(mark, true) OVER ({window_spec} UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"first(mark, true) OVER ({window_spec} 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
    )
    assert_same_rows(window.finish(result_df), expected_df.collect())


def test_nulls_sort_last_in_both_directions(spark):
    df = table(spark, "value int", [(None,), (2,), (1,)])
    assert_same_rows(with_row_number(df, ["value"]), [(1, 1), (2, 2), (None, 3)])
    assert_same_rows(
        with_row_number(df, [Descending("value")]), [(2, 1), (1, 2), (None, 3)]
    )


def test_duplicate_rows_in_skewed_group_are_spread_across_ranges(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS owner", "5 AS value")
    window = RangePartitionedWindow(df, ["value"], by=["owner"])
    max_range_size = (
        window.rows.groupBy("_range").count().agg(F.max("count")).first()[0]
    )
    assert max_range_size < 30_000 / 20
    numbered_df = window.over(window.rows, sums={"rn": lit(1)}).where("owner = -1")
    assert_same_rows(
        numbered_df.agg(count_distinct("rn"), F.max("rn")), [(10_000, 10_000)]
    )


@pytest.mark.parametrize(
    ("size", "tiles"), [(1, 4), (7, 10), (40, 1), (40, 4), (503, 10)]
)
@pytest.mark.parametrize("first_key", ["value", Descending("value")])
def test_with_tile_matches_ntile(spark, size, tiles, first_key):
    rng = Random(size)
    values = (
        rng.choice([None, 0.0, -0.0, rng.gauss(), rng.gauss(5, 0.01)])
        for _ in range(size)
    )
    df = table(spark, "id int, value double", enumerate(values))
    order_by = (
        f"value {'DESC' if isinstance(first_key, Descending) else ''} NULLS LAST, id"
    )
    expected_df = df.selectExpr("*", f"ntile({tiles}) OVER (ORDER BY {order_by})")
    assert_same_rows(with_tile(df, [first_key, "id"], tiles), expected_df.collect())


@pytest.mark.parametrize("size", [1, 9, 11, 101, 60_001])
def test_candidate_pruning_retains_all_top_decile_accounts(spark, size):
    accounts_df = spark.range(size).selectExpr(
        "id AS account_id", f"cast(id AS {MONEY_TYPE}) AS balance"
    )
    expected = [
        (size - rank, size - rank, rank) for rank in range(1, (size + 9) // 10 + 1)
    ]
    assert_same_rows(top_decile_accounts(accounts_df), expected)


def test_weighted_row_is_split_across_tile_boundaries(spark):
    df = table(spark, "value int, copies bigint", [(1, 1), (2, 8 * 10**12), (3, 1)])
    quartile_size = 2 * 10**12
    assert_same_rows(
        with_tile(df, ["value"], 4),
        [
            (1, 1, 1),
            (2, quartile_size, 1),
            (2, quartile_size + 1, 2),
            (2, quartile_size, 3),
        ]
        + [(2, quartile_size - 1, 4), (3, 1, 4)],
    )
