"""Tests for band-based deciles and concentration metrics, using a full sort in Python as the reference."""

from decimal import Decimal
from random import Random

import pytest

from bookgauge.operators.distribution import (
    approx_concentration,
    balance_histogram,
    compute_concentration,
    partition_by_band,
    summarize_tiles,
)
from bookgauge.schema import MONEY_TYPE
from tests.compare import assert_same_rows
from tests.rows import table

rng = Random(0)
DISTRIBUTIONS = {
    "heavy tail": [round(rng.paretovariate(1.1) * 100, 2) for _ in range(997)],
    "one band": [10**9 + rng.randrange(5000) / 100 for _ in range(503)],
    "two close values": [1000] * 95 + [1007] * 10,
    "cents": [rng.randrange(4) / 100 for _ in range(200)],
    "one giant": [1] * 300 + ["9999999999999999.99"],
    None: [3, 1, 2],
}


def make_balances_df(spark, groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return table(spark, f"name string, balance {MONEY_TYPE}", rows)


def sort_descending(values):
    return sorted((Decimal(str(value)) for value in values), reverse=True)


def split_into_deciles(values):
    remaining = sort_descending(values)
    for remaining_deciles in range(10, 0, -1):
        size = -(-len(remaining) // remaining_deciles)
        yield remaining[:size]
        remaining = remaining[size:]


def compute_top_share_and_gini(values):
    sorted_values = sort_descending(values)
    pairwise_diff_sum = sum(
        a - b for i, a in enumerate(sorted_values) for b in sorted_values[i:]
    )
    total = sum(sorted_values)
    return float(sum(next(split_into_deciles(values))) / total), float(
        pairwise_diff_sum / total / len(sorted_values)
    )


def test_deciles_are_exact_across_distributions(spark):
    expected = [
        (
            name,
            decile,
            len(balances),
            min(balances),
            sum(balances) / len(balances),
            max(balances),
            sum(balances),
        )
        for name, values in DISTRIBUTIONS.items()
        for decile, balances in enumerate(split_into_deciles(values), start=1)
        if balances
    ]
    assert_same_rows(
        summarize_tiles(make_balances_df(spark, DISTRIBUTIONS), ["name"]), expected
    )


def test_concentration_is_exact_across_distributions(spark):
    actual_df = compute_concentration(
        make_balances_df(spark, DISTRIBUTIONS), ["name"]
    ).select("name", "top_10_share", "gini")
    assert_same_rows(
        actual_df,
        [
            (name, *compute_top_share_and_gini(values))
            for name, values in DISTRIBUTIONS.items()
        ],
    )


def test_partitioning_by_band_does_not_change_results(at_scale):
    balances_df = make_balances_df(
        at_scale, DISTRIBUTIONS | {"zeros": [0, 0, -5, None], "overdrawn": [-1]}
    )
    actual_df = compute_concentration(
        partition_by_band(balances_df, ["name"], 4), ["name"], partitioned=True
    )
    expected_df = compute_concentration(balances_df, ["name"])
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df.collect())


def test_duplicate_balances_are_aggregated_before_partitioning_by_band(at_scale):
    balances_df = make_balances_df(at_scale, {"same": [7] * 500}).repartition(4)
    assert_same_rows(
        partition_by_band(balances_df, ["name"], 4).drop("level"), [("same", 7, 500)]
    )


def test_approx_concentration_is_within_error_bound_across_distributions(spark):
    histogram = balance_histogram(make_balances_df(spark, DISTRIBUTIONS), ["name"])
    estimates = approx_concentration(histogram, ["name"]).collect()
    assert {row.name: (row.top_10_share, row.gini) for row in estimates} == {
        name: pytest.approx(compute_top_share_and_gini(values), abs=0.004)
        for name, values in DISTRIBUTIONS.items()
    }


def test_concentration_for_small_groups_and_gini_at_band_thresholds(spark):
    cases = {
        "single": ([7], 1.0, 0.0, "Relatively even distribution"),
        "equal": ([5, 5, 5, 5], 0.25, 0.0, "Relatively even distribution"),
        "first limit": ([0.45, 2.55], 0.85, 0.35, "Moderate concentration"),
        "second limit": ([0, 0, 40, 60], 0.6, 0.55, "High concentration"),
        "third limit": ([0, 0, 10, 90], 0.9, 0.7, "Extreme concentration"),
        "zeros": ([0, 0, 0, -5, None], None, None, "-"),
    }
    actual_df = compute_concentration(
        make_balances_df(spark, {k: v[0] for k, v in cases.items()}), ["name"]
    )
    expected = [(name, *case[1:]) for name, case in cases.items()]
    assert_same_rows(actual_df.select("name", "top_10_share", "gini", "band"), expected)
