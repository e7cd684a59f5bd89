"""Tests that approximate queries stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal
from random import Random

import pytest

from bookgauge.analysis.queries import approx_decile_bounds, approx_leverage_quartiles
from bookgauge.dashboard.queries import approx_concentration
from bookgauge.dashboard.sql import EXACT_CONCENTRATION
from bookgauge.feeds.queries import approx_active_accounts
from bookgauge.feeds.sql import EXACT_ACTIVE_ACCOUNTS
from bookgauge.operators.sketches import percentiles_from_summary, quantile_summary
from bookgauge.plans.sql import ACCOUNT_METRICS
from bookgauge.schema import MONEY_TYPE
from tests.compare import run_sql
from tests.rows import table


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, data_root):
    if request.param == "large":
        return str(data_root / "sf0.1")
    return request.getfixturevalue(f"{request.param}_dir")


def assert_percentiles(estimates_df, groups, percentiles):
    actual = {(row[:-3], row.percentile): row[-2:] for row in estimates_df.collect()}
    assert actual.keys() == {
        (group, percentile) for group in groups for percentile in percentiles
    }
    for (group, percentile), (n, value) in actual.items():
        values = groups[group]
        assert n == len(values) and values[0] <= value <= values[-1]
        assert bisect_left(values, value) <= (percentile / 100 + 0.001) * n + 1
        assert bisect_right(values, value) >= (percentile / 100 - 0.001) * n - 1
        assert all(
            actual[group, lower][1] <= value
            for lower in percentiles
            if lower < percentile
        )


def get_sorted_values_by_group(data_dir, group_keys, value_col, condition):
    query = f"""SELECT {group_keys}, list({value_col} ORDER BY {value_col}) FROM ({ACCOUNT_METRICS})
                    WHERE {condition} GROUP BY ALL"""
    return {
        tuple(group): values for *group, values in run_sql(data_dir, query)[1] if values
    }


def test_decile_bounds(spark, data_dir):
    groups = get_sorted_values_by_group(
        data_dir, "'region', region", "balance", "balance >= 0"
    )
    groups |= get_sorted_values_by_group(
        data_dir, "'book', NULL", "balance", "balance >= 0"
    )
    assert_percentiles(
        approx_decile_bounds(spark, data_dir), groups, range(10, 100, 10)
    )


def test_leverage_quartiles(spark, data_dir):
    groups = get_sorted_values_by_group(
        data_dir, "risk_tolerance", "loan_to_income", "loan_to_income NOT NULL"
    )
    assert_percentiles(approx_leverage_quartiles(spark, data_dir), groups, (25, 50, 75))


def test_percentiles_are_weighted_by_copies_column(spark):
    rng = Random(0)
    rows = [
        (rng.random(), rng.choice([1, 2, 7, 10**9, 3 * 10**9 + 5])) for _ in range(5000)
    ]
    summary = quantile_summary(table(spark, "x double, copies bigint", rows), "x", [])
    total_weight = sum(weight for _, weight in rows)
    estimates = percentiles_from_summary(summary, [], (1, 50, 99)).collect()
    assert [n for _, n, _ in estimates] == [total_weight] * 3
    for percentile, _, value in estimates:
        assert (
            sum(weight for x, weight in rows if x < value)
            <= (percentile / 100 + 0.001) * total_weight
        )
        assert (
            sum(weight for x, weight in rows if x <= value)
            >= (percentile / 100 - 0.001) * total_weight
        )


def test_percentiles_stay_in_range_at_max_decimal_precision(spark):
    max_amount = Decimal("9999999999999999.99")
    summary = quantile_summary(
        table(spark, f"x {MONEY_TYPE}", [(-max_amount,), (max_amount,)]), "x", []
    )
    assert sorted(percentiles_from_summary(summary, [], (10, 90)).collect()) == [
        (10, 2, -max_amount),
        (90, 2, max_amount),
    ]


def test_concentration(spark, data_dir):
    exact = run_sql(data_dir, EXACT_CONCENTRATION)[1]
    actual = {
        row[:3]: row[3:] for row in approx_concentration(spark, data_dir).collect()
    }
    assert actual == {row[:3]: pytest.approx(row[3:], abs=0.004) for row in exact}


def test_active_accounts(spark, data_dir):
    exact = run_sql(data_dir, EXACT_ACTIVE_ACCOUNTS)[1]
    actual = {
        row[0]: row[1:] for row in approx_active_accounts(spark, data_dir).collect()
    }
    assert actual == {row[0]: pytest.approx(row[1:], rel=0.05, abs=2) for row in exact}
