"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from bookgauge.directory import get_all_queries
from tests.compare import plan_of

QUERIES = get_all_queries()


def get_scanned_extract_columns(plan):
    scans = re.findall(r"FileScan parquet \[(.*?)\].*?account_extract", plan)
    return {column.partition("#")[0] for scan in scans for column in scan.split(",")}


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("balance_deciles", "balance"),
        ("gini", "customer_id account_id balance"),
        ("check_unique", "customer_id account_id"),
        ("filter_options", "customer_id account_id risk_tolerance region account_type"),
        (
            "series_monthly_flow",
            "region account_type ts_dates ts_transactions ts_repayments",
        ),
    ],
)
def test_scans_prune_unused_columns(at_scale, sample_dir, name, columns):
    plan = plan_of(QUERIES[name](at_scale, sample_dir))
    assert get_scanned_extract_columns(plan) == set(columns.split())


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("repayment_progress", 0),
        ("approx_active_accounts", 2),
        ("portfolio_by_risk", 3),
    ],
)
def test_plan_has_expected_shuffle_count(at_scale, sample_dir, name, shuffles):
    plan = plan_of(QUERIES[name](at_scale, sample_dir))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert "Broadcast" not in plan


def test_top_accounts_applies_partial_group_limit_before_shuffle(at_scale, sample_dir):
    plan = plan_of(QUERIES["top_accounts_by_region"](at_scale, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_gini_decomposition_does_not_shuffle_balances_per_dimension(
    at_scale, sample_dir
):
    plan = plan_of(QUERIES["gini_decomposition"](at_scale, sample_dir))
    assert plan.count("Generate stack") == 1
    unpivot_stage = plan.partition("Generate stack")[0].rpartition("Exchange")[2]
    assert re.search(r"Window .*balance#\d+ DESC", unpivot_stage)
    assert re.search(r"keys=\[dimension#\d+, value#\d+, level#\d+L\]", unpivot_stage)
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "name", ["lorenz_curve", "balance_deciles", "gini", "leverage_by_risk"]
)
def test_only_aggregated_rows_are_shuffled_to_single_partition(
    at_scale, sample_dir, name
):
    nodes = [
        line
        for line in plan_of(QUERIES[name](at_scale, sample_dir)).splitlines()
        if "Project" not in line
    ]
    single_partition_inputs = [
        child for node, child in zip(nodes, nodes[1:]) if "SinglePartition" in node
    ]
    assert all("Aggregate" in node for node in single_partition_inputs)
