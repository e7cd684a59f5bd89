"""Tests for full, selective, resumed and quality-gated builds, and their view-based equivalents."""

import pytest
from bookgauge.plans import sql
from bookgauge.plans.models import (
    MODEL_NAMES,
    get_downstream_models,
    get_models_in_layers,
)
from bookgauge.plans.views import create_views
from bookgauge.quality.sql import QUALITY_REPORT
from bookgauge.sources.dataset import register_extract
from bookgauge.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, list_files_recursively, plan_of
from tests.rows import account, extract

KPI_MODEL_NAMES = {model.name for model in get_models_in_layers("kpis")}


@pytest.fixture(scope="module")
def views(spark, empty_dir, awkward_dir):
    warehouse = Warehouse.scratch(spark)
    for data_dir in (empty_dir, awkward_dir):
        create_views(register_extract(Warehouse.scratch(spark), data_dir), warehouse)
    return warehouse


def list_files_by_model(warehouse):
    return {
        name: list_files_recursively((warehouse.folder / name).path)
        for name in MODEL_NAMES
    }


def get_rewritten_models(files_before, warehouse):
    return {
        name
        for name, files in list_files_by_model(warehouse).items()
        if files != files_before[name]
    }


def write_source_table(warehouse, *rows):
    warehouse.write("source", extract(warehouse.spark, *rows))
    return warehouse.qualified("source")


@pytest.mark.parametrize("incomes", [[10] * 3, [10] * 9, [0] * 9, [10] * 4 + [0] * 5])
def test_leverage_view_breaks_quartile_boundary_ties_by_account_id(warehouse, incomes):
    rows = [
        account(-i, income_level=income, risk_tolerance=f"{i}")
        for i, income in enumerate(incomes)
    ]
    create_views(write_source_table(warehouse, *rows), warehouse)
    ranked = sorted(rows, key=lambda row: (row["income_level"] == 0, row["account_id"]))
    top_quartile_df = warehouse.read("leverage_by_risk").where(
        "pct_top_quartile_leverage = 1"
    )
    expected = [
        (row["risk_tolerance"],) for row in ranked[len(rows) - len(rows) // 4 :]
    ]
    assert_same_rows(top_quartile_df.select("risk_tolerance"), expected)


def test_leverage_view_scans_account_metrics_once_per_level(views):
    metrics_plan, leverage_plan = map(
        plan_of, map(views.read, ("account_metrics", "leverage_by_risk"))
    )
    assert leverage_plan.count("FileScan") == 4 * metrics_plan.count("FileScan")


def test_rejects_unknown_models_and_layers():
    with pytest.raises(ValueError, match="unknown model"):
        get_downstream_models("spine")
    with pytest.raises(ValueError, match="unknown layer"):
        get_models_in_layers("marts")
