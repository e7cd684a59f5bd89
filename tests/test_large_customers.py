"""Tests that leverage computed without large-customer fan-out matches the fully expanded join."""

from random import Random

import numpy as np
import pytest

from bookgauge.plans import kpis, sql
from bookgauge.plans.large_customers import LargeCustomerSplit, leverage_rows
from bookgauge.plans.star import read_star_schema
from bookgauge.quality.checks import AcceptedRange, NotNull
from bookgauge.quality.queries import quality_report
from bookgauge.quality.source_checks import run_source_checks
from bookgauge.quality.sql import QUALITY_REPORT
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import account, extract, write_data_folder

QUARTILES_BY_TIER = f"""
    SELECT risk_tolerance, unnest([25, 50, 75]) AS percentile, count(*) AS accounts,
           unnest(quantile_disc(loan_to_income, [0.25, 0.5, 0.75])) AS loan_to_income
    FROM ({sql.ACCOUNT_METRICS}) m WHERE m.loan_to_income IS NOT NULL GROUP BY risk_tolerance"""


def make_skewed_book(tmp_path, num_rows, common_loans, common_incomes):
    """Write an extract skewed toward two customers and the given amounts; return its directory."""
    rng = Random(num_rows)

    def sample_amount(common_values):
        return rng.choice([*common_values, rng.randrange(-2000, 60_000) / 100])

    rows = [
        account(
            i,
            customer_id=rng.choice([1, 1, 2, i]),
            account_id=rng.randrange(num_rows * 4),
            risk_tolerance=rng.choice(["Low", "High", None]),
            loan_amount=sample_amount(common_loans),
            income_level=sample_amount(common_incomes),
        )
        for i in range(num_rows)
    ]
    return write_data_folder(tmp_path, account_extract=rows)


@pytest.mark.parametrize(
    ("loans", "incomes"),
    [([], []), ([100, 200, 200], [100, 200, -50]), ([0] * 9, []), ([None], [None, 0])],
    ids=["distinct ratios", "cut among ties", "cut among zeros", "cut among nulls"],
)
def test_leverage_kpi_is_exact_for_any_quartile_boundary(
    spark, tmp_path, loans, incomes
):
    data_dir = make_skewed_book(tmp_path, 101, loans, incomes)
    split = LargeCustomerSplit.find(read_star_schema(spark, data_dir), min_rows=5)
    assert_matches_sql(
        kpis.leverage_by_risk(split.leverage_rows()), data_dir, sql.LEVERAGE_BY_RISK
    )


@pytest.mark.parametrize("min_rows", [5, 500])
def test_leverage_quartiles_are_exact_for_any_split_threshold(
    at_scale, tmp_path, min_rows
):
    data_dir = make_skewed_book(tmp_path, 90, [0, None], [0])
    split = LargeCustomerSplit.of(read_star_schema(at_scale, data_dir), min_rows)
    assert_matches_sql(
        split.leverage_percentiles([25, 50, 75]), data_dir, QUARTILES_BY_TIER
    )


def test_quality_checks_count_large_customer_fan_out(spark, tmp_path):
    data_dir = make_skewed_book(tmp_path, 1200, [None, 0], [None, 0])
    assert_matches_sql(quality_report(spark, data_dir), data_dir, QUALITY_REPORT)


@pytest.mark.parametrize("size", [500, 501])
def test_loan_to_income_checks_use_actual_ratio_for_any_customer_size(spark, size):
    rows = [
        account(i, customer_id=1, loan_amount=1000, income_level=50_000)
        for i in range(size)
    ]
    rows += [account(900, loan_amount=60), account(901, income_level=0)]
    checks = [AcceptedRange("loan_to_income", high=5), NotNull("loan_to_income")]
    report_df = run_source_checks(extract(spark, *rows), {"account_metrics": checks})
    expected = [("accepted_range", 1), ("not_null", 1)]
    assert_same_rows(report_df.select("check_name", "failures"), expected)


def test_leverage_row_count_scales_with_customer_size_not_fan_out(spark, tmp_path):
    num_accounts = 3000
    loans, incomes = (
        np.random.default_rng(0).integers(1, 60_000, (2, num_accounts)) / 100
    )
    rows = [
        account(i, customer_id=1, loan_amount=loan, income_level=income)
        for i, (loan, income) in enumerate(zip(loans, incomes))
    ]
    leverage_df = leverage_rows(
        read_star_schema(spark, write_data_folder(tmp_path, account_extract=rows))
    )
    assert leverage_df.count() < 200 * num_accounts
    metrics = kpis.leverage_by_risk(leverage_df).first()
    assert (metrics.accounts, metrics.pct_top_quartile_leverage) == (
        num_accounts**2,
        0.25,
    )
    assert metrics.avg_loan_to_income == pytest.approx(
        loans.mean() * (1 / incomes).mean()
    )
