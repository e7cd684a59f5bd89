"""Tests for the ML models: holdout accuracy, label leakage and scoring of edge-case rows."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import avg, expr

from bookgauge.analysis.queries import loan_exposure_by_status
from bookgauge.learning import predictions, queries
from bookgauge.learning.anomalies import score_anomalies
from bookgauge.learning.forecast import backtest_daily_flows, daily_totals
from bookgauge.learning.segments import customer_segments
from bookgauge.learning.training import train
from bookgauge.plans.queries import portfolio_by_risk
from bookgauge.schema import RISK_TIERS
from bookgauge.sources.dataset import read_extract, read_postings
from tests.compare import assert_same_rows
from tests.rows import account, extract, make_posting, table


def test_approval_model_meets_auc_threshold(spark, sample_dir):
    rows = queries.loan_status_model(spark, sample_dir).where("held_out").collect()
    approved_scores, rejected_scores = (
        np.array(
            [row.approval_probability for row in rows if row.loan_status == status]
        )
        for status in ("approved", "rejected")
    )
    assert (approved_scores[:, None] > rejected_scores).mean() >= 0.85


def test_rate_model_outperforms_mean_baseline(spark, sample_dir):
    scored_df = queries.interest_rate_model(spark, sample_dir).where(
        "interest_rate BETWEEN 0 AND 1"
    )
    held_out, actual, predicted = np.array(
        scored_df.drop("account_id").collect(), dtype=float
    ).T
    is_test = held_out == 1
    assert (
        abs(predicted - actual)[is_test].mean()
        <= 0.45 * abs(actual[~is_test].mean() - actual)[is_test].mean()
    )


def test_risk_tier_model_outperforms_majority_class_baseline(spark, sample_dir):
    rows = queries.risk_tolerance_imputation(spark, sample_dir).collect()
    for row in rows:
        is_valid = row.risk_tolerance in RISK_TIERS
        assert row.filled_tier == (
            row.risk_tolerance if is_valid else row.predicted_tier
        )
    test_rows = [
        row for row in rows if row.held_out and row.risk_tolerance in RISK_TIERS
    ]
    correct_count = sum(row.predicted_tier == row.risk_tolerance for row in test_rows)
    majority_count = max(Counter(row.risk_tolerance for row in test_rows).values())
    assert (correct_count - majority_count) / len(test_rows) >= 0.25


@pytest.mark.parametrize(
    ("model", "label", "output", "is_valid"),
    [
        (
            predictions.score_approvals,
            "loan_status",
            "approval_probability",
            lambda p: 0 <= p <= 1,
        ),
        (
            predictions.estimate_rates,
            "interest_rate",
            "predicted_rate",
            lambda r: 0 <= r <= 1,
        ),
        (
            predictions.impute_risk_tiers,
            "risk_tolerance",
            "predicted_tier",
            RISK_TIERS.count,
        ),
    ],
)
def test_models_score_all_edge_case_rows_without_label_leakage(
    spark, awkward_dir, model, label, output, is_valid
):
    extract_df = read_extract(spark, awkward_dir)
    scores = model(extract_df).select("account_id", output).collect()
    assert len(scores) == extract_df.count()
    assert all(is_valid(score) for _, score in scores)
    masked_df = extract_df.withColumn(
        label, expr(f"if(account_id % 5 = 0, NULL, {label})")
    )
    assert_same_rows(model(masked_df).select("account_id", output), scores)


def test_model_query_returns_rows_with_non_null_account_id(spark, awkward_dir):
    account_ids = (
        read_extract(spark, awkward_dir).select("account_id").dropna().collect()
    )
    assert_same_rows(
        queries.loan_status_model(spark, awkward_dir).select("account_id"), account_ids
    )


def test_models_learn_high_cardinality_categorical_features(spark):
    rng = Random(0)
    effects = [rng.random() for _ in range(1500)]

    def make_loan(index):
        category = rng.randrange(len(effects))
        effect = effects[category]
        name = f"value {category}"
        labels = {
            "interest_rate": round(0.02 + 0.2 * effect, 4),
            "loan_status": "approved" if effect < 0.5 else "rejected",
            "risk_tolerance": RISK_TIERS[int(3 * effect)],
        }
        return account(index, loan_purpose=name, investment_goals=name, **labels)

    def compute_holdout_mean(score_fn, metric_expr):
        return (
            score_fn(extract_df)
            .where("held_out")
            .agg(avg(expr(metric_expr)))
            .first()[0]
        )

    extract_df = extract(spark, *map(make_loan, range(9000)))
    assert (
        compute_holdout_mean(
            predictions.estimate_rates, "abs(predicted_rate - interest_rate)"
        )
        < 0.005
    )
    is_correct = "int((approval_probability > 0.5) = (loan_status = 'approved'))"
    assert compute_holdout_mean(predictions.score_approvals, is_correct) > 0.95
    is_correct = "int(predicted_tier = risk_tolerance)"
    assert compute_holdout_mean(predictions.impute_risk_tiers, is_correct) > 0.95


def test_reported_exposure_reconciles_with_kpis(spark, awkward_dir):
    exposure_rows = queries.expected_exposure(spark, awkward_dir).collect()
    reported_df = portfolio_by_risk(spark, awkward_dir).select(
        "risk_tolerance", "total_loan_amount"
    )
    assert_same_rows(reported_df, [row[:2] for row in exposure_rows])
    status_rows = loan_exposure_by_status(spark, awkward_dir).collect()
    amount_by_tier_and_status = {row[:2]: row.total_loan_amount for row in status_rows}
    for row in exposure_rows:
        for status in ("approved", "pending"):
            assert row[status] == (
                amount_by_tier_and_status.get((row.risk_tolerance, status)) or 0
            )


def test_reloaded_model_matches_original_on_new_extract(
    spark, sample_dir, awkward_dir, tmp_path
):
    model = train(read_extract(spark, sample_dir), predictions.APPROVAL_TARGET)
    model.save(str(tmp_path / "model"))
    original_scores, reloaded_scores = (
        predictions.score_approvals(
            read_extract(spark, awkward_dir), pipeline_model
        ).collect()
        for pipeline_model in (model, PipelineModel.load(str(tmp_path / "model")))
    )
    assert original_scores == reloaded_scores
    assert all(0 <= row.approval_probability <= 1 for row in reloaded_scores)


def test_expected_exposure_weights_pending_loans_by_approval_probability(spark):
    history_by_status = {"approved": "good", "rejected": "poor"}
    cases = enumerate([*history_by_status.items()] * 20)
    decided_loans = [
        account(i, loan_status=s, financial_history=h) for i, (s, h) in cases
    ]
    pending_loans = [
        account(
            i,
            loan_status="pending",
            financial_history=h,
            risk_tolerance=h,
            loan_amount=100,
        )
        for i, h in enumerate(history_by_status.values(), 40)
    ]
    scored_df = predictions.score_approvals(
        extract(spark, *decided_loans, *pending_loans)
    )
    assert {
        row[0]: row[1:] for row in predictions.expected_exposure(scored_df).collect()
    } == {
        "Low": (400, 200, 0, 200),
        "good": (100, 0, 100, pytest.approx(100, abs=2)),
        "poor": (100, 0, 100, pytest.approx(0, abs=2)),
    }


def test_zero_variance_training_feature_does_not_affect_predictions(spark, awkward_dir):
    model = train(read_extract(spark, awkward_dir), predictions.APPROVAL_TARGET)
    loans_df = extract(spark, account(1), account(2, loan_term=360))
    default_term_row, long_term_row = predictions.score_approvals(
        loans_df, model
    ).collect()
    assert default_term_row.approval_probability == long_term_row.approval_probability


def test_models_return_predictions_with_insufficient_training_data(spark):
    holdout_only_df = extract(spark, account(5))
    single_label_df = extract(spark, account(1), account(5))
    assert (
        predictions.score_approvals(holdout_only_df).first().approval_probability == 0.5
    )
    assert (
        predictions.impute_risk_tiers(holdout_only_df).first().predicted_tier
        == "Medium"
    )
    assert predictions.estimate_rates(single_label_df).first().predicted_rate == 0.05
    assert {row.segment for row in customer_segments(single_label_df).collect()} == {1}


def test_segments_are_compact_and_match_nearest_centroid(spark, sample_dir):
    rows = np.array(queries.customer_segments(spark, sample_dir).collect(), dtype=float)
    features = np.column_stack([rows[:, 1], np.log1p(rows[:, 2:6])])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = rows[:, 6].astype(int) - 1
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == i].mean(axis=0) for i in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((features - centroids[labels]) ** 2).sum() <= 0.55 * (features**2).sum()


def test_forecast_outperforms_mean_baseline_on_four_week_holdout(spark, data_root):
    rows = queries.daily_flow_forecast(spark, str(data_root / "sf0.1")).collect()
    assert len(rows) == 56
    training_df = daily_totals(
        read_postings(spark, str(data_root / "sf0.1")), 28
    ).where("NOT is_test")
    training_means = dict(
        training_df.groupBy("kind").agg(expr("avg(double(actual))")).collect()
    )
    for kind in ("deposit", "withdrawal"):
        actual, forecast = np.array(
            [row[2:] for row in rows if row.kind == kind], dtype=float
        ).T
        assert (
            abs(forecast - actual).mean()
            <= 0.5 * abs(training_means[kind] - actual).mean()
        )


def test_forecast_learns_weekly_seasonality_from_training_data_only(spark):
    days = [datetime(2025, 1, 6) + timedelta(days=i) for i in range(84 + 28)]
    amounts = [100 * (day.weekday() < 5) for day in days[:84]] + [7] * 28
    rows = [
        make_posting(i, None, day, amount=x)
        for i, (day, x) in enumerate(zip(days, amounts))
    ]
    result_df = backtest_daily_flows(table(spark, "account_postings", rows * 2))
    expected_deposits = [
        (day.date(), "deposit", 7, 100 * (day.weekday() < 5)) for day in days[84:]
    ]
    assert_same_rows(
        result_df,
        expected_deposits + [(day.date(), "withdrawal", 0, 0) for day in days[84:]],
    )


def test_single_day_of_postings_yields_four_week_forecast(spark):
    result_df = backtest_daily_flows(
        table(spark, "account_postings", [make_posting(1, 1, "2025-01-01")])
    )
    assert [row.forecast for row in result_df.collect()] == [0] * 56


def test_anomalies_are_scored_relative_to_peer_group(spark):
    rng = Random(0)
    rows = [
        account(
            i, income_level=income, balance=round(income * rng.uniform(0.1, 0.4), 2)
        )
        for i, income in enumerate([20_000] * 60 + [2_000_000] * 60)
    ]
    rows += [
        account(200, income_level=20_000, balance=500_000),
        account(201, income_level=20_000, balance=0),
        account(202, income_level=None, balance=500_000),
        account(203, income_level=20_000, balance=500_000, interest_rate=7),
    ]
    scores = {
        row.customer_id: row for row in score_anomalies(extract(spark, *rows)).collect()
    }
    assert scores.keys() == {*range(120), 200, 201, 202}
    assert [(i, row.measure) for i, row in scores.items() if row.is_unusual] == [
        (200, "balance")
    ]
    assert 2_000 < scores[200].typical_amount < 8_000


def test_small_peer_groups_shrink_toward_portfolio_baseline(spark):
    group_sizes = (1, 5, 29, 30, 100)
    rows = [account(i, balance=100) for i in range(600)]
    for group, size in enumerate(group_sizes, 1):
        peer_ids = range(1000 * group, 1000 * group + size)
        rows += [
            account(i, income_level=10 * 4**group, balance=10_000) for i in peer_ids
        ]
    scores_df = score_anomalies(extract(spark, *rows)).where("customer_id % 1000 = 0")
    typical_amounts = [
        float(row.typical_amount)
        for row in scores_df.orderBy("customer_id").collect()[1:]
    ]
    assert typical_amounts == pytest.approx(
        [100 * 100 ** (n / (n + 5)) for n in group_sizes], rel=1e-3
    )
