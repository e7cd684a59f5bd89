"""Predict values that distort the KPIs when they are missing, invalid or pending.

All models are linear: they fit this data well and train in about a dozen passes regardless of row
count. Each scoring function scores every row and adds a `held_out` flag, which is null when the
account id is null. It trains on the same extract unless given a model previously fitted by `train`.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from bookgauge.functions.arithmetic import sum_where
from bookgauge.learning.training import HOLDOUT_CONDITION, Target, train
from bookgauge.schema import ADULT_AGE_CONDITION, MONEY_TOTAL_TYPE, RISK_TIERS

# Numeric features. Each is null when its inputs are missing or invalid.
_CUSTOMER_FEATURES = (
    f"if({ADULT_AGE_CONDITION}, age, NULL)",
    "ln(income_level)",
    "ln(balance)",
)
_LEVERAGE = (
    "if(loan_amount > 0 AND income_level > 0, log1p(loan_amount / income_level), NULL)"
)
_LOAN_FEATURES = ("ln(loan_amount)", "ln(loan_term)", _LEVERAGE)
_VALID_RATE = "if(interest_rate > 0 AND interest_rate < 1, interest_rate, NULL)"
_INVESTED_SHARE = (
    "if(balance > 0 AND investments >= 0, investments / (investments + balance), NULL)"
)

_CREDIT_CATEGORICAL_FEATURES = (
    "financial_history",
    "employment_status",
    "loan_purpose",
)
_RISK_TIERS_ARRAY = f"array{RISK_TIERS}"

# Regularise the unstandardised coefficients so that rare category values get small weights.
_FIT_PARAMS = {"regParam": 1e-4, "standardization": False, "tol": 1e-4}

APPROVAL_TARGET = Target(
    label="CASE loan_status WHEN 'approved' THEN 1 WHEN 'rejected' THEN 0 END",
    numbers=(*_CUSTOMER_FEATURES, *_LOAN_FEATURES, _VALID_RATE),
    categories=_CREDIT_CATEGORICAL_FEATURES,
    estimator=partial(LogisticRegression, family="binomial", **_FIT_PARAMS),
    untrained=0.5,
)
INTEREST_RATE_TARGET = Target(
    label="if(interest_rate BETWEEN 0 AND 1, interest_rate, NULL)",
    numbers=(*_CUSTOMER_FEATURES, *_LOAN_FEATURES),
    categories=_CREDIT_CATEGORICAL_FEATURES,
    estimator=partial(
        LinearRegression, solver="l-bfgs", **_FIT_PARAMS | {"regParam": 1e-6}
    ),
    untrained=0,
)
RISK_TIER_TARGET = Target(
    label=f"nullif(array_position({_RISK_TIERS_ARRAY}, risk_tolerance), 0) - 1",
    numbers=(*_CUSTOMER_FEATURES, "dependents", _INVESTED_SHARE),
    categories=(
        "investment_goals",
        "employment_status",
        "education_level",
        "account_type",
    ),
    estimator=partial(LogisticRegression, family="multinomial", **_FIT_PARAMS),
    untrained=RISK_TIERS.index("Medium"),
)


def score_approvals(
    extract: DataFrame, model: PipelineModel | None = None
) -> DataFrame:
    """Add each loan's `approval_probability`, using a model trained on already decided loans."""
    model = model or train(extract, APPROVAL_TARGET)
    # With fewer than two distinct training labels, the model is a constant, not a classifier.
    is_classifier = model.stages[-1].hasParam("probabilityCol")
    probability = (
        vector_to_array(col("probability"))[1] if is_classifier else col("prediction")
    )
    return _with_predictions(extract, model, approval_probability=probability)


def estimate_rates(extract: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Add each loan's `predicted_rate`, using a model trained on rates between 0 and 1."""
    clipped_rate = expr("least(greatest(prediction, 0D), 1D)")
    return _with_predictions(
        extract,
        model or train(extract, INTEREST_RATE_TARGET),
        predicted_rate=clipped_rate,
    )


def impute_risk_tiers(
    extract: DataFrame, model: PipelineModel | None = None
) -> DataFrame:
    """Add `predicted_tier`, and `filled_tier`, which uses it to impute null or invalid tiers."""
    return _with_predictions(
        extract,
        model or train(extract, RISK_TIER_TARGET),
        predicted_tier=expr(f"{_RISK_TIERS_ARRAY}[int(prediction)]"),
        filled_tier=expr(
            f"{_RISK_TIERS_ARRAY}[int(coalesce({RISK_TIER_TARGET.label}, prediction))]"
        ),
    )


def expected_exposure(scored_df: DataFrame) -> DataFrame:
    """Compute the expected exposure per risk tier from the output of `score_approvals`.

    Reported exposure matches `portfolio_by_risk`: it counts every application once per row of its
    customer. Expected exposure counts approved loans in full, weights pending loans by approval
    probability and excludes the rest. Loans and tiers are aggregated by customer before the join.
    """
    is_approved, is_pending = (
        col("loan_status") == status for status in ("approved", "pending")
    )
    valid_df = scored_df.dropna(subset="customer_id")
    loan_totals_df = valid_df.groupBy("customer_id").agg(
        F.sum("loan_amount").alias("reported"),
        sum_where(is_approved, "loan_amount").alias("approved"),
        sum_where(is_pending, "loan_amount").alias("pending"),
        sum_where(is_pending, expr("loan_amount * approval_probability")).alias(
            "likely"
        ),
    )
    tier_counts_df = valid_df.groupBy("customer_id", "risk_tolerance").agg(
        count("*").alias("copies")
    )
    amount_totals = (
        expr(f"cast(sum({name} * copies) AS {MONEY_TOTAL_TYPE}) AS {name}")
        for name in ("reported", "approved", "pending")
    )
    expected_total = expr("sum((approved + likely) * copies) AS expected")
    return (
        loan_totals_df.join(tier_counts_df, "customer_id")
        .groupBy("risk_tolerance")
        .agg(*amount_totals, expected_total)
    )


def _with_predictions(
    extract: DataFrame, model: PipelineModel, **output_columns: Column
) -> DataFrame:
    predictions_df = model.transform(extract)
    new_columns = {"held_out": expr(HOLDOUT_CONDITION), **output_columns}
    return predictions_df.withColumns(new_columns).selectExpr(
        *extract.columns, *new_columns
    )
