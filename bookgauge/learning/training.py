"""Train linear models on extract rows, with features that tolerate missing and invalid values."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

# Hold out 20% of accounts from training so that they can be used for evaluation.
HOLDOUT_CONDITION = "account_id % 5 = 0"

# Each category value is hashed twice, so two values are indistinguishable only if both collide.
# The hash space grows with cardinality, capped so that the weights fit in each task's memory.
WEIGHTS_PER_VALUE = 32
MAX_WEIGHTS = 1 << 22


class Target(NamedTuple):
    """A prediction target. `label` and `numbers` are SQL expressions that are null when unknown."""

    label: str
    numbers: Sequence[str]
    categories: Sequence[str]
    estimator: Callable[[], Estimator]
    untrained: float


def train(extract: DataFrame, target: Target) -> PipelineModel:
    """Fit a model that adds a `prediction` to any extract row and can be saved and reloaded.

    Category values are hashed, so none is dropped or collected to the driver. With one distinct
    training label the model always predicts that label; with none it predicts `target.untrained`.
    """
    labelled_df = extract.selectExpr("*", f"double({target.label}) AS label")
    train_df = labelled_df.where(f"NOT ({HOLDOUT_CONDITION}) AND label IS NOT NULL")
    stats_exprs = (
        f"struct(min({expr}) AS low, max({expr}) AS high, avg(double({expr})) AS mean, "
        f"stddev_pop({expr}) AS spread)"
        for expr in ("label", *target.numbers)
    )
    cardinality_expr = " + ".join(
        ["1", *(f"approx_count_distinct({name})" for name in target.categories)]
    )
    cardinality, label_stats, *feature_stats = train_df.selectExpr(
        cardinality_expr, *stats_exprs
    ).first()
    if label_stats.low == label_stats.high:
        constant = target.untrained if label_stats.low is None else label_stats.low
        return PipelineModel([_add_columns_transformer(prediction=f"{constant}D")])

    # Impute nulls with the mean and add a missing-value indicator. Skip constant features: they
    # carry no signal, and standardising them would only amplify rounding error.
    feature_exprs = [f"({feature}) IS NULL" for feature in target.numbers]
    for feature, stats in zip(target.numbers, feature_stats):
        if stats.low != stats.high:
            feature_exprs.append(
                f"coalesce(({feature} - {stats.mean}D) / {stats.spread}D, 0)"
            )
    features = {
        f"feature_{i}": f"double({expr})" for i, expr in enumerate(feature_exprs)
    }
    hash_inputs = {
        f"{name}_{copy}": f"string({name})"
        for name in target.categories
        for copy in (1, 2)
    }
    num_buckets = min(1 << (WEIGHTS_PER_VALUE * cardinality).bit_length(), MAX_WEIGHTS)
    hasher = FeatureHasher(
        numFeatures=num_buckets, inputCols=list(hash_inputs), outputCol="indicators"
    )
    assembler = VectorAssembler(
        inputCols=[*features, "indicators"], outputCol="features"
    )
    stages = [
        _add_columns_transformer(**features, **hash_inputs),
        hasher,
        assembler,
        target.estimator(),
    ]
    return Pipeline(stages=stages).fit(train_df)


def _add_columns_transformer(**columns: str) -> SQLTransformer:
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
