"""K-means customer segmentation, providing an additional reporting dimension."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from bookgauge.schema import ADULT_AGE_CONDITION
from bookgauge.session import run_concurrently

AMOUNT_COLUMNS = ("income_level", "balance", "investments", "loan_amount")


def customer_segments(
    extract: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign a 1-based `segment` to each row with a valid age and no null or negative amounts.

    Amounts are heavy-tailed, so they are log-transformed, and all features are standardised.
    K-means only finds a local optimum, so the lowest-cost model of `num_runs` seeded runs is used.
    """
    valid_df = extract.select("account_id", "age", *AMOUNT_COLUMNS).where(
        " AND ".join(
            [ADULT_AGE_CONDITION, *(f"{amount} >= 0" for amount in AMOUNT_COLUMNS)]
        )
    )
    features = ["double(age)", *(f"log1p({amount})" for amount in AMOUNT_COLUMNS)]
    stats_exprs = (
        f"struct(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), 0))"
        for x in features
    )
    standardised = [
        f"({x} - {mean}D) / {stddev}D"
        for x, (mean, stddev) in zip(
            features, valid_df.selectExpr(*stats_exprs).first()
        )
        if stddev
    ]
    if not standardised:
        return valid_df.withColumn("segment", lit(1))

    feature_vector = array_to_vector(expr(f"array({', '.join(standardised)})")).alias(
        "features"
    )
    fit_tasks = [
        partial(KMeans(k=num_segments, seed=i).fit, valid_df.select(feature_vector))
        for i in range(num_runs)
    ]
    best_model = min(
        run_concurrently(valid_df.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    clustered_df = best_model.transform(valid_df.select("*", feature_vector))
    return clustered_df.selectExpr(*valid_df.columns, "prediction + 1 AS segment")
