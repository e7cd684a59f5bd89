"""Measure how much the rows that fail quality checks distort the KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from bookgauge.functions.arithmetic import safe_divide
from bookgauge.operators.tables import unpivot_summaries
from bookgauge.plans.kpis import portfolio_by_risk
from bookgauge.quality.quarantine import accepted_rows
from bookgauge.sources.scratch import materialize


def compute_kpi_impact(extract_df: DataFrame) -> DataFrame:
    """Compare each risk-tier metric over all delivered rows and over accepted rows only.

    `distortion` is the relative difference: (delivered - accepted) / abs(accepted).
    """
    datasets = {
        "delivered": extract_df,
        "accepted": materialize(accepted_rows(extract_df)),
    }
    summaries = {
        name: (portfolio_by_risk(df, df), "risk_tolerance")
        for name, df in datasets.items()
    }
    return (
        unpivot_summaries("book", summaries)
        .groupBy(col("item").alias("risk_tolerance"), "metric")
        .pivot("book", list(datasets))
        .max("value")
        .withColumn(
            "distortion", safe_divide(expr("delivered - accepted"), F.abs("accepted"))
        )
    )
