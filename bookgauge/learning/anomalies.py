"""Detect accounts that pass all data quality checks but are outliers within their peer group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from bookgauge.operators.joins import skew_join
from bookgauge.quality.quarantine import accepted_rows
from bookgauge.schema import ID_COLUMNS, MONEY_TYPE
from bookgauge.sources.scratch import materialize

MEASURES = (
    "balance",
    "deposits",
    "withdrawals",
    "transfers",
    "international_transfers",
    "investments",
    "loan_amount",
)

# Weight of the global statistics, as a number of peers, so they only matter for small peer groups.
GLOBAL_PRIOR_WEIGHT = 5
# The standard cutoff for a robust z-score (Iglewicz and Hoaglin, 1993).
ANOMALY_THRESHOLD = 3.5
# The interquartile range of a standard normal distribution.
_NORMAL_IQR = 1.349
# Prevents a small difference from getting an infinite z-score when all peers have the same amount.
_MIN_SPREAD = 0.1

_PEER_GROUP = (
    "struct(account_type, int(floor(log2(income_level))) AS income_band) AS peers"
)


def score_anomalies(extract: DataFrame) -> DataFrame:
    """Score each row that passes the staging checks by its most anomalous amount.

    Peers share an account type and a log2 income band. Each amount gets a robust z-score within
    its peer group, on a log scale; zeros are considered normal and ignored. `score` is the largest
    absolute z-score, and `measure`, `amount` and `typical_amount` explain it. Medians and quartiles
    are used because outliers would distort a mean. They are shrunk towards the global statistics,
    more strongly when fewer peers have a positive amount.
    """
    accepted_df = materialize(
        accepted_rows(extract, "income_level").selectExpr(
            *ID_COLUMNS, _PEER_GROUP, *MEASURES
        )
    )
    shrinkage_sql = ", ".join(
        f"b.{stat} + coalesce((a.{stat} - b.{stat}) * a.n / (a.n + {GLOBAL_PRIOR_WEIGHT}), 0) AS {stat}"
        for stat in ("median", "spread")
    )
    peer_stats_df = materialize(
        accepted_df.groupBy("peers")
        .agg(_robust_log_stats().alias("of_peers"))
        .withColumn("of_book", accepted_df.agg(_robust_log_stats()).scalar())
        .selectExpr(
            "peers",
            f"zip_with(of_peers, of_book, (a, b) -> struct({shrinkage_sql})) AS norms",
        )
    )
    z_scores_sql = ", ".join(
        f"struct(coalesce(abs(ln({name}) - norms[{i}].median) / norms[{i}].spread, 0) AS score, "
        f"'{name}' AS measure, {name} AS amount, "
        f"try_cast(exp(norms[{i}].median) AS {MONEY_TYPE}) AS typical_amount)"
        for i, name in enumerate(MEASURES)
    )
    return (
        skew_join(accepted_df, peer_stats_df, "peers")
        .selectExpr(
            *ID_COLUMNS, "peers.account_type", f"greatest({z_scores_sql}) AS worst"
        )
        .selectExpr(
            *ID_COLUMNS,
            "account_type",
            "worst.*",
            f"worst.score > {ANOMALY_THRESHOLD} AS is_unusual",
        )
    )


def _robust_log_stats() -> Column:
    """Aggregate each measure into its log-scale median and spread, and its positive value count."""

    def build_stats_sql(name: str) -> str:
        quartiles = f"percentile_approx(ln({name}), array(0.25, 0.5, 0.75), 1000)"
        spread = f"greatest(({quartiles}[2] - {quartiles}[0]) / {_NORMAL_IQR}, {_MIN_SPREAD})"
        return f"struct({quartiles}[1] AS median, {spread} AS spread, count_if({name} > 0) AS n)"

    return expr(f"array({', '.join(map(build_stats_sql, MEASURES))})")
