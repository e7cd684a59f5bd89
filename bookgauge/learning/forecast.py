"""Forecast total daily deposits and withdrawals, with a backtest on the most recent weeks.

Each daily total is modelled as a linear trend multiplied by day-of-week and day-of-month seasonal
factors. Postings are first aggregated to one row per day and kind, so the window functions that
fit the model run over calendar days rather than individual postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bookgauge.feeds.postings import contributions, deduplicate_postings
from bookgauge.operators.tables import append
from bookgauge.schema import MONEY_TOTAL_TYPE

_KIND_WINDOW = "OVER (PARTITION BY kind)"
_WEEKDAY_WINDOW = "OVER (PARTITION BY kind, dayofweek(posted_on))"
_MONTH_DAY_WINDOW = "OVER (PARTITION BY kind, day(posted_on))"

# Each step adds a column. `seen` is null on test days, so test data cannot leak into the fit.
_FIT_STEPS = (
    (
        "weekday_factor",
        f"coalesce(try_divide(avg(seen) {_WEEKDAY_WINDOW}, avg(seen) {_KIND_WINDOW}), 1)",
    ),
    ("adjusted", "try_divide(seen, weekday_factor)"),
    (
        "line",
        f"regr_intercept(adjusted, day) {_KIND_WINDOW} + regr_slope(adjusted, day) {_KIND_WINDOW} * day",
    ),
    (
        "weekly",
        f"greatest(coalesce(line, avg(seen) {_KIND_WINDOW}), 0) * weekday_factor",
    ),
    ("surprise", "try_divide(seen, weekly) - 1"),
    ("lift", f"avg(surprise) {_MONTH_DAY_WINDOW}"),
    ("scatter", "pow(surprise - lift, 2)"),
    (
        "noise",
        f"try_divide(avg(scatter) {_KIND_WINDOW}, count(surprise) {_MONTH_DAY_WINDOW} - 1)",
    ),
    # Each day of the month has few observations, so ignore a lift within two standard errors.
    ("trust", "greatest(1 - try_divide(4 * noise, pow(lift, 2)), 0)"),
    ("forecast", "weekly * (1 + coalesce(trust * lift, 0))"),
)


def daily_totals(postings: DataFrame, test_days: int) -> DataFrame:
    """Return the `actual` total per day and kind, with `is_test` set on the last `test_days`."""
    calendar_df = postings.selectExpr(
        "date(min(posted_at)) AS first_day",
        "date(max(posted_at)) AS last_day",
        f"date(max(posted_at)) - {test_days - 1} AS test_start",
    ).selectExpr(
        "explode(sequence(least(first_day, test_start), last_day)) AS posted_on",
        "test_start",
    )
    zero_fill_df = calendar_df.selectExpr(
        "posted_on",
        "explode(array('deposit', 'withdrawal')) AS kind",
        "0 AS amount",
        "posted_on >= test_start AS is_test",
    )
    deduplicated_df = deduplicate_postings(
        contributions(postings), "posted_at", "kind", "amount"
    ).selectExpr("date(posted_at) AS posted_on", "kind", "amount", "false AS is_test")
    return (
        append(deduplicated_df, zero_fill_df)
        .groupBy("posted_on", "kind")
        .agg(
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("actual"),
            F.max("is_test").alias("is_test"),
        )
    )


def backtest_daily_flows(postings: DataFrame, test_days: int = 28) -> DataFrame:
    """Return actual and forecast totals for the last `test_days`, fitting on the earlier days."""
    daily_df = daily_totals(postings, test_days).selectExpr(
        "*", "unix_date(posted_on) AS day", "if(is_test, NULL, double(actual)) AS seen"
    )
    daily_df = daily_df.repartition("kind")
    for name, expression in _FIT_STEPS:
        daily_df = daily_df.withColumn(name, expr(expression))
    return daily_df.where("is_test").select("posted_on", "kind", "actual", "forecast")
