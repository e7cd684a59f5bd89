"""Exact deciles, top shares, Gini coefficients and Lorenz curves of a `balance` column.

These metrics depend only on the balances, not on which account holds them, so accounts are never
ranked. Balances are aggregated into narrow logarithmic bands, a few thousand per group regardless
of row count. Running totals give each band's position in its group, and a band is expanded into
its distinct balances only when a metric needs that detail. Partial aggregation handles skew: even
a balance shared by a third of all accounts is collapsed before any shuffle.

Bands and distinct balances are both represented as *runs*: consecutive rows of a group sorted by
descending balance, nulls last. A run has these columns:

    copies, total        row count and balance sum of the run
    low, high            minimum and maximum balance of the run
    ahead, total_ahead   row count and balance sum preceding the run
    n, group_total       row count and balance sum of the group

All functions accept plain or counted rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    sequence,
    struct,
)

from bookgauge.functions.arithmetic import safe_divide
from bookgauge.functions.formatting import gini_band
from bookgauge.functions.tiles import (
    DECILES,
    row_count_in_tile,
    holds_cut,
    magnitude_bucket,
)
from bookgauge.operators.counted import (
    is_counted,
    row_count,
    split_into_tiles,
    with_copies,
)
from bookgauge.operators.joins import fits_broadcast, get_shuffle_partitions
from bookgauge.operators.ordering import RangePartitionedWindow
from bookgauge.schema import MONEY_TOTAL_TYPE
from bookgauge.sources.scratch import materialize

_BALANCE_BAND = magnitude_bucket("balance")


def filter_valid_balances(df: DataFrame) -> DataFrame:
    """Drop negative and null balances, which concentration metrics exclude. Zeros are kept."""
    return df.where("balance >= 0")


def summarize_tiles(
    df: DataFrame, by: Sequence[str] = (), num_tiles: int = DECILES
) -> DataFrame:
    """Return the count, min, mean, max and sum per group and tile. Tile 1 has the largest balances.

    `df` is scanned twice, so it should be materialized. Only rows in bands that contain a tile
    boundary are shuffled.
    """
    bands = materialize(_band_runs(_with_band_key(df, by), by))
    needs_expansion = expr(f"{holds_cut(num_tiles)} AND low IS DISTINCT FROM high")
    runs = bands.where(~needs_expansion).unionByName(
        _open(bands.where(needs_expansion), df, by)
    )
    total = expr("sum(if(low = high, low * copies, total))")
    return (
        split_into_tiles(runs, num_tiles)
        .groupBy(*by, "tile")
        .agg(
            F.sum("copies").alias("accounts"),
            F.min("low").alias("min_balance"),
            safe_divide(
                total, expr("sum(copies) FILTER (WHERE low IS NOT NULL)")
            ).alias("avg_balance"),
            F.max("high").alias("max_balance"),
            total.cast(MONEY_TOTAL_TYPE).alias("total_balance"),
        )
    )


def top_decile_share(deciles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the total balance, top-decile balance and their ratio from `summarize_tiles` output."""
    total = F.sum("total_balance")
    top_balance = expr("sum(if(tile = 1, total_balance, 0))")
    return deciles.groupBy(*by).agg(
        total.alias("total_balance"),
        top_balance.alias("top_10_balance"),
        safe_divide(top_balance, total).alias("top_10_share"),
    )


def compute_concentration(
    df: DataFrame, by: Sequence[str] = (), *, partitioned: bool = False
) -> DataFrame:
    """Compute each group's count, total, top-decile share, Gini coefficient and Gini band.

    Only valid balances are included. The coefficient is one minus twice the area under the Lorenz
    curve, with no small-sample correction. That equals `gini_numerator`, the sum of
    (2 * rank - n - 1) * balance over ascending ranks, divided by n times the total. The share and
    coefficient are null when the total is zero.

    Set `partitioned` if `df` is derived from `partition_by_band`. The results are the same, but
    the coefficients are computed without another shuffle of the rows.
    """
    df = filter_valid_balances(df)
    if partitioned:
        bands = _band_runs_with_metrics(_with_band_key(df, by, "level"), by)
        return _concentration_from_runs(bands, by, col("top"), F.sum("gaps"))
    balances = _aggregate_by_balance(_with_band_key(df, by))
    runs = _position_within_bands(balances, _band_runs(balances, by))
    return _concentration_from_runs(runs, by, _top_decile_contribution(col("low")))


def partition_by_band(
    df: DataFrame, by: Sequence[str], groups_per_row: int
) -> DataFrame:
    """Return each group's valid balances as counted rows, partitioned by band `level`.

    Each band stays in one partition however the rows are regrouped later. A row may be assigned to
    `groups_per_row` groups, so the band and partition counts are scaled by that factor. Rows are
    aggregated before repartitioning so that a very common balance does not cause skew.
    """
    counts = (
        filter_valid_balances(df)
        .groupBy(*by, "balance")
        .agg(row_count(df).alias("copies"))
    )
    level = expr(magnitude_bucket("balance", splits=groups_per_row))
    num_partitions = groups_per_row * get_shuffle_partitions(df.sparkSession)
    return counts.repartition(num_partitions, level).withColumn("level", level)


def balance_histogram(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the minimum `balance`, `copies` and `total` of valid balances per group and band.

    This needs a single scan, and the shuffle size does not grow with the row count.
    """
    bands = _aggregate_bands(_with_band_key(filter_valid_balances(df), by), by)
    return bands.select(*by, col("low").alias("balance"), "copies", "total")


def approx_concentration(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Approximate `compute_concentration` from a `balance_histogram` of the same or a finer grain.

    Each balance is approximated by the mean of its band. That redistributes less than 0.2% of the
    total, so the share and coefficient are within 0.004 of the exact values for any distribution.
    """
    bands = _band_runs(
        histogram.select(_band_key(by), "balance", "copies", "total"), by
    )
    metrics = _concentration_from_runs(
        bands, by, _top_decile_contribution(safe_divide("total", "copies"))
    )
    capped_share = expr("if(top_10_share > 1, 1, top_10_share)").alias("top_10_share")
    return metrics.select(*by, "accounts", "total_balance", "gini", capped_share)


def lorenz_grid(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Evaluate each group's Lorenz curve exactly at every whole percent of its accounts.

    `df` is scanned twice, so it should be materialized.
    """
    df = filter_valid_balances(df)
    rows_below = "cast(n - ahead - copies AS decimal(19,0))"
    first_pct = expr(f"if({rows_below} = 0, 0, {rows_below} * 100 div n + 1)")
    last_pct = expr(f"({rows_below} + copies) * 100 div n")
    bands = materialize(
        _band_runs(_with_band_key(df, by), by).where(first_pct <= last_pct)
    )
    runs = _open(bands, df, by).where(first_pct <= last_pct)
    points = runs.withColumn("pop_percent", explode(sequence(first_pct, last_pct)))
    cum_wealth_x100 = expr(
        "(group_total - total_ahead - total) * 100"
        f" + (decimal(pop_percent) * n - {rows_below} * 100) * low"
    )
    return points.select(
        *by,
        col("pop_percent").cast("int"),
        col("n").alias("accounts"),
        safe_divide(cum_wealth_x100, expr("group_total * 100")).alias(
            "cum_wealth_share"
        ),
    )


def lorenz_points(df: DataFrame) -> DataFrame:
    """Return one Lorenz curve point per valid balance, ranked ascending. Ignores `copies`."""
    window = RangePartitionedWindow(
        filter_valid_balances(df).select("balance"), ["balance"]
    )
    ranked = window.over(window.rows, sums={"rn": lit(1), "wealth": "balance"})
    n = lit(window.count).cast("bigint")
    total = window.rows.agg(F.sum("balance")).scalar()
    return ranked.select(
        "rn",
        n.alias("n"),
        safe_divide("rn", n).alias("cum_pop_share"),
        safe_divide("wealth", total).alias("cum_wealth_share"),
    )


def lorenz_curve(df: DataFrame) -> DataFrame:
    """Return `lorenz_points` plus the origin, which is omitted if there are no points."""
    point = "struct(rn, n, cum_pop_share, cum_wealth_share)"
    origin = "struct(0L AS rn, n, 0D AS cum_pop_share, 0D AS cum_wealth_share)"
    return lorenz_points(df).selectExpr(
        f"inline(if(rn = 1, array({origin}, {point}), array({point})))"
    )


def _band_key(by: Sequence[str], level_expr: str = _BALANCE_BAND) -> Column:
    """Combine the group columns and band level into a struct to use as a null-safe join key."""
    return struct(*by, expr(level_expr).alias("level")).alias("band")


def _with_band_key(
    df: DataFrame, by: Sequence[str], level_expr: str = _BALANCE_BAND
) -> DataFrame:
    total = expr("balance * copies" if is_counted(df) else "balance")
    return with_copies(df).select(
        _band_key(by, level_expr), "balance", "copies", total.alias("total")
    )


def _aggregate_bands(banded: DataFrame, by: Sequence[str], *sum_cols: str) -> DataFrame:
    flattened = banded.select("band.*", "balance", "copies", "total", *sum_cols)
    return flattened.groupBy(*by, "level").agg(
        expr("sum(copies) AS copies"),
        expr("sum(total) AS total"),
        expr("min(balance) AS low"),
        expr("max(balance) AS high"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )


def _band_runs(banded: DataFrame, by: Sequence[str], *sum_cols: str) -> DataFrame:
    """Return one run per band. Windows stay small because a group's band count is bounded."""
    window = Window.partitionBy(*by).orderBy(desc_nulls_last("level"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _aggregate_bands(banded, by, *sum_cols).select(
        struct(*by, "level").alias("band"),
        *by,
        *("copies", "total", "low", "high", *sum_cols),
        coalesce(F.sum("copies").over(preceding_window), lit(0)).alias("ahead"),
        coalesce(F.sum("total").over(preceding_window), lit(0)).alias("total_ahead"),
        F.sum("copies").over(group_window).alias("n"),
        F.sum("total").over(group_window).alias("group_total"),
    )


def _band_runs_with_metrics(banded: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one run per band, with `gaps` (summed pairwise differences) and `top` (top-decile sum).

    `gaps` depends only on the order within the band. The band key is passed as top-level columns
    because Spark does not track partitioning through a struct. The optimizer eliminates the join
    if `top` is unused.
    """
    key_cols = [*by, "level"]
    balances = _aggregate_by_balance(
        banded.select("band.*", "balance", "copies"), key_cols
    )
    balances = balances.select(struct(*key_cols).alias("band"), "*")
    window = Window.partitionBy(*key_cols).orderBy(desc("balance"))
    band_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cum_count = F.sum("copies").over(window.rowsBetween(Window.unboundedPreceding, 0))
    rows_below = F.sum("copies").over(band_window) - cum_count
    rows_above = cum_count - col("copies")
    bands = _band_runs(
        balances.withColumn("gaps", col("total") * (rows_below - rows_above)),
        by,
        "gaps",
    )
    runs = _position_within_bands(balances.drop(*key_cols), bands)
    top_sums = runs.groupBy("band").agg(
        F.sum(_top_decile_contribution(col("low"))).alias("top")
    )
    return bands.join(top_sums, "band", "left")


def _aggregate_by_balance(
    banded: DataFrame, key_cols: Sequence[str] = ("band",)
) -> DataFrame:
    counts = banded.groupBy(*key_cols, "balance").agg(expr("sum(copies) AS copies"))
    return counts.selectExpr("*", "balance * copies AS total")


def _open(bands: DataFrame, df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Expand the given bands into one run per distinct balance."""
    banded = _with_band_key(df, by)
    band_keys = bands.select("band")
    if fits_broadcast(band_keys):
        banded = banded.join(broadcast(band_keys), "band", "left_semi")
    return _position_within_bands(_aggregate_by_balance(banded), bands)


def _position_within_bands(balances: DataFrame, bands: DataFrame) -> DataFrame:
    over_clause = (
        "OVER (PARTITION BY band ORDER BY balance DESC ROWS UNBOUNDED PRECEDING)"
    )
    runs = balances.join(bands.drop("copies", "total"), "band").withColumns(
        {
            "low": col("balance"),
            "high": col("balance"),
            "ahead": expr(f"ahead + sum(copies) {over_clause} - copies"),
            "total_ahead": expr(f"total_ahead + sum(total) {over_clause} - total"),
        }
    )
    return runs.drop("balance")


def _top_decile_contribution(balance: Column) -> Column:
    """Return a run's contribution to its group's top decile, assuming each row has `balance`."""
    return balance * expr(row_count_in_tile("1", DECILES))


def _concentration_from_runs(
    runs: DataFrame,
    by: Sequence[str],
    top_contribution: Column,
    within_run_diffs: Column | int = 0,
) -> DataFrame:
    totals = runs.groupBy(*by).agg(
        expr("coalesce(sum(copies), 0) AS accounts"),
        F.sum("total").cast(MONEY_TOTAL_TYPE).alias("total_balance"),
        F.sum(top_contribution).alias("top_10_balance"),
        (expr("sum(total * (n - 2 * ahead - copies))") + within_run_diffs).alias(
            "gini_numerator"
        ),
    )
    denominator = expr("total_balance * accounts")
    metrics = {
        "top_10_share": safe_divide("top_10_balance", "total_balance"),
        "gini": safe_divide("gini_numerator", denominator),
        "band": gini_band("gini_numerator", denominator),
    }
    return totals.withColumns(metrics)
