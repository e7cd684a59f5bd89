"""Leverage metrics for portfolios with heavily skewed customer IDs.

The spine joins each of a customer's loans to each of that customer's incomes. Collapsing duplicates
into frequency weights does not reduce this fan-out, since nearly every pair has a distinct ratio.
For large customers, the quartile cutoffs are therefore found by a search that never generates the
pairs. The results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, struct

from bookgauge.functions.arithmetic import frequency_weighted_mean
from bookgauge.functions.tiles import QUARTILES, tile_end_position
from bookgauge.operators.joins import skew_join
from bookgauge.operators.quotients import QUOTIENT_SENTINEL, find_quotient_cutoffs
from bookgauge.operators.tables import append
from bookgauge.plans.kpis import LEVERAGE_COLUMNS
from bookgauge.plans.star import StarSchema
from bookgauge.sources.scratch import materialize

# Up to this many rows per customer, the full join is cheaper than the cutoff search.
LARGE_CUSTOMER_ROW_THRESHOLD = 500


class LargeCustomerSplit:
    """A portfolio split into large customers' unjoined loans and incomes, and all other customers.

    The other customers are held as a frequency-weighted spine.
    """

    def __init__(self, star_schema: StarSchema, ids: DataFrame) -> None:
        profiles_df = star_schema.customers.select(
            "customer_id", "risk_tolerance", "income_level"
        )
        other_customers_df = skew_join(profiles_df, ids, "customer_id", "left_anti")
        self._others = materialize(
            replace(star_schema, customers=other_customers_df).counted(
                *LEVERAGE_COLUMNS
            )
        )
        loans_df = replace(star_schema, customers=ids).counted(
            "customer_id", "account_id", "loan_amount"
        )
        self._loans = materialize(
            loans_df.toDF("key", "account_id", "numerator", "copies")
        )
        grouped_incomes = skew_join(
            profiles_df, ids, "customer_id", "left_semi"
        ).groupBy(*profiles_df.columns)
        self._incomes = materialize(
            grouped_incomes.count().toDF(
                "key", "risk_tolerance", "denominator", "matches"
            )
        )

    @classmethod
    def of(
        cls, star_schema: StarSchema, min_rows: int = LARGE_CUSTOMER_ROW_THRESHOLD
    ) -> LargeCustomerSplit:
        """Split out customers with more than `min_rows` rows. The threshold affects no metric."""
        return cls(
            star_schema, materialize(_find_large_customer_ids(star_schema, min_rows))
        )

    @classmethod
    def find(
        cls, star_schema: StarSchema, min_rows: int = LARGE_CUSTOMER_ROW_THRESHOLD
    ) -> LargeCustomerSplit | None:
        """Return the split portfolio, or None if no customer has more than `min_rows` rows."""
        ids = materialize(_find_large_customer_ids(star_schema, min_rows))
        return None if ids.isEmpty() else cls(star_schema, ids)

    def leverage_rows(self) -> DataFrame:
        """Return frequency-weighted rows that give the same `leverage_by_risk` result as the spine.

        Blocks of pairs strictly above or below the top-quartile cutoff are represented by their
        means. Pairs exactly at the cutoff are listed per account, since `account_id` breaks the tie.
        """
        global_group = lit(0).alias("group")
        cutoffs_df, blocks_df = find_quotient_cutoffs(
            self._loans,
            self._incomes.select("*", global_group),
            self._others.select(
                col("loan_to_income").alias("quotient"), "copies", global_group
            ),
            rank=f"least({tile_end_position(str(QUARTILES - 1), QUARTILES)} + 1, n)",
        )
        is_at_cutoff = col("low") == lit(cutoffs_df.agg(F.max("cut")).first()[0])
        mean_ratio_sql = "least(greatest(try_divide(mean, denominator), low), high)"
        non_cutoff_df = blocks_df.where(~is_at_cutoff).selectExpr(
            f"nullif({mean_ratio_sql}, {QUOTIENT_SENTINEL}) AS loan_to_income",
            "NULL AS account_id",
            "risk_tolerance",
            "denominator AS income_level",
            "mean AS loan_amount",
            "copies",
        )
        return materialize(
            append(
                self._others,
                non_cutoff_df,
                self._by_account(blocks_df.where(is_at_cutoff)),
            )
        )

    def leverage_percentiles(self, percentiles: Sequence[int]) -> DataFrame:
        """Compute loan-to-income percentiles per risk tier, excluding pairs with a null ratio."""

        def with_percentile_groups(df: DataFrame) -> DataFrame:
            exploded_df = df.withColumn("percentile", explode(lit(list(percentiles))))
            return exploded_df.withColumn(
                "group", struct("risk_tolerance", "percentile")
            )

        precomputed_df = self._others.withColumnRenamed("loan_to_income", "quotient")
        cutoffs_df, _ = find_quotient_cutoffs(
            self._loans.where("numerator IS NOT NULL"),
            with_percentile_groups(self._incomes.where("denominator != 0")),
            with_percentile_groups(precomputed_df.where("quotient IS NOT NULL")),
            rank="ceil(n * 0.01 * `group`.percentile)",
        )
        return cutoffs_df.selectExpr(
            "`group`.*", "n AS accounts", "cut AS loan_to_income"
        )

    def _by_account(self, blocks_df: DataFrame) -> DataFrame:
        """Expand single-ratio blocks to one row per account and tier, aggregating over incomes."""
        loan_key = struct("key", col("smallest").alias("numerator")).alias("loan")
        tiers_df = blocks_df.groupBy(
            loan_key, "risk_tolerance", "low", isnull("denominator")
        ).agg(
            F.sum("matches").alias("matches"),
            frequency_weighted_mean("denominator", "matches").alias("income_level"),
        )
        loans_df = self._loans.withColumn("loan", struct("key", "numerator"))
        return skew_join(loans_df, tiers_df, "loan").selectExpr(
            f"nullif(low, {QUOTIENT_SENTINEL}) AS loan_to_income",
            "account_id",
            "risk_tolerance",
            "income_level",
            "numerator AS loan_amount",
            "copies * matches AS copies",
        )


def leverage_rows(star_schema: StarSchema) -> DataFrame:
    """Materialize frequency-weighted `leverage_by_risk` input, avoiding large-customer fan-out."""
    split = LargeCustomerSplit.find(star_schema)
    return (
        split.leverage_rows()
        if split
        else materialize(star_schema.counted(*LEVERAGE_COLUMNS))
    )


def _find_large_customer_ids(star_schema: StarSchema, min_rows: int) -> DataFrame:
    row_counts_df = (
        star_schema.customers.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .count()
    )
    return row_counts_df.where(col("count") > min_rows).select("customer_id")
