"""Build the star schema from the flat extract, and the spine from the star schema.

The spine, `account_metrics`, is the fact table joined to both dimensions. No cleaning is applied:
the joins drop rows with a null id and fan out on duplicate ids. The declared checks report both,
and `spine_reconciliation` shows their effect.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bookgauge.errors import MissingColumnsError
from bookgauge.functions.arithmetic import safe_divide
from bookgauge.operators.counted import with_copies
from bookgauge.operators.fan_out import fan_out_join
from bookgauge.operators.joins import find_hot_keys, skew_join
from bookgauge.operators.totals import MEASURE_INPUTS, totals
from bookgauge.schema import ID_COLUMNS, SOURCE_COLUMNS, SPINE_COLUMNS
from bookgauge.sources.dataset import read_extract
from bookgauge.sources.scratch import materialize
from bookgauge.sources.warehouse import quoted

# The extract has two customer id columns; staging keeps the one from the customer profile.
STAGED_COLUMNS = tuple(
    c.name for c in SOURCE_COLUMNS if c.name != "activity_customer_id"
)

# Columns of the two dimension tables and the fact table.
CUSTOMER_COLUMNS = (
    "customer_id",
    "age",
    "occupation",
    "risk_tolerance",
    "investment_goals",
    "education_level",
    "marital_status",
    "dependents",
    "region",
    "sector",
    "income_level",
    "employment_history",
    "employment_status",
    "financial_history",
)
ACCOUNT_COLUMNS = ("account_id", "account_type", "transaction_threshold")
FACT_COLUMNS = (
    "customer_id",
    "account_id",
    "balance",
    "deposits",
    "withdrawals",
    "transfers",
    "international_transfers",
    "investments",
    "loan_amount",
    "interest_rate",
    "loan_purpose",
    "loan_term",
    "loan_status",
    "transaction_description",
    "ts_dates",
    "ts_transactions",
    "ts_repayments",
)

# Maps each ratio column of the spine to its (numerator, denominator).
RATIOS = {
    "loan_to_income": ("loan_amount", "income_level"),
    "loan_to_balance": ("loan_amount", "balance"),
    "investment_to_balance": ("investments", "balance"),
}
OPERANDS = RATIOS | {"net_flow": ("deposits", "withdrawals")}

# Flags a non-null, non-zero income. `StarSchema` exposes it alongside the spine columns.
HAS_INCOME = "has_income"


def stage(source: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the staging model: normalized column names, one customer id, and no rows filtered.

    The source may use CSV headers or normalized names. `keep` lists extra columns to pass through.
    """
    return source.selectExpr(*staging_select_exprs(source.columns), *map(quoted, keep))


def staging_select_exprs(available_columns: Sequence[str]) -> list[str]:
    """Return the staging select expressions, raising if any of the 34 source columns is missing."""
    source_names = {
        c.name: c.header if c.header in available_columns else c.name
        for c in SOURCE_COLUMNS
    }
    if missing := [
        name for name in source_names.values() if name not in available_columns
    ]:
        raise MissingColumnsError(f"the source table lacks {', '.join(missing)}")
    return [f"{quoted(source_names[name])} AS {name}" for name in STAGED_COLUMNS]


def dim_customer(staging: DataFrame) -> DataFrame:
    """Select the customer key and its thirteen attributes, without deduplicating."""
    return staging.selectExpr(*CUSTOMER_COLUMNS)


def dim_account(staging: DataFrame) -> DataFrame:
    """Select the account key, account type and transaction threshold, without deduplicating."""
    return staging.selectExpr(*ACCOUNT_COLUMNS)


def account_snapshot(staging: DataFrame) -> DataFrame:
    """Select the fact columns: both keys, eight measures, four attributes, three unparsed lists."""
    return staging.selectExpr(*FACT_COLUMNS)


def with_net_flow(df: DataFrame) -> DataFrame:
    """Add `net_flow`: deposits minus withdrawals, null if either is null. Excludes transfers."""
    return df.selectExpr("*", "deposits - withdrawals AS net_flow")


def with_ratios(df: DataFrame, ratio_names: Sequence[str] = tuple(RATIOS)) -> DataFrame:
    """Add the spine's ratio columns; each is null for a null operand or a zero denominator."""
    return df.withColumns({name: safe_divide(*RATIOS[name]) for name in ratio_names})


def with_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Join the fact to customers on `customer_id`. Unlike the spine, this allows null account ids."""
    return fan_out_join(fact, customer_id=customers)


def account_metrics(
    fact: DataFrame, customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build the spine: one row per matching combination of fact, customer and account rows."""
    fact_df = fact.selectExpr(
        *ID_COLUMNS, *_filter_allowed(SPINE_COLUMNS, FACT_COLUMNS)
    )
    customer_df = customers.selectExpr(
        "customer_id", *_filter_allowed(SPINE_COLUMNS, CUSTOMER_COLUMNS)
    )
    account_df = accounts.selectExpr(
        "account_id", *_filter_allowed(SPINE_COLUMNS, ACCOUNT_COLUMNS)
    )
    joined_df = fan_out_join(fact_df, customer_id=customer_df, account_id=account_df)
    return with_ratios(with_net_flow(joined_df.selectExpr(*ID_COLUMNS, *SPINE_COLUMNS)))


def lookup_accounts(
    requests: DataFrame, fact: DataFrame, customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the spine rows for each request's `account_id`, joining only the requested accounts."""
    fact_df = fact.selectExpr(
        *ID_COLUMNS, *_filter_allowed(SPINE_COLUMNS, FACT_COLUMNS)
    )
    requested_ids_df = requests.select("account_id").distinct()
    requested_fact_df = materialize(
        skew_join(fact_df, requested_ids_df, "account_id", "left_semi")
    )
    spine_df = materialize(account_metrics(requested_fact_df, customers, accounts))
    return fan_out_join(requests, account_id=spine_df).selectExpr(
        "request_id", *spine_df.columns
    )


@dataclass(frozen=True)
class StarSchema:
    """A fact table and its dimensions, for jobs that aggregate the spine without materializing it.

    Each dimension is pre-aggregated to the requested attributes and a row count before the join.
    A customer with a million accounts then produces a million counted rows (rows weighted by
    `copies`) per distinct profile, instead of a million squared.

    If `accounts` is None, the join is equivalent to `with_customer`.
    """

    fact: DataFrame
    customers: DataFrame
    accounts: DataFrame | None = None

    def counted(self, *columns: str) -> DataFrame:
        """Return the given joined or derived spine columns as counted rows."""
        operands = (
            name for column in columns for name in OPERANDS.get(column, [column])
        )
        input_columns = list(dict.fromkeys(operands))
        joined_df = self.with_profiles(self.profiles(*input_columns), *input_columns)
        if "net_flow" in columns:
            joined_df = with_net_flow(joined_df)
        return with_ratios(joined_df, _filter_allowed(columns, RATIOS)).selectExpr(
            *columns, "copies"
        )

    def totals(self, group_by: Sequence[str]) -> DataFrame:
        """Compute the additive totals of the joined tables for each group.

        Accounts are pre-aggregated per customer before the join to the customer profiles.
        """
        fact_df = self._by_key(
            self._join_accounts([*group_by, *MEASURE_INPUTS]), "customer_id"
        )
        non_customer_columns = [
            name for name in group_by if name not in CUSTOMER_COLUMNS
        ]
        customer_totals_df = totals(fact_df, ["customer_id", *non_customer_columns])
        return totals(
            self._join(customer_totals_df, self.profiles(*group_by), "customer_id"),
            group_by,
        )

    def profiles(self, *columns: str) -> DataFrame:
        """Group customers by id and the customer attributes in `columns`, counting as `matches`."""
        customers = self.customers
        if HAS_INCOME in columns:
            customers = customers.withColumn(
                HAS_INCOME, expr("(income_level != 0) IS TRUE")
            )
        profile_columns = _filter_allowed(
            [*CUSTOMER_COLUMNS, HAS_INCOME], [*ID_COLUMNS, *columns]
        )
        return self._count(customers.selectExpr(*profile_columns), "customer_id")

    def with_profiles(self, profiles_df: DataFrame, *columns: str) -> DataFrame:
        """Join the given fact and account columns to `profiles_df`, returning counted rows."""
        return self._join(self._join_accounts(columns), profiles_df, "customer_id")

    @cached_property
    def _hot_ids(self) -> list[int]:
        return find_hot_keys(self.fact, *ID_COLUMNS)

    def _join_accounts(self, columns: Sequence[str]) -> DataFrame:
        fact_df = self.fact.selectExpr(
            *_filter_allowed(FACT_COLUMNS, [*ID_COLUMNS, *columns])
        )
        if self.accounts is None:
            return fact_df
        account_df = self.accounts.selectExpr(
            *_filter_allowed(ACCOUNT_COLUMNS, [*ID_COLUMNS, *columns])
        )
        return self._join(fact_df, self._count(account_df, "account_id"), "account_id")

    def _by_key(self, df: DataFrame, key: str) -> DataFrame:
        """Drop null keys and repartition by `key` so the aggregation and join share one shuffle.

        Skip the repartition if there are hot keys, which need partial aggregation first.
        """
        non_null_df = df.where(f"{key} IS NOT NULL")
        return non_null_df if self._hot_ids else non_null_df.repartition(key)

    def _count(self, dimension_df: DataFrame, key: str) -> DataFrame:
        grouped = self._by_key(dimension_df, key).groupBy(*dimension_df.columns)
        return grouped.agg(expr("count(*) AS matches"))

    def _join(self, df: DataFrame, counts_df: DataFrame, key: str) -> DataFrame:
        joined_df = with_copies(skew_join(df, counts_df, key, hot=self._hot_ids))
        return joined_df.withColumn("copies", expr("copies * matches")).drop("matches")


def build_star_schema(staging: DataFrame) -> StarSchema:
    """Build the fact and both dimensions as lazy projections of a staging table."""
    return StarSchema(
        account_snapshot(staging), dim_customer(staging), dim_account(staging)
    )


def read_star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the extract in `data_dir` as a star schema."""
    return build_star_schema(read_extract(spark, data_dir))


def read_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the spine from the extract in `data_dir`, for jobs that need row-level output."""
    star_schema = read_star_schema(spark, data_dir)
    return account_metrics(
        star_schema.fact, star_schema.customers, star_schema.accounts
    )


def _filter_allowed(names: Sequence[str], allowed: Sequence[str]) -> list[str]:
    return [name for name in names if name in allowed]
