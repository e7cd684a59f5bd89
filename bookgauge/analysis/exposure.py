"""Credit exposure by loan status and by group of linked customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from bookgauge.functions.arithmetic import safe_divide
from bookgauge.operators.components import connected_components
from bookgauge.operators.joins import skew_join
from bookgauge.operators.tables import append
from bookgauge.operators.totals import figures
from bookgauge.plans.star import StarSchema
from bookgauge.schema import MONEY_TOTAL_TYPE
from bookgauge.sources.scratch import materialize


def exposure_by_status(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate exposure by risk tier and loan status, with loan- and balance-weighted rates."""
    group_cols = ("risk_tolerance", "loan_status")
    rate_cols = ("loan_weighted_rate", "balance_weighted_rate")
    group_totals = StarSchema(fact, customers).totals(group_cols)
    tier_total = F.sum("total_loan_amount").over(Window.partitionBy("risk_tolerance"))
    share = safe_divide("total_loan_amount", tier_total).alias("share_of_tier")
    exposure = group_totals.select(
        *group_cols, *figures("accounts", "total_loan_amount", *rate_cols)
    )
    return exposure.select(
        *group_cols, "accounts", "total_loan_amount", share, *rate_cols
    )


def customer_links(extract: DataFrame) -> DataFrame:
    """Build the edge list of customer ids that appear in the same row or share an account.

    Each holder of an account is linked to its smallest holder id, rather than to every other holder.
    """
    holder_id = coalesce("customer_id", "activity_customer_id")
    holders = extract.select("account_id", holder_id.alias("node"))
    shared_accounts = (
        holders.where("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(F.min("node").alias("other"), F.max("node").alias("largest"))
        .where("other != largest")
    )
    return append(
        extract.selectExpr("customer_id AS node", "activity_customer_id AS other"),
        skew_join(holders, materialize(shared_accounts), "account_id").select(
            "node", "other"
        ),
    )


def linked_customer_groups(extract: DataFrame) -> DataFrame:
    """Return each customer id with its connected component and that component's total exposure.

    The group id is the smallest customer id in the component. Each row's loan is counted once.
    """
    customer_loans = (
        extract.selectExpr(
            "stack(2, customer_id, loan_amount, "
            "activity_customer_id, if(customer_id IS NULL, loan_amount, NULL)) AS (node, loan)"
        )
        .where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.sum("loan").alias("loan"))
    )
    components = materialize(connected_components(customer_links(extract)))
    component_totals = (
        components.join(customer_loans, "node")
        .groupBy("component")
        .agg(
            F.min("node").alias("least"),
            count("*").alias("ids"),
            F.sum("loan").alias("owed"),
        )
    )
    linked_customers = skew_join(components, component_totals, "component")
    return customer_loans.join(linked_customers, "node", "left").selectExpr(
        "node AS customer_id",
        "coalesce(least, node) AS group_id",
        "coalesce(ids, 1) AS group_size",
        f"cast(coalesce(owed, loan) AS {MONEY_TOTAL_TYPE}) AS group_loan_amount",
    )
