"""The 37 data quality checks declared on the nine models."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import TypeVar

from bookgauge.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    ColumnsMatch,
    NotNull,
    Relationship,
    Unique,
    UniqueCombination,
)
from bookgauge.schema import ACCOUNT_TYPES, ID_COLUMNS, LOAN_STATUSES, RISK_TIERS

Kind = TypeVar("Kind", bound=Check)

GRAIN_CHECK = UniqueCombination(ID_COLUMNS)

# Staging drops the second customer id, which is safe only if this check passes on the source.
CUSTOMER_ID_MATCH_CHECK = ColumnsMatch("customer_id", "activity_customer_id")

MODEL_CHECKS: dict[str, Sequence[Check]] = {
    "staging": (
        GRAIN_CHECK,
        NotNull("customer_id"),
        Unique("customer_id"),
        NotNull("account_id"),
        Unique("account_id"),
        AcceptedValues("account_type", ACCOUNT_TYPES),
        AcceptedValues("risk_tolerance", RISK_TIERS),
        AcceptedValues("loan_status", LOAN_STATUSES),
        AcceptedRange("balance", low=0),
        AcceptedRange("deposits", low=0),
        AcceptedRange("withdrawals", low=0),
        AcceptedRange("transfers", low=0),
        AcceptedRange("international_transfers", low=0),
        AcceptedRange("investments", low=0),
        NotNull("loan_amount"),
        AcceptedRange("loan_amount", low=Decimal("0.0000001")),
        NotNull("interest_rate"),
        AcceptedRange("interest_rate", low=0, high=1),
    ),
    "dim_customer": (NotNull("customer_id"), Unique("customer_id")),
    "dim_account": (NotNull("account_id"), Unique("account_id")),
    "account_snapshot": (
        GRAIN_CHECK,
        NotNull("customer_id"),
        Relationship("customer_id", "dim_customer", "customer_id"),
        NotNull("account_id"),
        Relationship("account_id", "dim_account", "account_id"),
    ),
    "account_metrics": (
        GRAIN_CHECK,
        NotNull("customer_id"),
        NotNull("account_id"),
        NotNull("loan_to_income"),
        NotNull("investment_to_balance"),
    ),
    "portfolio_by_risk": (NotNull("risk_tolerance"),),
    "leverage_by_risk": (NotNull("risk_tolerance"),),
    "balance_deciles": (NotNull("balance_decile"),),
    "wealth_concentration": (NotNull("total_balance"), NotNull("top_10_share")),
}


def get_declared_checks(model_name: str, check_type: type[Kind]) -> list[Kind]:
    """Return the checks of the given type that are declared on a model."""
    return [
        check for check in MODEL_CHECKS[model_name] if isinstance(check, check_type)
    ]
