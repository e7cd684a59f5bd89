"""Schemas and column definitions for the input tables."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"
RATE_TYPE = "decimal(9,6)"


class SourceColumn(NamedTuple):
    """A column of the flat extract: its CSV header, normalized name and SQL type."""

    header: str
    name: str
    sql_type: str


# The 34 columns of the extract, grouped by CSV header prefix.
SOURCE_COLUMNS = (
    SourceColumn("Transaction Description", "transaction_description", "string"),
    SourceColumn("Customer Profile.customer_id", "customer_id", "bigint"),
    SourceColumn("Customer Profile.age", "age", "int"),
    SourceColumn("Customer Profile.occupation", "occupation", "string"),
    SourceColumn("Customer Profile.risk_tolerance", "risk_tolerance", "string"),
    SourceColumn("Customer Profile.investment_goals", "investment_goals", "string"),
    SourceColumn("Customer Profile.education_level", "education_level", "string"),
    SourceColumn("Customer Profile.marital_status", "marital_status", "string"),
    SourceColumn("Customer Profile.dependents", "dependents", "int"),
    SourceColumn("Customer Profile.region", "region", "string"),
    SourceColumn("Customer Profile.financial_history", "financial_history", "string"),
    SourceColumn("Customer Profile.sector", "sector", "string"),
    SourceColumn("Customer Profile.income_level", "income_level", MONEY_TYPE),
    SourceColumn("Customer Profile.employment_history", "employment_history", "string"),
    SourceColumn("Customer Profile.address", "address", "string"),
    SourceColumn("Account Activity.customer_id", "activity_customer_id", "bigint"),
    SourceColumn("Account Activity.account_id", "account_id", "bigint"),
    SourceColumn("Account Activity.balance", "balance", MONEY_TYPE),
    SourceColumn("Account Activity.deposits", "deposits", MONEY_TYPE),
    SourceColumn("Account Activity.withdrawals", "withdrawals", MONEY_TYPE),
    SourceColumn("Account Activity.transfers", "transfers", MONEY_TYPE),
    SourceColumn(
        "Account Activity.international_transfers",
        "international_transfers",
        MONEY_TYPE,
    ),
    SourceColumn("Account Activity.investments", "investments", MONEY_TYPE),
    SourceColumn("Account Activity.account_type", "account_type", "string"),
    SourceColumn(
        "Account Activity.transaction_threshold", "transaction_threshold", MONEY_TYPE
    ),
    SourceColumn("Loan Application Summary.loan_amount", "loan_amount", MONEY_TYPE),
    SourceColumn("Loan Application Summary.loan_purpose", "loan_purpose", "string"),
    SourceColumn(
        "Loan Application Summary.employment_status", "employment_status", "string"
    ),
    SourceColumn("Loan Application Summary.loan_term", "loan_term", "int"),
    SourceColumn("Loan Application Summary.interest_rate", "interest_rate", RATE_TYPE),
    SourceColumn("Loan Application Summary.loan_status", "loan_status", "string"),
    SourceColumn("Time Series Data.dates", "ts_dates", "string"),
    SourceColumn("Time Series Data.transactions", "ts_transactions", "string"),
    SourceColumn("Time Series Data.repayments", "ts_repayments", "string"),
)
COLUMN_TYPES = {column.name: column.sql_type for column in SOURCE_COLUMNS}

# Accepted values for the three categorical columns. Risk tiers are ordered from low to high.
RISK_TIERS = ("Low", "Medium", "High")
ACCOUNT_TYPES = ("checking", "savings", "credit", "investment")
LOAN_STATUSES = ("approved", "pending", "rejected")

# SQL predicate for a plausible customer age.
ADULT_AGE_CONDITION = "age BETWEEN 18 AND 120"

ID_COLUMNS = ("customer_id", "account_id")


class DashboardFilter(NamedTuple):
    """A dashboard filter: its column, array column in saved selections, label and CLI option."""

    column: str
    list_column: str
    label: str
    option: str


# To add a filter on a column of the star schema, add an entry here.
FILTERS = (
    DashboardFilter("risk_tolerance", "risk_tolerances", "Risk appetite", "--risk"),
    DashboardFilter("region", "regions", "Region", "--region"),
    DashboardFilter("account_type", "account_types", "Product", "--product"),
)

# Dimension columns used to slice the portfolio. Each combination of their values is a segment.
DIMENSIONS = tuple(spec.column for spec in FILTERS)

# Columns overwritten by an account update.
ACCOUNT_ATTRIBUTE_COLUMNS = ("risk_tolerance", "region", "account_type")
ACCOUNT_STATE_COLUMNS = (
    *ACCOUNT_ATTRIBUTE_COLUMNS,
    "balance",
    "deposits",
    "withdrawals",
    "investments",
    "loan_amount",
    "interest_rate",
    "income_level",
)

# Account state and dimension columns included in the spine.
SPINE_COLUMNS = tuple(dict.fromkeys([*ACCOUNT_STATE_COLUMNS, *DIMENSIONS]))


def build_schema_ddl(column_names: Iterable[str]) -> str:
    """Return the DDL schema string for the given extract columns."""
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in column_names)


EXTRACT_SCHEMA = build_schema_ddl(COLUMN_TYPES)
UPDATE_SCHEMA = (
    "update_id bigint, account_id bigint, change_type string, changed_at timestamp_ntz, "
    f"received_at timestamp_ntz, customer_id bigint, {build_schema_ddl(ACCOUNT_STATE_COLUMNS)}"
)
POSTING_SCHEMA = (
    "posting_id bigint, account_id bigint, posted_at timestamp_ntz, received_at timestamp_ntz, "
    f"kind string, amount {MONEY_TYPE}, transaction_description string"
)
SELECTION_SCHEMA = "selection_id bigint, selection_name string, " + ", ".join(
    f"{spec.list_column} array<string>" for spec in FILTERS
)

TABLE_SCHEMAS = {
    "account_extract": EXTRACT_SCHEMA,
    "csv_records": "record_id bigint, file_name string, csv_text string",
    "saved_selections": SELECTION_SCHEMA,
    "lookup_requests": "request_id bigint, account_id bigint",
    "account_updates": UPDATE_SCHEMA,
    "account_postings": POSTING_SCHEMA,
}
