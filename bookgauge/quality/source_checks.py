"""Run quality checks on the models derived from a source before any of them is published."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, col, isnull, lit

from bookgauge.functions.arithmetic import safe_divide
from bookgauge.operators.tables import append
from bookgauge.plans import star
from bookgauge.plans.large_customers import leverage_rows
from bookgauge.plans.models import Model, get_models_in_layers
from bookgauge.quality.checks import Check, NotNull, Relationship
from bookgauge.quality.report import check_models
from bookgauge.quality.rules import MODEL_CHECKS
from bookgauge.schema import ID_COLUMNS
from bookgauge.session import run_concurrently
from bookgauge.sources.scratch import materialize

SPINE_MODEL = "account_metrics"


@dataclass(frozen=True)
class _LoanToIncomeNotNull(NotNull):
    """`NotNull("loan_to_income")` evaluated on the ratio's operands to avoid join fan-out."""

    column: str = "loan_to_income"

    @property
    def reads(self) -> tuple[str, ...]:
        return "loan_amount", star.HAS_INCOME

    def offends(self) -> Column:
        return isnull("loan_amount") | ~col(star.HAS_INCOME)


def run_source_checks(
    source: DataFrame, checks: Mapping[str, Sequence[Check]] = MODEL_CHECKS
) -> DataFrame:
    """Run the checks on the models derived from `source` and return the quality report.

    The spine is built as counted rows, with exact values for only the columns its checks read. A
    customer's loans therefore fan out across its incomes only if a check needs the ratio's value.
    """
    staging = star.stage(source)
    star_schema = star.build_star_schema(staging)
    check_overrides = {NotNull("loan_to_income"): _LoanToIncomeNotNull()}
    spine_checks = [
        check_overrides.get(check, check) for check in checks.get(SPINE_MODEL, ())
    ]
    fk_checks = [
        check
        for model_checks in checks.values()
        for check in model_checks
        if isinstance(check, Relationship)
    ]
    spine_columns = [name for check in spine_checks for name in check.reads]
    spine_columns += [
        fk_check.field for fk_check in fk_checks if fk_check.parent == SPINE_MODEL
    ]

    def compute_model(model: Model) -> DataFrame:
        if model.name == SPINE_MODEL:
            return materialize(
                star_schema.counted(*dict.fromkeys([*ID_COLUMNS, *spine_columns]))
            )
        input_dfs = (
            leverage_rows(star_schema) if name == SPINE_MODEL else staging
            for name in model.inputs
        )
        return model.compute(*input_dfs)

    # The core models keep every staged row, so check them against staging to share its scans.
    models = {model.name: staging for model in get_models_in_layers("staging", "core")}
    required_model_names = {*checks, *(fk_check.parent for fk_check in fk_checks)}
    derived_models = [
        model
        for model in get_models_in_layers("intermediate", "kpis")
        if model.name in required_model_names
    ]
    derived_dfs = run_concurrently(
        source.sparkSession, [partial(compute_model, model) for model in derived_models]
    )
    models |= {model.name: df for model, df in zip(derived_models, derived_dfs)}
    return check_models(models, {**checks, SPINE_MODEL: spine_checks})


def get_spine_rows_with_nulls(
    star_schema: star.StarSchema, columns: Sequence[str]
) -> DataFrame:
    """Return the spine rows in which any of `columns` is null, without building the full join.

    Each null originates in exactly one of the fact, customer or account tables. The result is the
    union of three disjoint joins: invalid facts, valid facts with invalid customers, and valid
    facts and customers with invalid accounts.
    """
    null_conditions = [
        entry
        for column in columns
        if column not in ID_COLUMNS
        for entry in _get_null_conditions(column)
    ]
    tables = [star_schema.fact, star_schema.customers, star_schema.accounts]
    tasks = []
    for index, df in enumerate(tables):
        if conditions := [
            condition for operand, condition in null_conditions if operand in df.columns
        ]:
            is_invalid = array_contains(array(*conditions), True)
            join_inputs = [*tables[:index], df.where(is_invalid), *tables[index + 1 :]]
            tasks.append(partial(star.account_metrics, *join_inputs))
            tables[index] = df.where(~is_invalid)
    spine_dfs = run_concurrently(star_schema.fact.sparkSession, tasks)
    return (
        append(*spine_dfs)
        if spine_dfs
        else star.account_metrics(*(df.limit(0) for df in tables))
    )


def _get_null_conditions(column: str) -> list[tuple[str, Column]]:
    """Return a (staged column, condition) pair for each input that can make a spine column null."""
    if column in star.RATIOS:
        numerator, denominator = star.RATIOS[column]
        is_undefined = isnull(safe_divide(lit(1), denominator))
        return [(numerator, isnull(numerator)), (denominator, is_undefined)]
    return [(name, isnull(name)) for name in star.OPERANDS.get(column, [column])]
