"""Data quality check types. A check returns its violations and passes if there are none."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, expr, isnotnull, isnull, lit

from bookgauge.operators.counted import row_count
from bookgauge.operators.joins import skew_join

Models = Mapping[str, DataFrame]


class Check(ABC):
    """Base class for a check on a model's `column`, reported under `name`."""

    name: ClassVar[str]
    column: str

    @property
    def reads(self) -> tuple[str, ...]:
        """The model columns that the check requires."""
        return tuple(self.column.split(","))

    @abstractmethod
    def violations(self, df: DataFrame, models: Models | None = None) -> DataFrame:
        """Return the violations in plain or counted rows. `models` supplies referenced tables."""


class RowCheck(Check):
    """A check evaluated on each row independently, so multiple checks can share one scan."""

    @abstractmethod
    def offends(self) -> Column:
        """Return a predicate that is true for violating rows and false or null otherwise."""

    def violations(self, df: DataFrame, models: Models | None = None) -> DataFrame:
        return df.where(self.offends())


class KeyCheck(Check):
    """A check evaluated on value counts of `reads`, so multiple checks can share one shuffle."""

    @abstractmethod
    def counts_row(self) -> Column:
        """Return a predicate that selects the rows to include in the value counts."""

    @abstractmethod
    def failures(self) -> Column:
        """Return the failure count for one value, based on `n_records` and `is_in_parent`."""


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column has no nulls. Violations are rows."""

    name = "not_null"
    column: str

    def offends(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class AcceptedRange(RowCheck):
    """Check that values are within inclusive bounds, each optional. Violations are rows."""

    name = "accepted_range"
    column: str
    low: Decimal | int | None = None
    high: Decimal | int | None = None

    def offends(self) -> Column:
        value = col(self.column)
        return (value < lit(self.low)) | (value > lit(self.high))


@dataclass(frozen=True)
class ColumnsMatch(RowCheck):
    """Check that two columns are equal, using null-safe equality. Violations are rows."""

    name = "columns_match"
    column: str
    other: str

    @property
    def reads(self) -> tuple[str, ...]:
        return self.column, self.other

    def offends(self) -> Column:
        return ~equal_null(self.column, self.other)


@dataclass(frozen=True)
class AcceptedValues(RowCheck, KeyCheck):
    """Check that non-null values exactly match one of `values`. Violations are (value, n_records)."""

    name = "accepted_values"
    column: str
    values: tuple[str, ...]

    def offends(self) -> Column:
        return ~col(self.column).isin(*self.values)

    def counts_row(self) -> Column:
        return self.offends()

    def failures(self) -> Column:
        return lit(1)

    def violations(self, df: DataFrame, models: Models | None = None) -> DataFrame:
        invalid_groups = df.where(self.offends()).groupBy(
            col(self.column).alias("value")
        )
        return invalid_groups.agg(row_count(df).alias("n_records"))


@dataclass(frozen=True)
class UniqueCombination(KeyCheck):
    """Check that a composite key is unique (nulls are equal). Violations are (columns, n_records)."""

    name = "unique_combination"
    columns: tuple[str, ...]

    @property
    def column(self) -> str:
        return ",".join(self.columns)

    def counts_row(self) -> Column:
        return lit(True)

    def failures(self) -> Column:
        return expr("int(n_records > 1)")

    def violations(self, df: DataFrame, models: Models | None = None) -> DataFrame:
        counts_df = df.groupBy(*self.columns).agg(row_count(df).alias("n_records"))
        return counts_df.where("n_records > 1")


@dataclass(frozen=True)
class Unique(KeyCheck):
    """Check that non-null values are unique. Violations are (value, n_records)."""

    name = "unique"
    column: str

    def counts_row(self) -> Column:
        return isnotnull(self.column)

    def failures(self) -> Column:
        return expr("int(n_records > 1)")

    def violations(self, df: DataFrame, models: Models | None = None) -> DataFrame:
        non_null_df = df.where(isnotnull(self.column))
        return (
            UniqueCombination((self.column,))
            .violations(non_null_df)
            .toDF("value", "n_records")
        )


@dataclass(frozen=True)
class Relationship(KeyCheck):
    """Check that non-null foreign keys exist in `field` of model `parent`. Violations are rows."""

    name = "relationships"
    column: str
    parent: str
    field: str

    def counts_row(self) -> Column:
        return isnotnull(self.column)

    def failures(self) -> Column:
        return expr("if(is_in_parent, 0, n_records)")

    def violations(self, df: DataFrame, models: Models | None = None) -> DataFrame:
        parent_keys_df = (
            (models or {})[self.parent]
            .select(col(self.field).alias(self.column))
            .distinct()
        )
        return skew_join(
            df.where(isnotnull(self.column)), parent_keys_df, self.column, "left_anti"
        )
