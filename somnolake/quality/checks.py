"""The five check types. Checks are declarative; `suite` and `violations` execute them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """A constraint on one column of a model."""

    model: str
    column: str | None

    name: ClassVar[str]

    def evidence(self, today: date) -> Column:
        """Return the string value to group and count a row by, or null if the row cannot fail."""
        return F.col(self.column).cast("string")

    @staticmethod
    def failures(row_count: Column, has_parent: Column) -> Column:
        """Return the failure count for a group of rows with the same `evidence` value."""
        return row_count


@dataclass(frozen=True)
class NotNull(Check):
    """Values must be non-null. Each row with a null counts as one failure."""

    name = "not_null"

    def evidence(self, today: date) -> Column:
        return F.when(F.isnull(self.column), "")


@dataclass(frozen=True)
class Unique(Check):
    """Values must be unique. Each duplicated value counts as one failure; nulls pass."""

    name = "unique"

    @staticmethod
    def failures(row_count: Column, has_parent: Column) -> Column:
        return F.when(row_count > 1, 1)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Values must be in `values`. Each distinct invalid value counts as one failure; nulls pass."""

    values: tuple[str, ...]

    name = "accepted_values"

    def evidence(self, today: date) -> Column:
        value = F.col(self.column)
        return F.when(~value.isin(*self.values), value)

    @staticmethod
    def failures(row_count: Column, has_parent: Column) -> Column:
        return F.lit(1)


@dataclass(frozen=True)
class Relationship(Check):
    """Values must exist in the same column of `parent` (referential integrity).

    Each orphan row counts as one failure; nulls pass.
    """

    parent: str

    name = "relationships"

    @staticmethod
    def failures(row_count: Column, has_parent: Column) -> Column:
        return F.when(~has_parent, row_count)


@dataclass(frozen=True)
class BusinessRule(Check):
    """No row may match the predicate `broken_on(today)`. Each match counts as one failure."""

    title: str
    broken_on: Callable[[date], Column]

    @property
    def name(self) -> str:
        return self.title

    def evidence(self, today: date) -> Column:
        return F.when(self.broken_on(today), "")
