"""Helpers for combining boolean column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false for empty input."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true for empty input."""
    return reduce(operator.and_, conditions, F.lit(True))


def is_true(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if all the given columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in columns)


def first_matching_label(
    cases: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default` if none match."""
    labels = [F.when(condition, label) for label, condition in cases.items()]
    return F.coalesce(*labels, F.lit(default))
