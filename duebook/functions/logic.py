"""Helpers for combining boolean column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR, using SQL three-valued logic."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND, using SQL three-valued logic."""
    return reduce(operator.and_, conditions)


def all_not_null(*column_names: str) -> Column:
    """Return whether all the columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(isnotnull(name) for name in column_names)
