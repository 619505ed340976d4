"""Conditional and encoding expressions with explicit null handling.

Forms distinguish "no" from "unknown". SQL's ``IF`` and ``otherwise`` silently treat a null
condition as false, so these helpers make the choice explicit.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    isnotnull,
    isnull,
    lit,
    try_element_at,
    when,
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def encode_boolean(
    condition: Column | str, yes: Any = 1, no: Any = 0, unknown: Any = None
) -> Column:
    """Map true, false and null to ``yes``, ``no`` and ``unknown`` respectively."""
    condition = as_column(condition)
    return when(condition, yes).when(isnull(condition), unknown).otherwise(no)


def to_checkbox(condition: Column | str) -> Column:
    """Encode a condition as a checkbox value: 1 if true, 0 if false or null."""
    return when(as_column(condition), 1).otherwise(0)


def any_not_null(columns: Iterable[Column | str]) -> Column:
    """Return whether at least one of the columns is non-null."""
    return reduce(operator.or_, map(isnotnull, columns))


def all_not_null(columns: Iterable[Column | str]) -> Column:
    """Return whether all of the columns are non-null."""
    return reduce(operator.and_, map(isnotnull, columns))


def null_safe_isin(value: Column | str, options: Iterable[Any]) -> Column:
    """Like ``isin``, but return false for null, so that a negated filter keeps null rows."""
    return coalesce(as_column(value).isin(*options), lit(False))


def nullify_tokens(value: Column | str, *tokens: str) -> Column:
    """Replace the given missing-value tokens with null."""
    value = as_column(value)
    return when(~value.isin(*tokens), value)


def total(columns: Iterable[Column | str]) -> Column:
    """Sum the columns row-wise; the result is null if any of them is null."""
    return reduce(operator.add, map(as_column, columns))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions in each row; the result is null if any of them is null."""
    return total(condition.cast("int") for condition in conditions)


def recode(
    value: Column | str, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map labels to codes using a small literal map; return ``default`` for unmapped labels and null."""
    lookup_map = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return coalesce(try_element_at(lookup_map, as_column(value)), lit(default))


def bucketize(
    value: Column | str, codes_by_upper_bound: Mapping[float, int], overflow_code: int
) -> Column:
    """Return the code of the smallest upper bound greater than the value, else ``overflow_code``. Nulls stay null."""
    value = as_column(value)
    result = when(isnull(value), None)
    for upper_bound, code in sorted(codes_by_upper_bound.items()):
        result = result.when(value < upper_bound, code)
    return result.otherwise(overflow_code)
