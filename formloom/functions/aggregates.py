"""Aggregates over a patient's visits. All support map-side partial aggregation, so they tolerate skewed patient keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    expr,
    isnotnull,
    lit,
    max_by,
    unix_micros,
    when,
)

from formloom.functions.logic import as_column


def any_true(condition: Column | str) -> Column:
    """Return whether the condition is true for any row. An all-null group yields false rather than null."""
    return coalesce(bool_or(condition), lit(False))


def any_value_present(value: Column | str) -> Column:
    """Return whether any row has a non-null value."""
    return any_true(isnotnull(value))


def first_time_true(condition: Column, time_col: Column | str) -> Column:
    """Return the earliest time at which the condition is true."""
    return F.min(when(condition, as_column(time_col)))


def last_non_null(
    value: Column | str, time_col: Column | str, tiebreaker: Column | str
) -> Column:
    """Return the latest non-null value, ignoring rows with a null time. ``tiebreaker`` must be an integer column."""
    epoch_micros = unix_micros(as_column(time_col).cast("timestamp"))
    # Pack both into one fixed-width decimal to allow a hash aggregate; a struct would force a sort aggregate.
    sort_key = epoch_micros.cast("decimal(18, 0)") * expr(f"{2**64}BD") + as_column(
        tiebreaker
    )
    return max_by(value, when(isnotnull(value), sort_key))


def first_time_if_still_true(
    condition: Column, time_col: Column | str, tiebreaker: Column | str
) -> Column:
    """Return ``first_time_true`` if the condition's latest non-null value is true, otherwise null."""
    return when(
        last_non_null(condition, time_col, tiebreaker),
        first_time_true(condition, time_col),
    )
