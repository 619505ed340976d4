"""Helpers for defining and selecting form fields."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

# Codes that the data capture system uses in every form.
UNVERIFIED, COMPLETE = 1, 2
UNKNOWN, OTHER = 98, 99

BASELINE_EVENT = "basic_arm_1"
VISITS_EVENT = "visits_arm_1"
SAMPLES_EVENT = "samples_analytics_arm_1"

Fields = Mapping[str, Column | int | str | date | None]
"""Ordered mapping of field names to values. A literal is a constant; None marks a field with no source."""


def blank_fields(names: str) -> dict[str, None]:
    """Map space-separated field names to None, leaving them for manual entry by the study team."""
    return dict.fromkeys(names.split())


def passthrough_fields(**sources: str) -> dict[str, Column]:
    """Map each field to its source column, unchanged."""
    return {field: expr(source) for field, source in sources.items()}


def select_fields(
    df: DataFrame, fields: Fields, keep: tuple[str, ...] = ("record_id",)
) -> DataFrame:
    """Select the ``keep`` columns from ``df``, followed by ``fields``."""
    null_string = expr("CAST(NULL AS STRING)")
    columns = {
        name: null_string if value is None else lit(value)
        for name, value in fields.items()
    }
    return df.select(*keep, *columns.values()).toDF(*keep, *columns)


def get_non_constant_fields(fields: Fields) -> dict[str, Column]:
    """Return the fields defined by column expressions. Only these need to be materialized or shuffled."""
    return {name: value for name, value in fields.items() if isinstance(value, Column)}


def restore_constant_fields(fields: Fields, present: Column | None = None) -> Fields:
    """Rebuild the full field mapping for a DataFrame that already contains the non-constant fields.

    If ``present`` is given, constants are set only on rows where it is true and are null elsewhere.
    """

    def resolve_field(
        name: str, value: Column | int | str | date | None
    ) -> Column | int | str | date | None:
        if isinstance(value, Column):
            return col(name)
        return value if value is None or present is None else when(present, value)

    return {name: resolve_field(name, value) for name, value in fields.items()}
