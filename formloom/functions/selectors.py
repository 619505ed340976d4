"""Select columns by name, position or type. Selectors inspect only the schema, never the data.

They compose with set operators: ``starts_with("data_") & ~named("data_sortida")``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, StructType


@dataclass(frozen=True)
class Selector:
    pick: Callable[[StructType], set[str]]

    def __call__(self, df: DataFrame) -> list[str]:
        """Return the selected column names in schema order."""
        selected_cols = self.pick(df.schema)
        return [name for name in df.columns if name in selected_cols]

    def __and__(self, other: Selector) -> Selector:
        return Selector(lambda schema: self.pick(schema) & other.pick(schema))

    def __or__(self, other: Selector) -> Selector:
        return Selector(lambda schema: self.pick(schema) | other.pick(schema))

    def __invert__(self) -> Selector:
        return Selector(lambda schema: set(schema.names) - self.pick(schema))


def named(*names: str) -> Selector:
    """Select columns by exact name. The selector raises ``KeyError`` if one is missing from the schema."""
    return Selector(lambda schema: {schema[name].name for name in names})


def matches(pattern: str) -> Selector:
    """Select columns whose name contains a regex match. Case-insensitive, like Spark's column resolution."""
    return Selector(
        lambda schema: {
            name for name in schema.names if re.search(pattern, name, re.IGNORECASE)
        }
    )


def starts_with(prefix: str) -> Selector:
    return matches(rf"\A{re.escape(prefix)}")


def ends_with(suffix: str) -> Selector:
    return matches(rf"{re.escape(suffix)}\Z")


def span(first: str, last: str) -> Selector:
    """Select the columns from ``first`` through ``last`` inclusive, by position."""
    return Selector(
        lambda schema: set(
            schema.names[schema.names.index(first) : schema.names.index(last) + 1]
        )
    )


def of_type(*types: type[DataType]) -> Selector:
    return Selector(
        lambda schema: {
            field.name for field in schema if isinstance(field.dataType, types)
        }
    )


def across(
    df: DataFrame, selector: Selector, transform: Callable[[str], Column]
) -> DataFrame:
    """Replace each selected column with ``transform(name)``, preserving column order."""
    return df.withColumns({name: transform(name) for name in selector(df)})
