"""Row filters and unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when

from formloom.functions.logic import all_not_null


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter ``df`` without predicate pushdown, for conditions on columns parsed from text.

    Spark pushes a filter below a projection by inlining the projection's expressions, so every cell
    would be parsed several times, and no file format could use the resulting predicate anyway.
    The optimizer does not push down a generator that yields zero or one row.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def drop_incomplete_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the parsed ``columns``."""
    return filter_without_pushdown(df, all_not_null(columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Apply ``union_by_name``, prepending ``label_column`` with the name of each row's source DataFrame."""
    return union_by_name(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
