"""Per-group minimums, computed with an aggregation and a lookup join so that they scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from formloom.operators.joins import lookup_join


def with_group_min(
    df: DataFrame,
    column: str,
    output_col: str,
    by: Sequence[str],
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, the minimum non-null value of ``column`` in the row's group. Null keys form their own group."""
    min_df = df.groupBy(*by).agg(F.min(column).alias(output_col))
    return lookup_join(df, min_df, by, spread_by=spread_by, nulls_match=True).select(
        *df.columns, output_col
    )


def filter_to_group_min(
    df: DataFrame, column: str, by: Sequence[str], *, spread_by: Sequence[str]
) -> DataFrame:
    """Return the rows where ``column`` equals its group's minimum, including ties. Rows with a null value are dropped."""
    with_min_df = with_group_min(df, column, "_least", by, spread_by=spread_by)
    return with_min_df.filter(col(column) == col("_least")).drop("_least")
