"""Skew-tolerant ranking within groups of any size, including groups with duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    monotonically_increasing_id,
    row_number,
    struct,
)

from formloom.llm.columns import seeded_fraction
from formloom.operators import skew
from formloom.operators.joins import lookup_join
from formloom.operators.ordered import number_rows
from formloom.storage import materialize


def with_row_numbers(df: DataFrame, label: str) -> DataFrame:
    """Add a unique ``row_no``. The values depend on row order, so the result is materialized to keep them stable."""
    return materialize(df.withColumn("row_no", monotonically_increasing_id()), label)


def rank_shuffled(
    df: DataFrame, group_cols: Sequence[str], key_cols: Sequence[str], seed: int
) -> DataFrame:
    """Apply ``rank_by_fraction`` in a seeded random order of ``key_cols``. Rows with equal keys get consecutive ranks.

    Such rows would fall into the same bucket. If there are too many for one task, the same ordering is
    range-partitioned on sampled boundaries instead, at the cost of materializing the rows.
    """
    fraction = seeded_fraction(seed, *key_cols)
    if skew.salts_per_key(df, [*group_cols, *key_cols]) is None:
        return rank_by_fraction(df, group_cols, fraction, key_cols)
    materialized = with_row_numbers(df.withColumn("_fraction", fraction), "tied-rows")
    numbered = number_rows(
        materialized, "_place", ["_fraction", *key_cols, "row_no"], group_cols
    )
    group_counts = materialized.groupBy(*group_cols).agg(count("*").alias("group_rows"))
    joined = lookup_join(
        numbered, group_counts, group_cols, spread_by=["row_no"], nulls_match=True
    )
    return joined.select(*df.columns, (col("_place") - 1).alias("rank"), "group_rows")


def rank_by_fraction(
    df: DataFrame,
    group_cols: Sequence[str],
    fraction: Column,
    tiebreak_cols: Sequence[str],
) -> DataFrame:
    """Add ``rank``, each row's 0-based position in its group ordered by ``fraction``, and ``group_rows``.

    ``fraction`` must be deterministic and uniformly distributed over [0, 1). Equal-width buckets over that range then
    split even the largest group without sampling: each bucket is ranked with a regular window and offset by the row
    counts of the preceding buckets. Null keys form their own group. ``df`` is shuffled once, and the source columns of
    ``group_cols`` and ``fraction`` are scanned a second time.
    """
    bucket = struct(
        *group_cols, floor(fraction * skew.slice_count(df.sparkSession)).alias("_part")
    )
    bucketed = df.withColumns({"_fraction": fraction, "_cell": bucket})
    group_window = Window.partitionBy(*(f"_cell.{name}" for name in group_cols))
    bucket_counts = bucketed.groupBy("_cell").count()
    bucket_offsets = bucket_counts.select(
        "_cell",
        (F.sum("count").over(group_window.orderBy("_cell._part")) - col("count")).alias(
            "_earlier"
        ),
        F.sum("count").over(group_window).alias("group_rows"),
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("_cell").orderBy("_fraction", *tiebreak_cols)
    )
    ranked = bucketed.join(bucket_offsets, "_cell").withColumn(
        "rank", col("_earlier") + rank_in_bucket - 1
    )
    return ranked.select(*df.columns, "rank", "group_rows")
