"""Skew detection: find the groups that are too large for one task.

A table is modelled as a few slices per shuffle partition. A fixed-size sample identifies the groups
that span more than one slice, and where to split them. The sample only affects how work is
distributed, never the results.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, when

from formloom.functions.cells import quoted
from formloom.operators import sizes

SLICES_PER_PARTITION = 4
MAX_SLICES = 20_000
MIN_SLICE_ROWS = 128
SAMPLES_PER_SLICE = 16
HOT_GROUP_SAMPLES = 2 * SAMPLES_PER_SLICE


def slice_count(spark: SparkSession) -> int:
    return min(
        SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_SLICES,
    )


def bounded_sample(df: DataFrame) -> DataFrame:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice, regardless of table size."""
    rows_per_slice = max(
        sizes.row_count(df) / slice_count(df.sparkSession), MIN_SLICE_ROWS
    )
    return df.sample(fraction=SAMPLES_PER_SLICE / rows_per_slice, seed=0)


def key_hash_sql(keys: Sequence[str]) -> str:
    """Return SQL that hashes the key columns."""
    return f"xxhash64({', '.join(map(quoted, keys)) or 0})"


def key_hash_in(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    return expr(
        f"{key_hash_sql(keys)} IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def salts_per_key(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of salts for each row's key, or None if ``df`` has no hot keys.

    A hot key fills at least two slices and gets roughly one salt per slice; other keys get 1. There is
    at most one hot key for every two slices, which bounds the rows collected to the driver, and their
    salts total at most twice the slice count.
    """
    if sizes.fits_one_task(df):
        return None
    counts = bounded_sample(df).groupBy(expr(key_hash_sql(keys))).count()
    hashes_by_salt_count = defaultdict(list)
    for hot_hash, sample_count in counts.filter(
        f"count >= {HOT_GROUP_SAMPLES}"
    ).collect():
        hashes_by_salt_count[
            2 ** math.ceil(math.log2(sample_count / SAMPLES_PER_SLICE))
        ].append(hot_hash)
    branches = [
        when(key_hash_in(keys, hashes), num_salts)
        for num_salts, hashes in hashes_by_salt_count.items()
    ]
    return coalesce(*branches, lit(1)) if branches else None
