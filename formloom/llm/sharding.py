"""Sharding by proportional stratified interleaving.

Each source is shuffled by a seeded hash, and its rows are spaced evenly over [0, 1). In that order, any contiguous
range of the corpus contains the sources in their overall proportions. Splitting it into equal-sized ranges therefore
yields shards that each match the source mixture throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from formloom.llm.columns import isolate_input_columns, seeded_fraction
from formloom.llm.ranks import rank_by_fraction, rank_shuffled
from formloom.storage import Folder


@isolate_input_columns("doc_id", "source")
def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``shard`` number and ``slot``, the row's zero-based, contiguous position within its shard.

    Shard sizes differ by at most one row, so some shards are empty if there are fewer rows than shards. The result
    depends only on the ids, the sources and the ``seed``. A null source is treated as its own source. Rows of a source
    with duplicate or null ids each get a distinct position, but their relative order is unspecified.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    shuffled_df = rank_shuffled(docs, ["source"], ["doc_id"], seed)
    # Give each source its own seeded offset; otherwise all single-row sources would cluster at the midpoint.
    fractional_rank = (col("rank") + seeded_fraction(seed, "source")) / col(
        "group_rows"
    )
    ranked_df = shuffled_df.select(
        *docs.columns, fractional_rank.alias("fractional_rank")
    )
    interleaved_df = rank_by_fraction(ranked_df, [], col("fractional_rank"), ["source"])
    sharded_df = interleaved_df.withColumn(
        "shard", expr(f"int(rank * {n_shards} DIV group_rows)")
    )
    shard_start_rank = f"(shard * group_rows + {n_shards - 1}) DIV {n_shards}"
    return sharded_df.select(
        *docs.columns, "shard", expr(f"rank - {shard_start_rank} AS slot")
    )


def write_shards(sharded_df: DataFrame, parent: Folder, name: str) -> None:
    """Publish the output of ``assign_shards`` as ``<name>/shard=<n>``. File name order matches slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    with parent.publish(name) as staging:
        sorted_df.write.partitionBy("shard").parquet(staging.path)
