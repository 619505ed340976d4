"""Exact deduplication with separate handling of heavy hitters to avoid skew.

A Misra-Gries summary finds candidate high-frequency digests. Exact counts verify them and select the row to keep
for each. The result is broadcast so their duplicates can be dropped without a shuffle. The remaining rows have no
group much larger than an evenly sized partition, and are shuffled by digest.

Texts are duplicates if they are identical, with null treated as an empty string. Each group keeps the row with the
largest ``doc_id``, with null ids ranked lowest. Exactly one row is kept, even if that row is itself repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    inline,
    isnotnull,
    lit,
    lower,
    max_by,
    pmod,
    row_number,
    sha2,
    unhex,
    xxhash64,
)

from formloom.llm import columns
from formloom.llm.bloom import BloomFilter
from formloom.llm.ranks import with_row_numbers
from formloom.operators import skew
from formloom.storage import materialize

SUMMARIES = 64
MIN_COUNTERS = 64

_COUNTERS_PER_SLICE = 8


@columns.isolate_input_columns("doc_id", "text")
def find_copies(docs: DataFrame) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    The texts are read once and never shuffled.
    """
    digests = _compute_digests(docs)
    joined = digests.join(broadcast(find_heavy_hitters(digests)), "digest", "left")
    digest_window = Window.partitionBy("digest")
    regular_rows = joined.filter("group_size IS NULL").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": count("*").over(digest_window),
            "kept": _rank_in_group() == 1,
        }
    )
    heavy_hitter_rows = joined.filter("group_size IS NOT NULL").withColumn(
        "kept", expr("row_no = keep_row")
    )
    flagged = heavy_hitter_rows.unionByName(regular_rows)
    return flagged.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


@columns.isolate_input_columns("doc_id", "text")
def drop_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text and return the retained rows unchanged.

    Duplicates are detected from the digests alone. Only rows that match a Bloom filter of the duplicate digests are
    shuffled, so most unique texts avoid the shuffle.
    """
    digests = _compute_digests(docs)
    duplicate_digests = materialize(
        digests.groupBy("digest").count().filter("count > 1").drop("count"),
        "repeated-digests",
    )
    joined = docs.withColumn("digest", _text_digest()).join(
        broadcast(find_heavy_hitters(digests)), "digest", "left"
    )
    probed = BloomFilter.of(duplicate_digests).probe(
        joined.filter(~_is_superseded()), "suspect"
    )
    deduplicated = (
        probed.filter("suspect")
        .withColumn("place", _rank_in_group())
        .filter("place = 1")
    )
    return (
        probed.filter("NOT suspect")
        .select(*docs.columns)
        .union(deduplicated.select(*docs.columns))
    )


def find_heavy_hitters(digests: DataFrame) -> DataFrame:
    """Return the ``digest``, ``keep_id`` and exact ``group_size`` of every group too large for one task.

    Some smaller groups may also be included. ``keep_row`` is the ``row_no`` of the row to keep, which identifies it
    even if all ids in the group are equal or null.

    ``approx_top_k`` is the mergeable Misra-Gries summary of Anderson et al., "A high-performance algorithm for
    identifying frequent items in data streams". One summary is built per hash bucket, so no single task merges
    them all. Each returns at most one digest per counter, which bounds the result at 160,000 rows.
    """
    n_counters = max(
        _COUNTERS_PER_SLICE * skew.slice_count(digests.sparkSession) // SUMMARIES,
        MIN_COUNTERS,
    )
    hashed = digests.withColumn("item", xxhash64("digest"))
    summaries = hashed.groupBy(pmod("item", lit(SUMMARIES))).agg(
        expr(f"approx_top_k(item, {n_counters}, {n_counters}) AS frequent")
    )
    candidates = summaries.select(inline("frequent")).filter("count > 1").select("item")
    candidates_by_digest = hashed.join(broadcast(candidates), "item", "semi").groupBy(
        "digest"
    )
    keep_row = coalesce(max_by("row_no", "doc_id"), F.max("row_no")).alias("keep_row")
    groups = candidates_by_digest.agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size"), keep_row
    )
    return materialize(groups.filter("group_size > 1"), "heavy-groups")


def _text_digest() -> Column:
    return unhex(sha2(columns.text(), 256))


def _compute_digests(docs: DataFrame) -> DataFrame:
    return with_row_numbers(
        docs.select("doc_id", _text_digest().alias("digest")), "digests"
    )


def _is_superseded() -> Column:
    return isnotnull("group_size") & ~col("doc_id").eqNullSafe(col("keep_id"))


def _rank_in_group() -> Column:
    return row_number().over(
        Window.partitionBy("digest").orderBy(desc_nulls_last("doc_id"))
    )
