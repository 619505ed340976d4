"""Find the exact top-k words per language without shuffling a count for every word in the corpus.

A sample is used only to choose which words to count individually. All other words are counted in a few hash buckets,
and a bucket's total is an upper bound on the count of any word in it. If that bound reaches the top-k threshold, the
bucket's words are also counted individually, so a poor sample costs a second pass but never changes the result.
See Fang et al., "Computing iceberg queries efficiently".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from formloom.operators.joins import lookup_join
from formloom.storage import materialize, materialize_with_metric

# For rank limits up to this value, Spark applies the limit within each partition before shuffling by language.
N_TRACKED_WORDS = 1000
N_BUCKETS = 1024

_UNTRACKED_WORD = ""


def top_words_by_count(counts: DataFrame, top_k: int, pattern: str = "") -> DataFrame:
    """Return the ``top_k`` words per ``lang`` by ``count`` that match ``pattern``, with their rank in ``place``."""
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    # Referencing the count prevents predicate pushdown, which would run the regex on every occurrence of a word.
    matching = counts.filter(when(col("count") > 0, col("word").rlike(pattern)))
    return matching.select("lang", "word", "count", rank.alias("place")).filter(
        col("place") <= top_k
    )


def most_frequent_words(
    occurrences: DataFrame,
    sample: DataFrame,
    top_k: int,
    pattern: str = "",
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Compute ``top_words_by_count`` from one row per word occurrence.

    In ``occurrences``, ``lang`` and ``word`` must be non-null and ``word`` must be non-empty. ``sample`` has the same
    columns and may contain any rows. Ties are broken by code point order.
    """
    candidates = top_words_by_count(
        sample.groupBy("lang", "word").count(), N_TRACKED_WORDS
    ).orderBy("place", desc("count"))
    tracked_hashes = {
        row[0]
        for row in candidates.limit(N_TRACKED_WORDS).select(xxhash64("word")).collect()
    }
    is_tracked = (
        expr(f"hash IN ({', '.join(f'{h}L' for h in tracked_hashes)})")
        if tracked_hashes
        else lit(False)
    )
    hashed = occurrences.withColumn("hash", xxhash64("word")).withColumn(
        "bucket", pmod("hash", lit(n_buckets))
    )
    word_key = when(is_tracked, col("word")).otherwise(_UNTRACKED_WORD).alias("word")
    counts = materialize(
        hashed.groupBy("lang", "bucket", word_key).count(), "word-tallies"
    )
    top_words = top_words_by_count(
        counts.filter(col("word") != _UNTRACKED_WORD), top_k, pattern
    )

    thresholds = top_words.filter(col("place") == top_k).selectExpr(
        "lang", "count AS to_beat"
    )
    buckets = counts.filter(col("word") == _UNTRACKED_WORD).join(
        thresholds, "lang", "left"
    )
    heavy_buckets = buckets.filter("count >= coalesce(to_beat, 0)").select(
        "lang", "bucket"
    )
    heavy_buckets, n_heavy_buckets = materialize_with_metric(
        heavy_buckets, "heavy-buckets", count("*")
    )
    if not n_heavy_buckets:
        return top_words
    untracked = lookup_join(
        hashed.filter(~is_tracked),
        heavy_buckets,
        ["lang", "bucket"],
        "semi",
        spread_by=["word"],
    )
    return top_words_by_count(
        top_words.drop("place").union(untracked.groupBy("lang", "word").count()),
        top_k,
        pattern,
    )
