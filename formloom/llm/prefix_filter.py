"""Exact prefix filtering: find candidate near duplicates in a group of texts from their rarest n-grams.

Each text's n-grams are sorted in one global order, by ascending frequency in the group. The overlap of two texts is at
most the length of either suffix starting at their first shared n-gram. That n-gram must therefore be in the prefix of
both, and the later it occurs, the smaller the other text must be. As a result, pages that share only boilerplate never
become candidates. See Xiao et al., "Efficient similarity joins for near duplicate detection".

Texts in a group share most of their n-grams, so they are processed in logical partitions (``part``) of bounded size.
Each n-gram is counted and looked up once per partition rather than once per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from formloom.llm.batches import to_list_array, ship_package, iter_batch_slices
from formloom.llm.minhash import SimilarityConfig, hash_ngram_sets
from formloom.operators.joins import lookup_join
from formloom.operators.rows import union_by_name
from formloom.storage import materialize

# Size filter: whether an entry could match any entry in a group summarised by ``SIZE_BOUND_AGGREGATES``.
CANDIDATE_CONDITION = "smallest <= reach AND size <= furthest"
SIZE_BOUND_AGGREGATES = ("min(size) AS smallest", "max(reach) AS furthest")

_ROUNDING_TOLERANCE = 1e-6
_TEXTS_PER_PARTITION = 256
_TEXT_FIELDS = {
    "vertex": pa.int64(),
    "bytes": pa.int32(),
    "grams": pa.list_(pa.int64()),
}
_PARTITION_SCHEMA = pa.schema(
    {"part": pa.int64(), **_TEXT_FIELDS, "bucket": pa.int64(), "uses": pa.int64()}
)


def build_prefix_buckets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build prefix index entries from ``vertex``, ``bytes`` and ``text`` so that any similar pair shares a ``bucket``.

    Each entry has ``size``, the text's n-gram count; ``reach``, the maximum size of a match whose first shared n-gram
    is this bucket; and ``home``, the bucket's minimum vertex. Entries that cannot have a match are dropped.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(i, _TEXTS_PER_PARTITION)
            for batch in batches
            for i in range(0, len(batch), _TEXTS_PER_PARTITION)
        ):
            for row_slice in iter_batch_slices(chunk["text"]):
                yield from _shingle_partition(chunk[row_slice], similarity.n)

    def extract_prefixes(partition: pa.Table) -> pa.Table:
        return _build_prefix_entries(partition, similarity.threshold)

    ship_package(docs.sparkSession)
    shingled = docs.select("vertex", "bytes", "text").mapInArrow(
        shingle_batches, from_arrow_schema(_PARTITION_SCHEMA)
    )
    shingled = materialize(shingled, "crowd-grams")
    ngram_sets = shingled.where("vertex IS NOT NULL").select("part", *_TEXT_FIELDS)
    partial_counts = shingled.where("vertex IS NULL").select("part", "bucket", "uses")
    global_counts = partial_counts.groupBy("bucket").agg(F.sum("uses").alias("count"))
    shared_ngrams = materialize(global_counts.where("count > 1"), "recurring-grams")
    partition_rows = union_by_name(
        [
            ngram_sets,
            lookup_join(
                partial_counts.drop("uses"),
                shared_ngrams,
                ["bucket"],
                "inner",
                spread_by=["part"],
            ),
        ]
    )
    schema = "vertex LONG, bytes INT, bucket LONG, size INT, reach LONG"
    entries = materialize(
        partition_rows.groupBy("part").applyInArrow(extract_prefixes, schema),
        "prefixes",
    )

    bucket_stats = entries.groupBy("bucket").agg(
        *map(
            expr, ("min(vertex) AS home", "count(*) AS members", *SIZE_BOUND_AGGREGATES)
        )
    )
    candidates = lookup_join(
        entries,
        bucket_stats.where("members > 1"),
        ["bucket"],
        "inner",
        spread_by=["vertex"],
    )
    return candidates.where(CANDIDATE_CONDITION).select(*entries.columns, "home")


def _shingle_partition(partition: pa.RecordBatch, n: int) -> Iterator[pa.RecordBatch]:
    """Yield one row per text with its n-grams, and one row per distinct n-gram with its count in the partition."""
    ngram_sets = hash_ngram_sets(partition["text"], n)
    ngrams = np.concatenate(ngram_sets).view(np.int64)
    text_columns = {
        "vertex": partition["vertex"],
        "bytes": partition["bytes"],
        "grams": to_list_array(ngrams, np.array([*map(len, ngram_sets)])),
    }
    distinct_ngrams, counts = np.unique(ngrams, return_counts=True)
    for data_columns, n_rows in (text_columns, len(partition)), (
        {"bucket": distinct_ngrams, "uses": counts},
        len(distinct_ngrams),
    ):
        batch_columns = data_columns | {
            "part": pa.repeat(partition["vertex"][0], n_rows)
        }
        yield pa.record_batch(
            [
                batch_columns.get(field.name, pa.nulls(n_rows, field.type))
                for field in _PARTITION_SCHEMA
            ],
            _PARTITION_SCHEMA,
        )


def _build_prefix_entries(partition: pa.Table, threshold: float) -> pa.Table:
    """Build the prefix entries for a partition's texts, given the global ``count`` of each of their shared n-grams."""
    texts, ngram_counts = (
        partition.filter(partition[name].is_valid()) for name in ("vertex", "count")
    )
    ngrams_by_frequency = ngram_counts.sort_by(
        [("count", "descending"), ("bucket", "descending")]
    )["bucket"].combine_chunks()
    ngrams = texts["grams"].combine_chunks()
    shared_ngrams = pa.table(
        {
            "text": pc.list_parent_indices(ngrams),
            "rank": pc.index_in(ngrams.flatten(), ngrams_by_frequency),
        }
    )
    shared_ngrams = shared_ngrams.drop_null().sort_by(
        [("text", "ascending"), ("rank", "ascending")]
    )

    # Sorted most frequent first, an n-gram's 1-based position in its text is its suffix length in rarest-first order.
    text_idx = shared_ngrams["text"].to_numpy()
    suffix_length = np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx) + 1
    size = pc.list_value_length(ngrams).to_numpy()[text_idx]
    entries = {
        "vertex": texts["vertex"].take(text_idx),
        "bytes": texts["bytes"].take(text_idx),
        "bucket": ngrams_by_frequency.take(shared_ngrams["rank"]),
        "size": size,
        "reach": np.floor(
            suffix_length * (1 + 1 / threshold) - size + _ROUNDING_TOLERANCE
        ).astype(np.int64),
    }
    return pa.table(entries).filter(
        suffix_length >= size * threshold - _ROUNDING_TOLERANCE
    )
