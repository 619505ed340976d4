"""Exact BM25 search over an index of hashed max-sketches.

The index has one row per document and is never shuffled. There are no posting lists, so a term that occurs in every
document does not create a hot key. Queries are broadcast in bounded-size blocks. Each task uses the sketches to find
its local top-k documents (see ``max_sketch``), and only those are shuffled.

Scores are integers, so they don't depend on summation order. Terms are compared as 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc,
    explode,
    expr,
    floor,
    inline,
    ln,
    row_number,
    size,
)

from formloom.llm.batches import (
    apply_text_udf,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
)
from formloom.llm.columns import select_case_sensitive
from formloom.llm.max_sketch import (
    CELLS_PER_TERM,
    MAX_IMPACT,
    DocumentBatch,
    QueryBlock,
    top_k_documents,
    build_sketches,
)
from formloom.llm.terms import count_terms, extract_terms
from formloom.operators import sizes
from formloom.operators.ordered import number_rows
from formloom.operators.rows import union_by_name
from formloom.storage import materialize

BLOCK_QUERIES = 1024
BLOCK_TERMS = 1 << 18

_BATCH_ROWS = 2048
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: ``k1`` (in tenths) controls term frequency saturation, ``b`` (in percent) length normalization."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(f"{self} is out of range")

    def norms(self, lengths: np.ndarray, n_docs: int, total_length: int) -> np.ndarray:
        """Return each document's length normalization factor, ``1 - b + b * length / avg_length``, in percent."""
        relative_lengths = [
            self.b_percent * length * n_docs // max(total_length, 1)
            for length in lengths.tolist()
        ]
        return 100 - self.b_percent + np.array(relative_lengths, np.int64)

    def impacts(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return ``count / (count + k1 * norm)`` in millionths, rounded down."""
        return 1000 * MAX_IMPACT * counts // (1000 * counts + self.k1_tenths * norms)


@dataclass(frozen=True)
class SearchIndex:
    """A BM25 index of the ``n_docs`` documents that have at least one term.

    ``rows`` has ``doc_id``, ``terms``, ``impacts`` and ``sketch`` for each of them.
    """

    rows: DataFrame
    n_docs: int


def build_index(
    docs: DataFrame,
    scoring: Bm25 = Bm25(),
    cells_per_term: float = CELLS_PER_TERM,
    path: str | None = None,
) -> SearchIndex:
    """Index the full text of every document. Texts are scanned twice and never shuffled.

    The index is written to ``path``, which must not exist yet, and can be loaded with ``open_index``. Without a path,
    it is stored in the shared directory until the application ends.

    Texts without terms, such as nulls, are not searchable and are excluded from corpus statistics. Rows with duplicate
    or null ids are separate documents. Lowering ``cells_per_term`` slows searches down but never changes their results.
    """
    spark = docs.sparkSession
    docs = select_case_sensitive(docs, "doc_id", "text")
    doc_lengths = docs.select(
        apply_text_udf(spark, count_terms, "BIGINT").alias("length")
    )
    n_docs, total_length = doc_lengths.selectExpr(
        "count_if(length > 0)", "coalesce(sum(length), 0)"
    ).first()

    def build_entries(texts: pa.Array) -> pa.Array:
        terms, counts, n_terms, lengths = _count_terms(texts)
        impacts = scoring.impacts(
            counts, np.repeat(scoring.norms(lengths, n_docs, total_length), n_terms)
        )
        sparse_vectors = [
            to_list_array(terms, n_terms),
            to_list_array(impacts.astype(np.int32), n_terms),
        ]
        sketches = build_sketches(terms, impacts, n_terms, cells_per_term)
        return pa.StructArray.from_arrays(
            [*sparse_vectors, sketches], ["terms", "impacts", "sketch"]
        )

    entry = apply_text_udf(
        spark,
        build_entries,
        "STRUCT<terms: ARRAY<BIGINT>, impacts: ARRAY<INT>, sketch: BINARY>",
    )
    rows = (
        docs.select("doc_id", entry.alias("entry"))
        .select("doc_id", "entry.*")
        .filter("size(terms) > 0")
    )
    if path is None:
        return SearchIndex(materialize(rows, "search-index"), n_docs)
    rows.withMetadata("sketch", {"n_docs": n_docs}).write.parquet(path)
    return open_index(spark, path)


def open_index(spark: SparkSession, path: str) -> SearchIndex:
    """Load an index written by ``build_index``. Missing or extra files would corrupt the ranking, so they raise an error."""
    rows = spark.read.parquet(path)
    n_docs = rows.schema[-1].metadata.get("n_docs")
    if n_docs is None:
        raise ValueError(f"{path} is not a search index")
    if (row_count := rows.count()) != n_docs:
        raise ValueError(
            f"{path} holds {row_count} documents, but {n_docs} were indexed"
        )
    return SearchIndex(rows, n_docs)


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``item_id``, 1-based ``rank``, ``doc_id`` and ``score`` for queries with ``item_id`` and ``text``.

    The results are each query's exact top ``k`` positive scores, with ties broken by ascending id, nulls last. A score
    is the sum of IDF times impact over the query's terms, including repeats. A term in ``df`` of ``N`` documents has IDF
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. Every row is a query, even with a duplicate or null id; a query with no
    indexed term returns no rows. The index's terms are scanned once to compute IDF for all queries, and the full index
    once per block of at most ``block_queries`` queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    term_counts = apply_text_udf(
        queries.sparkSession,
        _to_term_count_array,
        "ARRAY<STRUCT<term: BIGINT, repeats: BIGINT>>",
    )
    parsed = select_case_sensitive(queries, "item_id", "text").select(
        "item_id", term_counts.alias("entries")
    )
    # Assign queries round-robin in size order, so no block exceeds its share of terms by more than one query's worth.
    numbered = number_rows(
        parsed.withColumn("size", size("entries")), "place", ["size", "item_id"]
    )
    n_queries, n_terms = numbered.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    n_blocks = math.ceil(
        max(n_queries / block_queries, min(n_terms / BLOCK_TERMS, n_queries), 1)
    )
    assigned = numbered.withColumn("query_no", expr(f"place DIV {n_blocks}"))
    idf = _compute_idf(index, numbered)
    return union_by_name(
        _search_block(
            index,
            idf,
            assigned.filter(col("place") % n_blocks == block),
            n_queries // n_blocks + 1,
            k,
        )
        for block in range(n_blocks)
    )


def _search_block(
    index: SearchIndex, idf: DataFrame, queries: DataFrame, n_queries: int, k: int
) -> DataFrame:
    matched_terms = idf.join(
        broadcast(queries.select("query_no", inline("entries"))), "term"
    )
    term_weights = (
        matched_terms.selectExpr("query_no", "term", "rarity * repeats AS weight")
        .toArrow()
        .sort_by("query_no")
    )
    block = QueryBlock(
        n_queries, *(column.to_numpy() for column in term_weights.columns)
    )
    broadcast_block = queries.sparkSession.sparkContext.broadcast(block)

    def find_local_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (
            local_top_k := top_k_documents(
                map(DocumentBatch, _rebatch(batches)), broadcast_block.value, k
            )
        ) is not None:
            yield from local_top_k.to_batches()

    schema = (
        f"query_no BIGINT, doc_id {dict(index.rows.dtypes)['doc_id']}, score BIGINT"
    )
    rank_window = Window.partitionBy("query_no").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    ranked = index.rows.mapInArrow(find_local_top_k, schema).withColumn(
        "rank", row_number().over(rank_window)
    )
    top_k = ranked.filter(col("rank") <= k).join(
        broadcast(queries.select("query_no", "item_id")), "query_no"
    )
    results = materialize(
        top_k.select("item_id", "rank", "doc_id", "score"), "search-results"
    )
    broadcast_block.destroy()
    return results


def _compute_idf(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Return the IDF (``rarity``) of each query ``term`` that occurs in the index.

    If the queries are too large to broadcast, all terms are aggregated before the join to avoid hot keys.
    """
    query_terms = queries.select(explode("entries.term").alias("term"))
    index_terms = index.rows.select(explode("terms").alias("term"))
    if sizes.fits_broadcast(query_terms):
        doc_frequencies = (
            index_terms.join(broadcast(query_terms), "term", "semi")
            .groupBy("term")
            .count()
        )
    else:
        doc_frequencies = (
            index_terms.groupBy("term").count().join(query_terms.distinct(), "term")
        )
    idf = floor(1000 * ln(float(2 * index.n_docs + 2) / (2 * col("count") + 1)))
    return materialize(
        doc_frequencies.select("term", idf.alias("rarity")), "term-rarities"
    )


def _count_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct term hashes and their counts, flattened, and its distinct and total term counts."""
    tokens = extract_terms(texts)
    hashes, hash_indices = np.unique(
        hash_strings(tokens.vocabulary).view(np.int64), return_inverse=True
    )
    keys, counts = np.unique(
        tokens.text_no.astype(np.int64) << 32 | hash_indices[tokens.codes],
        return_counts=True,
    )
    return (
        hashes[keys & 0xFFFFFFFF],
        counts,
        np.bincount(keys >> 32, minlength=len(texts)),
        tokens.counts,
    )


def _to_term_count_array(texts: pa.Array) -> pa.Array:
    terms, counts, n_terms, _ = _count_terms(texts)
    entries = pa.StructArray.from_arrays([terms, counts], ["term", "repeats"])
    return pa.ListArray.from_arrays(
        lengths_to_offsets(n_terms).astype(np.int32), entries
    )


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables large enough for efficient vectorized operations, but bounded in rows and bytes."""
    buffer: list[pa.RecordBatch] = []
    for chunk in (
        batch.slice(i, _BATCH_ROWS)
        for batch in batches
        for i in range(0, len(batch), _BATCH_ROWS)
    ):
        if (
            sum(map(len, buffer)) + len(chunk) > _BATCH_ROWS
            or sum(batch.nbytes for batch in buffer) > _BATCH_BYTES
        ):
            yield pa.Table.from_batches(buffer)
            buffer = []
        buffer.append(chunk)
    if buffer:
        yield pa.Table.from_batches(buffer)
