"""Hashed max-sketches of sparse vectors, used to speed up exact maximum inner product search.

A document's sketch is an array of one-byte cells. Each term hashes to two cells, and each cell stores the maximum
impact of its terms, quantized by rounding up. The minimum of a term's two cells is therefore an upper bound on its
impact, and is usually zero if the document does not contain the term.
See Bruch et al., "An approximate algorithm for maximum inner product search over streaming sparse vectors".
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formloom.llm.batches import lengths_to_offsets

MAX_IMPACT = 1_000_000
CELLS_PER_TERM = 6

_IMPACT_PER_LEVEL = MAX_IMPACT // 255 + 1
_HASH_SHIFTS = (0, 32)
_CELLS_PER_STEP = 1 << 18


def build_sketches(
    terms: np.ndarray, impacts: np.ndarray, n_terms: np.ndarray, cells_per_term: float
) -> pa.Array:
    """Build one sketch per document from the flattened term hashes and impacts of all documents.

    The width is ``n_terms * cells_per_term`` rounded up to a power of two, so long texts don't saturate their sketches.
    """
    widths = 1 << np.ceil(np.log2(np.maximum(n_terms * cells_per_term, 1))).astype(
        np.int64
    )
    offsets = lengths_to_offsets(widths)
    cells = np.zeros(offsets[-1], np.uint8)
    levels = (-(-impacts // _IMPACT_PER_LEVEL)).astype(np.uint8)
    first_cell = np.repeat(offsets[:-1], n_terms)
    mask = np.repeat(widths - 1, n_terms)
    for shift in _HASH_SHIFTS:
        np.maximum.at(cells, first_cell + (terms >> shift & mask), levels)
    return pa.array(
        [cells[start:end].tobytes() for start, end in pairwise(offsets.tolist())],
        pa.binary(),
    )


@dataclass(frozen=True)
class QueryBlock:
    """Queries numbered from 0, stored as one entry per distinct (query, term) pair and sorted by query."""

    n_queries: int
    query_no: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @cached_property
    def starts(self) -> np.ndarray:
        return np.searchsorted(self.query_no, np.arange(self.n_queries + 1))


class DocumentBatch:
    """A batch of index rows with ``doc_id``, sorted ``terms``, their ``impacts`` and the ``sketch``."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.take(pc.sort_indices(pc.binary_length(rows["sketch"])))
        self.ids = rows["doc_id"].combine_chunks()
        self._starts = lengths_to_offsets(
            pc.list_value_length(rows["terms"]).to_numpy()
        )
        self._terms, self._impacts = (
            pc.list_flatten(rows[name]).to_numpy() for name in ("terms", "impacts")
        )
        # Store equal-width sketches as matrix columns, so that looking up a term in all of them is a row copy.
        sketches = rows["sketch"].to_pylist()
        group_starts = np.unique(
            [len(sketch) for sketch in sketches], return_index=True
        )[1].tolist()
        self._matrices = [
            np.frombuffer(b"".join(sketches[start:end]), np.uint8)
            .reshape(end - start, -1)
            .T.copy()
            for start, end in pairwise([*group_starts, len(sketches)])
        ]

    def upper_bounds(self, queries: QueryBlock) -> np.ndarray:
        """Return a query-by-document matrix of score upper bounds, computed from the sketches alone."""
        bounds = np.zeros((queries.n_queries, len(self.ids)), np.int64)
        chunk_size = max(min(_CELLS_PER_STEP // len(self.ids), 256), 1)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(queries.terms), chunk_size)
        ):
            chunk_queries = np.unique(queries.query_no[chunk])
            weights = np.where(
                chunk_queries[:, None] == queries.query_no[chunk],
                queries.weights[chunk],
                0.0,
            )
            bounds[chunk_queries] += (
                weights @ self._levels(queries.terms[chunk])
            ).astype(np.int64)
        return bounds * _IMPACT_PER_LEVEL

    def scores(
        self, queries: QueryBlock, query_no: np.ndarray, doc_no: np.ndarray
    ) -> np.ndarray:
        """Return the exact score of each (query, document) pair. Each query must have at least one term."""
        lengths = np.diff(queries.starts)[query_no]
        split_points = (
            np.flatnonzero(np.diff(lengths_to_offsets(lengths)[:-1] // _CELLS_PER_STEP))
            + 1
        )
        scores = []
        for chunk_queries, chunk_docs, n_terms in zip(
            *(np.split(values, split_points) for values in (query_no, doc_no, lengths))
        ):
            offsets = lengths_to_offsets(n_terms)
            entries = np.arange(offsets[-1]) + np.repeat(
                queries.starts[chunk_queries] - offsets[:-1], n_terms
            )
            impacts = self._impacts_of(
                queries.terms[entries], np.repeat(chunk_docs, n_terms)
            )
            scores.append(
                np.add.reduceat(queries.weights[entries] * impacts, offsets[:-1])
            )
        return np.concatenate(scores)

    def _levels(self, terms: np.ndarray) -> np.ndarray:
        hashes = [terms >> shift for shift in _HASH_SHIFTS]
        levels_by_width = [
            np.minimum(*(cells[term_hashes & len(cells) - 1] for term_hashes in hashes))
            for cells in self._matrices
        ]
        return np.hstack(levels_by_width, dtype=float)

    def _impacts_of(self, terms: np.ndarray, doc_no: np.ndarray) -> np.ndarray:
        """Look up each term's impact in its document with a vectorized binary search, returning 0 if it is absent."""
        position = self._starts[doc_no]
        last = self._starts[doc_no + 1] - 1
        for bit in reversed(range(int((last - position).max()).bit_length())):
            probe = np.minimum(position + (1 << bit), last)
            position = np.where(self._terms[probe] <= terms, probe, position)
        return np.where(self._terms[position] == terms, self._impacts[position], 0)


def top_k_documents(
    batches: Iterable[DocumentBatch], queries: QueryBlock, k: int
) -> pa.Table | None:
    """Return ``query_no``, ``doc_id`` and ``score`` for each query's top ``k`` matches, or None if there are none.

    Only positive scores count as matches. Within each batch, candidates are scored exactly in descending order of upper
    bound, in rounds of doubling size, until the bound drops below the query's current ``k``-th best score. Candidates
    whose bound equals that score are not pruned, because ties are broken by lowest id.
    """
    top_k = None
    thresholds = np.ones(queries.n_queries, np.int64)
    for batch in batches:
        bounds = batch.upper_bounds(queries)
        query_no, doc_no = np.nonzero(bounds >= thresholds[:, None])
        doc_no = doc_no[np.lexsort((-bounds[query_no, doc_no], query_no))]
        ranks = _positions_within_groups(query_no)
        rank_limit = k
        while len(query_no):
            in_round = ranks < rank_limit
            scores = batch.scores(queries, query_no[in_round], doc_no[in_round])
            scored = pa.table(
                {
                    "query_no": query_no[in_round],
                    "doc_id": batch.ids.take(doc_no[in_round]),
                    "score": scores,
                }
            )
            top_k = _merged(
                top_k,
                scored.filter(scores >= thresholds[query_no[in_round]]),
                k,
                thresholds,
            )
            remaining = ~in_round & (bounds[query_no, doc_no] >= thresholds[query_no])
            query_no = query_no[remaining]
            doc_no = doc_no[remaining]
            ranks = ranks[remaining]
            rank_limit = 2 * rank_limit
    return top_k


def _merged(
    top_k: pa.Table | None, candidates: pa.Table, k: int, thresholds: np.ndarray
) -> pa.Table:
    """Merge both tables into each query's top ``k``, raising ``thresholds`` in place for queries with ``k`` results."""
    combined = candidates if top_k is None else pa.concat_tables([top_k, candidates])
    combined = combined.sort_by(
        [("query_no", "ascending"), ("score", "descending"), ("doc_id", "ascending")]
    )
    query_no = combined["query_no"].to_numpy()
    ranks = _positions_within_groups(query_no)
    thresholds[query_no[ranks == k - 1]] = combined["score"].to_numpy()[ranks == k - 1]
    return combined.filter(ranks < k)


def _positions_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
