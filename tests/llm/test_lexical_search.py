import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from formloom.llm.lexical_search import Bm25, build_index, open_index, search
from formloom.llm.max_sketch import DocumentBatch, QueryBlock, top_k_documents
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    add_colliding_columns,
)
from tests.support import sort_rows, collect_sorted, written_plans

ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
RNG = random.Random(12)
TEXTS = [generate_text(RNG, RNG.randrange(1, 200)) for _ in range(2500)]
DOCS = [
    *enumerate(TEXTS),
    *((5000 - i, TEXTS[7]) for i in range(40)),
    (None, TEXTS[7]),
    (6000, "ÉCOLE École_école R2-D2"),
    *make_edge_case_documents(),
]
QUERIES = [
    *((i, generate_text(RNG, RNG.randrange(1, 30))) for i in range(12)),
    (20, TEXTS[7]),
    (21, "the the THE of"),
    (22, "École r2"),
    (23, "unheard"),
    (24, ""),
    (25, None),
    (26, make_edge_case_documents()[3][1]),
    (27, "comes twice"),
    (27, "comes twice"),
    (None, "without"),
]


def terms(text):
    return Counter(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def reference_search(docs, queries, k, k1=8, b=75):
    doc_stats = [(row[0], tf, tf.total()) for row in docs if (tf := terms(row[1]))]
    n_docs = len(doc_stats)
    total_length = sum(doc_length for _, _, doc_length in doc_stats)
    doc_freq = Counter(term for _, tf, _ in doc_stats for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for term, n in doc_freq.items()
    }

    def bm25_score(query_tf, tf, doc_length):
        norm = 100 - b + b * doc_length * n_docs // total_length
        return sum(
            query_tf[t] * idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * norm))
            for t in query_tf.keys() & tf
        )

    results = []
    for item_id, query_tf in ((item_id, terms(text)) for item_id, text in queries):
        ranked = sorted(
            (-bm25_score(query_tf, tf, doc_length), doc_id is None, doc_id)
            for doc_id, tf, doc_length in doc_stats
        )
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranked[:k], 1)
            if neg_score
        ]
    return sort_rows(results)


@pytest.fixture(scope="module")
def index(table):
    return build_index(add_colliding_columns(table(DOCS)))


def test_ranking_matches_exhaustive_scoring(table, index):
    assert collect_sorted(
        search(index, add_colliding_columns(table(QUERIES, ITEM_SCHEMA)))
    ) == reference_search(DOCS, QUERIES, 10)


def test_ranking_is_independent_of_sketch_width_partitioning_and_block_size(
    table, as_if_large
):
    coarse_index = build_index(
        table(DOCS).repartition(7), Bm25(12, 40), cells_per_term=0.1
    )
    result_df = search(coarse_index, table(QUERIES, ITEM_SCHEMA), k=45, block_queries=9)
    assert collect_sorted(result_df) == reference_search(DOCS, QUERIES, 45, k1=12, b=40)


def test_upper_bounds_hold_and_prune_most_exact_scoring(index, monkeypatch):
    rows = index.rows.toArrow()
    documents = DocumentBatch(rows)
    rng = np.random.default_rng(0)
    vocabulary = np.unique(rows["terms"].combine_chunks().flatten())
    queries = QueryBlock(
        20,
        np.repeat(np.arange(20), 15),
        rng.choice(vocabulary, 300),
        rng.integers(1, 9000, 300),
    )
    pairs = np.indices((20, len(rows))).reshape(2, -1)
    assert (
        documents.upper_bounds(queries).ravel() >= documents.scores(queries, *pairs)
    ).all()

    scored_counts = []
    original_scores = documents.scores
    monkeypatch.setattr(
        documents,
        "scores",
        lambda *args: scored_counts.append(len(args[1])) or original_scores(*args),
    )
    assert (
        len(top_k_documents([documents], queries, 10)) == 200
        and sum(scored_counts) < pairs.shape[1] / 10
    )


def test_shuffles_only_counts_and_top_k_results(table):
    with written_plans() as plans:
        search(build_index(table(DOCS[:50])), table(QUERIES[:3], ITEM_SCHEMA))
    assert (
        "Exchange" not in plans[0] and plans[-1].count("Exchange hashpartitioning") == 1
    )


def test_counts_terms_once_across_query_blocks(table, index):
    with written_plans() as plans:
        result_df = search(index, table(QUERIES[:6], ITEM_SCHEMA), block_queries=2)
    assert collect_sorted(result_df) == reference_search(DOCS, QUERIES[:6], 10)
    assert [
        sum(operator in plan for plan in plans)
        for operator in ("explode(terms", "MapInArrow")
    ] == [1, 3]


def test_reopens_persisted_index_unless_files_are_missing(spark, table, tmp_path):
    path = tmp_path / "index"
    build_index(table(DOCS[:300]).repartition(3), Bm25(12, 40), path=str(path))
    result_df = search(open_index(spark, str(path)), table(QUERIES, ITEM_SCHEMA))
    assert collect_sorted(result_df) == reference_search(
        DOCS[:300], QUERIES, 10, k1=12, b=40
    )
    with pytest.raises(ValueError, match="but 300 were indexed"):
        open_index(spark, str(min(path.glob("part-*"))))


def test_persists_empty_index_and_rejects_non_index_table(spark, table, tmp_path):
    assert (
        collect_sorted(
            search(
                build_index(table([]), path=str(tmp_path / "index")),
                table(QUERIES[:1], ITEM_SCHEMA),
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="not a search index"):
        open_index(spark, table(DOCS[:1]).inputFiles()[0])


@pytest.mark.parametrize(
    "docs, queries",
    [([], QUERIES[:3]), (DOCS[:3], []), ([(1, None), (2, "...")], QUERIES[:3])],
)
def test_returns_empty_result_for_empty_index_or_queries(table, docs, queries):
    result_df = search(build_index(table(docs)), table(queries, ITEM_SCHEMA))
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted(result_df) == []
