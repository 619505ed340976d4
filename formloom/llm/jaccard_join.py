"""Similarity self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Texts with identical n-gram sets are collapsed into one vertex, so exact duplicates add no further cost.
2. Vertices are shuffled by band hash. Those that share a hash become candidates; the rest need no comparison.
3. Candidates are partitioned into bounded-size blocks, with most neighbours in the same block. A tile is a pair of
   blocks, and a text is routed to a tile only if it shares a band hash with the other block. A small near-duplicate
   group is thus shuffled once however many bands it shares, and a bucket of any size is spread over many tasks.
4. Each candidate pair belongs to exactly one tile, where it is verified on the full n-gram sets. Pairs are never
   materialized as rows: a tile emits each text's link count, and one edge per text for connected components.

No link is dropped, so the cost of a bucket could be quadratic in its number of distinct texts. Two optimizations
prevent that. Texts in oversized buckets, such as pages from one template, are routed by their rarest n-grams instead,
which separates most dissimilar texts (see ``prefix_filter``). Large near-duplicate groups take linear time, because
their texts are first compared with a single centre:

- Jaccard distance obeys the triangle inequality, so texts within half the maximum distance of the centre are pairwise
  similar. The links between them are counted without being enumerated.
- Deduplication needs only the clusters. In that case the centre is one of the texts, and similarity to it is enough.

Every other text is still compared with all of its candidates.

Words are compared exactly. A text with fewer than n words matches only texts with the same words; null, empty and blank
texts all match each other. Rows with duplicate or null ids are treated like any other document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from formloom.llm import columns
from formloom.llm.batches import (
    apply_text_udf,
    to_list_array,
    lengths_to_offsets,
    sanitized_text,
)
from formloom.llm.bloom import BloomFilter
from formloom.llm.minhash import (
    SimilarityConfig,
    compute_band_hashes,
    hash_ngram_sets,
    majority_ngrams,
    jaccard_similarities,
)
from formloom.llm.prefix_filter import (
    SIZE_BOUND_AGGREGATES,
    CANDIDATE_CONDITION,
    build_prefix_buckets,
)
from formloom.llm.ranks import with_row_numbers
from formloom.operators.components import connected_components
from formloom.operators.joins import lookup_join
from formloom.operators.rows import union_by_name
from formloom.storage import materialize, materialize_with_metric

BLOCK_TEXTS = 256
BLOCK_BYTES = 4 << 20

_NO_COHORT = -1


@columns.isolate_input_columns("doc_id", "text")
def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id``, ``n_links`` and ``class_size``.

    ``n_links`` counts the other documents similar to it, including exact duplicates. A class (cluster) is a connected
    component of the similarity graph, identified by its minimum ``doc_id``, which is null only if all its ids are null.
    ``block_texts`` only controls how the work is partitioned.
    """
    signatures, vertices = _compute_signatures(docs, similarity)
    clusters = _summarize_clusters(
        vertices, _find_all_links(docs, vertices, similarity, block_texts)
    )
    return lookup_join(
        signatures, clusters, ["digest"], spread_by=["row_no"]
    ).selectExpr(
        "row_key.doc_id",
        "coalesce(first_row, row_key).doc_id AS class_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(class_size, 1) AS class_size",
    )


@columns.isolate_input_columns("doc_id", "text")
def drop_near_copies(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each ``jaccard_join`` cluster: the one with the minimum ``doc_id``."""
    signatures, vertices = _compute_signatures(docs, similarity)
    clusters = _summarize_clusters(
        vertices, _find_spanning_links(docs, vertices, similarity, block_texts)
    )
    members = lookup_join(
        signatures, clusters, ["digest"], "inner", spread_by=["row_no"]
    )
    members = materialize(
        members.selectExpr("row_key", "row_key = first_row AS stays").distinct(),
        "class-members",
    )

    # Most documents are singletons; the Bloom filter lets them skip the shuffle.
    probed = BloomFilter.of(members.select("row_key")).probe(
        docs.withColumn("row_key", _row_key()), "in_class"
    )
    retained = (
        _deduplicate_rows(probed.filter("in_class"))
        .join(members, "row_key", "left")
        .filter("stays IS NOT FALSE")
    )
    return (
        probed.filter("NOT in_class")
        .select(*docs.columns)
        .union(retained.select(*docs.columns))
    )


def _row_key() -> Column:
    """Build a key that distinguishes rows with the same id by text hash, and sorts by id with nulls last."""
    return struct(
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        xxhash64(columns.text()).alias("text_hash"),
    )


def _deduplicate_rows(rows: DataFrame) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return rows.withColumn("place", row_number).filter("place = 1").drop("place")


def _compute_signatures(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key, row number and n-gram set digest, and one numbered vertex with band hashes per digest."""
    n_bands, rows_per_band = similarity.banding()

    def compute_sketches(texts: pa.Array) -> pa.Array:
        ngram_sets = hash_ngram_sets(texts, similarity.n)
        digests = pa.array(
            [xxhash.xxh3_128_digest(ngrams) for ngrams in ngram_sets], pa.binary()
        )
        band_hashes = to_list_array(
            compute_band_hashes(ngram_sets, n_bands, rows_per_band),
            np.full(len(ngram_sets), n_bands),
        )
        return pa.StructArray.from_arrays([digests, band_hashes], ["digest", "bands"])

    sketches = docs.select(
        _row_key().alias("row_key"),
        octet_length(columns.text()).alias("bytes"),
        apply_text_udf(
            docs.sparkSession,
            compute_sketches,
            "STRUCT<digest: BINARY, bands: ARRAY<BIGINT>>",
        ).alias("sketch"),
    )
    signatures = with_row_numbers(
        sketches.select("row_key", "bytes", "sketch.*"), "signatures"
    )
    distinct_signatures = signatures.groupBy("digest").agg(
        F.min("row_key").alias("row_key"),
        count("*").alias("copies"),
        F.max("bytes").alias("bytes"),
        first("bands").alias("bands"),
    )
    vertices = with_row_numbers(distinct_signatures, "vertices").withColumnRenamed(
        "row_no", "vertex"
    )
    return signatures.select("row_key", "row_no", "digest"), vertices


def _find_candidates(
    docs: DataFrame, vertices: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return the vertices that share a bucket, with those ``buckets`` and ``home``, the minimum vertex in any of them.

    A ``cohort`` is a set of vertices that need no pairwise comparison. None is assigned at this stage.
    """
    entries = vertices.select("vertex", "bytes", explode("bands").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").agg(
        F.min("vertex").alias("home"), count("*").alias("members")
    )
    shared_buckets, max_size = materialize_with_metric(
        shared_buckets.filter("members > 1"), "shared-buckets", F.max("members")
    )
    collisions = lookup_join(
        entries, shared_buckets, ["bucket"], "inner", spread_by=["vertex"]
    )
    # Band hashes carry no set size information, so the size filter must let every pair in the bucket through.
    collisions = collisions.withColumns({"size": lit(0), "reach": lit(0)})
    if (max_size or 0) > block_texts:
        collisions = materialize(collisions, "bucket-entries")
        large = collisions.filter(col("members") > block_texts)
        small = collisions.filter(col("members") <= block_texts)
        hot_vertices = vertices.join(
            large.select("vertex").distinct(), "vertex"
        ).select("row_key", "vertex", "bytes")
        hot_vertices = materialize(hot_vertices, "crowd")
        band_entries = small.join(
            small.join(hot_vertices, "vertex", "anti"), "bucket", "semi"
        )
        collisions = union_by_name(
            [
                band_entries,
                build_prefix_buckets(_join_texts(hot_vertices, docs), similarity),
            ]
        )
    buckets = collect_list(struct("bucket", "size", "reach")).alias("buckets")
    candidates = collisions.groupBy("vertex", "bytes").agg(
        F.min("home").alias("home"), buckets
    )
    return materialize(
        candidates.withColumn("cohort", lit(_NO_COHORT).cast("long")), "candidates"
    )


def _assign_blocks(candidates: DataFrame, block_texts: int) -> DataFrame:
    """Assign one ``block`` per (home, cohort) group. Oversized groups are salted into several and flagged ``crowded``."""
    n_blocks = ceil(
        greatest(count("*") / block_texts, F.sum("bytes") / BLOCK_BYTES)
    ).alias("n_blocks")
    oversized_groups = (
        candidates.groupBy("home", "cohort").agg(n_blocks).filter("n_blocks > 1")
    )
    with_block_counts = lookup_join(
        candidates, oversized_groups, ["home", "cohort"], spread_by=["vertex"]
    )
    block = xxhash64("home", "cohort", pmod(xxhash64("vertex"), "n_blocks"))
    return with_block_counts.withColumns(
        {"block": block, "crowded": isnotnull("n_blocks")}
    )


def _build_block_routes(blocked: DataFrame) -> DataFrame:
    """Return one row per ``vertex`` (with its own ``block``) and ``partner`` block that contains candidates for it."""
    entries = blocked.select("vertex", "cohort", "block", inline("buckets"))
    bounds = materialize(
        entries.groupBy("bucket", "cohort", "block").agg(
            *map(expr, SIZE_BOUND_AGGREGATES)
        ),
        "bucket-blocks",
    )
    # Join blocks to cohorts first, to avoid a cross product of a cohort's many blocks and its many vertices.
    partners = bounds.withColumnsRenamed(
        {"cohort": "partner_cohort", "block": "partner"}
    )
    matched = lookup_join(
        partners,
        bounds.select("bucket", "cohort").distinct(),
        ["bucket"],
        spread_by=["partner"],
    )
    cross_cohort = matched.filter(
        f"cohort = {_NO_COHORT} OR cohort != partner_cohort"
    ).drop("partner_cohort")
    pairs = lookup_join(
        entries,
        materialize(cross_cohort, "partners"),
        ["bucket", "cohort"],
        "inner",
        spread_by=["vertex"],
    )
    return (
        pairs.filter(CANDIDATE_CONDITION)
        .select("vertex", "block", "partner")
        .distinct()
    )


def _find_all_links(
    docs: DataFrame, vertices: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Find all similarity links. Texts near the centre of an oversized ``home`` group form a cohort."""
    candidates = _find_candidates(docs, vertices, similarity, block_texts)
    blocked = _assign_blocks(candidates, block_texts)
    hot_vertices = (
        blocked.filter("crowded")
        .join(vertices, "vertex")
        .select("row_key", "vertex", "copies", "home", "block")
    )
    hot_vertices, n_hot_vertices = materialize_with_metric(
        hot_vertices, "crowds", count("*")
    )
    if not n_hot_vertices:
        return _verified_links(docs, vertices, _build_block_routes(blocked), similarity)

    near_centre = _find_near_centre(
        materialize(_join_texts(hot_vertices, docs).drop("row_key"), "crowd-texts"),
        similarity,
    )
    cliques = near_centre.groupBy("home").agg(
        F.sum("copies").alias("members"), F.min("vertex").alias("root")
    )
    clique_links = lookup_join(near_centre, cliques, ["home"], spread_by=["vertex"])
    clique_links = materialize(
        clique_links.selectExpr("vertex", "members - copies AS links", "root"),
        "cliques",
    )
    routes = _build_block_routes(
        _assign_blocks(_assign_cohorts(candidates, clique_links), block_texts)
    )
    return clique_links.union(_verified_links(docs, vertices, routes, similarity))


def _find_near_centre(hot_texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``vertex``, ``copies`` and ``home`` for texts within half the maximum distance of their group's centre.

    The centre is computed from one block of each ``home`` group. A poor centre costs time but never loses a link.
    """

    def compute_centre(block: pa.Table) -> pa.Table:
        centre = majority_ngrams(
            hash_ngram_sets(block["text"].combine_chunks(), similarity.n)
        )
        return pa.table({"home": block["home"][:1], "centre": [centre.tobytes()]})

    def filter_near_centre(block: pa.Table) -> pa.Table:
        centre = np.frombuffer(block["centre"].drop_null()[0].as_py(), np.uint64)
        texts = block.filter(block["text"].is_valid())
        similarities = jaccard_similarities(
            centre, hash_ngram_sets(texts["text"].combine_chunks(), similarity.n)
        )
        return texts.select(["vertex", "copies", "home"]).filter(
            similarities >= (1 + similarity.threshold) / 2
        )

    sample = hot_texts.join(
        hot_texts.groupBy("home").agg(F.min("block").alias("block")),
        ["home", "block"],
        "semi",
    )
    centres = materialize(
        sample.groupBy("home", "block").applyInArrow(
            compute_centre, "home LONG, centre BINARY"
        ),
        "centres",
    )
    block_centres = lookup_join(
        hot_texts.select("home", "block").distinct(),
        centres,
        ["home"],
        spread_by=["block"],
    )
    blocks = union_by_name([hot_texts, block_centres]).groupBy("home", "block")
    return materialize(
        blocks.applyInArrow(filter_near_centre, "vertex LONG, copies LONG, home LONG"),
        "close-to-centre",
    )


def _find_spanning_links(
    docs: DataFrame, vertices: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Find enough links to connect every cluster. Texts similar to an oversized group's ``home`` form its cohort."""
    candidates = _find_candidates(docs, vertices, similarity, block_texts)
    hot_vertices = _assign_blocks(candidates, block_texts).filter(
        "crowded AND vertex != home"
    )
    member_routes = hot_vertices.selectExpr("vertex", "block", "home AS partner")
    home_routes = hot_vertices.selectExpr(
        "home AS vertex", "home AS block", "block AS partner"
    ).distinct()
    home_links = _verified_links(
        docs, vertices, member_routes.union(home_routes), similarity
    )
    routes = _build_block_routes(
        _assign_blocks(_assign_cohorts(candidates, home_links), block_texts)
    )
    return home_links.union(_verified_links(docs, vertices, routes, similarity))


def _assign_cohorts(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Assign vertices with the same ``root`` in ``links`` to the same cohort."""
    with_roots = candidates.join(
        links.groupBy("vertex").agg(F.min("root").alias("root")), "vertex", "left"
    )
    with_roots = with_roots.withColumn("cohort", coalesce("root", "cohort"))
    return materialize(with_roots.select(*candidates.columns), "cohorts")


def _join_texts(keyed_rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Join in the ``text`` for each ``row_key``. A Bloom filter keeps almost all other texts out of the shuffle."""
    texts = docs.select(_row_key().alias("row_key"), sanitized_text().alias("text"))
    prefiltered = (
        BloomFilter.of(keyed_rows.select("row_key"))
        .probe(texts, "wanted")
        .filter("wanted")
        .drop("wanted")
    )
    return _deduplicate_rows(prefiltered).join(keyed_rows, "row_key")


def _verified_links(
    docs: DataFrame,
    vertices: DataFrame,
    routes: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return one row per tile and linked ``vertex``, with its ``links`` count and component ``root`` in that tile."""
    routed, n_routes = materialize_with_metric(
        vertices.join(routes, "vertex").drop("digest"), "routes", count("*")
    )
    if not n_routes:
        return routed.selectExpr("vertex", "0L AS links", "vertex AS root")
    tiles = _join_texts(routed, docs).selectExpr(
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "block",
        "vertex",
        "copies",
        "bands",
        "text",
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, similarity)

    return materialize(
        tiles.groupBy("low", "high").applyInArrow(
            verify, "vertex LONG, links LONG, root LONG"
        ),
        "links",
    )


def _verify_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    vertex_ids = tile["vertex"].to_numpy()
    copies = tile["copies"].to_numpy()
    bands = (
        tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(vertex_ids), -1)
    )
    ngram_sets = hash_ngram_sets(tile["text"].combine_chunks(), similarity.n)
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    encoded = pa.array(np.concatenate(ngram_sets)).dictionary_encode()
    ngram_ids = np.split(encoded.indices.to_numpy(), np.cumsum(sizes))
    ngram_mask = np.zeros(len(encoded.dictionary), bool)

    def filter_similar(row: int, other_rows: np.ndarray) -> np.ndarray:
        ngram_mask[ngram_ids[row]] = True
        hits = ngram_mask.take(
            np.concatenate([ngram_ids[other_row] for other_row in other_rows.tolist()])
        )
        ngram_mask[ngram_ids[row]] = False
        intersection = np.add.reduceat(
            hits, lengths_to_offsets(sizes[other_rows])[:-1], dtype=np.int32
        )
        return other_rows[
            intersection / (sizes[row] + sizes[other_rows] - intersection)
            >= similarity.threshold
        ]

    sides = [
        np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
        for side in ("low", "high")
    ]
    smaller_side, larger_side = sorted(sides, key=len)
    link_counts = np.zeros(len(vertex_ids), np.int64)
    roots = vertex_ids.copy()
    for row in smaller_side:
        other_rows = (
            larger_side[row + 1 :]
            if len(larger_side) == len(vertex_ids)
            else larger_side
        )
        candidates = other_rows[(bands[other_rows] == bands[row]).any(axis=1)]
        if len(candidates) and len(matches := filter_similar(row, candidates)):
            link_counts[row] += copies[matches].sum()
            link_counts[matches] += copies[row]
            merged_roots = np.append(roots[matches], roots[row])
            roots[(roots[:, None] == merged_roots).any(axis=1)] = merged_roots.min()
    return pa.table({"vertex": vertex_ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _summarize_clusters(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links``, ``class_size`` and the cluster's ``first_row`` for each ``digest`` in a multi-row cluster."""
    edges = links.filter("vertex != root").selectExpr("vertex AS a", "root AS b")
    components = connected_components(edges, passes_by_id=3)
    link_counts = (
        links.groupBy("vertex")
        .agg(F.sum("links").alias("links"))
        .join(components, "vertex")
    )
    members = vertices.join(link_counts, "vertex", "left").withColumns(
        {
            "n_links": expr("copies - 1 + coalesce(links, 0)"),
            "class": coalesce("component", "vertex"),
        }
    )
    members = members.filter("n_links > 0").select(
        "digest", "row_key", "copies", "n_links", "class"
    )
    members = materialize(members, "members")
    clusters = members.groupBy("class").agg(
        F.min("row_key").alias("first_row"), F.sum("copies").alias("class_size")
    )
    labelled = lookup_join(members, clusters, ["class"], spread_by=["digest"])
    return materialize(
        labelled.select("digest", "n_links", "class_size", "first_row"), "classes"
    )
