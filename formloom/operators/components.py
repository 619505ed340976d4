"""Connected components by randomised contraction.

In each pass every vertex merges into the neighbour, or itself, with the lowest hash. That removes a
constant fraction of the vertices on average whatever the graph's shape, so even one long chain needs only a
logarithmic number of passes, each over fewer edges than the last. See Bögeholz, Brand and Todor,
"In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from formloom.operators import sizes
from formloom.operators.joins import lookup_join, with_lookups
from formloom.operators.rows import union_by_name
from formloom.storage import materialize_with_metric


def connected_components(edges: DataFrame, passes_by_id: int = 0) -> DataFrame:
    """Return each ``vertex`` with its ``component`` label, given edges ``(a, b)`` without self-loops.

    The first ``passes_by_id`` passes merge by minimum id instead of by hash, which converges faster if most edges
    already point to that id.
    """
    merges = []
    edges = _stored(edges, "edges")
    while True:
        targets = (
            _min_neighbours(edges)
            if len(merges) < passes_by_id
            else _merge_targets(edges, seed=len(merges))
        )
        merges.append(_stored(targets, "merges"))
        edges = _stored(_contract_edges(edges, merges[-1]), "edges")
        if not sizes.row_count(edges):
            return reduce(_propagate_labels, reversed(merges))


def _stored(df: DataFrame, label: str) -> DataFrame:
    if sizes.is_plain_file_scan(df):
        return df
    materialized_df, row_count = materialize_with_metric(df, label, count("*"))
    sizes.cache_row_count(materialized_df, row_count)
    return materialized_df


def _min_neighbours(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS vertex", "least(a, b) AS candidate"
    )
    return endpoints.groupBy("vertex").agg(F.min("candidate").alias("component"))


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"least(struct(xxhash64(a, {seed}) AS hash, a AS id), struct(xxhash64(b, {seed}) AS hash, b AS id))"
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS vertex", f"{min_hash_endpoint} AS candidate"
    )
    return endpoints.groupBy("vertex").agg(expr("min(candidate).id AS component"))


def _contract_edges(edges: DataFrame, merge: DataFrame) -> DataFrame:
    endpoint_lookups = {
        endpoint: [merge.toDF(endpoint, f"new_{endpoint}")] for endpoint in ("a", "b")
    }
    remaining_edges = with_lookups(
        edges, endpoint_lookups, spread_by=["a", "b"]
    ).filter("new_a != new_b")
    return remaining_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def _propagate_labels(labels: DataFrame, merge: DataFrame) -> DataFrame:
    """Propagate labels back through one merge. An unlabelled target was fully contracted by that merge and is its own label."""
    joined_df = lookup_join(
        merge, labels.toDF("component", "final"), ["component"], spread_by=["vertex"]
    )
    return joined_df.selectExpr("vertex", "coalesce(final, component) AS component")


def link_by_shared_keys(
    df: DataFrame, id_column: str, keys: Sequence[str]
) -> DataFrame:
    """Group rows that are transitively connected by equal non-null values in any one of the ``keys``.

    Returns ``id``, ``least_id`` and ``size``: each row's unique id, and its group's minimum id and
    row count. Rows that share a value are each linked to the one with the minimum id rather than pairwise,
    so a hot value costs only one edge per row.
    """
    df = _stored(df.select(col(id_column).alias("a"), *keys), "identifiers")

    def build_edges(key: str) -> DataFrame:
        shared_values = (
            df.groupBy(key)
            .agg(F.min("a").alias("b"), count("*").alias("holders"))
            .filter("holders > 1")
        )
        return lookup_join(
            df, shared_values.drop("holders"), [key], "inner", spread_by=["a"]
        ).select("a", "b")

    components = _stored(
        connected_components(union_by_name(map(build_edges, keys)).filter("a != b")),
        "components",
    )
    component_stats = components.groupBy("component").agg(
        F.min("vertex").alias("least_id"), count("*").alias("size")
    )
    linked_df = lookup_join(
        components, component_stats, ["component"], spread_by=["vertex"]
    )
    return df.join(linked_df, expr("a = vertex"), "left").selectExpr(
        "a AS id", "coalesce(least_id, a) AS least_id", "coalesce(size, 1L) AS size"
    )
