"""Skew-aware many-to-many joins, where duplicate keys on several sides multiply the output rows.

A few dozen rows on each side can produce millions, so input size is a poor predictor of cost. Each key's rows are counted
on every side, and a key is hot if the product of its counts fills several slices of the output. A hot key is salted over
a grid of cells with one dimension per side. Each row gets one salt along its own dimension and is replicated along the
others, so every combination of rows is joined in exactly one cell. See Afrati and Ullman, "Optimizing joins in a
map-reduce environment".
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
)

from formloom.functions.logic import all_not_null, total
from formloom.operators import sizes, skew
from formloom.operators.joins import equi_join, require_equal_key_types, sized_up
from formloom.operators.rows import union_by_name
from formloom.session import run_concurrently
from formloom.storage import materialize

CELLS_PER_SLICE = 8


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join two DataFrames with ``multiway_join``."""
    return multiway_join(
        [left, right], on, how, nulls_match=nulls_match, keys_like=keys_like
    )


def multiway_join(
    dfs: Sequence[DataFrame],
    on: Sequence[str],
    how: str = "full",
    *,
    nulls_match: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join DataFrames on a shared key, using ``left``, ``inner`` or ``full`` joins.

    Prefer ``left`` if the first DataFrame has every key, as it shuffles less. If the first is expensive to compute, pass a
    cheaper one with a similar key distribution as ``keys_like`` to count instead. ``full`` joins don't support ``keys_like``.
    """
    if how not in ("left", "inner", "full") or (
        how == "full" and keys_like is not None
    ):
        raise ValueError(f"unsupported join type {how}")
    spark = dfs[0].sparkSession
    first_df = dfs[0] if keys_like is None else keys_like.select(*on)
    for df in dfs:
        require_equal_key_types(first_df, df, on)
    sizing_jobs = {
        i: partial(sized_up, df) for i, df in enumerate([first_df, *dfs[1:]])
    }
    sized_dfs = list(run_concurrently(spark, sizing_jobs).values())
    sides = sized_dfs if keys_like is None else [dfs[0], *sized_dfs[1:]]

    keys = [_join_key(on, side, nulls_match) for side in range(len(sides))]
    key_sizes = _estimate_join_sizes(sized_dfs, keys)
    input_rows, output_rows, max_key_rows = key_sizes.agg(
        F.sum(array_max("counts")), F.sum("rows"), F.max("rows")
    ).first()
    slice_rows = max((output_rows or 0) / skew.slice_count(spark), skew.MIN_SLICE_ROWS)
    # Set the partition count explicitly, because AQE would coalesce partitions based on their input size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    if max_key_rows is None or max_key_rows < 2 * slice_rows:
        has_high_fan_out = (
            max_key_rows is not None and output_rows > sizes.MAX_EXPANSION * input_rows
        )
        joined_df = (
            sides[0].repartition(num_partitions, *on) if has_high_fan_out else sides[0]
        )
        for side in sides[1:]:
            side = side if how == "full" else sizes.with_join_hint(side)
            joined_df = equi_join(joined_df, side, on, how, nulls_match=nulls_match)
        return joined_df

    grids = materialize(
        _build_salt_grids(key_sizes.filter(col("rows") >= 2 * slice_rows), slice_rows),
        "grids",
    )
    salting_jobs = {
        i: partial(_assign_grid_cells, df.select(keys[i], "*").drop(*on), i, grids)
        for i, df in enumerate(sides)
    }
    salted_key = ["_key", "_cell", "_sides"]
    salted_dfs = [
        df.repartition(num_partitions, *salted_key).hint("merge")
        for df in run_concurrently(spark, salting_jobs).values()
    ]
    joined_df = reduce(lambda acc, df: acc.join(df, salted_key, how), salted_dfs)
    # Salting can leave a cell with no rows from a side that has the key. Drop the spurious outer-join rows this produces.
    marker_cols = [f"_side_{i}" for i in range(len(sides))]
    complete_df = joined_df.filter(
        col("_sides") <= total(coalesce(marker, lit(0)) for marker in marker_cols)
    )
    return complete_df.select(
        *(col("_key")[name].alias(name) for name in on), "*"
    ).drop(*salted_key, *marker_cols)


def _join_key(on: Sequence[str], side: int, nulls_match: bool) -> Column:
    """Build the join key as a struct. Unless ``nulls_match``, keys with nulls are tagged with their side so they never match."""
    side_tag = lit(-1) if nulls_match else when(all_not_null(on), -1).otherwise(side)
    return struct(*on, side_tag.alias("_apart")).alias("_key")


def _estimate_join_sizes(
    sides: Sequence[DataFrame], keys: Sequence[Column]
) -> DataFrame:
    """Return each key's row ``counts`` per side, and the number of ``rows`` a full join would produce for it."""
    keys_df = union_by_name(
        df.select(key, lit(i).alias("side"))
        for i, (df, key) in enumerate(zip(sides, keys))
    )
    counts = array(*(count_if(col("side") == i) for i in range(len(sides)))).alias(
        "counts"
    )
    output_rows_sql = " * ".join(
        f"greatest(counts[{i}], 1D)" for i in range(len(sides))
    )
    return keys_df.groupBy("_key").agg(counts).withColumn("rows", expr(output_rows_sql))


def _build_salt_grids(hot_keys: DataFrame, slice_rows: float) -> DataFrame:
    """Compute each hot key's number of salts along each dimension. There is at most one hot key for every two slices."""
    num_cells = f"rows * {CELLS_PER_SLICE} / {slice_rows}D"
    largest_side = "array_position(counts, array_max(counts)) - 1"
    other_dims = f"transform(counts, (n, i) -> IF(i = {largest_side}, 1, int(pow(greatest(n, 1), log(rows, {num_cells})))))"
    return hot_keys.withColumn("others", expr(other_dims)).selectExpr(
        "_key",
        f"transform(others, (n, i) -> IF(i = {largest_side}, int(ceil({num_cells} / {_product_sql('others')})), n)) AS _places",
        "size(array_remove(counts, 0L)) AS _sides",
    )


def _assign_grid_cells(rows: DataFrame, side: int, grids: DataFrame) -> DataFrame:
    """Salt and replicate one side's rows, adding ``_cell`` and, for hot keys, the number of ``_sides`` that have the key."""
    num_salts = f"_places[{side}]"
    stride = _product_sql(f"slice(_places, 1, {side})")
    salt = expr(f"pmod(hash(monotonically_increasing_id()), {num_salts})")
    # The salt uses row order to separate exact duplicates. That is nondeterministic, so materialize it before use.
    hot_df = materialize(
        rows.join(broadcast(grids), "_key").withColumn("_place", salt), "dealt"
    )
    replica_ids = f"sequence(0, {_product_sql('_places')} DIV {num_salts} - 1)"
    cell_ids = f"transform({replica_ids}, i -> (i DIV _stride * {num_salts} + _place) * _stride + i % _stride)"
    replicated_df = hot_df.withColumn("_stride", expr(stride)).withColumn(
        "_cell", explode(expr(cell_ids))
    )
    cold_df = rows.join(broadcast(grids), "_key", "anti").selectExpr(
        "*", "0L AS _cell", "0 AS _sides"
    )
    return cold_df.unionByName(
        replicated_df.drop("_places", "_place", "_stride")
    ).withColumn(f"_side_{side}", lit(1))


def _product_sql(array_sql: str) -> str:
    return f"aggregate({array_sql}, 1, (product, factor) -> product * factor)"
