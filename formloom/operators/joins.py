"""Equi-joins that stay parallel when the join key is skewed.

The right side is broadcast only if its source tables are small, both on disk and in memory, so
materialize a right side whose own joins multiply rows. For larger tables, hot keys are detected by
sampling and salted. Adaptive query execution alone is not enough: it cannot split skewed partitions
in a join against an aggregate or on the nullable side of an outer join.

Join keys have the same name on both sides and appear once in the result. Null keys do not match
unless ``nulls_match`` is set. See ``fan_out`` for many-to-many joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, pmod, sequence, struct

from formloom.errors import CheckFailed
from formloom.operators import sizes, skew
from formloom.session import run_concurrently
from formloom.storage import materialize


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Return ``left.join(right, on, how)``, optionally with null-safe key equality."""
    if not nulls_match:
        return left.join(right, list(on), how)
    # Struct equality compares field by field and treats null fields as equal.
    left, right = (
        side.withColumn("_key", struct(*on)).drop(*on) for side in (left, right)
    )
    joined = left.join(right, "_key", how)
    return joined.select("_key.*", *joined.columns[1:])


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table that has one or a few rows per key.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. Rows with a hot key, including null, are salted
    by a hash of ``spread_by``, which should vary within the key. Lookup rows are replicated for each salt.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    return _join_lookups(df, [sized_up(lookup)], on, how, spread_by, nulls_match, df)


def with_lookups(
    df: DataFrame,
    lookups: Mapping[str, Sequence[DataFrame]],
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Left ``lookup_join`` several tables, grouped by join key. ``df`` is sampled and shuffled once per join key."""
    tasks = {
        (key, i): partial(sized_up, table)
        for key, tables in lookups.items()
        for i, table in enumerate(tables)
    }
    prepared = run_concurrently(df.sparkSession, tasks)
    joined = df
    for key, tables in lookups.items():
        joined = _join_lookups(
            joined,
            [prepared[key, i] for i in range(len(tables))],
            [key],
            "left",
            spread_by,
            False,
            df,
        )
    return joined


def sized_up(table: DataFrame) -> DataFrame:
    """Materialize ``table`` unless its sources are small or it is already a plain file scan.

    The result is cheap to sample, and its actual size, often far below that of its sources, may allow a broadcast.
    """
    return (
        table
        if sizes.fits_broadcast(table) or sizes.is_plain_file_scan(table)
        else materialize(table, "join-side")
    )


def _join_lookups(
    df: DataFrame,
    lookups: Sequence[DataFrame],
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    nulls_match: bool,
    sample_source: DataFrame,
) -> DataFrame:
    broadcastable = [sizes.fits_broadcast(lookup) for lookup in lookups]
    num_salts = None if all(broadcastable) else skew.salts_per_key(sample_source, on)
    if num_salts is not None:
        df = df.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    for lookup, can_broadcast in zip(lookups, broadcastable):
        join_keys = on
        if not can_broadcast and num_salts is not None:
            require_equal_key_types(df, lookup, on)
            lookup = lookup.withColumn(
                "_salt", explode(sequence(lit(0), num_salts - 1))
            )
            join_keys = [*on, "_salt"]
        df = equi_join(
            df, sizes.with_join_hint(lookup), join_keys, how, nulls_match=nulls_match
        )
    return df if num_salts is None else df.drop("_salt")


def require_equal_key_types(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> None:
    """Raise if join key types differ. Hot keys are matched by hash, and equal int and bigint values hash differently."""
    for key in on:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"cast the join key {key} to one type on both sides")


def find_cardinality_violations(
    parents: DataFrame, children: DataFrame, on: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the keys that violate a one-to-many join: duplicated in ``parents`` and present in ``children``.

    The result has the key, ``owner_count`` (parent rows) and ``row_count`` (child rows, further grouped by
    the child columns ``per``). Both sides are aggregated before the join.
    """
    duplicate_keys = (
        parents.groupBy(*on)
        .agg(count("*").alias("owner_count"))
        .filter("owner_count > 1")
    )
    return duplicate_keys.join(
        children.groupBy(*on, *per).agg(count("*").alias("row_count")), list(on)
    )


def one_to_many_join(
    parents: DataFrame,
    children: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Inner join ``children`` to ``parents``, raising ``CheckFailed`` if a child row matches several parents."""
    violation_count = find_cardinality_violations(parents, children, on).count()
    if violation_count:
        raise CheckFailed(
            f"{violation_count} values of {', '.join(on)} have rows that match several owners"
        )
    return lookup_join(children, parents, on, "inner", spread_by=spread_by)
