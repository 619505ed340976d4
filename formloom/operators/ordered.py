"""Row numbering and forward fill in a given sort order, for groups of any size.

A plain window processes each group in one task, and an ungrouped table in a single task. Here a
large group is first split into slices by sort order. Each slice is an ordinary window partition; the
carryover from preceding slices (their row count and last values) comes from a side table with one
row per slice. The data is shuffled once.

Input larger than a few megabytes is read by several column-pruned passes as well as the main one, so
it must be deterministic, and should be materialized first if it is expensive to compute. The sort is
ascending with nulls last, and should end in a unique column, because tied rows can be neither split
across slices nor numbered deterministically.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    expr,
    lit,
    monotonically_increasing_id,
)

from formloom.functions.cells import quoted
from formloom.functions.logic import any_not_null
from formloom.operators import sizes
from formloom.operators.joins import require_equal_key_types, sized_up
from formloom.operators.rows import filter_without_pushdown, union_by_name
from formloom.operators.slices import Slices
from formloom.storage import materialize

# Number of low bits in which monotonically_increasing_id stores a row's position within its partition.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, into: str, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add column ``into`` with consecutive 1-based row numbers, per group or over the whole table."""
    return (
        scan_in_order(df, order_by, by, number_into=into)
        if by
        else _add_global_row_numbers(df, into, order_by)
    )


def _add_global_row_numbers(
    df: DataFrame, into: str, order_by: Sequence[str]
) -> DataFrame:
    """Number an ungrouped table using the range partitions of Spark's sort as slices, computing ``df`` only once.

    Spark resamples the range boundaries for every sort, so the sorted rows are materialized with their
    partition id and position before the rows per partition are counted. Only those counts are collected.
    """
    sorted_df = df.orderBy(*map(asc_nulls_last, order_by))
    indexed = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id()), "sorted"
    )
    partition_id = f"int(shiftright(_place, {_POSITION_BITS}))"
    counts = (
        dict(indexed.groupBy(expr(partition_id)).count().collect())
        if len(indexed.inputFiles()) > 1
        else {}
    )
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=1
    )
    row_number_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}] + _place % {1 << _POSITION_BITS}"
    return indexed.withColumn(into, expr(row_number_sql)).drop("_place")


def running_total(
    df: DataFrame,
    into: str,
    amount: str,
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add column ``into`` with the cumulative sum of the integer column ``amount`` per group. Nulls count as 0."""
    return scan_in_order(df, order_by, by, number_into=into, step=amount)


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Replace nulls in ``columns`` with the last preceding non-null value in the group."""
    return scan_in_order(df, order_by, by, fill=columns)


def scan_in_order(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    *,
    number_into: str | None = None,
    number_where: Column | None = None,
    step: str | None = None,
    fill: Sequence[str] = (),
    where: Column | None = None,
    inner_join: DataFrame | None = None,
) -> DataFrame:
    """Apply ``number_rows`` and ``forward_fill`` in a single shuffle to the rows matching ``where``.

    Passing ``where`` instead of filtering first avoids evaluating the condition in the sampling passes.
    Rows that fail ``number_where`` only supply fill values: they are neither numbered nor returned.
    With ``step``, each row increments the number by that column's value instead of by one.
    ``inner_join`` is a table with one row per group. If small, it is broadcast and drops rows before the shuffle;
    otherwise the join reuses the shuffle, with the slice id as its salt.
    """
    slices = None if by and sizes.fits_one_task(df) else Slices.sample(df, by, order_by)
    rows = df if where is None else filter_without_pushdown(df, where)
    rows = rows.withColumn(
        "_counts", lit(True) if number_where is None else number_where
    )
    lookup = None if inner_join is None else sized_up(inner_join)
    if lookup is not None:
        require_equal_key_types(df, lookup, by)
        if sizes.fits_broadcast(lookup):
            rows = rows.join(broadcast(lookup), list(by))
            lookup = None

    counter_sql = (
        "count_if(_counts)"
        if step is None
        else f"sum(coalesce(IF(_counts, {quoted(step)}, 0), 0))"
    )
    if slices is None:
        scanned = _scan_windows(rows, by, order_by, number_into, counter_sql, fill)
    else:
        scanned = _scan_slices(rows, slices, number_into, counter_sql, fill)
    if lookup is not None:
        lookup, join_keys = (
            (lookup, list(by))
            if slices is None
            else (slices.copy_to_each(lookup), [*by, "_slice"])
        )
        scanned = scanned.join(sizes.with_join_hint(lookup), join_keys)
    return scanned.filter("_counts").drop("_slice", "_counts")


def _scan_slices(
    df: DataFrame,
    slices: Slices,
    number_into: str | None,
    counter_sql: str,
    fill: Sequence[str],
) -> DataFrame:
    hot_rows = df.filter(slices.may_be_cut())
    carryover = _compute_slice_carryover(
        hot_rows if number_into else _filter_any_non_null(hot_rows, fill),
        slices,
        counter_sql,
        fill,
    )
    merged_columns = {
        name: expr(f"coalesce({quoted(name)}, _last_{i})")
        for i, name in enumerate(fill)
    }
    if number_into:
        merged_columns[number_into] = expr(
            f"{quoted(number_into)} + coalesce(_rows, 0L)"
        )
    sliced = slices.assign(df).drop("_position")
    return (
        _scan_windows(
            sliced,
            [*slices.by, "_slice"],
            slices.order_by,
            number_into,
            counter_sql,
            fill,
        )
        .join(broadcast(carryover), "_slice", "left")
        .withColumns(merged_columns)
        .drop(*carryover.columns[1:])
    )


def _scan_windows(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    number_into: str | None,
    counter_sql: str,
    fill: Sequence[str],
) -> DataFrame:
    partition_sql = f"PARTITION BY {', '.join(map(quoted, by))}" if by else ""
    order_sql = ", ".join(f"{quoted(name)} NULLS LAST" for name in order_by)
    running_window = (
        f"OVER ({partition_sql} ORDER BY {order_sql} ROWS UNBOUNDED PRECEDING)"
    )
    columns = {
        name: expr(f"last({quoted(name)}, true) {running_window}") for name in fill
    }
    if number_into:
        columns[number_into] = expr(f"{counter_sql} {running_window}")
    return df.withColumns(columns)


def _filter_any_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Avoid a plain filter on many columns: the optimizer infers a constraint for every subset of them.
    has_value = any_not_null(map(quoted, columns))
    return (
        df.filter(has_value)
        if len(columns) == 1
        else filter_without_pushdown(df, has_value)
    )


def _compute_slice_carryover(
    df: DataFrame, slices: Slices, counter_sql: str, fill: Sequence[str]
) -> DataFrame:
    """Return the running count and last non-null values that each slice inherits from earlier slices of its group.

    The result has one row per slice, so it is safe to broadcast.
    """
    last_values = (
        f"max_by({column}, IF({column} IS NULL, NULL, _position))"
        for column in map(quoted, fill)
    )
    # A slice with no input rows still needs its carryover, so add a placeholder row that affects no aggregate.
    all_slices = df.sparkSession.range(len(slices), numPartitions=1).selectExpr(
        "int(id) AS _slice"
    )
    slice_aggregates = (
        union_by_name([slices.assign(df), all_slices])
        .groupBy("_slice")
        .agg(
            expr(f"{counter_sql} AS _rows"),
            *(expr(f"{value} AS _last_{i}") for i, value in enumerate(last_values)),
        )
    )
    preceding_window = "OVER (PARTITION BY _owner ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return slice_aggregates.withColumn("_owner", slices.owner_of("_slice")).selectExpr(
        "_slice",
        f"sum(_rows) {preceding_window} AS _rows",
        *(
            f"last(_last_{i}, true) {preceding_window} AS _last_{i}"
            for i in range(len(fill))
        ),
    )
