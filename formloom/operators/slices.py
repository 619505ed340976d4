"""Range-partition large groups into slices by sort order.

Slice boundaries are sampled up front and embedded as literals, so a row's slice depends only on its own
values, and a task retried after an executor failure assigns every row to the same slice.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType

from formloom.functions.cells import quoted
from formloom.operators import skew

UNSLICED = -1


@dataclass(frozen=True)
class Slices:
    """Slice boundaries for a table's large groups, numbered in order; at most about ``skew.MAX_SLICES`` slices.

    A row's position is a struct of its group hash and its order columns, which sorts in scan order.
    ``starts`` holds each slice's start position as JSON, and ``owners`` holds each slice's index into
    ``groups``. A group's first start contains only the hash, so it sorts before all of the group's rows.
    """

    by: Sequence[str]
    order_by: Sequence[str]
    hashes: Sequence[int]
    groups: Sequence[str]
    starts: Sequence[str]
    owners: Sequence[int]

    @classmethod
    def sample(
        cls, df: DataFrame, by: Sequence[str], order_by: Sequence[str]
    ) -> Slices | None:
        """Sample slices for the large groups of ``df``, or for all of it if ungrouped. Return None if none are needed."""
        step = skew.SAMPLES_PER_SLICE
        large_groups = (
            skew.bounded_sample(df)
            .selectExpr(
                f"{_group_key_sql(by)} AS group_key",
                f"{_position_sql(by, order_by)} AS position",
            )
            .groupBy("position.hash", "group_key")
            .agg(expr("sort_array(collect_list(position)) AS sampled"))
            .filter(f"size(sampled) >= {skew.HOT_GROUP_SAMPLES if by else 1}")
            .selectExpr(
                "hash",
                "to_json(group_key) AS group_key",
                f"transform(filter(sampled, (p, i) -> i > 0 AND i % {step} = 0), p -> to_json(p)) AS cuts",
            )
        )
        # On a hash collision one group stays unsliced, which affects performance but not correctness.
        group_rows = sorted({row.hash: row for row in large_groups.collect()}.values())
        if not group_rows:
            return None
        hashes, groups, boundaries = zip(*group_rows)
        slices = [
            (start, i)
            for i, key_hash in enumerate(hashes)
            for start in [f'{{"hash":{key_hash}}}', *boundaries[i]]
        ]
        return cls(by, order_by, hashes, groups, *zip(*slices))

    def __len__(self) -> int:
        return len(self.starts)

    def may_be_cut(self) -> Column:
        """Return a cheap hash predicate that matches all rows of sliced groups, with rare false positives."""
        return skew.key_hash_in(self.by, self.hashes)

    def owner_of(self, slice_column: str) -> Column:
        return get(
            _array_literal(
                [str(group_index) for group_index in self.owners], IntegerType()
            ),
            slice_column,
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``_position`` and ``_slice`` columns. ``_slice`` is ``UNSLICED`` for groups that are not sliced.

        A row belongs to the last slice that starts at or before its position. The binary search is unrolled
        into one column per step, which keeps it in generated code. Each step holds only the starts it can
        reach, so each start appears in the plan once.
        """
        position = expr(_position_sql(self.by, self.order_by))
        # Starts parsed from JSON have nullable fields. Casting to that type once avoids a cast at every step.
        position_type = df.select(position).schema[0].dataType.toNullable()
        with_position = df.withColumns(
            {
                "_position": when(self.may_be_cut(), position.cast(position_type)),
                "_group": expr(_group_key_sql(self.by)),
            }
        )
        pivot_arrays, steps, slice_index = {}, {}, "-1"
        for stride in (1 << bit for bit in reversed(range(len(self).bit_length()))):
            reachable_starts = self.starts[stride - 1 :: 2 * stride]
            pivot_arrays[f"_starts_{stride}"] = _array_literal(
                reachable_starts, position_type
            )
            pivot = f"get(_starts_{stride}, shiftright({slice_index} + 1, {stride.bit_length()}))"
            steps[f"_step_{stride}"] = (
                f"{slice_index} + IF({pivot} <= _position, {stride}, 0)"
            )
            slice_index = f"_step_{stride}"
        slice_group = get(
            _array_literal(self.groups, with_position.schema["_group"].dataType),
            self.owner_of(slice_index),
        )
        return (
            with_position.withColumns(pivot_arrays)
            .selectExpr("*", *(f"{step} AS {name}" for name, step in steps.items()))
            .withColumn(
                "_slice",
                when(slice_group == col("_group"), col(slice_index)).otherwise(
                    UNSLICED
                ),
            )
            .drop("_group", *pivot_arrays, *steps)
        )

    def copy_to_each(self, df: DataFrame) -> DataFrame:
        """Replicate each row of a table keyed by group, once for every ``_slice`` in which that group can have rows."""
        ends = [
            bisect_right(self.owners, group_index)
            for group_index in range(len(self.hashes))
        ]
        slice_ids_by_group = [
            json.dumps([UNSLICED, *range(start, end)])
            for start, end in pairwise([0, 0, *ends])
        ]
        hashes = _array_literal([str(key_hash) for key_hash in self.hashes], LongType())
        hash_index = when(
            self.may_be_cut(), array_position(hashes, expr(skew.key_hash_sql(self.by)))
        ).otherwise(0)
        slice_ids = get(
            _array_literal(slice_ids_by_group, ArrayType(IntegerType())),
            hash_index.cast("int"),
        )
        return df.withColumn("_slice", explode(slice_ids))


def _group_key_sql(by: Sequence[str]) -> str:
    return f"struct({', '.join(map(quoted, by)) or 0})"


def _position_sql(by: Sequence[str], order_by: Sequence[str]) -> str:
    nulls_last_fields = (
        f"{quoted(name)} IS NULL AS n{i}, {quoted(name)} AS v{i}"
        for i, name in enumerate(order_by)
    )
    return f"struct({skew.key_hash_sql(by)} AS hash, {', '.join(nulls_last_fields)})"


def _array_literal(json_items: Sequence[str], element_type: DataType) -> Column:
    return from_json(
        lit(f"[{','.join(json_items)}]"), ArrayType(element_type), {"mode": "FAILFAST"}
    )
