"""Test row numbering and forward fill against a reference loop, on skewed data with a third of the rows in one group."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, spark_partition_id, xxhash64

from formloom.operators.ordered import (
    forward_fill,
    number_rows,
    running_total,
    scan_in_order,
)
from formloom.storage import materialize
from tests.support import sort_rows, get_plan, collect_sorted, spark_conf

SCHEMA = "grp STRING, at TIMESTAMP_NTZ, id BIGINT, rare STRING, common INT"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    groups = ["hot \\ 'one' 😀"] * 10 + [None] * 5 + [f"g{i}" for i in range(15)]
    timestamps = [None] * 9 + [
        datetime(2020, 1, 1) + timedelta(microseconds=400 * i) for i in range(20)
    ]
    return [
        (
            rng.choice(groups),
            rng.choice(timestamps),
            i * 10**14,
            f"v{i}" if i % 701 == 0 else None,
            rng.choice([None, i]),
        )
        for i in rng.sample(range(-3000, 3000), 6000)
    ]


def reference_scan(rows, grouped):
    state = {}
    for ts, row_id, group, *values in sort_rows(
        (ts, row_id, group, *values) for group, ts, row_id, *values in rows
    ):
        *prev_values, count = state.get(group if grouped else None, (None, None, 0))
        filled = [
            prev if value is None else value for value, prev in zip(values, prev_values)
        ]
        state[group if grouped else None] = (*filled, count + 1)
        yield group, ts, row_id, *filled, count + 1


@pytest.mark.parametrize("partitions", ["1", "8", "37"])
@pytest.mark.parametrize("by", [[], ["grp"]])
def test_scan_matches_reference_for_any_partition_count(spark, rows, by, partitions):
    with spark_conf(spark, {"spark.sql.shuffle.partitions": partitions}):
        df = spark.createDataFrame(rows, SCHEMA)
        scanned_df = scan_in_order(
            df, ["at", "id"], by, number_into="n", fill=["rare", "common"]
        )
        assert collect_sorted(scanned_df) == sort_rows(reference_scan(rows, bool(by)))


@pytest.mark.parametrize("by", [[], ["grp"]])
def test_forward_fill_propagates_across_all_null_slices(spark, rows, by):
    filled_df = forward_fill(
        spark.createDataFrame(rows, SCHEMA).drop("common"), ["rare"], ["at", "id"], by
    )
    expected = sort_rows(row[:4] for row in reference_scan(rows, bool(by)))
    assert collect_sorted(filled_df) == expected
    assert (
        collect_sorted(forward_fill(filled_df, ["rare"], ["at", "id"], by)) == expected
    )
    assert "SinglePartition" not in get_plan(filled_df)


def test_global_row_numbers_span_range_partitions(spark, rows):
    with spark_conf(spark, NO_COALESCE_CONF):
        numbered_df = number_rows(
            spark.createDataFrame(rows, SCHEMA), "n", ["at", "id"]
        )
    assert collect_sorted(numbered_df.select("id", "n")) == sort_rows(
        (row[2], row[5]) for row in reference_scan(rows, False)
    )


def test_where_excludes_rows_from_numbering_and_forward_fill(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    scanned_df = scan_in_order(
        df,
        ["at", "id"],
        ["grp"],
        number_into="n",
        fill=["rare", "common"],
        where=isnull("at"),
    )
    assert collect_sorted(scanned_df) == sort_rows(
        reference_scan([row for row in rows if row[1] is None], True)
    )


def test_inner_join_on_group_key_reuses_scan_shuffle(spark, as_if_large, rows):
    group_names = {
        "hot \\ 'one' 😀": "large",
        "g1": "small",
        None: "nobody",
        "absent": "unused",
    }
    df = materialize(spark.createDataFrame(rows, SCHEMA), "test")
    groups_df = spark.createDataFrame(group_names.items(), "grp STRING, name STRING")
    scan_only_df = scan_in_order(df, ["at", "id"], ["grp"], number_into="n")
    joined_df = scan_in_order(
        df, ["at", "id"], ["grp"], number_into="n", inner_join=groups_df
    )
    assert (
        get_plan(joined_df).count("Exchange")
        == get_plan(scan_only_df).count("Exchange") + 1
    )
    expected = (
        (row[2], row[5], group_names[row[0]])
        for row in reference_scan(rows, True)
        if row[0] and row[0] in group_names
    )
    assert collect_sorted(joined_df.select("id", "n", "name")) == sort_rows(expected)


def test_rows_excluded_by_number_where_supply_fill_values_but_are_not_numbered_or_returned(
    spark, as_if_large
):
    df = spark.range(3000).selectExpr(
        "0 AS grp", "id", "IF(id % 1000 = 0, id, NULL) AS fact"
    )
    scanned_df = scan_in_order(
        df,
        ["id"],
        ["grp"],
        number_into="n",
        number_where=expr("id % 2 = 1"),
        fill=["fact"],
    )
    assert collect_sorted(scanned_df.drop("grp")) == [
        (i, i // 1000 * 1000, i // 2 + 1) for i in range(1, 3000, 2)
    ]


def test_large_groups_with_hash_collision_are_scanned_separately(spark, as_if_large):
    # Spark's hash skips nulls, so these two keys collide.
    df = spark.range(4000).selectExpr(
        "IF(id % 2 = 0, 'x', NULL) AS a", "IF(id % 2 = 1, 'x', NULL) AS b", "id"
    )
    assert df.select(xxhash64("a", "b")).distinct().count() == 1
    with_first_df = df.withColumn("first", expr("IF(id < 2, id, NULL)"))
    scanned_df = scan_in_order(
        with_first_df, ["id"], ["a", "b"], number_into="n", fill=["first"]
    )
    assert collect_sorted(scanned_df.select("id", "n", "first")) == [
        (i, i // 2 + 1, i % 2) for i in range(4000)
    ]


def test_hot_group_is_distributed_across_partitions_when_all_dates_are_equal(spark):
    df = spark.range(600_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 10) AS grp", "DATE '2020-01-01' AS day", "id"
    )
    with spark_conf(spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "32"}):
        by_partition = number_rows(df, "n", ["day", "id"], ["grp"]).groupBy(
            spark_partition_id()
        )
        partition_sizes, max_row_numbers = zip(
            *(row[1:] for row in by_partition.agg(F.count("*"), F.max("n")).collect())
        )
    assert max(partition_sizes) < 60_000
    assert max(max_row_numbers) == 200_000


@pytest.mark.parametrize("by", [[], ["grp"]])
def test_row_numbers_are_stable_after_shuffle_output_loss(spark, rows, by):
    numbered_df = number_rows(
        spark.createDataFrame(rows, SCHEMA).repartition(5), "n", ["at", "id"], by
    )
    rows_before = sort_rows(numbered_df.collect())
    sc = spark.sparkContext
    sc._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        sc.getConf().get("spark.executor.id")
    )
    assert sort_rows(numbered_df.collect()) == rows_before


@pytest.mark.parametrize("by", [[], ["grp"]])
@pytest.mark.parametrize("count", [0, 1])
def test_number_rows_handles_empty_and_single_row_input(spark, rows, by, count):
    numbered_df = number_rows(
        spark.createDataFrame(rows[:count], SCHEMA), "n", ["id"], by
    )
    assert collect_sorted(numbered_df.select("n")) == [(1,)] * count


@pytest.mark.parametrize("by", [[], ["grp"]])
def test_running_total_matches_reference(spark, rows, by):
    totals, expected = {}, []
    for _, row_id, group, amount in sort_rows(
        (ts, row_id, group, amount) for group, ts, row_id, _, amount in rows
    ):
        key = group if by else None
        totals[key] = totals.get(key, 0) + (amount or 0)
        expected.append((row_id, totals[key]))
    totals_df = running_total(
        spark.createDataFrame(rows, SCHEMA), "total", "common", ["at", "id"], by
    )
    assert "_slice" in get_plan(totals_df) and collect_sorted(
        totals_df.select("id", "total")
    ) == sort_rows(expected)
