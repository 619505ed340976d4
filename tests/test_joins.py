"""Test the join operators against nested-loop reference implementations, with hot, null and duplicate keys."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import date_from_unix_date, spark_partition_id

from formloom.errors import CheckFailed
from formloom.operators.asof import asof_join, nearest_day_join
from formloom.operators.fan_out import fan_out_join, multiway_join
from formloom.operators.groups import filter_to_group_min
from formloom.operators.joins import lookup_join, one_to_many_join, with_lookups
from formloom.operators.ordered import number_rows
from formloom.operators.patch import patch_cells
from formloom.operators.sizes import fits_broadcast, fits_one_task
from formloom.storage import materialize
from tests.support import sort_rows, get_plan, collect_sorted, spark_conf


def reference_join(left, right, how, nulls_match):
    def find_matches(key, rows):
        return [
            value
            for other_key, value in rows
            if other_key == key and (nulls_match or key is not None)
        ]

    if how in ("semi", "anti"):
        return sort_rows(
            row for row in left if bool(find_matches(row[0], right)) == (how == "semi")
        )
    null_padding = [] if how == "inner" else [None]
    rows = [
        (key, a, b) for key, a in left for b in find_matches(key, right) or null_padding
    ]
    return sort_rows(
        rows
        + [
            (key, None, b)
            for key, b in right
            if how == "full" and not find_matches(key, left)
        ]
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_reference(spark, as_if_large, how, nulls_match):
    left = [([1, None, i][i % 3], i) for i in range(2400)]
    right = [(1, 10), (1, 11), (None, 12), (5, 13), (-1, 14)]
    dfs = spark.createDataFrame(left, "k INT, a INT"), spark.createDataFrame(
        right, "k INT, b INT"
    )
    joined_df = lookup_join(*dfs, ["k"], how, spread_by=["a"], nulls_match=nulls_match)
    assert "_salt" in get_plan(joined_df) and "Broadcast" not in get_plan(joined_df)
    assert collect_sorted(joined_df) == reference_join(left, right, how, nulls_match)


@pytest.mark.parametrize(
    "how, nulls_match",
    [("left", False), ("inner", True), ("full", False), ("full", True)],
)
def test_fan_out_join_handles_duplicate_hot_key_rows_on_both_sides(
    spark, as_if_large, how, nulls_match
):
    left = (
        [(1, 0)] * 600 + [(None, 0)] * 600 + [(4, 0)] * 600 + [(2, 1), (2, 2), (7, 3)]
    )
    right = [(2, 0)] * 600 + [(3, 0)] * 600 + [(1, 1), (1, 2), (None, 3), (8, 4)]
    dfs = spark.createDataFrame(left, "k INT, a INT"), spark.createDataFrame(
        right, "k INT, b INT"
    )
    joined_df = fan_out_join(*dfs, ["k"], how, nulls_match=nulls_match)
    assert "_cell" in get_plan(joined_df)
    assert collect_sorted(joined_df) == reference_join(left, right, how, nulls_match)


def test_hot_key_rows_are_distributed_across_partitions(spark, as_if_large):
    skewed_df = spark.range(90_000).selectExpr("IF(id % 3 = 0, 0, id) AS k", "id")
    lookup_df = skewed_df.selectExpr("k", "k AS b").distinct()
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with spark_conf(spark, conf):
        for joined_df in lookup_join(
            skewed_df, lookup_df, ["k"], spread_by=["id"]
        ), fan_out_join(lookup_df, skewed_df.drop("id"), ["k"]):
            partition_sizes = [
                size
                for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
            ]
            assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 9_000


@pytest.mark.parametrize("how", ["left", "inner", "full"])
def test_multiway_join_distributes_key_with_high_fan_out_from_small_inputs(spark, how):
    dfs = [
        spark.range(500).selectExpr(f"IF(id < {n}, 0, id) AS k", f"id AS v{n}")
        for n in (40, 30, 20, 2)
    ]
    joined_pdf = (
        multiway_join(dfs, ["k"], how)
        .withColumn("task", spark_partition_id())
        .where("k = 0")
        .toPandas()
    )
    assert (
        len(joined_pdf)
        == len(joined_pdf.drop(columns="task").dropna().drop_duplicates())
        == 40 * 30 * 20 * 2
    )
    assert joined_pdf.task.value_counts().max() < 2 * len(joined_pdf) / 8


@pytest.mark.parametrize(
    "rows, cell", [(20_000_000, "'x'"), (30_000, "repeat('x', 10000)")]
)
def test_highly_compressed_table_is_not_broadcast_or_processed_in_one_task(
    spark, rows, cell
):
    compressed_df = materialize(
        spark.range(rows).selectExpr("0L AS k", f"{cell} AS note"), "test"
    )
    assert (
        sum(
            Path(urlparse(file).path).stat().st_size
            for file in compressed_df.inputFiles()
        )
        < 1 << 20
    )
    assert not fits_broadcast(compressed_df) and not fits_one_task(compressed_df)
    large_df = spark.range(10**7).selectExpr("id AS k")
    assert "Broadcast" not in get_plan(
        lookup_join(large_df, compressed_df, ["k"], spread_by=["k"])
    )
    assert "_slice" in get_plan(number_rows(compressed_df, "n", ["k"], by=["k"]))


def test_key_column_of_large_wide_table_is_not_broadcast(spark):
    filler_exprs = (f"'x' AS cell_{i}" for i in range(20))
    keys_df = materialize(
        spark.range(20_000).selectExpr("md5(string(id)) AS k", *filler_exprs), "test"
    ).select("k")
    df = spark.range(19_998, 20_002).selectExpr("md5(string(id)) AS k", "id")
    with spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "128k"}):
        matched_df = lookup_join(df, keys_df, ["k"], "semi", spread_by=["id"]).select(
            "id"
        )
        assert "Broadcast" not in get_plan(matched_df)
        assert collect_sorted(matched_df) == [(19_998,), (19_999,)]


def test_multiple_lookups_on_same_key_shuffle_input_once(spark, as_if_large):
    df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 1, id) AS k")
    lookup_dfs = [
        spark.range(3).selectExpr("id AS k", f"id + {n} AS v{n}") for n in (10, 20, 30)
    ]
    joined_df = with_lookups(df, {"k": lookup_dfs}, spread_by=["id"])
    assert get_plan(joined_df).count("Exchange") == 1 + len(lookup_dfs)
    counts_df = joined_df.groupBy("v10", "v20", "v30").count()
    assert collect_sorted(counts_df) == [
        (11, 21, 31, 1001),
        (12, 22, 32, 1),
        (None, None, None, 1998),
    ]


def test_lookup_that_is_small_at_runtime_is_broadcast(spark):
    df = spark.range(3_000_000).selectExpr("id % 3 AS k", "id")
    assert "BroadcastHashJoin" in get_plan(
        lookup_join(df, df.groupBy("k").count(), ["k"], spread_by=["id"])
    )


@pytest.mark.parametrize(
    "limit, fits",
    [("-1", False), ("2047", False), ("2048b", True), ("2k", True), ("1MB", True)],
)
def test_broadcast_threshold_supports_size_units(spark, limit, fits):
    with spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert fits_broadcast(spark.range(256)) == fits


def test_multiway_join_keeps_keys_present_in_only_one_table(spark):
    dfs = [
        spark.createDataFrame([(key, key), (0, key)], f"k INT, v{key} INT")
        for key in (1, 2, 3)
    ]
    joined_df = multiway_join(dfs, ["k"])
    assert collect_sorted(joined_df) == [
        (0, 1, 2, 3),
        (1, 1, None, None),
        (2, None, 2, None),
        (3, None, None, 3),
    ]


def test_one_to_many_join_fails_on_duplicate_parent_key_only_when_matched(spark):
    parent_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "e")], "k INT, owner STRING"
    )
    child_df = spark.createDataFrame([(1, 10), (None, 11), (2, 12)], "k INT, id INT")
    assert collect_sorted(
        one_to_many_join(parent_df, child_df.where("id < 12"), ["k"], spread_by=["id"])
    ) == [(1, 10, "a")]
    with pytest.raises(CheckFailed):
        one_to_many_join(parent_df, child_df, ["k"], spread_by=["id"])


def test_filter_to_group_min_keeps_ties_and_skips_nulls(spark):
    rows = [
        ("a", 1, 1),
        ("a", 1, 2),
        ("a", 2, 3),
        ("a", None, 4),
        ("b", None, 5),
        (None, 9, 6),
    ]
    df = spark.createDataFrame(rows, "k STRING, day INT, id INT")
    assert collect_sorted(
        filter_to_group_min(df, "day", ["k"], spread_by=["id"]).select("id")
    ) == [(1,), (2,), (6,)]


def test_patch_cells_applies_latest_correction_including_null(spark):
    df = spark.createDataFrame(
        [("p", "a", "b"), ("q", "c", "d")], "key STRING, x STRING, `it's` STRING"
    )
    valid_corrections = [
        (2, "p", "x", None),
        (1, "p", "x", "old"),
        (3, "p", "it's", "new"),
    ]
    corrections_df = spark.createDataFrame(
        [*valid_corrections, (4, "nobody", "x", "?"), (5, "q", "key", "?")],
        "row_id BIGINT, target_key STRING, target_column STRING, new_value STRING",
    )
    patched_df = patch_cells(df, corrections_df, "key", ["x", "it's"])
    assert collect_sorted(patched_df) == [("p", None, "new"), ("q", "c", "d")]
    assert collect_sorted(
        patch_cells(patched_df, corrections_df, "key", ["x", "it's"])
    ) == collect_sorted(patched_df)


def generate_timed_rows(rng, count, to_time):
    keys = ["hot"] * 6 + [None, "a", "b", "c"]
    offsets = [None, *range(-20, 20)]
    samples = (
        (rng.choice(keys), rng.choice(offsets), i)
        for i in rng.sample(range(-count, count), count)
    )
    return [
        (key, None if offset is None else to_time(offset), i)
        for key, offset, i in samples
    ]


@pytest.mark.parametrize(
    "direction, ties, sql_type, to_time",
    [
        (
            "backward",
            "first",
            "DATE",
            lambda offset: date(1970, 1, 1) + timedelta(offset),
        ),
        ("forward", "all", "DATE", lambda offset: date(1970, 1, 1) + timedelta(offset)),
        (
            "forward",
            "first",
            "TIMESTAMP_NTZ",
            lambda offset: datetime(2020, 1, 1) + timedelta(microseconds=offset),
        ),
        ("backward", "all", "INT", int),
    ],
)
def test_asof_join_matches_reference(spark, direction, ties, sql_type, to_time):
    rng = random.Random(3)
    left = generate_timed_rows(rng, 1500, to_time)
    right = generate_timed_rows(rng, 60, to_time)

    def find_closest(key, time):
        key_matches = [
            row[1:]
            for row in right
            if None not in (key, time, row[1]) and row[0] == key
        ]
        candidates = [
            row
            for row in key_matches
            if (row[0] <= time if direction == "backward" else row[0] >= time)
        ]
        closest_time = (max if direction == "backward" else min)(
            (row[0] for row in candidates), default=None
        )
        tied_rows = sorted(row for row in candidates if row[0] == closest_time)
        return (tied_rows if ties == "all" else tied_rows[:1]) or [(None, None)]

    joined_df = asof_join(
        spark.createDataFrame(left, f"k STRING, asked {sql_type}, a INT"),
        spark.createDataFrame(right, f"k STRING, offered {sql_type}, b INT"),
        ["k"],
        "asked",
        "offered",
        left_id="a",
        right_id="b",
        direction=direction,
        ties=ties,
    )
    assert collect_sorted(joined_df) == sort_rows(
        row + match for row in left for match in find_closest(*row[:2])
    )


@pytest.mark.parametrize("direction", ["backward", "forward"])
@pytest.mark.parametrize(
    "sql_type, options",
    [
        ("DATE", {"tolerance": 2, "null_times": "match"}),
        (
            "DATE",
            {
                "tolerance": timedelta(days=3, hours=5),
                "inclusive": False,
                "null_times": "match",
            },
        ),
        ("TIMESTAMP_NTZ", {"tolerance": timedelta(0)}),
        ("DATE", {"null_times": "match", "ties": "all"}),
    ],
)
def test_asof_join_with_tolerance_null_times_and_exclusive_bounds(
    spark, direction, sql_type, options
):
    rng = random.Random(4)
    start = date(2020, 1, 1) if sql_type == "DATE" else datetime(2020, 1, 1)
    left, right = (
        generate_timed_rows(rng, count, lambda offset: start + timedelta(offset))
        for count in (1500, 60)
    )
    right += [(key, None, 100 + i) for i, key in enumerate(["hot", "hot", "a", None])]
    tolerance = options.get("tolerance", 99)

    def gap_days(left_time, right_time):
        if None in (left_time, right_time):
            return 0 if left_time == right_time and "null_times" in options else -1
        return (left_time - right_time).days * (1 if direction == "backward" else -1)

    def find_closest(key, time):
        allowed_gaps = range(
            0 if options.get("inclusive", True) else 1,
            getattr(tolerance, "days", tolerance) + 1,
        )
        candidates = [
            row[1:]
            for row in right
            if key and row[0] == key and gap_days(time, row[1]) in allowed_gaps
        ]
        tied_rows = [
            row
            for row in candidates
            if gap_days(time, row[0])
            == min(gap_days(time, other[0]) for other in candidates)
        ]
        return sort_rows(tied_rows)[: None if "ties" in options else 1] or [
            (None, None)
        ]

    left_df = spark.createDataFrame(left, f"k STRING, asked {sql_type}, a INT")
    right_df = spark.createDataFrame(right, f"k STRING, offered {sql_type}, b INT")
    id_kwargs = {"left_id": "a", "right_id": "b"}
    joined_df = asof_join(
        left_df,
        right_df,
        ["k"],
        "asked",
        "offered",
        direction=direction,
        **id_kwargs,
        **options,
    )
    assert collect_sorted(joined_df) == sort_rows(
        row + match for row in left for match in find_closest(*row[:2])
    )


def test_nearest_day_join_prefers_earlier_date_on_tie_and_respects_max_days(spark):
    def make_date_df(rows, date_col):
        df = spark.createDataFrame(rows, f"k STRING, {date_col}_no INT")
        return df.withColumn(date_col, date_from_unix_date(f"{date_col}_no"))

    left_df = make_date_df(
        [("a", day) for day in (4, 5, 10, 12, 13, 19, 20, None)]
        + [("b", 11), (None, 14)],
        "asked",
    )
    right_df = make_date_df([("a", 10), ("a", 14), ("a", None), (None, 14)], "offered")
    joined_df = nearest_day_join(
        left_df, right_df, ["k"], "asked", "offered", max_days=5
    )
    matches = {
        left_day: right_day
        for left_day, right_day in collect_sorted(
            joined_df.select("asked_no", "offered_no")
        )
    }
    assert matches == {5: 10, 10: 10, 12: 10, 13: 14, 19: 14} | dict.fromkeys(
        [4, 20, None, 11, 14]
    )
