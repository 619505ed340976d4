from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from formloom.llm.columns import seeded_fraction
from formloom.llm.ranks import rank_shuffled
from formloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    ZERO_OPEN_COST_CONF,
    assert_colliding_columns_preserved,
    max_rows_per_task,
    make_edge_case_documents,
    records,
    add_colliding_columns,
)
from tests.support import sort_rows, collect_sorted, spark_conf

SOURCE_SIZES = {"web": 1000, "books": 333, None: 70, "rare": 3}
ROWS = [
    (i, "", "en", source) for i, source in enumerate(Counter(SOURCE_SIZES).elements())
]


def assert_shards_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )


def test_each_shard_and_its_first_half_match_source_distribution(table):
    rows = records(assign_shards(table(ROWS), 7))
    assert_shards_balanced_and_contiguous(rows, 7)
    for shard in range(7):
        for prefix_length in (100, len(ROWS)):
            source_counts = Counter(
                row["source"]
                for row in rows
                if row["shard"] == shard and row["slot"] < prefix_length
            )
            assert all(
                abs(source_counts[source] - n * source_counts.total() / len(ROWS)) < 2
                for source, n in SOURCE_SIZES.items()
            )


def test_rows_are_ordered_by_fractional_rank(table):
    random_draws = collect_sorted(
        table(ROWS).select(
            seeded_fraction(3, "doc_id"),
            seeded_fraction(3, "source"),
            "source",
            "doc_id",
        )
    )
    ranks, fractional_ranks = Counter(), []
    for _, offset, source, doc_id in sorted(random_draws, key=lambda row: row[0]):
        fractional_ranks.append(
            ((ranks[source] + offset) / SOURCE_SIZES[source], doc_id)
        )
        ranks[source] += 1
    expected = [
        (position * 7 // len(ROWS), doc_id)
        for position, (_, doc_id) in enumerate(sorted(fractional_ranks))
    ]
    sharded_rows = collect_sorted(
        assign_shards(table(ROWS), 7, seed=3).select("shard", "slot", "doc_id")
    )
    assert [(shard, doc_id) for shard, _, doc_id in sharded_rows] == expected


def test_order_depends_on_seed_but_not_partitioning(table):
    docs_df = table(ROWS)
    baseline, repartitioned, reseeded = (
        collect_sorted(assign_shards(df, 7, seed).select("shard", "slot", "doc_id"))
        for df, seed in [(docs_df, 1), (docs_df.repartition(5), 1), (docs_df, 2)]
    )
    assert baseline == repartitioned != reseeded
    web_doc_ids = [doc_id for _, _, doc_id in baseline if doc_id < 1000]
    assert web_doc_ids != sorted(web_doc_ids)


def test_edge_case_rows_get_unique_slots_with_more_shards_than_rows(table):
    rows = records(
        assign_shards(add_colliding_columns(table(make_edge_case_documents())), 24)
    )
    assert_shards_balanced_and_contiguous(rows, 24)
    assert sort_rows((row["doc_id"], row["text"]) for row in rows) == sort_rows(
        row[:2] for row in make_edge_case_documents()
    )
    assert_colliding_columns_preserved(rows, "shard")


def test_handles_empty_input_and_rejects_zero_shards(table):
    assert collect_sorted(assign_shards(table([]), 3)) == []
    with pytest.raises(ValueError):
        assign_shards(table([]), 0)


def test_hot_source_and_many_small_sources_do_not_skew_partitions(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "string(IF(id % 3 = 0, 0, id)) AS source"
    )
    with spark_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_stats = (
            assign_shards(docs_df, 2)
            .groupBy(spark_partition_id())
            .agg(count("*"), F.max("slot"))
            .collect()
        )
    assert (
        max(row[1] for row in partition_stats) < 9000
        and max(row[2] for row in partition_stats) == 14_999
    )


@pytest.mark.parametrize("doc_id, source", [(None, None), (5, "web")])
def test_duplicate_ids_are_ranked_deterministically_without_skew(
    spark, table, doc_id, source
):
    docs_df = table([*ROWS, *[(doc_id, "", "en", source)] * 6000])
    expected = collect_sorted(assign_shards(docs_df, 7))
    with spark_conf(spark, ZERO_OPEN_COST_CONF):
        assert collect_sorted(assign_shards(docs_df, 7)) == expected
        assert (
            max_rows_per_task(
                rank_shuffled(docs_df, ["source"], ["doc_id"], seed=0), "rank"
            )
            < 2500
        )


def test_written_shards_are_in_slot_order(table, folder, tmp_path):
    write_shards(assign_shards(table(ROWS), 2), folder, "train")
    for shard in range(2):
        files = sorted(tmp_path.glob(f"train/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(703))
