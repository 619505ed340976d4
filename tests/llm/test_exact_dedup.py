from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, count, count_if, spark_partition_id

from formloom.llm.exact_dedup import drop_copies, find_copies, find_heavy_hitters
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_edge_case_documents,
    records,
    add_colliding_columns,
)
from tests.support import sort_rows, collect_sorted, spark_conf

ROWS = (
    make_edge_case_documents()
    + [(i, ["hot", f"text {i % 700}", "Hot "][i % 3]) for i in range(3000)]
    + [(2997, "hot")]
)


def reference_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    return {
        text: sorted(ids, key=lambda i: (i is not None, i), reverse=True)
        for text, ids in groups.items()
    }


def test_assigns_each_row_to_its_duplicate_group(table):
    expected = [
        (doc_id, ids[0], len(ids), position == 0, sha256(text.encode()).hexdigest())
        for text, ids in reference_dedup(ROWS).items()
        for position, doc_id in enumerate(ids)
    ]
    assert collect_sorted(find_copies(add_colliding_columns(table(ROWS)))) == sort_rows(
        expected
    )


def test_keeps_exactly_one_row_per_text(table):
    deduplicated_rows = records(drop_copies(add_colliding_columns(table(ROWS))))
    expected = [(text, ids[0]) for text, ids in reference_dedup(ROWS).items()]
    assert sort_rows(
        (row["text"] or "", row["doc_id"]) for row in deduplicated_rows
    ) == sort_rows(expected)
    assert_colliding_columns_preserved(deduplicated_rows)


def test_handles_empty_table(table):
    assert (
        collect_sorted(find_copies(table([])))
        == collect_sorted(drop_copies(table([])))
        == []
    )


def test_finds_heavy_hitters_when_distinct_digests_far_exceed_counters(spark):
    digests_df = spark.range(150_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "binary(string(CASE WHEN id % 3 = 0 THEN -1 WHEN id % 150 = 1 THEN -2 ELSE id END)) AS digest",
    )
    heavy_hitters_df = find_heavy_hitters(
        digests_df.withColumn("row_no", -col("doc_id"))
    )
    assert collect_sorted(heavy_hitters_df) == [
        (b"-1", 149_997, 50_000, -149_997),
        (b"-2", 149_851, 1000, -149_851),
    ]


@pytest.mark.parametrize("hot_id", ["id", "0", "NULL"])
def test_hot_text_does_not_skew_partitions(spark, hot_id):
    docs_df = spark.range(60_000, numPartitions=8).selectExpr(
        f"IF(id % 3 = 0, {hot_id}, id) AS doc_id",
        "string(IF(id % 3 = 0, 0, id)) AS text",
    )
    with spark_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_counts = (
            find_copies(docs_df)
            .groupBy(spark_partition_id())
            .agg(count("*"), count_if("kept"))
            .collect()
        )
    assert (
        sum(row[2] for row in partition_counts) == 40_001
        and max(row[1] for row in partition_counts) < 12_000
    )
