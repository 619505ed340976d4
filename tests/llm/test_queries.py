"""Tests for the corpus queries, run against the shared test tables."""

import re
import struct
from collections import Counter
from itertools import cycle, pairwise
from pathlib import Path
from zlib import crc32

import duckdb
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from formloom.llm import queries, recipe, statements
from tests.llm.corpus import records, words_of
from tests.llm.test_quality_rules import reference_counts
from tests.llm.test_token_counts import library_ids
from tests.support import assert_same_rows, get_plan, collect_sorted


@pytest.fixture(scope="module")
def corpus_dir(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def texts(corpus_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }


def assert_matches_duckdb(actual_df, sql, corpus_dir):
    with duckdb.connect() as conn:
        for path in Path(corpus_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        expected = conn.sql(sql)
        assert actual_df.columns == expected.columns
        assert_same_rows(collect_sorted(actual_df), expected.fetchall())


@pytest.mark.parametrize(
    "name",
    ["exact_copies", "near_copy_classes", "benchmark_matches", "spelling_variants"],
)
def test_query_matches_reference_sql(spark, corpus_dir, name):
    assert_matches_duckdb(
        getattr(queries, name)(spark, corpus_dir),
        getattr(statements, name.upper()),
        corpus_dir,
    )


def test_url_verdicts_match_reference_sql(spark, corpus_dir, tmp_path):
    pages = pq.read_table(f"{corpus_dir}/pages.parquet")
    pq.write_table(pages, tmp_path / "pages.parquet")
    pq.write_table(pages.select(["url"])[::3], tmp_path / "blocklist.parquet")
    assert_matches_duckdb(
        queries.url_verdicts(spark, str(tmp_path)), statements.URL_VERDICTS, tmp_path
    )


def test_license_labels_extend_base_phrase_matches(spark, data_dir):
    labelled_df = queries.license_labels(spark, str(data_dir / "sf0.01"))
    assert_matches_duckdb(
        labelled_df.select(labelled_df.columns[:6]),
        statements.BASE_LICENSE_PHRASES,
        data_dir / "sf0.01",
    )
    rows = records(labelled_df)
    for row in rows:
        all_labels = {
            label
            for column in ("base_labels", "licenses")
            for label in row[column].split(",")
            if label
        }
        assert row["labels"] == ",".join(sorted(all_labels)) and (
            0 < row["score"] <= 1 if all_labels else row["score"] == 0
        )
    assert {row["licenses"] for row in rows} >= {
        "",
        "apache-2.0",
        "cc-by-nc-4.0",
        "gpl-3.0",
        "mit",
        "reserved",
    }


def test_shards_include_sizes_and_checksums_without_python_udfs(
    spark, corpus_dir, texts
):
    sharded_df = queries.stratified_shards(spark, corpus_dir)
    assert "Python" not in get_plan(sharded_df)
    single_partition_inputs = re.findall(
        r"SinglePartition.*\n\W*(.*)", get_plan(sharded_df)
    )
    assert all(
        node.startswith("HashAggregate(keys=[_cell") for node in single_partition_inputs
    )
    actual = {
        row["doc_id"]: (row["size"], row["text_crc32"]) for row in records(sharded_df)
    }
    assert actual == {
        doc_id: (len(text.encode()) + 8, crc32(text.encode()))
        for doc_id, text in texts.items()
    }


def test_token_counts_flag_documents_exceeding_sequence_length(
    spark, corpus_dir, texts
):
    counts = {doc_id: len(library_ids(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 1024)
        for doc_id, n in counts.items()
    ]
    assert_same_rows(collect_sorted(queries.token_counts(spark, corpus_dir)), expected)


def test_quality_verdict_counts_match_python_reference(spark, corpus_dir, texts):
    rows = records(queries.quality_verdicts(spark, corpus_dir))
    assert len(rows) == len(texts) and all(
        reference_counts(texts[row["doc_id"]]).items() <= row.items() for row in rows
    )
    assert {(row["base_failed"], row["kept"]) for row in rows} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_source_mix_meets_targets_for_round_robin_weights(spark, corpus_dir, texts):
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist():
        source_sizes[row["source"]] += len(words_of(row["text"]))
    weights, targets = dict(zip(sorted(source_sizes), cycle([5, 2, 1]))), {}
    while weights:
        words_per_weight = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 2 * source_sizes[source]
            for source, weight in weights.items()
            if weight * words_per_weight > 2 * source_sizes[source]
        }
        targets |= capped_targets or {
            source: weight * words_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }

    for row in records(queries.source_mix(spark, corpus_dir)):
        assert (row["size"], row["source_size"]) == (
            len(words_of(texts[row["doc_id"]])),
            source_sizes[row["source"]],
        )
        assert (
            row["target"] == pytest.approx(targets[row["source"]])
            and row["taken"] <= 2 * row["size"]
        )
        sampled_sizes[row["source"]] += row["taken"]
    max_doc_size = max(len(words_of(text)) for text in texts.values())
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_size / 2
        for source, target in targets.items()
    )


def test_packed_pieces_include_token_id_checksums(spark, corpus_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        ids = [*library_ids(text), 2]
        for piece, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -1024))])
        ):
            checksum = crc32(struct.pack(f"<{end - start}I", *ids[start:end]))
            expected.append((doc_id, piece, start, end - start, checksum))
    packed_df = queries.packed_pieces(spark, corpus_dir)
    assert_same_rows(
        collect_sorted(
            packed_df.select("doc_id", "piece", "start", "length", "ids_crc32")
        ),
        expected,
    )


@pytest.mark.parametrize(
    "label, divisor, remainder", [("quality", 3, 1), ("toxic", 5, 0)]
)
def test_training_labels_exclude_held_out_documents(
    spark, corpus_dir, label, divisor, remainder
):
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    expected = [
        (row["doc_id"], row[label])
        for row in labels
        if crc32(b"%d" % row["doc_id"]) % divisor != remainder
    ]
    assert_same_rows(
        collect_sorted(recipe.read_training_labels(spark, corpus_dir, label)), expected
    )


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_separate_classes_on_held_out_documents(
    spark, data_dir, query, label
):
    predictions = query(spark, str(data_dir / "sf0.01")).filter("held_out").toArrow()
    labelled = predictions.join(
        pq.read_table(data_dir / "sf0.01" / "labels.parquet"),
        "doc_id",
        join_type="inner",
    )
    positive_rates = [
        pc.mean(labelled.filter(pc.field(label) == value)["predicted"]).as_py()
        for value in (0, 1)
    ]
    assert positive_rates[0] < 0.1 and positive_rates[1] > 0.8
