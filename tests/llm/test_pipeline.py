import random
from collections import Counter

import pyarrow as pa

import corpus_pipeline
from formloom.storage import materialize, get_shared_folder
from tests.llm.corpus import (
    insert_insults,
    make_edge_case_documents,
    generate_text,
    records,
    add_colliding_columns,
    words_of,
    write_rows,
)
from tests.llm.test_token_counts import library_ids
from tests.support import collect_sorted

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(11)
    clean_rows = [
        (i, generate_text(rng, rng.randrange(80, 300)), "en", "abc"[i % 3])
        for i in range(150)
    ]
    toxic_rows = [
        (200 + i, insert_insults(rng, generate_text(rng, 100)), "en", "a")
        for i in range(60)
    ]
    duplicates = [(300, *clean_rows[0][1:]), (301, *clean_rows[0][1:])]
    near_duplicates = [(400, clean_rows[1][1] + " more", "en", "b")]
    # Reduce the very long text to one word per line and put it in a fully sampled source so it doesn't dominate the mix.
    edge_cases = [
        (row[0], row[1].replace(" ", "-"), "en", "A") if row[3] == "books" else row
        for row in make_edge_case_documents()
    ]
    path = write_rows(
        tmp_path / "documents.parquet",
        clean_rows + toxic_rows + duplicates + near_duplicates + edge_cases,
    )
    write_rows(
        tmp_path / "labels.parquet",
        [
            (row[0], int(row in toxic_rows))
            for row in clean_rows[:120] + toxic_rows[:45]
        ],
        LABEL_SCHEMA,
    )

    docs_df = add_colliding_columns(spark.read.parquet(path))
    outputs = {}
    docs_df = docs_df.selectExpr("*", "0 AS prediction")
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        output_df = stage(spark, docs_df, str(tmp_path))
        docs_df = materialize(
            output_df.toDF(*map(str, range(len(output_df.columns)))), name
        ).toDF(*output_df.columns)
        outputs[name] = records(docs_df)

    def count_ids(name):
        return Counter(row["doc_id"] for row in outputs[name])

    assert count_ids("toxicity") == Counter(
        row[0] for row in clean_rows + duplicates + near_duplicates + edge_cases
    )
    assert count_ids("toxicity") - count_ids("exact_dedup") == Counter(
        [0, 300, -2, -6, None]
    )
    assert count_ids("exact_dedup") - count_ids("ngram_jaccard_join") == Counter(
        [400, -1]
    )

    words_before, words_after = (
        sum(len(words_of(row["text"])) for row in outputs[name])
        for name in ("ngram_jaccard_join", "source_mixing")
    )
    assert (
        abs(words_after - 1.5 * words_before) < 200
        and count_ids("source_mixing").keys() <= count_ids("ngram_jaccard_join").keys()
    )
    n_tokens = sum(
        len(library_ids(row["text"])) + 1 for row in outputs["source_mixing"]
    )
    assert sum(piece["length"] for piece in outputs["best_fit_packing"]) == n_tokens


def test_handles_empty_corpus_and_cleans_up_intermediate_tables(spark, tmp_path):
    write_rows(tmp_path / "documents.parquet", [])
    write_rows(tmp_path / "labels.parquet", [], LABEL_SCHEMA)
    tables_dir = get_shared_folder(spark) / "formloom"
    existing_tables = set(tables_dir.children())
    assert collect_sorted(corpus_pipeline.run(spark, str(tmp_path))) == []
    assert {
        name.rpartition("-")[0] for name in set(tables_dir.children()) - existing_tables
    } - {"code"} == {"best_fit_packing"}
