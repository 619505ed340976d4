import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from formloom.llm import mixing
from formloom.llm.mixing import apply_mix, plan_mix, compute_source_targets
from formloom.storage import materialize
from tests.llm.corpus import (
    ZERO_OPEN_COST_CONF,
    assert_colliding_columns_preserved,
    max_rows_per_task,
    make_edge_case_documents,
    records,
    add_colliding_columns,
    words_of,
)
from tests.support import (
    NO_BROADCAST_CONF,
    sort_rows,
    get_plan,
    collect_sorted,
    spark_conf,
)

WEIGHT_SCHEMA = pa.schema({"source": pa.string(), "weight": pa.int32()})
SIZE_SCHEMA = pa.schema({"source": pa.string(), "source_size": pa.int64()})


@pytest.mark.parametrize(
    "scale, expected",
    [
        (0.1, {"a": 62.5, "b": 25, "c": 0, "unweighted": 0, None: 12.5}),
        (1.5, {"a": 100, "b": 600, "c": 0, "unweighted": 0, None: 800}),
        (5.0, {"a": 100, "b": 600, "c": 0, "unweighted": 0, None: 1200}),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(table, scale, expected):
    sizes_df = table(
        [("a", 50), ("b", 300), ("c", 0), ("unweighted", 50), (None, 600)], SIZE_SCHEMA
    )
    weights_df = table(
        [
            ("a", 2),
            ("a", 3),
            ("b", 2),
            ("c", 4),
            ("absent", 9),
            ("unweighted", None),
            (None, 1),
        ],
        WEIGHT_SCHEMA,
    )
    targets_df = compute_source_targets(
        sizes_df, weights_df, scale, max_repeats=2
    ).select("source", "target")
    assert dict(collect_sorted(targets_df)) == pytest.approx(expected)


def test_meets_word_and_document_targets_per_source_over_multiple_passes(table):
    rng = random.Random(8)
    sources = Counter({"hot": 900, "mid": 200, None: 60}).elements()
    docs_df = table(
        (i, "w " * int(rng.lognormvariate(5, 1)), "en", source)
        for i, source in enumerate(sources)
    )
    weights_df = table([("hot", 10), ("mid", 5), (None, 1)], WEIGHT_SCHEMA)
    plan_df, repartitioned_plan_df = (
        plan_mix(df, weights_df, 1.0, 3, block_docs=24)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert collect_sorted(plan_df) == collect_sorted(repartitioned_plan_df)

    for _, rows in plan_df.toPandas().groupby("source", dropna=False):
        target = rows["target"].iloc[0]
        rate = target / rows["size"].sum()
        assert set(rows["copies"]) == {int(rate), int(rate) + 1}
        assert (
            abs((rows["size"] * rows["copies"]).sum() - target)
            < rows["size"].mean() / 2
        )
        assert abs(rows["copies"].sum() - rate * len(rows)) < 3


def test_flight_phase_is_unbiased_and_preserves_word_and_document_totals():
    initial_probs = np.linspace(0.1, 0.9, 8)
    word_counts = np.array([900.0, 400, 300, 300, 120, 50, 7, 0])
    outcomes = []
    for seed in range(1500):
        mixing._run_flight_phase(
            probs := initial_probs.copy(),
            word_counts,
            np.random.default_rng(seed),
            until=2,
        )
        assert np.count_nonzero(probs % 1) <= 2
        outcomes.append(probs)
    assert np.allclose(
        np.array(outcomes) @ word_counts, initial_probs @ word_counts
    ) and np.allclose(np.sum(outcomes, axis=1), initial_probs.sum())
    assert np.mean(outcomes, axis=0) == pytest.approx(initial_probs, abs=0.04)


@pytest.mark.parametrize("words", [[5.0] * 6, [0.0] * 6, [99.0, 5, 5, 5, 5, 5]])
def test_flight_phase_handles_tied_sizes(words):
    mixing._run_flight_phase(
        probs := np.full(6, 0.5), np.array(words), np.random.default_rng(0), until=2
    )
    assert np.count_nonzero(probs % 1) <= 2 and probs @ words == pytest.approx(
        sum(words) / 2
    )


def test_plans_and_replicates_edge_case_rows_unchanged(table):
    docs_df = add_colliding_columns(table(make_edge_case_documents()))
    plan_df = plan_mix(
        docs_df,
        table([("web", 1), ("books", 1), (None, 1)], WEIGHT_SCHEMA),
        scale=0.9,
        max_repeats=2,
    )
    copies_by_source = {"web": 2, None: 2, "books": 1, "é": 0}
    expected = [
        (doc_id, len(words_of(text)), copies_by_source[source])
        for doc_id, text, _, source in make_edge_case_documents()
    ]
    assert collect_sorted(plan_df.select("doc_id", "size", "copies")) == sort_rows(
        expected
    )

    mixed_rows = records(apply_mix(docs_df, plan_df))
    expected_rows = [
        row
        for row in make_edge_case_documents()
        for _ in range(copies_by_source[row[3]])
    ]
    assert sort_rows(tuple(row.values())[:4] for row in mixed_rows) == sort_rows(
        expected_rows
    )
    assert_colliding_columns_preserved(mixed_rows)


def test_heavily_duplicated_row_meets_target_without_partition_skew(spark, table):
    regular_rows = [(i, "w " * (i % 40), "en", None) for i in range(500)]
    docs_df = table(
        [
            *regular_rows,
            *regular_rows[:50],
            *[(None, "the same row again", "en", None)] * 6000,
        ]
    )
    weights_df = table([(None, 1)], WEIGHT_SCHEMA)
    expected = collect_sorted(plan_df := plan_mix(docs_df, weights_df, 1.5, 2))
    assert abs(plan_df.selectExpr("sum(size * copies) - max(target)").first()[0]) < 10
    planned_copies = +Counter(
        dict(collect_sorted(plan_df.groupBy("doc_id").sum("copies")))
    )
    assert (
        Counter(row[0] for row in collect_sorted(apply_mix(docs_df, plan_df)))
        == planned_copies
    )

    for conf in (ZERO_OPEN_COST_CONF, NO_BROADCAST_CONF):
        with spark_conf(spark, conf):
            assert (
                collect_sorted(
                    plan_df := plan_mix(docs_df.repartition(6), weights_df, 1.5, 2)
                )
                == expected
            )
            mixed_df = apply_mix(docs_df, plan_df)
            assert (
                Counter(row[0] for row in collect_sorted(mixed_df)) == planned_copies
                and max_rows_per_task(mixed_df, "text") < 3500
            )


def test_apply_mix_shuffles_and_sorts_each_side_once(table, as_if_large):
    docs_df = table((i, "w " * i, "en", "web") for i in range(50))
    plan_df = materialize(
        plan_mix(docs_df, table([("web", 1)], WEIGHT_SCHEMA), 1.5, 2), "plan"
    )
    physical_plan = get_plan(apply_mix(docs_df, plan_df))
    assert (
        physical_plan.count("Exchange hashpartitioning")
        == physical_plan.count("Sort [")
        == 2
    ), physical_plan


def test_handles_empty_table(table):
    plan_df = plan_mix(table([]), table([("web", 1)], WEIGHT_SCHEMA))
    assert (
        collect_sorted(plan_df) == collect_sorted(apply_mix(table([]), plan_df)) == []
    )
