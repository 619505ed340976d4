import random

import numpy as np
import pyarrow as pa
import pytest

from formloom.llm import quality_classifier
from formloom.llm.labelled import draw_training_sample
from formloom.llm.quality_classifier import fit_quality_model, score_quality
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_edge_case_documents,
    generate_text,
    records,
    add_colliding_columns,
)
from tests.support import collect_sorted

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
# Transformations that deliberately corrupt a text to produce low-quality examples.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "## "),
    lambda text: " ".join(sorted(text.split()[:9] * 9)),
]


def test_classifies_held_out_texts(table):
    rng = random.Random(4)
    texts = [generate_text(rng, rng.randrange(30, 200)) for _ in range(400)]
    rows = [
        (i, TEXT_CORRUPTIONS[i % 3](text) if i % 4 == 0 else text)
        for i, text in enumerate(texts)
    ] + make_edge_case_documents()
    labels = [(i, int(i % 4 != 0)) for i in range(250)] + [
        (-1, 1),
        (-6, 1),
        (None, 0),
        (300, None),
        (999, 0),
    ]
    docs_df = add_colliding_columns(table(rows))
    scored_rows = records(
        score_quality(docs_df, fit_quality_model(docs_df, table(labels, LABEL_SCHEMA)))
    )

    assert len(scored_rows) == len(rows) and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )
    held_out_rows = [row for row in scored_rows if (row["doc_id"] or 0) >= 250]
    assert (
        np.mean(
            [(row["score"] >= 0.5) == (row["doc_id"] % 4 != 0) for row in held_out_rows]
        )
        >= 0.98
    )
    assert (
        len({row["score"] for row in scored_rows if not (row["text"] or "").strip()})
        == 1
    )
    assert_colliding_columns_preserved(scored_rows, "score")


@pytest.mark.parametrize("labels, low, high", [([], 0.5, 0.5), ([(1, 0)], 0.0, 0.1)])
def test_handles_empty_or_single_class_training_set(table, labels, low, high):
    docs_df = table([(1, "some text"), (2, None)])
    model = fit_quality_model(docs_df, table(labels, LABEL_SCHEMA))
    assert [
        low <= row["score"] <= high for row in records(score_quality(docs_df, model))
    ] == [True, True]
    assert collect_sorted(score_quality(table([]), model)) == []


def test_coordinate_descent_finds_max_margin_solution():
    vectors = [np.array([0]), np.array([1]), np.array([0])]
    signs = np.array([1.0, -1.0, 1.0])
    weights, bias = quality_classifier._dual_coordinate_descent(
        vectors, signs, np.array([2.0, -3.0]), cost=10, seed=0
    )
    assert [*weights, bias] == pytest.approx([1, 1, 0], abs=0.05)


def test_log_count_ratios_and_objective_match_dense_reference(table):
    rng = np.random.default_rng(5)
    labels = rng.integers(2, size=120)
    has_ngram = rng.random((120, 40)) < np.outer(
        1 + labels * 0.8, np.linspace(0.01, 0.4, 40)
    )
    schema = pa.schema({"label": pa.int32(), "ngrams": pa.list_(pa.int32())})
    ngrams, ratios = quality_classifier._log_count_ratios(
        table(zip(labels, map(np.flatnonzero, has_ngram)), schema)
    )
    assert (
        ngrams.tolist()
        == np.flatnonzero(
            has_ngram.sum(axis=0) >= quality_classifier.MIN_TEXTS_PER_NGRAM
        ).tolist()
    )
    pos_counts, neg_counts = (
        1 + has_ngram[labels == label][:, ngrams].sum(axis=0) for label in (1, 0)
    )
    assert ratios == pytest.approx(
        np.log(pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum()))
    )

    features = has_ngram[:, ngrams] * ratios
    signs = 2.0 * labels - 1
    signed_features = signs[:, None] * np.column_stack(
        [features / np.linalg.norm(features, axis=1, keepdims=True), np.ones(120)]
    )
    gram = signed_features @ signed_features.T
    duals = np.zeros(120)
    step_size = 1 / np.linalg.norm(gram, 2)
    for _ in range(20_000):
        duals = np.clip(duals + step_size * (1 - gram @ duals), 0, 1)
    coefficients = np.append(
        *quality_classifier._dual_coordinate_descent(
            list(map(np.flatnonzero, has_ngram[:, ngrams])), signs, ratios, 1, 0
        )
    )
    objective = (
        coefficients @ coefficients / 2
        + np.maximum(1 - signed_features @ coefficients, 0).sum()
    )
    assert objective == pytest.approx(duals.sum() - duals @ gram @ duals / 2, rel=0.01)


def test_logs_when_fit_does_not_converge(monkeypatch, caplog):
    monkeypatch.setattr(quality_classifier, "_MAX_EPOCHS", 1)
    quality_classifier._dual_coordinate_descent(
        [np.array([0])], np.array([1.0]), np.array([2.0]), cost=10, seed=0
    )
    assert "from its optimum after 1 epochs" in caplog.text


def test_training_sample_is_deduplicated_and_respects_limits(table):
    docs_df = table([(i, f"{min(i, 49):010d}") for i in range(100)])
    labels_df = table([(i, 1) for i in range(100)] * 2, LABEL_SCHEMA)
    assert (
        draw_training_sample(
            docs_df, labels_df, max_rows=1000, max_bytes=1000, seed=0
        ).count()
        == 50
    )
    assert (
        draw_training_sample(
            docs_df, labels_df, max_rows=1000, max_bytes=70, seed=0
        ).count()
        == 7
    )
    assert (
        draw_training_sample(
            docs_df.filter("doc_id < 49"), labels_df, max_rows=9, max_bytes=1000, seed=0
        ).count()
        == 9
    )
