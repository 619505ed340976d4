"""Tests for the toxicity classifier. The insults used here are synthetic test data."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from formloom.llm import toxicity
from formloom.llm.lexicon import TermStatistics, Lexicon
from formloom.llm.toxicity import (
    FEATURES,
    extract_dense_features,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    INSULTS,
    assert_colliding_columns_preserved,
    insert_insults,
    make_edge_case_documents,
    generate_text,
    records,
    add_colliding_columns,
)
from tests.llm.test_quality_classifier import LABEL_SCHEMA
from tests.support import get_plan, collect_sorted

RNG = random.Random(10)
TEXTS = [generate_text(RNG, RNG.randrange(20, 200)) for _ in range(500)]
ROWS = [
    (i, insert_insults(RNG, text) if i % 5 == 0 else text)
    for i, text in enumerate(TEXTS)
]
OBFUSCATED_ROW = (500, generate_text(RNG, 60) + " BL0CKH3AD!! n.i.n.c.o.m.p.o.o.p")


@pytest.fixture(scope="module")
def model(table):
    labels = [(i, int(i % 5 == 0)) for i in range(350)] + [
        (-1, 0),
        (-6, 0),
        (None, 1),
        (400, None),
        (401, 7),
    ]
    return fit_toxicity_model(
        add_colliding_columns(table(ROWS + make_edge_case_documents())),
        table(labels, LABEL_SCHEMA),
        n_trees=3,
    )


def test_classifies_held_out_and_obfuscated_texts(table, model):
    rows = [*ROWS[350:], OBFUSCATED_ROW, *make_edge_case_documents()]
    scored_rows = records(score_toxicity(add_colliding_columns(table(rows)), model))
    assert len(scored_rows) == len(rows) and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )
    assert sorted(row["doc_id"] for row in scored_rows if row["score"] >= 0.5) == list(
        range(350, 501, 5)
    )
    assert np.mean([row["score"] for row in scored_rows]) == pytest.approx(
        31 / len(rows), abs=0.03
    )
    assert_colliding_columns_preserved(scored_rows, "score")


def test_lexicon_contains_exactly_the_insults(model):
    assert sorted(model.lexicon.ratios) == sorted(f"{word}$" for word in INSULTS)


def test_lexicon_includes_all_discriminative_terms_without_size_limit(table):
    rng = random.Random(1)
    terms = {"".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(2800)}
    terms = sorted({term[:4]: term for term in sorted(terms)}.values())[:2600]
    texts = [f"you {term}" for term in terms] * 4 + [
        "you are very welcome here indeed"
    ] * 8000
    examples_df = table(enumerate(texts)).selectExpr(
        "*", "int(doc_id < 10400) AS label", "doc_id % 3 AS fold"
    )
    assert sorted(TermStatistics.of(examples_df, 3).lexicon().ratios) == [
        f"{term}$" for term in terms
    ]


def test_calibration_matches_isotonic_regression_on_held_out_examples(
    table, monkeypatch
):
    rng = random.Random(2)
    original_fit = toxicity.IsotonicRegression.fit
    fit_inputs = []
    labels = [(i, int(rng.random() < (0.8 if i % 5 == 0 else 0.1))) for i in range(500)]
    monkeypatch.setattr(
        toxicity.IsotonicRegression,
        "fit",
        lambda self, df: fit_inputs.append(df) or original_fit(self, df),
    )
    calibration = fit_toxicity_model(
        table(ROWS), table(labels, LABEL_SCHEMA), n_trees=2
    ).calibration

    raw_scores, labels = np.array(collect_sorted(fit_inputs[0])).T
    unique_scores = np.unique(raw_scores)
    positive_rates = {
        (a, b): labels[(raw_scores >= a) & (raw_scores <= b)].mean()
        for a in unique_scores
        for b in unique_scores[unique_scores >= a]
    }
    expected = [
        max(
            min(positive_rates[a, b] for b in unique_scores[unique_scores >= x])
            for a in unique_scores[unique_scores <= x]
        )
        for x in unique_scores
    ]
    assert 150 < len(raw_scores) < 250 and [
        calibration.predict(float(x)) for x in unique_scores
    ] == pytest.approx(expected)


def test_features_match_python_reference():
    # Map each surface form to (lexicon ratio, is second person, is obfuscated).
    word_attributes = {
        "oaf": (20, 0, 0),
        "OAFS,": (0, 0, 0),
        "(dund3rhead)!!": (500, 0, 1),
        "You": (0, 1, 0),
        "y0u!": (0, 1, 1),
    }
    word_attributes |= {"o.a.f": (20, 0, 1), "1984": (0, 0, 0), "plain": (0, 0, 0)}
    rng = random.Random(3)
    texts = [
        rng.choices(list(word_attributes), k=rng.randrange(12)) for _ in range(300)
    ]
    actual = extract_dense_features(
        pa.array(map(" ".join, texts)), Lexicon({"dunder": 500.0, "oaf$": 20.0})
    )
    for words, features in zip(texts, actual):
        ratios, second_person_flags, obfuscated_flags = (
            [word_attributes[word][i] for word in words] for i in range(3)
        )
        hits = [position for position, ratio in enumerate(ratios) if ratio]
        proximities = [
            1 / abs(hit - position)
            for hit in hits
            for position, is_second_person in enumerate(second_person_flags)
            if is_second_person
        ]
        totals = {
            "lexicon_density": len(hits),
            "strong_lexicon_density": ratios.count(500),
            "second_person_rate": sum(second_person_flags),
            "capitals_rate": sum(word.isupper() for word in words),
            "punctuation_rate": sum(
                len(word) - len(word.strip(string.punctuation)) for word in words
            ),
            "exclamation_rate": sum(word.count("!") for word in words),
            "obfuscation_rate": sum(obfuscated_flags),
        }
        expected = {
            name: total / max(len(words), 1) for name, total in totals.items()
        } | {
            "lexicon_hits": len(hits),
            "highest_ratio": max(ratios, default=0),
            "second_person_proximity": max(proximities, default=0),
        }
        assert dict(zip(FEATURES, features)) == pytest.approx(expected)


def test_drop_toxic_extracts_features_once_and_preserves_columns(table, model):
    filtered_df = drop_toxic(add_colliding_columns(table(ROWS[350:])), model)
    assert get_plan(filtered_df).count("ArrowEvalPython") == 1
    assert len(rows := records(filtered_df)) == 120
    assert_colliding_columns_preserved(rows)
    assert collect_sorted(drop_toxic(table([]), model)) == []


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 1)], 1.0)])
def test_handles_empty_or_single_class_training_set(table, labels, score):
    docs_df = table([(1, "some text"), (2, None)])
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, table(labels, LABEL_SCHEMA))
    )
    assert collect_sorted(scored_df.select("score")) == [(score,)] * 2


def test_features_match_known_values():
    lexicon = Lexicon({"dunder": 500.0, "oaf$": 20.0})
    texts = ["oafs and you", "You utter DUND3RPATE!! oaf", "oaf", "", "you 1984"]
    features = [
        dict(zip(FEATURES, row))
        for row in extract_dense_features(pa.array(texts), lexicon)
    ]
    assert features[1] == {
        "lexicon_density": 0.5,
        "strong_lexicon_density": 0.25,
        "lexicon_hits": 2,
        "highest_ratio": 500,
        "second_person_rate": 0.25,
        "second_person_proximity": 0.5,
        "capitals_rate": 0.25,
        "punctuation_rate": 0.5,
        "exclamation_rate": 0.5,
        "obfuscation_rate": 0.25,
    }
    assert [row["lexicon_hits"] for row in features] == [0, 2, 1, 0, 0]
    assert (
        features[2]["second_person_proximity"] == features[4]["obfuscation_rate"] == 0
    )
    assert not any(features[3].values())
