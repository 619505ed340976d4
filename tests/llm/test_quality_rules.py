import math
import random
import unicodedata
from collections import Counter

import numpy as np
import pytest

from formloom.llm import quality_rules
from formloom.llm.quality_rules import (
    apply_quality_rules,
    fit_reference_profiles,
    judge_corpus,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_edge_case_documents,
    generate_text,
    records,
    add_colliding_columns,
    words_of,
)
from tests.support import assert_same_rows, get_plan, collect_sorted, written_plans

RNG = random.Random(3)
CLEAN_ROWS = [
    (i, generate_text(RNG, RNG.randrange(50, 400), lang), lang)
    for i, lang in enumerate(["en", "de"] * 40)
]
# Deliberately corrupted or mislabelled texts, keyed by doc_id.
JUNK_TEXTS = {
    100: generate_text(RNG, 200).upper(),
    101: generate_text(RNG, 200).replace(" ", "$$$ "),
    102: " ".join(word for word in words_of(generate_text(RNG, 400)) if len(word) > 5),
    103: generate_text(RNG, 200, "de"),
}
EDGE_CASE_TEXTS = [
    "a b c a b c",
    "a a a a",
    "a b c x a b d",
    "a b\n\n \na b\n \na b\r\na b\n#*$%&|<>!",
    generate_text(RNG, 49),
    " ".join(RNG.choices("abcd", k=80)),
    "spam " * 30_000,
]
ROWS = [
    *CLEAN_ROWS,
    *((doc_id, text, "en") for doc_id, text in JUNK_TEXTS.items()),
    *((200 + i, text, "zz") for i, text in enumerate(EDGE_CASE_TEXTS)),
    (300, generate_text(RNG, 100).upper(), "rare"),
    *make_edge_case_documents(),
]


@pytest.fixture(scope="module")
def references(table):
    return fit_reference_profiles(add_colliding_columns(table(ROWS)))


@pytest.fixture(scope="module")
def judged(table, references):
    return records(apply_quality_rules(add_colliding_columns(table(ROWS)), references))


def reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_counts_match_python_reference(judged):
    assert len(judged) == len(ROWS)
    for row in judged:
        expected = reference_counts(row["text"])
        assert {name: row[name] for name in expected} == expected
        assert row["kept"] is not None and not (row["base_failed"] and row["kept"])
    assert_colliding_columns_preserved(judged, "kept")


def test_keeps_clean_text_and_rejects_junk_that_passes_base_rules(judged):
    results = {row["doc_id"]: (row["base_failed"], row["kept"]) for row in judged}
    assert {results[doc_id] for doc_id, *_ in CLEAN_ROWS} == {(False, True)}
    assert [results[doc_id] for doc_id in JUNK_TEXTS] == [(False, False)] * len(
        JUNK_TEXTS
    )


def entropy(probabilities):
    return -sum(p * math.log2(p) for p in probabilities if p > 0)


def test_kept_flag_is_independent_of_language_sample_size(table):
    rng = random.Random(4)
    rows = [*CLEAN_ROWS, (-1, generate_text(RNG, 1200).replace(" ", "$$$ "), "long")]
    for n_clean_docs in 0, 1, 2, 7, 8:
        rows += [
            (-1, JUNK_TEXTS[101], f"small{n_clean_docs}"),
            *(
                (1, generate_text(rng, 100), f"small{n_clean_docs}")
                for _ in range(n_clean_docs)
            ),
        ]
    references = fit_reference_profiles(table(rows))
    unknown_lang_rows = [
        (-1, JUNK_TEXTS[101], "unknown"),
        (1, generate_text(rng, 100), "unknown"),
    ]
    for row in records(
        apply_quality_rules(table(rows + unknown_lang_rows), references)
    ):
        assert row["char_distance"] > 0 and row["kept"] == (row["doc_id"] >= 0)


def char_class(char):
    category = unicodedata.category(char)
    class_matches = [
        category in ("Ll", "Lo", "Lm") or category[0] == "M",
        char in " \t\n\v\f\r",
        category in ("Lu", "Lt"),
        category[0] == "N",
        category in ("Pd", "Pi", "Pf") or char in ".,;:'\"()。、，",
        True,
    ]
    return class_matches.index(True)


def test_char_distance_and_kept_flag_match_python_reference(judged):
    def char_distribution(row):
        return np.bincount(list(map(char_class, row["text"])), minlength=6) / len(
            row["text"]
        )

    rows_by_lang = {}
    for row in (row for row in judged if row["n_words"] >= 50):
        rows_by_lang.setdefault(row["lang"], []).append(row)
    medians = {
        lang: np.median([np.rint(1e3 * char_distribution(row)) for row in rows], 0)
        + 0.5
        for lang, rows in rows_by_lang.items()
    }
    weighted_profiles = {
        lang: len(rows_by_lang[lang]) * median / median.sum()
        for lang, median in medians.items()
    }
    global_profile = sum(weighted_profiles.values()) / sum(
        map(len, rows_by_lang.values())
    )

    for row in (row for row in judged if row["n_words"]):
        lang_rows = rows_by_lang.get(row["lang"], [])
        doc_dist = char_distribution(row)
        ref_dist = (weighted_profiles.get(row["lang"], 0) + 10 * global_profile) / (
            len(lang_rows) + 10
        )
        divergence = (
            entropy((doc_dist + ref_dist) / 2)
            - (entropy(doc_dist) + entropy(ref_dist)) / 2
        )
        assert row["char_distance"] == pytest.approx(math.sqrt(divergence))

        is_outlier = divergence > 0.2**2 + 2 * 5 / (8 * math.log(2) * len(row["text"]))
        if row["word_distance"] is not None:
            words = [
                word for lang_row in lang_rows for word in words_of(lang_row["text"])
            ]
            n_bins = min(
                len({word for word in set(words) if word.isalpha() and word.islower()}),
                16,
            )
            sampling_noise = (
                n_bins * (1 / row["n_words"] + 1 / len(words)) / (8 * math.log(2))
            )
            is_outlier |= row["word_distance"] ** 2 > 0.25**2 + 2 * sampling_noise
        assert row["kept"] == (not row["base_failed"] and not is_outlier)


def test_word_distance_matches_jensen_shannon_distance(judged, references):
    [german_profile] = records(references.filter("lang = 'de'"))
    german_words = [
        word for _, text, lang in CLEAN_ROWS if lang == "de" for word in words_of(text)
    ]
    assert german_profile["word_shares"][:-1] == pytest.approx(
        [
            german_words.count(w) / len(german_words)
            for w in german_profile["common_words"]
        ]
    )
    for row in (row for row in judged if row["lang"] == "de"):
        doc_dist = [
            words_of(row["text"]).count(word) / row["n_words"]
            for word in german_profile["common_words"]
        ]
        doc_dist, ref_dist = [*doc_dist, 1 - sum(doc_dist)], german_profile[
            "word_shares"
        ]
        divergence = (
            entropy((p + q) / 2 for p, q in zip(doc_dist, ref_dist))
            - (entropy(doc_dist) + entropy(ref_dist)) / 2
        )
        assert row["word_distance"] == pytest.approx(math.sqrt(divergence))


def test_filtering_on_kept_flag_splits_text_once_without_shuffle(table, references):
    plan = get_plan(apply_quality_rules(table(CLEAN_ROWS), references).filter("kept"))
    assert plan.count("array_remove(split(") == 1 and "hashpartitioning" not in plan


def test_judge_corpus_fits_and_applies_profiles_in_two_passes(table):
    docs_df = table(
        [
            *CLEAN_ROWS,
            *((i, text, "en") for i, text in JUNK_TEXTS.items()),
            *make_edge_case_documents(),
        ]
    )
    with written_plans() as plans:
        result_df = judge_corpus(add_colliding_columns(docs_df))
    assert (
        sum(plan.count("array_remove(split(") for plan in [*plans, get_plan(result_df)])
        == 2
    )
    assert_colliding_columns_preserved(records(result_df), "n_words", "kept")
    expected_df = apply_quality_rules(docs_df, fit_reference_profiles(docs_df)).drop(
        "text"
    )
    assert_same_rows(
        collect_sorted(result_df.select(*expected_df.columns)),
        collect_sorted(expected_df),
    )


def test_word_profiles_are_independent_of_document_sample_size(
    table, references, monkeypatch
):
    monkeypatch.setattr(quality_rules, "_SCOUTED_DOCUMENTS", 20)
    columns = "lang", "common_words", "word_shares"
    assert collect_sorted(
        fit_reference_profiles(add_colliding_columns(table(ROWS))).select(*columns)
    ) == collect_sorted(references.select(*columns))


def test_handles_empty_input(table):
    assert collect_sorted(judge_corpus(table([]))) == []
    assert (
        collect_sorted(
            apply_quality_rules(table([]), fit_reference_profiles(table([])))
        )
        == []
    )
