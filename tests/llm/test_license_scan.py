"""Tests for license scanning. The license notices here are test data and do not apply to any code."""

import math
import random
import re

import pyarrow as pa
import pytest

from formloom.llm import signatures as matching
from formloom.llm.license_rules import SIGNATURES
from formloom.llm.license_scan import scan_licenses, scan_texts
from formloom.llm.signatures import Signature
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_edge_case_documents,
    generate_text,
    records,
    add_colliding_columns,
)
from tests.support import get_plan, collect_sorted

BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
LICENSE_STATEMENTS = {
    "Licensed under the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU AFFERO GENERAL PUBLIC\n * LICENSE": ["agpl"],
    "GPLv2 or later": ["gpl-2.0-or-later"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or "
    "(at your option) any later version.": ["gpl-2.0-or-later"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa-4.0"],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa-3.0"],
    "https://creativecommons.org/licenses/by-nd/2.5/": ["cc-by-nd-2.5"],
    "Creative Commons Namensnennung - Nicht-kommerziell": ["cc-by-nc"],
    "Licensed under the Apache License, Version 2.0, or the MIT license": [
        "apache-2.0",
        "mit",
    ],
    f"{BSD} the notice is kept": ["bsd-2-clause"],
    f"{BSD} no name is used to endorse or promote products derived from it": [
        "bsd-3-clause"
    ],
    f"{BSD} all advertising materials say so, and none may endorse or promote products derived": [
        "bsd-4-clause"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "© 2020 Nobody. Tous droits réservés.": ["copyright", "reserved"],
    "This page may not be used to train any AI system.": ["no-training"],
    "This file is not licensed under the GNU General Public License version 3.": [],
    "Our terms are compatible with the GPLv2, and it is not in the public domain.": [],
    "Ich fahre mit dem Zug, cc byron, and small rights reservedly": [],
}


def get_unsuppressed_labels(scan):
    return sorted(
        {
            detection["label"]
            for detection in scan["detections"]
            if detection["label"] and not detection["suppressed"]
        }
    )


def reference_scan(text, compiled_patterns):
    """Run every pattern without the keyword prefilter and resolve overlaps by pairwise comparison."""
    terms = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    padded = f" {' '.join(terms)} "
    spans = [
        (padded[: match.start()].count(" "), padded[: match.end()].count(" "), rule)
        for rule, pattern in enumerate(compiled_patterns.values())
        for match in pattern.finditer(padded)
    ]
    maximal_spans = [
        a
        for a in spans
        if not any(b[0] <= a[0] and a[1] <= b[1] and a[:2] != b[:2] for b in spans)
    ]
    priorities = [signature.priority for signature in compiled_patterns]
    selected_spans = []
    for a in sorted(
        maximal_spans, key=lambda span: (-priorities[span[2]], span[2], span[0])
    ):
        if all(a[1] <= b[0] or b[1] <= a[0] for b in selected_spans):
            selected_spans.append(a)
    return len(terms), [
        (span[0], span[2], span not in selected_spans) for span in sorted(spans)
    ]


def assert_matches_reference(texts, signatures):
    compiled_patterns = {signature: signature.compile() for signature in signatures}
    for text, scan in zip(texts, scan_texts(pa.array(texts), signatures).to_pylist()):
        detections = [
            (detection["word"], detection["rule"], detection["suppressed"])
            for detection in scan["detections"]
        ]
        assert (scan["n_words"], detections) == reference_scan(text, compiled_patterns)


@pytest.mark.parametrize("text", LICENSE_STATEMENTS)
def test_assigns_most_specific_label(text):
    assert (
        get_unsuppressed_labels(scan_texts(pa.array([text]))[0].as_py())
        == LICENSE_STATEMENTS[text]
    )


def test_keyword_prefilter_has_no_false_negatives_for_builtin_signatures():
    rng = random.Random(11)
    fragments = [
        fragment
        for text in LICENSE_STATEMENTS
        for fragment in (text, text[: len(text) // 2], text[len(text) // 2 :])
    ]
    assert len(set(SIGNATURES)) == len(SIGNATURES) > 500
    assert_matches_reference(
        [" ".join(rng.choices(fragments, k=6)) for _ in range(150)], SIGNATURES
    )


def test_overlaps_are_resolved_by_containment_then_priority_then_order():
    rng = random.Random(12)
    phrases = dict.fromkeys(
        " ".join(rng.choices("abc", k=rng.randrange(1, 5))) for _ in range(25)
    )
    signatures = tuple(
        Signature(phrase, f"<{phrase}>( c)?", rng.randrange(3)) for phrase in phrases
    )
    assert_matches_reference(
        [", ".join(rng.choices("abCd", k=40)) for _ in range(100)], signatures
    )


PATTERN_SPANS = {
    "<a>": 0,
    "(b |c )?<a b>": 3,
    r"(\S+ ){2,4}<a>( [b-c]+)?": 5,
    r"<a>(( b){2} c){,3}?(?! d d)": 11,
    r"(\w+ ){6}<c c>": 7,
    "<a>( [bcd])+": math.inf,
    "<b>( d){2,}": math.inf,
    "<a a>.* e": math.inf,
    "c c[^a]+<a>": math.inf,
    r"<b>\sb": math.inf,
    "(?<=d d d )<a>": math.inf,
}


def test_pattern_reach_is_finite_only_if_space_count_is_bounded():
    assert {
        pattern: Signature("label", pattern).reach for pattern in PATTERN_SPANS
    } == PATTERN_SPANS
    assert all(signature.reach < math.inf for signature in SIGNATURES)


@pytest.mark.parametrize("nearby", [1, 256])
def test_keyword_window_search_matches_full_scan(monkeypatch, nearby):
    monkeypatch.setattr(matching, "_NEARBY", nearby)
    rng = random.Random(13)
    terms = [*"abcdddd", "b" * 700, "e"]
    signatures = tuple(Signature(pattern, pattern) for pattern in PATTERN_SPANS)
    for signature in signatures:
        assert_matches_reference(
            [" ".join(rng.choices(terms, k=120)) for _ in range(30)], (signature,)
        )
    fragments = [
        *LICENSE_STATEMENTS,
        *(generate_text(rng, n_words) for n_words in (1, 5, 40, 400)),
        "x" * 3000,
    ]
    assert_matches_reference(
        [" ".join(rng.choices(fragments, k=12)) for _ in range(40)], SIGNATURES
    )


def test_searches_small_window_for_notice_at_end_of_long_text(monkeypatch):
    searched_windows = []
    original_stretches = matching._stretches
    monkeypatch.setattr(
        matching,
        "_stretches",
        lambda *args: searched_windows.extend(original_stretches(*args))
        or original_stretches(*args),
    )
    [scan] = scan_texts(
        pa.array(["some words " * 50_000 + "Creative Commons Attribution 4.0"])
    ).to_pylist()
    assert (
        get_unsuppressed_labels(scan) == ["cc-by-4.0"]
        and 0 < sum(end - start for start, end in searched_windows) < 5000
    )


@pytest.mark.parametrize(
    "pattern",
    ["gpl", "(<gnu> )?gpl", "<gnu>|gpl", "<gnu>? gpl", "<gnu> <gpl>", "(<a>)? <b>"],
)
def test_rejects_pattern_without_single_required_keyword(pattern):
    with pytest.raises(ValueError, match="keyword"):
        Signature("gpl", pattern)


def test_span_offsets_refer_to_original_text(table):
    text = f"{generate_text(random.Random(1), 50_000)} \U0001f600 (CC\tBY-SA), cc by cc by. ALL rights\r\nreserved"
    [row] = records(scan_licenses(table([(1, text)])))
    spans = [
        text[detection["start"] : detection["end"]]
        for detection in row["detections"]
        if not detection["suppressed"]
    ]
    assert spans == ["CC\tBY-SA", "cc by", "cc by", "ALL rights\r\nreserved"]
    assert row["licenses"] == ["cc-by", "cc-by-sa", "reserved"]


def test_scans_edge_case_rows_once_without_shuffle(table):
    scanned_df = scan_licenses(
        add_colliding_columns(table(make_edge_case_documents())).selectExpr(
            "*", "1 AS scan", "2 AS licenses"
        )
    )
    assert (
        "Exchange" not in get_plan(scanned_df)
        and get_plan(scanned_df).count("ArrowEvalPython") == 1
    )
    rows = records(scanned_df)
    assert [row["n_words"] for row in rows] == [0, 0, 0, 60_000, 2, 5, 5, 6, 5, 0]
    assert all(
        row["licenses"] == row["detections"] == [] and row["scan"] == 1 for row in rows
    )
    assert_colliding_columns_preserved(rows)


def test_handles_empty_table_or_empty_rules(table):
    assert collect_sorted(scan_licenses(table([]))) == []
    assert collect_sorted(
        scan_licenses(table([(1, "cc by")]), []).select("n_words", "licenses")
    ) == [(2, [])]
