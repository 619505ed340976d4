import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from formloom.llm import token_counts
from formloom.llm.token_counts import count_tokens, count_tokens_per_text
from formloom.llm.transducer import Transducer
from formloom.llm.vocabulary import DEFAULT_TOKENIZER
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_edge_case_documents,
    generate_text,
    records,
    add_colliding_columns,
)
from tests.support import get_plan, collect_sorted

TOKENIZER_DEFINITION = Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text(
    encoding="utf-8"
)
LIBRARY = Tokenizer.from_str(TOKENIZER_DEFINITION)
TRANSDUCER = Transducer(TOKENIZER_DEFINITION)

FRAGMENTS = [
    *"'srevltmd  \n\t\r\xa0\x85\x1c1٣é中.,!=<|\U0001f600",
    "<|endoftext|>",
    "<|end",
    " the",
    "ing",
    "'re",
    "'l",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=150
).map("".join)


def library_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def assert_counts_match(texts, transducer=TRANSDUCER):
    counts = count_tokens_per_text(transducer, [text.encode() for text in texts])
    assert counts.tolist() == [len(library_ids(text)) for text in texts]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, max_size=4))
def test_counts_match_reference_tokenizer(texts):
    assert_counts_match(texts)


def test_counts_match_at_arbitrary_chunk_boundaries():
    rng = random.Random(6)
    assert_counts_match(
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(400))) for _ in range(150)]
    )


@pytest.mark.parametrize(
    "unit", ["a", "ab", "=", " ", "\n", "0", "é", "中文", "\U0001f600", "'", "thein"]
)
def test_counts_match_for_long_runs_without_state_reset(unit):
    assert_counts_match(
        [
            prefix + unit * count
            for prefix in ("", "x", " ")
            for count in (127, 128, 129, 1500)
        ]
    )


@pytest.mark.parametrize("unit", ["0", "=", "ab", "thein", "中文"])
def test_large_repetitive_text_needs_few_transducer_calls(unit, monkeypatch):
    calls, original_run = [], TRANSDUCER.run
    monkeypatch.setattr(
        TRANSDUCER,
        "run",
        lambda states, chunks: calls.append(len(states))
        or original_run(states, chunks),
    )
    assert_counts_match(["x " + unit * (1_000_000 // len(unit.encode()))])
    assert len(calls) < 40


def test_counts_match_across_scans_and_state_cache_eviction(monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNKS_PER_SCAN", 3)
    assert_counts_match(
        [generate_text(random.Random(1), 600), "é" * 999],
        Transducer(TOKENIZER_DEFINITION, max_states=10),
    )


def test_counts_edge_case_rows_without_shuffle(table):
    counts_df = count_tokens(add_colliding_columns(table(make_edge_case_documents())))
    assert "Exchange" not in get_plan(counts_df)
    assert len(rows := records(counts_df)) == len(make_edge_case_documents())
    assert [row["n_tokens"] for row in rows] == [
        len(library_ids(row["text"])) for row in rows
    ]
    assert_colliding_columns_preserved(rows, "n_tokens")
    assert collect_sorted(count_tokens(table([]))) == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text deliberately contains an invalid UTF-8 byte (0xFF).
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert collect_sorted(count_tokens(invalid_utf8_df).drop("text")) == [
        (len(library_ids("a\N{REPLACEMENT CHARACTER}b")),)
    ]


def test_rejects_non_byte_level_tokenizer(table):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(table([]), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
