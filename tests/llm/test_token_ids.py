import random
import sys
from string import printable

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from formloom.llm import token_ids
from formloom.llm.token_ids import encode_packed_ids
from tests.llm.corpus import generate_text
from tests.llm.test_token_counts import (
    TOKENIZER_DEFINITION,
    FRAGMENTS,
    TEXT_STRATEGY,
    library_ids,
)


def assert_ids_match(texts):
    sliced_array = pa.array(["left out", *texts], pa.string())[1:]
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encode_packed_ids(sliced_array, TOKENIZER_DEFINITION)
    ]
    assert actual == list(map(library_ids, texts))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, max_size=4))
def test_ids_match_reference_tokenizer(texts):
    assert_ids_match(texts)


def test_short_texts_in_a_batch_are_encoded_independently():
    rng = random.Random(9)
    assert_ids_match(
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(4))) for _ in range(5000)]
    )
    assert_ids_match(["", ""])


def test_ids_match_for_unicode_characters_before_whitespace_or_punctuation():
    characters = map(chr, [*range(0x3100), *range(0xE000, sys.maxunicode, 997)])
    assert_ids_match([f"a{c} b{c}  c{c}.{c},,{c}\n\n{c} " for c in characters])


def test_ids_match_for_ascii_characters_after_letters_and_around_added_tokens():
    assert_ids_match(
        [
            f"it{c}s we{c}re{c}{c} é{c}<|endoftext|>{c}x<|endoftext{c}>"
            for c in printable
        ]
    )


def test_ids_match_across_word_cache_eviction(monkeypatch):
    monkeypatch.setattr(token_ids, "_MAX_CACHED_WORDS", 50)
    rng = random.Random(9)
    for _ in range(20):
        assert_ids_match([generate_text(rng, 300) for _ in range(3)])


def test_ids_match_for_long_texts_with_and_without_split_points():
    assert_ids_match(["слово " * 50_000, "中文" * 20_000, " " * 5000, "a." * 30_000])
