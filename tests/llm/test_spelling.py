import random
from functools import cache
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formloom.llm import spelling
from formloom.llm.sorted_scan import SortedLists
from formloom.llm.spelling import count_words, group_variants, extract_words
from tests.llm.corpus import make_edge_case_documents, add_colliding_columns
from tests.support import sort_rows, collect_sorted, spark_conf

WORD_SCHEMA = pa.schema({"word": pa.string(), "n": pa.int64()})


def is_near(left, right):
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


@cache
def vocabulary():
    rng = random.Random(13)
    words = {
        "".join(rng.choices("ab é\U0001f600", [9, 9, 1, 2, 1], k=rng.randrange(9)))
        for _ in range(900)
    }
    return {word: rng.choice([1, 2, 5, 25, 125, 625, 3125]) for word in sorted(words)}


def reference_corrections(counts):
    neighbours = {
        word: [candidate for candidate in counts if is_near(word, candidate)]
        for word in counts
    }
    best_matches = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: match
        for word, match in best_matches.items()
        if counts[match] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sort_rows(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


def scan_near_pairs(strings, is_list_start):
    lists = SortedLists(strings, np.array(is_list_start, bool))
    return lists, sorted(
        pair
        for left_indices, right_indices in lists.near_pairs()
        for pair in zip(left_indices.tolist(), right_indices.tolist())
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sets(st.text("ab\x00\U0001f600", max_size=5), max_size=25).map(sorted),
        max_size=3,
    )
)
def test_scan_finds_each_near_pair_once_per_list(lists):
    entries = [
        (list_id, position == 0, word)
        for list_id, words in enumerate(lists)
        for position, word in enumerate(words)
    ]
    pairs = combinations(enumerate(entries), 2)
    expected = [
        (i, j)
        for (i, left), (j, right) in pairs
        if left[0] == right[0] and is_near(left[2], right[2])
    ]
    assert (
        scan_near_pairs(
            [entry[2] for entry in entries], [entry[1] for entry in entries]
        )[1]
        == expected
    )


def test_scan_reuses_common_prefixes_and_prunes_non_matching_ranges():
    rng = random.Random(1)
    words = sorted({"x" * 20 + "".join(rng.choices("abcd", k=12)) for _ in range(5000)})
    lists, _ = scan_near_pairs(words, [True] + [False] * (len(words) - 1))
    assert lists.rows_computed < 200 * len(words)


def test_corrections_and_roots_match_brute_force(table):
    actual_df = group_variants(
        add_colliding_columns(table(vocabulary().items(), WORD_SCHEMA))
    )
    assert collect_sorted(actual_df) == reference_corrections(vocabulary())


def test_fully_split_blocks_count_each_pair_once(spark, table, as_if_large):
    with spark_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        actual_df = group_variants(
            table(vocabulary().items(), WORD_SCHEMA), list_code_points=8
        )
    assert collect_sorted(actual_df) == reference_corrections(vocabulary())


def test_block_size_is_bounded_when_words_share_prefix_and_suffix(table):
    words_df = table(
        (
            (f"commonstart{''.join(middle)}ending", 1)
            for middle in product("abcdef", repeat=5)
        ),
        WORD_SCHEMA,
    )
    max_block_size = (
        spelling._build_bounded_blocks(words_df, 500)
        .groupBy("list")
        .sum("width")
        .groupBy()
        .max()
        .first()[0]
    )
    assert max_block_size <= 500


def test_handles_long_chains_long_words_duplicates_and_nulls(table):
    counts = {"a" * length: 5**length for length in range(1, 12)} | {
        "z" * 5000: 3,
        "z" * 2500 + "y" + "z" * 2500: 15,
    }
    rows = [
        *counts.items(),
        ("twice", 2),
        ("twice", 3),
        ("twine", 1),
        (None, 9),
        ("twicer", None),
        ("twic", 0),
    ]
    assert collect_sorted(
        group_variants(table(rows, WORD_SCHEMA))
    ) == reference_corrections(counts | {"twice": 5, "twine": 1})


def test_extract_words_splits_on_non_letters_and_lowercases_only_ascii(table):
    docs = [
        (1, "ÉCOLES Écoles1écoles, Schools_SCHOOLS short"),
        (1, "écolesĀschools"),
        *make_edge_case_documents()[:3],
    ]
    word_counts_df = count_words(
        extract_words(add_colliding_columns(table(docs))), min_length=6, min_count=2
    )
    assert collect_sorted(word_counts_df) == [
        ("schools", 3),
        ("Écoles", 2),
        ("écoles", 2),
    ]


def test_handles_empty_input_and_rejects_ratio_that_allows_cycles(table):
    assert collect_sorted(group_variants(count_words(extract_words(table([]))))) == []
    with pytest.raises(ValueError, match="circle"):
        group_variants(table([], WORD_SCHEMA), min_ratio=1)
