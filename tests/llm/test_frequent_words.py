import random
from collections import Counter

import pytest

from formloom.llm.frequent_words import most_frequent_words
from tests.support import sort_rows, get_plan, collect_sorted

RNG = random.Random(5)
VOCABULARY = [f"{'W' if i % 4 == 0 else 'w'}{i}" for i in range(3000)]
WEIGHTS = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]
SKEWED_ROWS = [
    (lang, word)
    for lang in ("en", "de")
    for word in RNG.choices(VOCABULARY, WEIGHTS, k=9000)
]
UNIFORM_ROWS = [("tied", word) for word in VOCABULARY[:200] * 2]
SPARSE_ROWS = [("few", "w1"), ("few", "w2"), ("few", "w2"), ("none", "W0")]


@pytest.fixture(scope="module")
def uses(spark):
    return lambda rows: spark.createDataFrame(rows, "lang STRING, word STRING")


def reference_top_words(rows, k):
    for lang in {lang for lang, _ in rows}:
        counts = Counter(
            word for row_lang, word in rows if row_lang == lang and word.islower()
        )
        ranked = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))
        yield from (
            (lang, word, count, rank)
            for rank, (word, count) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    ("sample", "n_buckets"),
    [
        (SKEWED_ROWS[::10], 1024),
        ([], 64),
        ([("en", word) for word in VOCABULARY[3:900]], 1),
        (UNIFORM_ROWS[100:200], 1 << 20),
    ],
    ids=["fair", "empty", "without the leaders", "with the later of ties"],
)
def test_top_words_match_exact_count_for_any_sample(uses, sample, n_buckets):
    rows = SKEWED_ROWS + UNIFORM_ROWS + SPARSE_ROWS
    result_df = most_frequent_words(uses(rows), uses(sample), 5, "^w", n_buckets)
    assert collect_sorted(result_df) == sort_rows(reference_top_words(rows, 5))


def test_representative_sample_skips_second_pass(uses):
    result_df = most_frequent_words(uses(SKEWED_ROWS), uses(SKEWED_ROWS[::10]), 5, "^w")
    assert collect_sorted(result_df) == sort_rows(
        reference_top_words(SKEWED_ROWS, 5)
    ) and "ExistingRDD" not in get_plan(result_df)


def test_handles_empty_table(uses):
    assert collect_sorted(most_frequent_words(uses([]), uses(SPARSE_ROWS), 5)) == []
