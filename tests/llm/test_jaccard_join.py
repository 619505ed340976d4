import random
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from formloom.llm import jaccard_join as join_module
from formloom.llm.jaccard_join import drop_near_copies, jaccard_join
from formloom.llm.minhash import SimilarityConfig, compute_band_hashes, hash_ngram_sets
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_edge_case_documents,
    generate_text,
    records,
    add_colliding_columns,
    words_of,
)
from tests.support import sort_rows, collect_sorted


def apply_random_edits(rng, text, n_edits):
    words = words_of(text)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@cache
def corpus():
    rng = random.Random(7)
    base_text = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 80)
    edit_chain = [generate_text(rng, 120)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    numeric_text = " ".join(map(str, range(54)))
    texts = [
        *(apply_random_edits(rng, base_text, rng.randrange(4)) for _ in range(70)),
        *[base_text] * 30,
        *(
            f"{shared_prefix} {generate_text(rng, rng.randrange(5, 60))}"
            for _ in range(40)
        ),
        *(generate_text(rng, rng.randrange(1, 100)) for _ in range(40)),
        *edit_chain,
        *(" ".join(numeric_text.split()[:n]) for n in (54, 44, 43)),
        *("one two", "one  two\n", "two one", "One two"),
        apply_random_edits(rng, make_edge_case_documents()[3][1], 100),
    ]
    return [
        *zip(rng.sample(range(1000), len(texts)), texts),
        *make_edge_case_documents(),
    ]


@cache
def compared_pair_by_pair():
    """Compute each row's link count and connected component (row indices, lowest ID first) by brute force."""
    rows = corpus()
    ngram_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in (words_of(row[1]) for row in rows)
    ]
    link_counts = [0] * len(rows)
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if 9 * len(ngram_sets[a] & ngram_sets[b]) >= 4 * (
            len(ngram_sets[a]) + len(ngram_sets[b])
        ):
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    return link_counts, [
        sorted(members, key=lambda i: (rows[i][0] is None, rows[i][0], i))
        for members in components
    ]


def expected_rows():
    rows = corpus()
    return sort_rows(
        (row[0], rows[members[0]][0], n_links, len(members))
        for row, n_links, members in zip(rows, *compared_pair_by_pair())
    )


def test_links_and_components_match_brute_force(table):
    assert (
        collect_sorted(jaccard_join(add_colliding_columns(table(corpus()))))
        == expected_rows()
    )


def test_counts_each_link_once_when_bucket_is_split_into_tiles(table, as_if_large):
    assert (
        collect_sorted(jaccard_join(table(corpus()), block_texts=7)) == expected_rows()
    )


def test_keeps_lowest_id_per_component(table):
    deduplicated_rows = records(
        drop_near_copies(add_colliding_columns(table(corpus())), block_texts=3)
    )
    representatives = {members[0] for members in compared_pair_by_pair()[1]}
    assert sort_rows(
        (row["doc_id"], row["text"]) for row in deduplicated_rows
    ) == sort_rows(corpus()[i][:2] for i in representatives)
    assert_colliding_columns_preserved(deduplicated_rows)


@pytest.fixture
def sent(monkeypatch):
    """Record the number of texts routed to tiles in each verification pass."""
    route_counts = []
    original_verified_links = join_module._verified_links

    def spy_verified_links(docs, vertices, routes, similarity):
        route_counts.append(routes.count())
        return original_verified_links(docs, vertices, routes, similarity)

    monkeypatch.setattr(join_module, "_verified_links", spy_verified_links)
    return route_counts


def test_deduplicates_large_cluster_without_pairwise_comparison(table, sent):
    rng = random.Random(1)
    base_text = generate_text(rng, 200)
    deduplicated_df = drop_near_copies(
        table((i, apply_random_edits(rng, base_text, 1)) for i in range(2000)),
        block_texts=10,
    )
    assert (
        collect_sorted(deduplicated_df.select("doc_id")) == [(0,)] and sum(sent) < 2300
    )


def test_counts_links_in_large_cluster_without_pairwise_comparison(table, sent):
    rng = random.Random(2)
    base_text = generate_text(rng, 200)
    # Two edits give a similarity just over 0.9 to the base text (not in the input) and just over 0.8 to other variants.
    texts = [apply_random_edits(rng, base_text, 2) for _ in range(2000)]
    result_df = jaccard_join(table(enumerate(texts + texts[:50])), block_texts=40)
    assert (
        collect_sorted(result_df) == [(i, 0, 2049, 2050) for i in range(2050)]
        and sum(sent) < 4000
    )


def test_links_are_exact_when_cluster_similarities_straddle_threshold(table):
    rng = random.Random(3)
    base_text = generate_text(rng, 200)
    texts = [
        apply_random_edits(rng, base_text, rng.choice([1, 1, 2, 2, 3, 4, 6]))
        for _ in range(300)
    ]
    ngram_sets = [
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in map(words_of, texts)
    ]
    expected = [
        sum(5 * len(left & right) >= 4 * len(left | right) for right in ngram_sets) - 1
        for left in ngram_sets
    ]
    result_df = jaccard_join(
        table(enumerate(texts)), SimilarityConfig(recall=1 - 1e-9), block_texts=40
    )
    assert collect_sorted(result_df.select("doc_id", "n_links")) == list(
        enumerate(expected)
    )


def reference_links(texts):
    """Return the adjacency matrix of similar texts, counting shared n-grams with one matrix product over repeated n-grams."""
    ngram_sets = [
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in map(words_of, texts)
    ]
    repeated_ngrams = [
        ngram
        for ngram, count in Counter(
            ngram for ngrams in ngram_sets for ngram in ngrams
        ).items()
        if count > 1
    ]
    column_index = dict(zip(repeated_ngrams, range(len(repeated_ngrams))))
    incidence = np.zeros((len(ngram_sets), len(repeated_ngrams)), np.float32)
    for row, ngrams in zip(incidence, ngram_sets):
        row[[column_index[ngram] for ngram in ngrams if ngram in column_index]] = 1
    sizes = np.array([len(ngrams) for ngrams in ngram_sets], np.float32)
    return (9 * (incidence @ incidence.T) >= 4 * (sizes[:, None] + sizes)) | np.eye(
        len(ngram_sets), dtype=bool
    )


def assert_matches_reference(result_df, texts):
    src, dst = np.nonzero(reference_links(texts))
    component_ids = np.arange(len(texts))
    previous_ids = None
    while not np.array_equal(component_ids, previous_ids):
        np.minimum.at(component_ids, src, (previous_ids := component_ids.copy())[dst])
    expected = zip(
        range(len(texts)), component_ids.tolist(), (np.bincount(src) - 1).tolist()
    )
    assert collect_sorted(result_df.select("doc_id", "class_id", "n_links")) == list(
        expected
    )


def test_templated_pages_are_compared_only_with_near_duplicates(table, sent):
    rng, route_totals = random.Random(4), []
    template = generate_text(rng, 160)
    for n_pages in 2000, 8000:
        texts = [f"{template} {generate_text(rng, 40)}" for _ in range(n_pages)]
        texts += [
            apply_random_edits(rng, text, rng.randrange(1, 7)) for text in texts[::40]
        ]
        sent.clear()
        assert_matches_reference(
            jaccard_join(table(enumerate(texts)), SimilarityConfig(recall=1 - 1e-6)),
            texts,
        )
        route_totals.append(sum(sent))
    assert route_totals[1] <= 5 * route_totals[0] < 2000


def test_links_are_exact_when_shared_template_alone_meets_threshold(table):
    rng = random.Random(5)
    template = words_of(generate_text(rng, 170))
    texts = [
        f"{' '.join(template[rng.randrange(25) :])} {generate_text(rng, rng.randrange(45))}"
        for _ in range(400)
    ]
    assert_matches_reference(
        jaccard_join(
            table(enumerate(texts)), SimilarityConfig(recall=1 - 1e-9), block_texts=40
        ),
        texts,
    )


def test_handles_empty_table(table):
    assert collect_sorted(jaccard_join(table([]))) == []


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1.0, 0.9)]
)
def test_banding_uses_fewest_bands_that_meet_recall(threshold, recall):
    bands, rows = SimilarityConfig(threshold=threshold, recall=recall).banding()
    assert bands * rows <= SimilarityConfig.max_hashes
    assert (
        (1 - threshold**rows) ** bands
        <= 1 - recall
        < (1 - threshold**rows) ** (bands - 1)
    )
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.1, max_hashes=4).banding()


def test_band_collision_rate_matches_expected_probability():
    texts = [
        " ".join(f"{pair}-{i}" for i in range(length))
        for pair in range(400)
        for length in (54, 44)
    ]
    hashes = compute_band_hashes(hash_ngram_sets(pa.array(texts), 5), bands=31, rows=6)
    collision_counts = (hashes[0::2] == hashes[1::2]).sum(axis=1)
    assert np.mean(collision_counts) == pytest.approx(31 * 0.8**6, rel=0.05)
    assert np.var(collision_counts) == pytest.approx(
        31 * 0.8**6 * (1 - 0.8**6), rel=0.25
    )
