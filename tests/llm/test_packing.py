import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formloom.llm.packing import (
    assemble_sequences,
    cut_into_pieces,
    pack_pieces,
    plan_packing,
)
from tests.llm.corpus import (
    ZERO_OPEN_COST_CONF,
    assert_colliding_columns_preserved,
    max_rows_per_task,
    make_edge_case_documents,
    generate_text,
    records,
    add_colliding_columns,
)
from tests.llm.test_token_counts import FRAGMENTS, library_ids
from tests.support import sort_rows, collect_sorted, spark_conf

CAPACITY, END_ID = 64, 2
PIECE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "piece": pa.int32(), "length": pa.int64()}
)


def reference_packing(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_lengths:
        bins.append([large_lengths.pop()])
        if candidate_lengths := [
            length for length in large_lengths if length + bins[-1][0] <= capacity
        ]:
            large_lengths.remove(candidate_lengths[-1])
            bins[-1].append(candidate_lengths[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_bins := [
            pieces for pieces in bins if sum(pieces) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_histogram_plan_matches_reference_packing(histogram):
    bins = defaultdict(list)
    for placement in plan_packing(histogram, 30):
        for sequence_id in range(
            placement.first_sequence, placement.first_sequence + placement.sequences
        ):
            assert sum(bins[sequence_id]) == placement.first_offset
            bins[sequence_id] += [placement.length] * placement.per_sequence
    assert bins == dict(
        enumerate(reference_packing(list(Counter(histogram).elements()), 30))
    )


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(9)
    assert (
        len(
            plan_packing(
                {length: rng.randrange(10**11) for length in range(1, 1025)}, 1024
            )
        )
        < 5000
    )


def test_token_ids_round_trip_through_packed_sequences(table):
    rng = random.Random(9)
    texts = [generate_text(rng, rng.randrange(60)) for _ in range(200)] + [
        " the" * n for n in (62, 63, 64, 127)
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=rng.randrange(200))) for _ in range(200)]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    packed_df = pack_pieces(
        cut_into_pieces(add_colliding_columns(table(rows)), CAPACITY, END_ID), CAPACITY
    )
    pieces = records(packed_df)
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in records(assemble_sequences(packed_df))
    }

    expected = []
    for doc_id, text, *_ in rows:
        ids = [*library_ids(text), END_ID]
        starts = [0, *range((len(ids) - 1) % CAPACITY + 1, len(ids) + 1, CAPACITY)]
        expected += [
            (doc_id, i, start, ids[start : starts[i + 1]])
            for i, start in enumerate(starts[:-1])
        ]
    actual = [
        (
            p["doc_id"],
            p["piece"],
            p["start"],
            sequences[p["sequence_id"]][p["offset"] :][: p["length"]].tolist(),
        )
        for p in pieces
    ]
    assert sort_rows(actual) == sort_rows(expected)
    expected_lengths = [
        sum(lengths)
        for lengths in reference_packing([p["length"] for p in pieces], CAPACITY)
    ]
    assert {sequence_id: len(ids) for sequence_id, ids in sequences.items()} == dict(
        enumerate(expected_lengths)
    )
    assert_colliding_columns_preserved(pieces, "piece", "length")


def test_null_doc_ids_are_packed_deterministically_without_skew(spark, table):
    pieces_df = table(
        [*((i, 0, i % CAPACITY + 1) for i in range(1000)), *[(None, 0, 9)] * 6000],
        PIECE_SCHEMA,
    )
    expected = collect_sorted(pack_pieces(pieces_df, CAPACITY))
    with spark_conf(spark, ZERO_OPEN_COST_CONF):
        packed_df = pack_pieces(pieces_df, CAPACITY)
        assert (
            collect_sorted(packed_df) == expected
            and max_rows_per_task(packed_df, "sequence_id") < 2500
        )


def test_handles_empty_input_and_rejects_oversized_piece(spark, table):
    assert (
        collect_sorted(
            pack_pieces(cut_into_pieces(table([]), CAPACITY, END_ID), CAPACITY)
        )
        == []
    )
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 65 AS length"), CAPACITY)
