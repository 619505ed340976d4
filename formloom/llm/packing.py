"""Pack tokenised documents into training sequences, splitting only documents that exceed the sequence capacity.

Pieces longer than a third of the capacity are large: a sequence holds at most two, so they are paired by greedy
matching. The remaining pieces are packed with best-fit decreasing. Pieces of equal length are interchangeable, so the
plan is computed on the length histogram, whose size depends only on the capacity, and each piece is assigned by its
rank among pieces of the same length. The result is equivalent to a single packing pass over the whole corpus.
"""

from __future__ import annotations

import struct
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    posexplode,
    sort_array,
    when,
)

from formloom.llm.batches import apply_text_udf
from formloom.llm.columns import isolate_input_columns
from formloom.llm.ranks import rank_shuffled
from formloom.llm.token_ids import encode_packed_ids
from formloom.llm.vocabulary import broadcast_tokenizer
from formloom.storage import materialize

ID_BYTES = 4


class Placement(NamedTuple):
    """Assigns ``per_sequence`` pieces of ``length`` to each sequence in a range, starting at ``first_offset``."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    per_sequence: int
    first_offset: int


@isolate_input_columns("text")
def cut_into_pieces(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenise each text and explode it into one row per piece: ``piece`` (0-based), ``start``, ``length`` and ``ids``.

    The ``text`` column is dropped. Each document is encoded as its token ids followed by ``end_id``, so a null or empty
    text yields only that id. Only documents longer than ``capacity`` are split, and only their first piece can be
    shorter than ``capacity``. ``ids`` are little-endian unsigned 32-bit integers.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    capacity_bytes = capacity * ID_BYTES

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        encoded_docs = (
            ids + struct.pack("<I", end_id)
            for ids in encode_packed_ids(texts, tokenizer_broadcast.value)
        )
        pieces = [
            [
                ids[max(end - capacity_bytes, 0) : end]
                for end in range(len(ids), 0, -capacity_bytes)
            ][::-1]
            for ids in encoded_docs
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    passthrough_cols = docs.drop("text").columns
    tokenized = docs.select(
        *passthrough_cols,
        apply_text_udf(docs.sparkSession, tokenize_and_split, "ARRAY<BINARY>").alias(
            "pieces"
        ),
    )
    with_first_length = tokenized.withColumn(
        "first_length", expr(f"octet_length(pieces[0]) DIV {ID_BYTES}")
    )
    return with_first_length.select(
        *passthrough_cols, "first_length", posexplode("pieces").alias("piece", "ids")
    ).selectExpr(
        *passthrough_cols,
        "piece",
        f"IF(piece = 0, 0, first_length + (piece - 1L) * {capacity}) AS start",
        f"octet_length(ids) DIV {ID_BYTES} AS length",
        "ids",
    )


@isolate_input_columns("doc_id", "piece", "length")
def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add ``sequence_id`` (consecutive from 0) and ``offset``, the piece's start position in its sequence.

    ``seed`` breaks ties between pieces of equal length. Duplicate rows are all packed, into different sequences where
    possible. Raises ``ValueError`` if a ``length`` is null or not between 1 and ``capacity``. Sequences with the same
    layout get adjacent ids, so shuffle them before training.
    """
    materialized = materialize(pieces, "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    plan = pa.Table.from_pylist(
        [placement._asdict() for placement in plan_packing(histogram, capacity)], schema
    )

    ranked = rank_shuffled(materialized, ["length"], ["doc_id", "piece"], seed)
    joined = ranked.join(broadcast(pieces.sparkSession.createDataFrame(plan)), "length")
    return joined.filter(
        "rank >= first_rank AND rank < first_rank + sequences * per_sequence"
    ).selectExpr(
        *pieces.columns,
        "first_sequence + (rank - first_rank) % sequences AS sequence_id",
        "first_offset + (rank - first_rank) DIV sequences * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute the placements for each piece length. The plan size is bounded by the capacity, not the piece counts."""
    plan = []
    placed_counts = Counter()
    n_sequences = 0
    # Runs of sequences with the same layout, as (free space, first sequence id, count), sorted by free space.
    runs: list[tuple[int, int, int]] = []

    def add_placement(
        free_space: int, first_sequence: int, count: int, length: int, per_sequence: int
    ) -> tuple[int, int, int]:
        plan.append(
            Placement(
                length,
                placed_counts[length],
                first_sequence,
                count,
                per_sequence,
                capacity - free_space,
            )
        )
        placed_counts[length] += count * per_sequence
        return free_space - per_sequence * length, first_sequence, count

    large_counts = {
        length: count for length, count in histogram.items() if 3 * length > capacity
    }
    for lengths, count in _pair_large_pieces(large_counts, capacity):
        run = (capacity, n_sequences, count)
        n_sequences = n_sequences + count
        for length in lengths:
            run = add_placement(*run, length, 1)
        insort(runs, run)

    for length in sorted(histogram.keys() - large_counts.keys(), reverse=True):
        while remaining := histogram[length] - placed_counts[length]:
            best_fit_idx = bisect_left(runs, (length,))
            if best_fit_idx == len(runs):
                n_new_sequences = -(-remaining // (capacity // length))
                runs.append((capacity, n_sequences, n_new_sequences))
                n_sequences += n_new_sequences
            free_space, first_sequence, count = runs.pop(best_fit_idx)
            # After taking one piece, a sequence remains the best fit for this length until no more pieces fit.
            per_sequence = min(free_space // length, remaining)
            n_used = min(count, remaining // per_sequence)
            insort(
                runs,
                add_placement(free_space, first_sequence, n_used, length, per_sequence),
            )
            if n_used < count:
                insort(runs, (free_space, first_sequence + n_used, count - n_used))
    return plan


def _pair_large_pieces(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[tuple[int, ...], int]]:
    """Greedily pair the longest remaining piece with the longest that fits. Yields (piece lengths, sequence count)."""
    remaining = dict(histogram)
    lengths_desc = sorted(histogram, reverse=True)
    for length in lengths_desc:
        for pair_length in (
            other for other in lengths_desc if other <= min(length, capacity - length)
        ):
            if n_pairs := (
                remaining[length] // 2
                if pair_length == length
                else min(remaining[length], remaining[pair_length])
            ):
                remaining[length] -= n_pairs
                remaining[pair_length] -= n_pairs
                yield (length, pair_length), n_pairs
        if remaining[length]:
            yield (length,), remaining[length]
