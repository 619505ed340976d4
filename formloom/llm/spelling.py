"""Group rare spelling variants of a word under its canonical form.

Two words are neighbors if they differ by one inserted, deleted or substituted code point. Neighbors are found by
scanning the sorted vocabulary (see ``sorted_scan``), which is first partitioned into blocks of bounded size so that
each pair belongs to exactly one block. The ``list`` column holds the blocking key.

- A block covers the pairs whose shorter word has length ``size`` and whose first difference lies in the window
  ``[low, high)``. Initially there is one block per size, and its window spans the whole word.
- An oversized block is split by halving its window. Neighbors are identical outside the half that contains the edit,
  so each half is partitioned further by the rest of the word. However many words share a prefix or suffix, splitting
  stops at the latest at a window of width one, where the alphabet size bounds the number of distinct values.

Pairs are never materialized as rows: each block emits only a word's neighbor count and its most frequent neighbor.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from formloom.llm import columns
from formloom.llm.batches import ship_package
from formloom.llm.sorted_scan import SortedLists
from formloom.operators.joins import lookup_join
from formloom.operators.rows import union_by_name
from formloom.storage import materialize, materialize_with_metric

LATIN_LETTERS = r"A-Za-zÀ-ÿ"
MAX_BLOCK_CODE_POINTS = 1 << 16

_SHARED_SUFFIX_LENGTH = "greatest(size - high, 0)"


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``, lowercasing ASCII."""
    matches = regexp_extract_all(
        columns.text(), lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    words_df = columns.select_case_sensitive(docs, "doc_id", "text").select(
        "doc_id", explode(matches).alias("word")
    )
    return words_df.withColumn("word", _ascii_lower(col("word")))


def count_words(
    occurrences_df: DataFrame, min_length: int = 1, min_count: int = 1
) -> DataFrame:
    """Count the rows per ``word`` as ``n``, keeping the words that meet ``min_length`` and ``min_count``."""
    counts_df = (
        columns.select_case_sensitive(occurrences_df, "word")
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    # Tying the length check to the count prevents predicate pushdown, so it runs per word rather than per occurrence.
    return counts_df.filter(when(col("n") >= min_count, length("word") >= min_length))


def group_variants(
    vocabulary: DataFrame,
    min_ratio: float = 5,
    list_code_points: int = MAX_BLOCK_CODE_POINTS,
) -> DataFrame:
    """Map each word in a ``vocabulary`` of ``word`` and ``n`` to its canonical spelling.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. A word's ``form`` is its most frequent
    neighbor, with ties broken by code point order, if that neighbor is at least ``min_ratio`` times as frequent;
    otherwise it is null. ``root`` is the end of the chain of forms, or the word itself if it has no form. Rows with a
    null word or without a positive count are dropped, and the counts of duplicate words are summed.
    ``list_code_points`` only controls the block size and does not affect the result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variant, or forms could lead in a circle"
        )
    valid_df = columns.select_case_sensitive(vocabulary, "word", "n").filter(
        "word IS NOT NULL AND n > 0"
    )
    words_df = valid_df.groupBy(make_valid_utf8("word").alias("word")).agg(
        F.sum("n").cast("long").alias("n")
    )
    words_df = materialize(words_df, "vocabulary")

    ship_package(words_df.sparkSession)
    blocks_df = (
        _build_bounded_blocks(words_df, list_code_points)
        .repartition("list")
        .sortWithinPartitions("list", "inside")
    )
    matches_df = blocks_df.mapInArrow(
        _scan_blocks, "word STRING, n BIGINT, n_near BIGINT, form STRING, form_n BIGINT"
    )
    best_form = F.min(
        when(
            col("form_n") >= min_ratio * col("n"),
            struct(-col("form_n"), "form", "form_n"),
        )
    )
    grouped = union_by_name(
        [matches_df, words_df.withColumn("n_near", lit(0))]
    ).groupBy("word", "n")
    forms_df = grouped.agg(F.sum("n_near").alias("n_near"), best_form.alias("best"))
    forms_df = materialize(
        forms_df.select("word", "best.form", "n", "n_near", "best.form_n"), "forms"
    )
    resolved_df = forms_df.join(_resolve_roots(forms_df), "word", "left")
    return resolved_df.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _ascii_lower(word: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is much faster, but would also change non-ASCII letters."""
    is_ascii = length(word) == octet_length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )


def _build_bounded_blocks(words_df: DataFrame, list_code_points: int) -> DataFrame:
    """Return one row per word and block (``list``), with the substring in the block's window as ``inside``."""
    sized_df = words_df.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS size"
    ).filter("size >= 0")
    entries_df = _with_blocking_key(
        sized_df.selectExpr("*", "0 AS low", "size + 1 AS high")
    )
    bounded_dfs = []
    while True:
        block_sizes_df = entries_df.groupBy("list", "width").count()
        oversized_df = block_sizes_df.filter(
            f"width > 1 AND count > 1 AND count * width > {list_code_points}"
        ).select("list")
        oversized_df, n_oversized = materialize_with_metric(
            oversized_df, "crowded-lists", count("*")
        )
        if not n_oversized:
            return union_by_name([*bounded_dfs, entries_df]).select(
                "list", "inside", "width", "is_longer", "word", "n"
            )
        bounded_dfs.append(
            lookup_join(entries_df, oversized_df, ["list"], "anti", spread_by=["word"])
        )
        midpoint = "int(low + width DIV 2)"
        halves = f"inline(array(struct(low, {midpoint} AS high), struct({midpoint} AS low, high)))"
        to_split_df = lookup_join(
            entries_df, oversized_df, ["list"], "semi", spread_by=["word"]
        )
        entries_df = _with_blocking_key(
            materialize(
                to_split_df.selectExpr("word", "n", "size", halves), "list-entries"
            )
        )


def _with_blocking_key(entries_df: DataFrame) -> DataFrame:
    return entries_df.selectExpr(
        "*",
        f"concat_ws(' ', string(size), string(low), string(high), left(word, low), right(word, {_SHARED_SUFFIX_LENGTH})) AS list",
        f"substr(word, low + 1, length(word) - low - {_SHARED_SUFFIX_LENGTH}) AS inside",
        "high - low AS width",
        "length(word) > size AS is_longer",
    )


def _scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the neighbors in each block. A batch's last block is buffered because it may continue in the next batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        entries = pa.Table.from_batches([*buffered, batch])
        last_block_start = pc.index(entries["list"], entries["list"][-1]).as_py()
        buffered = entries[last_block_start:].to_batches()
        if last_block_start:
            yield from _find_similar_words(entries[:last_block_start]).to_batches()
    if buffered:
        yield from _find_similar_words(pa.Table.from_batches(buffered)).to_batches()


def _find_similar_words(entries: pa.Table) -> pa.Table:
    block_ids = entries["list"].combine_chunks().dictionary_encode().indices.to_numpy()
    blocks = SortedLists(
        entries["inside"].to_pylist(), np.diff(block_ids, prepend=-1) != 0
    )
    width = entries["width"].to_numpy()
    is_longer = entries["is_longer"].to_numpy()
    frequency_order = pc.sort_indices(
        entries, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    frequency_rank = np.argsort(frequency_order)

    n_near = np.zeros(len(entries), np.int64)
    best_rank = np.full(len(entries), len(entries) - 1)
    for left, right in blocks.near_pairs():
        in_block = ~(is_longer[left] & is_longer[right]) & (
            blocks.common_prefix(left, right) < width[left]
        )
        for word_idx, neighbor_idx in (left[in_block], right[in_block]), (
            right[in_block],
            left[in_block],
        ):
            np.add.at(n_near, word_idx, 1)
            np.minimum.at(best_rank, word_idx, frequency_rank[neighbor_idx])
    forms = entries.select(["word", "n"]).take(frequency_order[best_rank])
    result = {
        "word": entries["word"],
        "n": entries["n"],
        "n_near": n_near,
        "form": forms["word"],
        "form_n": forms["n"],
    }
    return pa.table(result).filter(n_near > 0)


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``word`` that has a form. Pointer jumping doubles the distance covered each pass."""
    pointers_df = forms_df.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    n_updated = None
    while n_updated != 0:
        joined_df = lookup_join(
            pointers_df,
            pointers_df.toDF("root", "further"),
            ["root"],
            spread_by=["word"],
        )
        joined_df, n_updated = materialize_with_metric(
            joined_df, "roots", count("further")
        )
        pointers_df = joined_df.selectExpr("word", "coalesce(further, root) AS root")
    return pointers_df
