"""Learn a lexicon of words and stems that indicate toxic text from labelled examples in any language."""

from __future__ import annotations

import heapq
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode,
    expr,
    left,
    lit,
    when,
    xxhash64,
)

from formloom.llm.batches import TokenizedBatch, apply_text_udf, lengths_to_offsets
from formloom.operators.joins import lookup_join
from formloom.storage import materialize

STEM_LENGTHS = (4, 5, 6, 7, 8)
MIN_RATIO = 10

# End-of-word marker, so that a whole word can be matched like a stem.
_WORD_END = "$"
# Characters substituted for letters to evade filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
_LEADING_PUNCTUATION = "".join(char for char in string.punctuation if char not in "@$")
_MIN_GAIN = 0.4


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip surrounding punctuation."""
    return pc.ascii_rtrim(
        pc.ascii_ltrim(pc.utf8_lower(words), _LEADING_PUNCTUATION), string.punctuation
    )


def deobfuscate_words(words: pa.Array) -> pa.Array:
    """Reduce ``normalize_words`` output to letters: ``id!0t`` and ``i.d.i.o.t`` become ``idiot``; numbers become empty."""
    is_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    decoded = pc.replace_substring_regex(words.filter(is_non_alpha), r"^\PL+$", "")
    for char, letter in LEETSPEAK_MAP.items():
        decoded = pc.replace_substring(decoded, char, letter)
    return pc.replace_with_mask(
        words, is_non_alpha, pc.replace_substring_regex(decoded, r"[^\pL\pM]+", "")
    )


@dataclass(frozen=True)
class Lexicon:
    """Stems and whole words, each mapped to the ratio of its frequency in toxic texts to that in clean texts."""

    ratios: dict[str, float]

    def ratio_of(self, words: pa.Array) -> np.ndarray:
        """Return the highest ratio among the terms that prefix each word from ``deobfuscate_words``, or 0 if none do."""
        terms = pa.array(list(self.ratios), words.type)
        ratios = np.array([*self.ratios.values(), 0.0])
        full_words = pc.binary_join_element_wise(
            words, pa.scalar("", words.type), pa.scalar(_WORD_END, words.type)
        )
        stems = [
            full_words,
            *(
                pc.utf8_slice_codeunits(full_words, 0, length)
                for length in STEM_LENGTHS
            ),
        ]
        return np.max(
            [
                ratios[pc.index_in(stem, terms).fill_null(-1).to_numpy()]
                for stem in stems
            ],
            axis=0,
        )


@dataclass(frozen=True)
class TermStatistics:
    """Occurrence statistics for terms that are overrepresented in toxic examples, ordered longest first.

    A hit is a distinct word in an example that starts with a term. ``clean_hits`` has one row per term and one column
    per fold. The four ``hit_*`` arrays have one entry for each term and toxic example that contains it.
    """

    terms: np.ndarray
    clean_hits: np.ndarray
    hit_term: np.ndarray
    hit_example: np.ndarray
    hit_fold: np.ndarray
    hit_count: np.ndarray
    clean_words_per_toxic: float

    @classmethod
    def of(cls, examples: DataFrame, n_folds: int) -> TermStatistics:
        """Compute the statistics from a bounded sample with ``doc_id``, ``text``, ``label`` and ``fold``."""
        occurrences = _count_word_occurrences(examples)
        n_toxic, n_clean = occurrences.agg(
            count("example"), expr("sum(IF(example IS NULL, count, 0))")
        ).first()
        clean_words_per_toxic = ((n_clean or 0) + 1) / (n_toxic + 1)
        fold_cols = [f"clean_{fold}" for fold in range(n_folds)]
        hits = (
            _find_candidate_term_hits(occurrences, fold_cols, clean_words_per_toxic)
            .withColumn("length", F.length("term"))
            .toArrow()
        )
        hits = hits.sort_by(
            [("length", "descending"), ("term", "ascending"), ("example", "ascending")]
        )

        terms = hits["term"].combine_chunks().dictionary_encode()
        first_hit_indices = np.unique(terms.indices.to_numpy(), return_index=True)[1]
        return cls(
            np.array(terms.dictionary.to_pylist(), np.dtypes.StringDType()),
            np.column_stack(
                [hits[name].to_numpy()[first_hit_indices] for name in fold_cols]
            ),
            terms.indices.to_numpy(),
            np.unique(hits["example"].to_numpy(), return_inverse=True)[1],
            hits["fold"].to_numpy(),
            hits["count"].to_numpy(),
            clean_words_per_toxic,
        )

    def lexicon(self, without_fold: int | None = None) -> Lexicon:
        """Build a lexicon by greedily selecting the terms that add the most coverage of the toxic examples.

        Each hit halves an example's residual weight. A word that occurs only incidentally in some toxic texts, or in
        near-duplicates of one, has little marginal gain once the truly toxic term is selected, and is left out. Gains
        never increase, so a term's gain is recomputed only when it reaches the top of the heap (lazy greedy).
        """
        counts = np.where(self.hit_fold == without_fold, 0, self.hit_count)
        n_toxic = np.bincount(self.hit_term, counts, len(self.terms))
        n_clean = self.clean_hits[
            :, np.arange(self.clean_hits.shape[1]) != without_fold
        ].sum(axis=1)
        ratios = n_toxic / (n_clean + 0.5) * self.clean_words_per_toxic
        is_recurring = np.bincount(self.hit_term, counts > 0, len(self.terms)) > 1
        confidence = np.where(
            is_recurring & (ratios >= MIN_RATIO),
            (n_toxic / (n_toxic + n_clean + 0.5)) ** 2,
            0.0,
        )

        coverage = 1 - 0.5**counts
        residual = np.ones(len(counts))
        gains = confidence * np.bincount(self.hit_term, coverage, len(self.terms))
        heap = sorted(
            (-gains.item(term_idx), term_idx)
            for term_idx in np.flatnonzero(gains >= _MIN_GAIN).tolist()
        )
        hit_offsets = lengths_to_offsets(np.bincount(self.hit_term))
        selected = {}
        selected_stems = set()
        while heap:
            term_idx = heapq.heappop(heap)[1]
            term, hit_slice = self.terms[term_idx], slice(
                hit_offsets[term_idx], hit_offsets[term_idx + 1]
            )
            stems = {term[:length] for length in STEM_LENGTHS}
            gain = (
                confidence[term_idx]
                * (coverage[hit_slice] * residual[self.hit_example[hit_slice]]).sum()
            )
            if (
                gain < _MIN_GAIN
                or term in selected_stems
                or not selected.keys().isdisjoint(stems)
            ):
                continue
            if heap and (-gain, term_idx) > heap[0]:
                heapq.heappush(heap, (-gain, term_idx))
                continue
            selected[term] = float(ratios[term_idx])
            selected_stems |= stems
            residual[self.hit_example[hit_slice]] *= 1 - coverage[hit_slice]
        return Lexicon(selected)


def _count_word_occurrences(examples: DataFrame) -> DataFrame:
    """Return one row per word and toxic ``example`` containing it. Clean examples are aggregated into per-fold counts."""
    distinct_words = array_distinct(
        apply_text_udf(
            examples.sparkSession, _tokenize_and_deobfuscate, "ARRAY<STRING>"
        )
    )
    toxic_example = when(col("label") == 1, xxhash64("doc_id")).alias("example")
    occurrences = examples.select(
        explode(distinct_words).alias("word"), toxic_example, "fold"
    ).filter("word != ''")
    return materialize(
        occurrences.groupBy("word", "example", "fold").count(), "word-uses"
    )


def _find_candidate_term_hits(
    occurrences: DataFrame, fold_cols: list[str], clean_words_per_toxic: float
) -> DataFrame:
    """Count each candidate term's hits per toxic example.

    The cutoff is only half of ``MIN_RATIO``, because a term may reach the full ratio once a fold is held out.
    """
    full_word = concat("word", lit(_WORD_END))
    stems = array_distinct(
        array(full_word, *(left(full_word, lit(length)) for length in STEM_LENGTHS))
    )
    hits = occurrences.select(explode(stems).alias("term"), "example", "fold", "count")
    totals = hits.groupBy("term").agg(
        count("example").alias("toxic"),
        expr("min(example) < max(example) AS recurs"),
        *(
            expr(f"sum(IF(example IS NULL AND fold = {i}, count, 0)) AS {name}")
            for i, name in enumerate(fold_cols)
        ),
    )
    ratio = expr(f"toxic / ({' + '.join(fold_cols)} + 0.5D)") * clean_words_per_toxic
    candidate_terms = totals.filter(col("recurs") & (ratio >= MIN_RATIO / 2)).select(
        "term", *fold_cols
    )
    toxic_hits = lookup_join(
        hits.filter("example IS NOT NULL"),
        candidate_terms,
        ["term"],
        "inner",
        spread_by=["example"],
    )
    return toxic_hits.groupBy("term", *fold_cols, "example", "fold").count()


def _tokenize_and_deobfuscate(texts: pa.Array) -> pa.Array:
    tokens = TokenizedBatch.of(texts)
    deobfuscated = deobfuscate_words(normalize_words(tokens.vocabulary)).take(
        tokens.codes
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(tokens.counts).astype(np.int32), deobfuscated
    )
