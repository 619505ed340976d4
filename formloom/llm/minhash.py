"""Compute word n-gram sets and their MinHash LSH band hashes for a batch of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from formloom.llm.batches import (
    TokenizedBatch,
    hash_strings,
    lengths_to_offsets,
    mix_hash,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings.

    Two texts are near-duplicates if the Jaccard similarity of their word ``n``-gram sets is at least ``threshold``.
    ``recall`` is the minimum probability of finding a pair exactly at the threshold; it is higher for closer pairs.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192

    def banding(self) -> tuple[int, int]:
        """Return the LSH ``(bands, rows)`` that meets the recall with the most rows, to minimize false positives."""
        if not (self.n > 0 and 0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(f"{self} is out of range")
        for rows in range(self.max_hashes, 0, -1):
            band_miss_prob = 1 - self.threshold**rows
            if band_miss_prob ** (self.max_hashes // rows) <= 1 - self.recall:
                return (
                    math.ceil(math.log(1 - self.recall, band_miss_prob))
                    if band_miss_prob
                    else 1
                ), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def hash_ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's distinct n-grams as sorted 64-bit hashes.

    A text with fewer than ``n`` words, including an empty one, is treated as a single n-gram.
    """
    words = TokenizedBatch.of(texts)
    hashes = hash_strings(words.vocabulary)[words.codes]
    ngrams = np.split(
        words.ngrams(hashes, n)[0], np.cumsum(np.maximum(words.counts - n + 1, 0))
    )
    offsets = lengths_to_offsets(words.counts)

    def hash_whole_text(i: int) -> np.ndarray:
        return np.array(
            [xxhash.xxh3_64_intdigest(hashes[offsets[i] : offsets[i + 1]].tobytes())],
            np.uint64,
        )

    return [
        sorted_distinct(ngrams[i]) if len(ngrams[i]) else hash_whole_text(i)
        for i in range(len(texts))
    ]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def majority_ngrams(ngram_sets: list[np.ndarray]) -> np.ndarray:
    """Return the n-grams that occur in more than half of the sets.

    For edited copies of a text, this recovers the original's n-grams even if the original is not in the input.
    """
    ngrams, counts = np.unique(np.concatenate(ngram_sets), return_counts=True)
    return ngrams[2 * counts > len(ngram_sets)]


def jaccard_similarities(
    center: np.ndarray, ngram_sets: list[np.ndarray]
) -> np.ndarray:
    """Return the exact Jaccard similarity between each set and ``center``."""
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    in_center = pc.is_in(
        pa.array(np.concatenate(ngram_sets)), pa.array(center)
    ).to_numpy(zero_copy_only=False)
    intersection_sizes = np.add.reduceat(
        in_center, lengths_to_offsets(sizes)[:-1], dtype=np.int64
    )
    return intersection_sizes / (sizes + len(center) - intersection_sizes)


def compute_band_hashes(
    ngram_sets: list[np.ndarray], bands: int, rows: int
) -> np.ndarray:
    """Return one hash per set and band, combining the band number with the band's ``rows`` MinHash values."""
    offsets = lengths_to_offsets(np.array([len(ngrams) for ngrams in ngram_sets]))[:-1]
    ngrams = np.concatenate(ngram_sets).astype(np.uint32)
    # The n-grams are already hashed, so multiplying by an odd number is a sufficient permutation.
    multipliers = mix_hash(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    minhashes = np.array(
        [
            np.minimum.reduceat(ngrams * multiplier, offsets)
            for multiplier in multipliers
        ]
    )
    hashes = mix_hash(np.arange(1, bands + 1, dtype=np.uint64))[:, None]
    for row in minhashes.reshape(rows, bands, len(ngram_sets)):
        hashes = mix_hash(hashes + row)
    return hashes.T.astype(np.int64)
