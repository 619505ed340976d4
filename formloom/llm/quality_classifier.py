"""NBSVM quality classifier: a support vector machine on naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed word n-grams and word-shape n-grams. Shapes, such as ``Aa,`` for ``Hello,``,
generalise to unseen vocabulary. Each binary feature is scaled by the n-gram's log-count ratio between good and bad
texts, and the vector is L2-normalised. The hinge loss is minimised by dual coordinate descent (Hsieh et al.,
2008).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from formloom.llm.batches import (
    TokenizedBatch,
    apply_text_udf,
    hash_strings,
    to_list_array,
)
from formloom.llm.columns import isolate_input_columns
from formloom.llm.labelled import draw_training_sample
from formloom.llm.minhash import sorted_distinct
from formloom.storage import materialize

log = logging.getLogger("formloom")

MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_BYTES = 48 << 20
FEATURE_BITS = 22
MIN_TEXTS_PER_NGRAM = 3

_WORD_ORDERS, _SHAPE_ORDERS = (1, 2), (1, 2, 3)
_SHAPES = {r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+": "a", r"[\p{Lu}\p{Lt}]+": "A", r"\p{N}+": "0"}
_MAX_EPOCHS = 40
_GRADIENT_TOLERANCE = 0.05
# With this slope, a text exactly on the SVM margin scores about 0.95 or 0.05.
_SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class QualityModel:
    """The vocabulary of hashed ``ngrams`` (at most ``2 ** FEATURE_BITS``) with their log-count ratios and weights."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        text_idx, feature_idx = _known(self.ngrams, *_ngram_indicators(texts))
        ratios = self.ratios[feature_idx]
        norms = np.sqrt(np.bincount(text_idx, ratios**2, len(texts)))
        return (
            np.bincount(text_idx, ratios * self.weights[feature_idx], len(texts))
            / np.maximum(norms, 1e-12)
            + self.bias
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    seed: int = 0,
) -> QualityModel:
    """Train on ``labels`` (``doc_id``, ``label``; 1 is good), sampled by ``draw_training_sample`` within the limits.

    ``cost`` is the SVM's C parameter, which trades off hinge loss against regularisation. With no training examples
    every text scores 0.5. With examples of only one class, every text is assigned that class.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        text_idx, ngrams = _ngram_indicators(texts)
        return to_list_array(
            ngrams.astype(np.int32), np.bincount(text_idx, minlength=len(texts))
        )

    sample = draw_training_sample(docs, labels, max_rows, max_bytes, seed)
    examples = sample.select(
        "doc_id",
        "label",
        apply_text_udf(docs.sparkSession, extract_features, "ARRAY<INT>").alias(
            "ngrams"
        ),
    )
    examples = materialize(examples, "indicators")
    ngrams, ratios = _log_count_ratios(examples)

    table = examples.toArrow()
    signed_labels, vectors = 2.0 * table["label"].to_numpy() - 1, []
    for chunk in table["ngrams"].chunks:
        text_idx, feature_idx = _known(
            ngrams, pc.list_parent_indices(chunk).to_numpy(), chunk.flatten().to_numpy()
        )
        vectors += np.split(
            feature_idx, np.cumsum(np.bincount(text_idx, minlength=len(chunk)))
        )[:-1]
    id_order = np.argsort(table["doc_id"].to_numpy())
    return QualityModel(
        ngrams,
        ratios,
        *_dual_coordinate_descent(
            [vectors[i] for i in id_order], signed_labels[id_order], ratios, cost, seed
        ),
    )


@isolate_input_columns("text")
def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` in [0, 1], where 0.5 or more means good. It ranks texts but is not a calibrated probability.

    A text with no in-vocabulary n-grams, such as a null or empty one, is scored by the model's bias alone.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (1 + np.tanh(_SCORE_SLOPE * model_broadcast.value.margins(texts) / 2)) / 2
        )

    return docs.withColumn(
        "score", apply_text_udf(docs.sparkSession, score_batch, "DOUBLE")
    )


def _ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, hashed n-gram) pairs as two parallel arrays."""
    words = TokenizedBatch.of(texts)
    shapes = words.vocabulary
    for pattern, replacement in _SHAPES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    # A word that repeats the previous word gets a different shape hash.
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.text_no, prepend=-1) == 0
    )
    shape_hashes = (
        ~hash_strings(shapes.dictionary)[shapes.indices.to_numpy()][words.codes]
        + is_repeat
    )
    word_hashes = hash_strings(words.vocabulary)[words.codes]

    ngram_arrays = [words.ngrams(word_hashes, n) for n in _WORD_ORDERS] + [
        words.ngrams(shape_hashes, n) for n in _SHAPE_ORDERS
    ]
    hash_shift = np.uint64(64 - FEATURE_BITS)
    keys = [
        text_idx << FEATURE_BITS | (hashes >> hash_shift).view(np.int64)
        for hashes, text_idx in ngram_arrays
    ]
    distinct_keys = sorted_distinct(np.concatenate(keys))
    return distinct_keys >> FEATURE_BITS, distinct_keys & (1 << FEATURE_BITS) - 1


def _known(
    ngrams: np.ndarray, text_idx: np.ndarray, observed_ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter ``observed_ngrams`` to the vocabulary ``ngrams`` and return their text indices and feature indices."""
    index_by_hash = np.full(1 << FEATURE_BITS, -1, np.int32)
    index_by_hash[ngrams] = np.arange(len(ngrams))
    feature_idx = index_by_hash[observed_ngrams]
    return text_idx[feature_idx >= 0], feature_idx[feature_idx >= 0]


def _log_count_ratios(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram vocabulary and its smoothed log-count ratios. Rare n-grams are dropped to avoid overfitting."""
    counts = examples.select("label", explode("ngrams").alias("ngram")).groupBy("ngram")
    counts = counts.agg(F.sum("label").alias("good"), expr("sum(1 - label) AS bad"))
    table = (
        counts.filter(f"good + bad >= {MIN_TEXTS_PER_NGRAM}").toArrow().sort_by("ngram")
    )
    good_counts, bad_counts = (table[name].to_numpy() + 1.0 for name in ("good", "bad"))
    return table["ngram"].to_numpy(), np.log(good_counts / good_counts.sum()) - np.log(
        bad_counts / bad_counts.sum()
    )


def _dual_coordinate_descent(
    vectors: list[np.ndarray],
    signed_labels: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    seed: int,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias, one dual variable per step. The bias is the weight of a constant feature of 1."""
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(signed_labels))
    rng = np.random.default_rng(seed)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(signed_labels)).tolist():
            values = ratios.take(vectors[i])
            norm = np.sqrt(values @ values)
            values /= max(norm, 1e-12)
            gradient = signed_labels[i] * (weights.take(vectors[i]) @ values + bias) - 1
            new_dual = min(max(duals[i] - gradient / (2 if norm else 1), 0.0), cost)
            if step := (new_dual - duals[i]) * signed_labels[i]:
                weights[vectors[i]] += step * values
                bias, duals[i], max_gradient = (
                    bias + step,
                    new_dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < _GRADIENT_TOLERANCE:
            break
    else:
        log.warning(
            "the quality model is still %.3g from its optimum after %d epochs",
            max_gradient,
            _MAX_EPOCHS,
        )
    return weights, float(bias)
