"""A toxicity classifier: gradient-boosted trees over a few dense features, with isotonic calibration.

The lexicon behind the features is also learned from the training data. To prevent target leakage, features are computed
out-of-fold: each example uses a lexicon learned without its own fold. The calibration is fitted on folds held out from
tree training.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, when

from formloom.llm.batches import TokenizedBatch, apply_text_udf, to_list_array
from formloom.llm.columns import isolate_input_columns
from formloom.llm.labelled import draw_training_sample
from formloom.llm.lexicon import (
    LEETSPEAK_MAP,
    TermStatistics,
    Lexicon,
    normalize_words,
    deobfuscate_words,
)
from formloom.operators.rows import union_by_name
from formloom.storage import materialize

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 96 << 20
FOLDS, CALIBRATION_FOLDS = 5, 2
STRONG_RATIO = 100

FEATURES = (
    "lexicon_density",
    "strong_lexicon_density",
    "lexicon_hits",
    "highest_ratio",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

# Second-person pronouns and possessives in English, German, French and Spanish.
_SECOND_PERSON_WORDS = (
    "you your yours yourself youre u ur du dich dir dein deine euch tu toi vous votre tú ti tus usted ustedes vosotros"
).split()
_OBFUSCATION_CHARS = re.escape("".join(LEETSPEAK_MAP) + "*")
_OBFUSCATION_PATTERN = rf"[{_OBFUSCATION_CHARS}]\pL|^(\pL[._-]){{2}}\pL"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    If the training data was too small or had only one class, ``trees`` is None and every text scores ``base_rate``.
    """

    lexicon: Lexicon
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    n_trees: int = 16,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``label``; 1 is toxic) on a sample capped at ``max_rows`` and ``max_bytes``."""
    sample = draw_training_sample(docs, labels, max_rows, max_bytes, seed)
    sample = sample.withColumn("fold", pmod(F.hash("doc_id", lit(seed)), lit(FOLDS)))
    term_stats = TermStatistics.of(sample, FOLDS)
    features_df = union_by_name(
        sample.filter(col("fold") == fold).withColumn(
            "dense", _features_column(docs, term_stats.lexicon(without_fold=fold))
        )
        for fold in range(FOLDS)
    )
    examples = materialize(features_df.drop("text"), "toxicity-features")
    is_train = col("fold") >= CALIBRATION_FOLDS
    base_rate, train_positive_rate = examples.agg(
        avg("label"), avg(when(is_train, col("label")))
    ).first()
    if train_positive_rate in (None, 0, 1):
        return ToxicityModel(term_stats.lexicon(), base_rate or 0.0)

    # The sample is small, and a single sorted partition makes training independent of the corpus's partitioning.
    examples = (
        examples.coalesce(1)
        .sortWithinPartitions("doc_id")
        .withColumn("features", array_to_vector("dense"))
    )
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=3, stepSize=0.2, minInstancesPerNode=5, seed=seed
    )
    trees = classifier.setCheckpointInterval(-1).fit(examples.filter(is_train))
    holdout_df = _with_raw_score(examples.filter(~is_train), trees).selectExpr(
        "raw_score", "double(label) AS label"
    )
    endpoints_df = docs.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS raw_score", "double(id) AS label"
    )
    calibration = IsotonicRegression(featuresCol="raw_score").fit(
        holdout_df.union(endpoints_df).coalesce(1)
    )
    return ToxicityModel(term_stats.lexicon(), base_rate, trees, calibration)


@isolate_input_columns("text")
def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic. Null or empty texts have all-zero features."""
    if model.trees is None:
        return docs.withColumn("score", lit(model.base_rate))
    features_df = docs.withColumn(
        "features", array_to_vector(_features_column(docs, model.lexicon))
    )
    calibrated_df = model.calibration.transform(
        _with_raw_score(features_df, model.trees)
    )
    return calibrated_df.select(*docs.columns, col("prediction").alias("score"))


@isolate_input_columns("text")
def drop_toxic(
    docs: DataFrame, model: ToxicityModel, from_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below the ``from_score`` threshold, unchanged."""
    return score_toxicity(docs, model).filter(col("score") < from_score).drop("score")


def extract_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry of ``FEATURES``. Densities and rates are per word."""
    words = TokenizedBatch.of(texts)
    raw_vocab = words.vocabulary
    normalized_vocab = normalize_words(words.vocabulary)
    deobfuscated_vocab = deobfuscate_words(normalized_vocab)

    def expand_to_words(vocab_values: pa.Array) -> np.ndarray:
        return vocab_values.to_numpy(zero_copy_only=False)[words.codes]

    def mean_by_text(word_values: np.ndarray) -> np.ndarray:
        return words.sum_by_text(word_values) / np.maximum(words.counts, 1)

    def max_by_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(texts))
        np.maximum.at(result, words.text_no[positions], values)
        return result

    ratios = lexicon.ratio_of(deobfuscated_vocab)[words.codes]
    hits = np.flatnonzero(ratios)
    is_second_person = expand_to_words(
        pc.is_in(
            deobfuscated_vocab, pa.array(_SECOND_PERSON_WORDS, deobfuscated_vocab.type)
        )
    )
    punctuation_counts = pc.subtract(
        pc.binary_length(raw_vocab),
        pc.binary_length(pc.ascii_trim(raw_vocab, string.punctuation)),
    )
    features = {
        "lexicon_density": mean_by_text(ratios > 0),
        "strong_lexicon_density": mean_by_text(ratios >= STRONG_RATIO),
        "lexicon_hits": words.sum_by_text(ratios > 0),
        "highest_ratio": max_by_text(hits, ratios[hits]),
        "second_person_rate": mean_by_text(is_second_person),
        "second_person_proximity": max_by_text(
            hits,
            _proximity_scores(hits, np.flatnonzero(is_second_person), words.text_no),
        ),
        "capitals_rate": mean_by_text(expand_to_words(pc.utf8_is_upper(raw_vocab))),
        "punctuation_rate": mean_by_text(expand_to_words(punctuation_counts)),
        "exclamation_rate": mean_by_text(
            expand_to_words(pc.count_substring(raw_vocab, "!"))
        ),
        "obfuscation_rate": mean_by_text(
            expand_to_words(
                pc.match_substring_regex(normalized_vocab, _OBFUSCATION_PATTERN)
            )
        ),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _proximity_scores(
    positions: np.ndarray, targets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each position's inverse distance, in words, to the nearest target in the same text, or 0 if there is none."""
    if not len(targets):
        return np.zeros(len(positions))
    neighbours = targets.take(
        np.searchsorted(targets, positions) + np.array([[-1], [0]]), mode="clip"
    )
    return (
        (text_ids[neighbours] == text_ids[positions])
        / np.maximum(np.abs(neighbours - positions), 1)
    ).max(axis=0)


def _features_column(docs: DataFrame, lexicon: Lexicon) -> Column:
    def featurize(texts: pa.Array) -> pa.Array:
        return to_list_array(
            extract_dense_features(texts, lexicon), np.full(len(texts), len(FEATURES))
        )

    return apply_text_udf(docs.sparkSession, featurize, "ARRAY<DOUBLE>")


def _with_raw_score(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("raw_score")
    )
