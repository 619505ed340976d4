"""Quality rules that compare each document's character and word distributions with its language's reference profile.

Each document has two histograms: one over character classes, and one over the language's most common words with an
extra bin for all other words. The first detects symbol spam and all-caps text; the second detects keyword lists and
text in another language. Each is compared with the reference using the base-2 Jensen-Shannon distance, which ranges
from 0 (identical distributions) to 1.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    log2,
    regexp_replace,
    size,
    split,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from formloom.llm import columns
from formloom.llm.columns import with_columns_evaluated_once
from formloom.llm.frequent_words import top_words_by_count, most_frequent_words
from formloom.operators import sizes
from formloom.operators.joins import lookup_join
from formloom.session import run_concurrently
from formloom.storage import materialize

# Character classes. The other three are lower-case or caseless letters, whitespace, and everything else.
_CAPITALS = r"\p{Lu}\p{Lt}"
_DIGITS = r"\p{N}"
_PUNCTUATION = r".,;:'\"()\p{Pd}\p{Pi}\p{Pf}。、，"
_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_N_CLASSES = 6
_WORDS_PER_STEP = 4
# Sample size for choosing candidate frequent words. The final counts cover all documents and don't depend on it.
_SCOUTED_DOCUMENTS = 1000
_SYMBOLS = "#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    ``min_words`` and ``max_repeat_percent`` are the base rules. Documents below ``min_words`` are also excluded from
    the reference profiles.

    Short texts deviate from the reference through sampling noise alone, so the squared distance may exceed the squared
    threshold by ``noise_allowance`` times the expected noise for that many characters or words. For words, the
    reference's own sampling noise is included too, so low-resource languages are filtered more leniently.

    Each language's character distribution is smoothed towards the corpus-wide one, with a prior weight of
    ``prior_documents`` documents. This stops a low-quality document from passing as the only text in its language.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.2
    max_word_distance: float = 0.25
    noise_allowance: float = 2.0
    common_words: int = 16
    prior_documents: float = 10.0


def fit_reference_profiles(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Fit ``char_shares``, ``common_words`` and ``word_shares`` per ``lang``, from documents that meet ``min_words``.

    ``docs`` can be a trusted corpus or the corpus being filtered: character shares are medians across documents, and
    common words are the most frequent lower-case or caseless ones, so both are robust to a minority of low-quality
    documents. A null ``lang`` could be any language, so it gets no common words. Each row also has the language's total
    word count as ``reference_words``, and the corpus-wide character shares as ``corpus_shares``.
    """
    profiles = run_concurrently(
        docs.sparkSession,
        {
            "characters": lambda: _compute_char_profiles(
                _with_char_counts(_filter_min_words(docs, limits))
            ),
            "words": lambda: _compute_word_profiles(docs, limits),
        },
    )
    return _build_reference_profiles(profiles["characters"], profiles["words"], limits)


@columns.isolate_input_columns("doc_id", "text", "lang")
def apply_quality_rules(
    docs: DataFrame,
    references: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add each document's counts, ``base_failed``, ``kept``, ``char_distance`` and ``word_distance``.

    The counts are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, occurrences of ``#*$%&|<>``;
    ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the words covered by a
    repeated trigram. Distances are null for a text with no words. If a language has no reference, characters are
    compared with the corpus-wide distribution and the word distance is null, which never fails a document. A null
    ``lang`` is treated as its own language. ``references`` must have been fitted with the same ``common_words`` setting.
    """
    return _apply_quality_rules(
        _with_text_metrics(docs, references, limits), docs.columns, references, limits
    )


@columns.isolate_input_columns("doc_id", "text", "lang")
def judge_corpus(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Apply the rules of ``apply_quality_rules`` using references fitted on ``docs`` itself, and drop ``text``.

    Per-document counts are materialized and reused for both fitting and evaluation, which saves a pass over the texts.
    """
    word_profiles = _compute_word_profiles(docs, limits)
    metrics = materialize(
        _with_text_metrics(docs, word_profiles, limits).drop("text"), "document-counts"
    )
    char_profiles = _compute_char_profiles(
        metrics.filter(col("n_words") >= max(limits.min_words, 1))
    )
    return _apply_quality_rules(
        metrics,
        docs.drop("text").columns,
        _build_reference_profiles(char_profiles, word_profiles, limits),
        limits,
    )


def js_distance(counts: Column, shares: Column) -> Column:
    """Return the Jensen-Shannon distance between a histogram of raw counts and a normalised distribution."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(
        _normalize_counts(counts), shares, lambda p, q: kl_term(p, q) + kl_term(q, p)
    )
    return sqrt(F.abs(_total(terms)) / 2)


def _filter_min_words(docs: DataFrame, limits: QualityThresholds) -> DataFrame:
    return _with_words(columns.select_case_sensitive(docs, "text", "lang")).filter(
        col("n_words") >= max(limits.min_words, 1)
    )


def _with_words(docs: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(docs, words=columns.split_words()).withColumn(
        "n_words", size("words").cast("long")
    )


def _build_reference_profiles(
    characters: DataFrame, words: DataFrame, limits: QualityThresholds
) -> DataFrame:
    lang_profiles = characters.withColumn("own", _normalize_counts(col("medians")))
    n_docs = col("n_docs")
    corpus_means = lang_profiles.agg(
        *(F.sum(col("own")[i] * n_docs) / F.sum(n_docs) for i in range(_N_CLASSES))
    ).first()
    corpus_shares = lit(list(corpus_means)).cast("array<double>")
    lang_weight = n_docs / (n_docs + limits.prior_documents)
    return materialize(
        lang_profiles.join(words, "lang", "left").select(
            "lang",
            zip_with(
                "own",
                corpus_shares,
                lambda share, prior: lang_weight * share + (1 - lang_weight) * prior,
            ).alias("char_shares"),
            corpus_shares.alias("corpus_shares"),
            col("n_words").alias("reference_words"),
            "common_words",
            _normalize_counts(_append_remainder(col("uses"), col("n_words"))).alias(
                "word_shares"
            ),
        ),
        "language-references",
    )


def _with_text_metrics(
    docs: DataFrame, lang_profiles: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Add all text metrics that the quality rules need, using the ``common_words`` in ``lang_profiles``."""
    common_words = lang_profiles.select("lang", "common_words")
    tokenized = _with_char_counts(
        _with_words(
            lookup_join(
                docs, common_words, ["lang"], spread_by=["doc_id"], nulls_match=True
            )
        )
    )
    hashed = with_columns_evaluated_once(
        tokenized,
        hashes=expr("transform(words, word -> xxhash64(word))"),
        n_symbols=_count_special_chars(_SYMBOLS),
    )
    metrics = _with_repetition_stats(_with_word_counts(hashed, limits.common_words))
    return metrics.select(
        *docs.columns,
        *(col(name).cast("long") for name in _COUNTS),
        "char_counts",
        "word_counts",
    )


def _apply_quality_rules(
    metrics: DataFrame,
    passthrough_cols: list[str],
    references: DataFrame,
    limits: QualityThresholds,
) -> DataFrame:
    corpus_row = references.select("corpus_shares").first()
    joined = lookup_join(
        metrics,
        references.drop("corpus_shares"),
        ["lang"],
        spread_by=["doc_id"],
        nulls_match=True,
    )
    with_distances = with_columns_evaluated_once(
        joined.withColumn(
            "char_shares",
            coalesce("char_shares", lit(corpus_row and corpus_row.corpus_shares)),
        ),
        char_distance=when(
            col("n_words") > 0, js_distance(col("char_counts"), col("char_shares"))
        ),
        word_distance=when(
            col("n_words") > 0, js_distance(col("word_counts"), col("word_shares"))
        ),
    )
    is_repetitive = 100 * col("n_repeat_words").cast(
        "long"
    ) > limits.max_repeat_percent * col("n_words")
    base_failed = (col("n_words") < limits.min_words) | is_repetitive
    is_outlier = _is_outlier("char", limits.max_char_distance, limits) | _is_outlier(
        "word", limits.max_word_distance, limits
    )
    return with_distances.select(
        *passthrough_cols,
        *_COUNTS,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_outlier).alias("kept"),
        "char_distance",
        "word_distance",
    )


def _is_outlier(kind: str, max_distance: float, limits: QualityThresholds) -> Column:
    counts = col(f"{kind}_counts")
    inverse_sample_size = try_divide(lit(1), _total(counts)) + (
        1 / col("reference_words") if kind == "word" else 0
    )
    expected_noise = (size(counts) - 1) * inverse_sample_size / (8 * math.log(2))
    return coalesce(
        col(f"{kind}_distance") ** 2
        > max_distance**2 + limits.noise_allowance * expected_noise,
        lit(False),
    )


def _compute_char_profiles(docs: DataFrame) -> DataFrame:
    doc_stats = docs.select(
        "lang", "n_words", "char_counts", _total(col("char_counts")).alias("n_chars")
    )
    # Round shares to whole thousandths so the exact median needs only a bounded number of counters.
    medians = (
        F.median(expr(f"int(rint(1e3 * char_counts[{i}] / n_chars))"))
        for i in range(_N_CLASSES)
    )
    # Smooth by half a thousandth, the maximum rounding error.
    smoothed = array(*(median + 0.5 for median in medians))
    count_aggs = count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    return materialize(
        doc_stats.groupBy("lang").agg(smoothed.alias("medians"), *count_aggs),
        "usual-characters",
    )


def _compute_word_profiles(docs: DataFrame, limits: QualityThresholds) -> DataFrame:
    def explode_words(texts: DataFrame) -> DataFrame:
        return (
            _filter_min_words(texts, limits)
            .filter("lang IS NOT NULL")
            .selectExpr("lang", "explode(words) AS word")
        )

    texts = columns.select_case_sensitive(docs, "text", "lang")
    word_pattern = rf"^[{_LETTERS}]+\z"
    if (n_docs := sizes.row_count(texts)) > _SCOUTED_DOCUMENTS:
        sample = texts.sample(_SCOUTED_DOCUMENTS / n_docs, seed=0)
        top_words = most_frequent_words(
            explode_words(texts),
            explode_words(sample),
            limits.common_words,
            word_pattern,
        )
    else:
        top_words = top_words_by_count(
            explode_words(texts).groupBy("lang", "word").count(),
            limits.common_words,
            word_pattern,
        )
    ranked = top_words.groupBy("lang").agg(
        expr("sort_array(collect_list(struct(place, word, count))) AS ranked")
    )
    return materialize(
        ranked.selectExpr(
            "lang", "ranked.word AS common_words", "ranked.count AS uses"
        ),
        "usual-words",
    )


def _with_char_counts(docs: DataFrame) -> DataFrame:
    """Count characters by class. A fast first pass strips lower-case ASCII letters and spaces, the bulk of a text."""
    residual_text = regexp_replace(columns.text(), f"[{ascii_lowercase} ]+", "")
    stripped = with_columns_evaluated_once(
        docs,
        n_chars=length(columns.text()),
        word_chars=length(concat_ws("", "words")),
        unusual=regexp_replace(residual_text, rf"[{_LETTERS}\x09-\x0D]+", ""),
    )
    char_classes = {
        "capitals": _CAPITALS,
        "digits": _DIGITS,
        "punctuation": _PUNCTUATION,
    }
    with_class_counts = with_columns_evaluated_once(
        stripped,
        **{
            name: _count_special_chars(char_class)
            for name, char_class in char_classes.items()
        },
    )
    letters_expr = "word_chars - length(unusual)"
    others_expr = "length(unusual) - capitals - digits - punctuation"
    return with_columns_evaluated_once(
        with_class_counts,
        char_counts=expr(
            f"array({letters_expr}, n_chars - word_chars, capitals, digits, punctuation, {others_expr})"
        ),
    )


def _count_special_chars(char_class: str) -> Column:
    return length(regexp_replace("unusual", f"[^{char_class}]+", ""))


def _with_word_counts(docs: DataFrame, n_common_words: int) -> DataFrame:
    count_exprs = [
        f"size(hashes) - size(array_remove(hashes, xxhash64(get(common_words, {i}))))"
        for i in range(n_common_words)
    ]
    # Counting all words in one projection would generate a method too large for the JVM to compile.
    expr_batches = {
        f"uses_{i}": count_exprs[i : i + _WORDS_PER_STEP]
        for i in range(0, n_common_words, _WORDS_PER_STEP)
    }
    for name, exprs in expr_batches.items():
        docs = with_columns_evaluated_once(docs, **{name: array(*map(expr, exprs))})
    with_counts = with_columns_evaluated_once(
        docs, uses=F.slice(concat(*expr_batches), 1, array_size("common_words"))
    )
    return with_columns_evaluated_once(
        with_counts, word_counts=_append_remainder(col("uses"), col("n_words"))
    )


def _with_repetition_stats(docs: DataFrame) -> DataFrame:
    """Add ``n_dup_lines`` and ``n_repeat_words``. Repeated trigrams are found by sorting, in O(n log n) per text.

    Integers sort much faster than strings, so trigrams are first sorted by a key with a hash in the high 32 bits and
    the start position in the low 32. Only those sharing a hash with a neighbour are then sorted and compared as text.
    """
    first_word_hashes = "slice(hashes, 1, greatest(size(hashes) - 2, 0))"
    sort_keys = f"transform({first_word_hashes}, (first, i) -> shiftleft(xxhash64(first, hashes[i + 1], hashes[i + 2]), 32) | i)"
    hashed = with_columns_evaluated_once(docs, keys=expr(f"sort_array({sort_keys})"))

    matching_pairs = "zip_with(keys, slice(keys, 2, size(keys)), (a, b) -> IF(shiftright(a ^ b, 32) = 0, array(a, b), array()))"
    candidate_positions = f"transform(array_distinct(flatten({matching_pairs})), key -> int(key & {2**31 - 1}))"
    trigram_text = "concat_ws(' ', words[i], words[i + 1], words[i + 2])"
    candidate_trigrams = (
        f"transform({candidate_positions}, i -> struct({trigram_text} AS run, i AS at))"
    )
    with_candidates = with_columns_evaluated_once(
        hashed,
        lines=F.filter(
            split(columns.text(), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        ),
        windows=expr(f"sort_array({candidate_trigrams})"),
    )

    repeated_trigrams = "filter(windows, (w, i) -> w.run = get(windows, i - 1).run OR w.run = get(windows, i + 1).run)"
    covered_positions = f"array_distinct(flatten(transform({repeated_trigrams}, w -> array(w.at, w.at + 1, w.at + 2))))"
    n_dup_lines = size("lines") - size(array_distinct("lines"))
    return with_columns_evaluated_once(
        with_candidates,
        n_dup_lines=n_dup_lines,
        n_repeat_words=size(expr(covered_positions)),
    )


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: Column) -> Column:
    return zip_with(counts, array_repeat(_total(counts), size(counts)), try_divide)


def _append_remainder(counts: Column, total: Column) -> Column:
    return concat(counts.cast("array<double>"), array(total - _total(counts)))
