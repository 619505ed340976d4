"""Queries that run each corpus operator on a directory of Parquet tables: ``documents``, plus any others it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    size,
)

from formloom.llm import columns, recipe
from formloom.llm.exact_dedup import find_copies
from formloom.llm.jaccard_join import jaccard_join
from formloom.llm.lexical_search import build_index, search
from formloom.llm.license_rules import BASE_SIGNATURES
from formloom.llm.license_scan import distinct_labels, scan_licenses
from formloom.llm.quality_classifier import fit_quality_model, score_quality
from formloom.llm.quality_rules import judge_corpus
from formloom.llm.sharding import assign_shards
from formloom.llm.token_counts import count_tokens
from formloom.llm.toxicity import score_toxicity
from formloom.llm.url_filter import judge_urls

_ID_BYTES = 8


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group. The document with the largest id in each group is kept."""
    return find_copies(_read_documents(spark, corpus_dir))


def stratified_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shard row counts differ by at most one."""
    doc_metadata = _read_documents(spark, corpus_dir, "source").select(
        "doc_id",
        "source",
        (octet_length(columns.text()).cast("long") + _ID_BYTES).alias("size"),
        crc32(columns.text()).alias("text_crc32"),
    )
    return assign_shards(doc_metadata, recipe.N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's counts, its distances from its language's reference profile, and whether it is kept."""
    return judge_corpus(
        recipe.repartition_if_small(_read_documents(spark, corpus_dir, "lang"))
    ).drop("lang")


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    docs = _read_documents(spark, corpus_dir)
    model = fit_quality_model(
        docs, recipe.read_training_labels(spark, corpus_dir, "quality")
    )
    return _with_prediction(
        score_quality(recipe.repartition_if_small(docs), model), "quality"
    )


def url_verdicts(
    spark: SparkSession, corpus_dir: str, blocklist: DataFrame | None = None
) -> DataFrame:
    """Allow or block each row of ``pages`` using the URL rules and a blocklist (default: the ``blocklist`` table)."""
    pages = columns.select_case_sensitive(
        recipe.read_table(spark, corpus_dir, "pages"), "page_id", "url"
    )
    blocked_urls = (
        recipe.read_table(spark, corpus_dir, "blocklist")
        if blocklist is None
        else blocklist
    )
    return judge_urls(pages, blocked_urls, recipe.URL_RULES).drop("url")


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    return count_tokens(
        recipe.repartition_if_small(_read_documents(spark, corpus_dir))
    ).select(
        "doc_id",
        octet_length(columns.text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > recipe.SEQUENCE_TOKENS).alias("over_limit"),
    )


def near_copy_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its match count at 0.8 Jaccard similarity on word 5-grams."""
    return jaccard_join(recipe.repartition_if_small(_read_documents(spark, corpus_dir)))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix, including repeats."""
    plan = recipe.build_mix_plan(_read_documents(spark, corpus_dir, "source"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the sequence id and offset of every document piece."""
    return recipe.build_packing_manifest(_read_documents(spark, corpus_dir))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a classifier trained without the held-out labels."""
    docs = recipe.repartition_if_small(_read_documents(spark, corpus_dir))
    return _with_prediction(
        score_toxicity(docs, recipe.train_toxicity_model(spark, corpus_dir)), "toxic"
    )


def license_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's licences and the positions of base signatures, which count even inside a longer match.

    ``labels`` includes both, while ``licenses`` includes only what remains after overlap resolution. ``score`` is the
    highest confidence of any detection in ``labels``, or 0 if there are none.
    """
    scanned = scan_licenses(
        recipe.repartition_if_small(_read_documents(spark, corpus_dir))
    )
    base_detections = F.filter(
        "detections", lambda detection: detection.rule < len(BASE_SIGNATURES)
    )
    reported_detections = F.filter(
        "detections",
        lambda detection: (detection.rule < len(BASE_SIGNATURES))
        | ~detection.suppressed,
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["word"]).alias("first_word"),
        array_max(base_detections["word"]).alias("last_word"),
        array_join(distinct_labels(base_detections), ",").alias("base_labels"),
        array_join(distinct_labels(reported_detections), ",").alias("labels"),
        coalesce(array_max(reported_detections["confidence"]), lit(0.0)).alias("score"),
        array_join("licenses", ",").alias("licenses"),
    )


def benchmark_matches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each item in the ``benchmark`` table."""
    index = build_index(recipe.repartition_if_small(_read_documents(spark, corpus_dir)))
    return search(
        index,
        recipe.read_table(spark, corpus_dir, "benchmark"),
        recipe.MATCHES_PER_ITEM,
    )


def spelling_variants(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each word that meets the minimum length and count to the canonical spelling it may be a variant of."""
    return recipe.build_variant_groups(
        recipe.extract_word_occurrences(_read_documents(spark, corpus_dir))
    )


def _read_documents(
    spark: SparkSession, corpus_dir: str, *more_columns: str
) -> DataFrame:
    return columns.select_case_sensitive(
        recipe.read_table(spark, corpus_dir, "documents"),
        "doc_id",
        "text",
        *more_columns,
    )


def _with_prediction(scored: DataFrame, label: str) -> DataFrame:
    predicted = (col("score") >= recipe.DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        recipe.is_held_out(label).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
