"""Corpus preparation recipe: table locations and the settings shared by the queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, get, lit

from formloom.llm import columns, mixing, packing, spelling, toxicity
from formloom.llm.url_filter import ALLOW, BLOCK, UrlRule
from formloom.operators import sizes
from formloom.operators.ordered import number_rows

N_SHARDS = 24
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
DECISION_THRESHOLD = 0.5
MATCHES_PER_ITEM = 10

# Short words are within edit distance 1 of many unrelated words, and rare words provide little signal.
MIN_WORD_LENGTH = 6
MIN_WORD_COUNT = 5
MIN_FORM_RATIO = 5

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_REPEATS = 2

# (divisor, remainder) per label. A document is held out of training if crc32(doc_id) % divisor == remainder.
HOLDOUT_SPLITS = {"quality": (3, 1), "toxic": (5, 0)}

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition ``docs`` across all cores if it fits in a single input split. Use before CPU-intensive work."""
    if not sizes.fits_one_split(docs):
        return docs
    return docs.repartition(docs.sparkSession.sparkContext.defaultParallelism)


def is_held_out(label: str) -> Column:
    """Return whether a document's label is held out for evaluation. False for a null ``doc_id``, which has no label."""
    divisor, remainder = HOLDOUT_SPLITS[label]
    return (crc32(col("doc_id").cast("string")) % divisor).eqNullSafe(remainder)


def read_training_labels(spark: SparkSession, corpus_dir: str, label: str) -> DataFrame:
    labels = columns.select_case_sensitive(
        read_table(spark, corpus_dir, "labels"), "doc_id", label
    )
    return labels.filter(~is_held_out(label)).toDF("doc_id", "label")


def train_toxicity_model(
    spark: SparkSession, corpus_dir: str
) -> toxicity.ToxicityModel:
    docs = read_table(spark, corpus_dir, "documents")
    return toxicity.fit_toxicity_model(
        docs, read_training_labels(spark, corpus_dir, "toxic")
    )


def build_mix_plan(docs: DataFrame) -> DataFrame:
    sources = number_rows(
        columns.select_case_sensitive(docs, "source").distinct(), "place", ["source"]
    )
    weight = get(
        lit(list(SOURCE_WEIGHTS)), expr(f"int((place - 1) % {len(SOURCE_WEIGHTS)})")
    )
    return mixing.plan_mix(
        docs, sources.select("source", weight.alias("weight")), MIX_SCALE, MAX_REPEATS
    )


def split_documents(docs: DataFrame) -> DataFrame:
    return packing.cut_into_pieces(
        repartition_if_small(columns.select_case_sensitive(docs, "doc_id", "text")),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the sequence id and offset of each document piece, with its token ids replaced by a checksum."""
    piece_metadata = (
        split_documents(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return packing.pack_pieces(piece_metadata, SEQUENCE_TOKENS)


def extract_word_occurrences(docs: DataFrame) -> DataFrame:
    return spelling.extract_words(repartition_if_small(docs), MIN_WORD_LENGTH)


def build_variant_groups(occurrences: DataFrame) -> DataFrame:
    return spelling.group_variants(
        spelling.count_words(occurrences, MIN_WORD_LENGTH, MIN_WORD_COUNT),
        MIN_FORM_RATIO,
    )
