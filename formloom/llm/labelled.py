"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from formloom.llm import columns
from formloom.storage import materialize


def draw_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample ``doc_id``, full ``text`` and ``label`` in seeded order until the row or byte limit is reached.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null id or a label other than 0 or 1 are ignored. If an id has
    several labels or texts, the maximum is used. Identical texts with the same label are deduplicated.
    """
    docs = columns.select_case_sensitive(docs, "doc_id", "text")
    sort_keys = [columns.seeded_fraction(seed, "doc_id"), "doc_id"]
    valid_labels = (
        columns.select_case_sensitive(labels, "doc_id", "label")
        .filter("label IN (0, 1)")
        .join(docs, "doc_id", "semi")
    )
    sampled = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    texts = (
        docs.join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(columns.text()).alias("text"))
    )
    texts = materialize(texts, "examples")

    by_text = texts.groupBy(
        xxhash64("text"), "label", octet_length("text").alias("bytes")
    )
    preceding_bytes = F.sum("bytes").over(Window.orderBy(*sort_keys)) - col("bytes")
    within_budget = (
        by_text.agg(F.min("doc_id").alias("doc_id"))
        .withColumn("spent", preceding_bytes)
        .filter(f"spent < {max_bytes}")
    )
    return texts.join(
        broadcast(materialize(within_budget.select("doc_id"), "example-ids")),
        "doc_id",
        "semi",
    )
