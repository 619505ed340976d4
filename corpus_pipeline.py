"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory. All but the last stage preserve
the document schema. Edge cases are handled as documented in ``formloom.llm`` and in each operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formloom.llm import recipe
from formloom.llm.exact_dedup import drop_copies
from formloom.llm.jaccard_join import drop_near_copies
from formloom.llm.mixing import apply_mix
from formloom.llm.toxicity import drop_toxic
from formloom.storage import allocate_folder, scratch_scope


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the corpus labels scores as more likely toxic than not."""
    return drop_toxic(
        recipe.repartition_if_small(docs),
        recipe.train_toxicity_model(spark, sf_dir),
        recipe.DECISION_THRESHOLD,
    )


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each group."""
    return drop_near_copies(recipe.repartition_if_small(docs))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Repeated documents keep their id."""
    return apply_mix(docs, recipe.build_mix_plan(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, including repeats, with its assigned sequence and offset."""
    return recipe.build_packing_manifest(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("ngram_jaccard_join", without_near_copies),
    ("source_mixing", mixed),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared folder and reading it back.

    Once a stage's output is written, its scratch tables and the previous stage's output are deleted.
    """
    docs = recipe.read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = allocate_folder(spark, name)
        with scratch_scope():
            stage_output = stage(spark, docs, sf_dir)
            stage_output.write.parquet(folder.path)
        folder.discard_at_exit()
        if previous_folder:
            previous_folder.discard()
        docs = spark.read.schema(stage_output.schema).parquet(folder.path)
        previous_folder = folder
    return docs
