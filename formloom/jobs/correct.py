"""Validate manual corrections and write corrected copies of the clinic tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from formloom.forms.files import QUARANTINE
from formloom.plans import corrections
from formloom.plans.registry import Registry
from formloom.session import run_concurrently
from formloom.sources.snapshot import Snapshot
from formloom.storage import Folder


def quarantine_rejected(registry: Registry, run_folder: Folder) -> None:
    """Write the corrections that name no cell to ``_quarantine/corrections``, and report them or stop."""
    observation = Observation()
    rejected_df = corrections.find_rejected_corrections(
        registry.raw("corrections"), registry.correction_targets
    )
    observed_df = rejected_df.observe(observation, count("*").alias("rows"))
    observed_df.write.parquet((run_folder / QUARANTINE / "corrections").path)
    registry.settings.check(
        observation.get["rows"], "corrections name no existing table, column or key"
    )


def publish_corrected_tables(registry: Registry, output: Folder) -> DataFrame:
    """Publish corrected copies of the target tables under ``corrected`` and return an audit of the targeted cells."""

    def write_table(table: str, destination: Snapshot) -> None:
        registry.corrected(table).write.parquet(destination.path_of(table))

    spark = registry.spark
    with output.publish("corrected") as staging:
        write_tasks = {
            table: partial(write_table, table, Snapshot(spark, staging.path))
            for table in corrections.TARGET_KEYS
        }
        run_concurrently(
            spark,
            {
                "quarantine": partial(quarantine_rejected, registry, staging),
                **write_tasks,
            },
        )
        registry.verify_sources()
    published = Snapshot(spark, (output / "corrected").path)
    corrected_tables = {
        table: published.read(table) for table in corrections.TARGET_KEYS
    }
    return corrections.build_correction_audit(
        registry.raw("corrections"), registry.correction_targets, corrected_tables
    )
