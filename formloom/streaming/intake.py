"""Streaming ingestion of functional scale entries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from formloom.functions.logic import any_not_null
from formloom.operators.joins import lookup_join
from formloom.operators.sizes import with_join_hint
from formloom.plans import clinic
from formloom.sources.tables import AppendTable
from formloom.storage import Folder, materialize
from formloom.streaming.runtime import start_foreach_batch

ACCEPTED = "accepted"


def _validate_entries(entries: DataFrame, patients: DataFrame) -> DataFrame:
    """Clean the entries and add an ``outcome`` column: ``accepted`` or the first rejection reason."""
    outcome = (
        when(isnull("pid") | col("unregistered"), "unknown_patient")
        .when(isnull("fecha_visita"), "no_date")
        .when(any_not_null([*clinic.SCALE_ITEMS, "kings", "total"]), ACCEPTED)
        .otherwise("no_scores")
    )
    # Use the batch's keys as the build side of the join, so that the patients table is scanned but not shuffled.
    batch_pids = materialize(entries.select("pid").distinct(), "batch-patients")
    registered_pids = patients.select("pid").join(
        with_join_hint(batch_pids), "pid", "semi"
    )
    # Unregistered patients are rare, so joining against them usually avoids shuffling the entries.
    unregistered_pids = batch_pids.join(registered_pids, "pid", "anti").withColumn(
        "unregistered", lit(True)
    )
    flagged_df = lookup_join(
        entries, unregistered_pids, ["pid"], spread_by=["row_id"]
    ).select(*entries.columns, "unregistered")
    return (
        clinic.scale_visits(flagged_df)
        .withColumn("outcome", outcome)
        .drop("unregistered")
    )


@dataclass(frozen=True)
class ScaleIntake:
    """Cleans each entry and appends it to the accepted rows or, with its rejection reason, to the quarantine.

    Both destinations are partitions of one table, so a batch is written in a single pass and a single commit.
    Every entry therefore lands in exactly one of them, even if its patient is registered during a restart.
    """

    folder: Folder

    @property
    def _entries(self) -> AppendTable:
        return AppendTable(self.folder / "entries", partition_by=["destination"])

    def accepted(self) -> DataFrame:
        return (
            self._entries.read().filter("destination = 'accepted'").drop("destination")
        )

    def quarantine(self) -> DataFrame:
        return (
            self._entries.read()
            .filter("destination = 'quarantine'")
            .drop("destination")
        )

    def start(
        self,
        entries: DataFrame,
        patients: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        destination = when(col("outcome") == ACCEPTED, "accepted").otherwise(
            "quarantine"
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._entries.append(
                _validate_entries(batch_df, patients).withColumn(
                    "destination", destination
                ),
                batch_id,
            )

        return start_foreach_batch(
            entries, process_batch, self.folder, trigger_interval
        )
