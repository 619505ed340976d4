"""Assign study IDs to patients from a stream of consents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from formloom.functions.cells import WHOLE_NUMBER
from formloom.functions.record_ids import extract_record_number, extract_site
from formloom.operators.ordered import number_rows
from formloom.operators.rows import drop_incomplete_rows
from formloom.operators.sizes import with_join_hint
from formloom.plans.study_ids import with_new_ids
from formloom.session import run_concurrently
from formloom.sources.tables import INITIAL_LOAD, AppendTable
from formloom.storage import Folder, materialize
from formloom.streaming.runtime import start_foreach_batch

_COLUMNS = ("nhc", "site_id", "record_number", "record_id")


@dataclass(frozen=True)
class StreamingLedger:
    """An append-only study ID ledger, updated by each micro-batch of consents.

    Each batch is written atomically and the next record number is always derived from the stored
    records, so a restart never skips or reuses a number.
    """

    folder: Folder
    site: int

    @property
    def table(self) -> AppendTable:
        return AppendTable(self.folder / "ledger")

    def new_records(self) -> DataFrame:
        """Return the records appended by the stream, excluding the initial load."""
        all_records_df = self.table.read_batches(self.table.batch_ids())
        return all_records_df.filter(col("batch_id") > INITIAL_LOAD).drop("batch_id")

    def start(
        self,
        consents_df: DataFrame,
        ledger_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start processing a raw consent stream. The typed ``ledger_df`` seeds the table on the first run only."""
        seed_df = ledger_df.withColumns(
            {"site_id": extract_site(), "record_number": extract_record_number()}
        )
        self.table.append(seed_df.select(*_COLUMNS), INITIAL_LOAD)
        consented_df = consents_df.filter(isnotnull("fecha_ci")).select(
            WHOLE_NUMBER("nhc").alias("nhc")
        )
        return start_foreach_batch(
            drop_incomplete_rows(consented_df, "nhc"),
            self._allocate,
            self.folder,
            trigger_interval,
        )

    def _allocate(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            return
        ledger_df = self.table.read()
        # Put the batch on the build side of the join so the ledger is scanned but not shuffled.
        patients_df = materialize(batch_df.distinct(), "batch-people")
        existing_patients_df = (
            ledger_df.select("nhc")
            .join(with_join_hint(patients_df), "nhc", "semi")
            .distinct()
        )
        new_patients_df = patients_df.join(existing_patients_df, "nhc", "anti")
        jobs = {
            "last_number": lambda: ledger_df.agg(F.max("record_number")).first()[0]
            or 0,
            "queue": lambda: number_rows(new_patients_df, "place", ["nhc"]),
        }
        last_number, numbered_df = run_concurrently(self.folder.spark, jobs).values()
        new_records_df = with_new_ids(numbered_df, last_number, self.site).withColumn(
            "site_id", extract_site()
        )
        self.table.append(new_records_df.select(*_COLUMNS), batch_id)
