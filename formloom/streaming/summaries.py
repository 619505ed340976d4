"""Per-patient and per-month streaming aggregates over the visit streams.

Results do not depend on arrival order. Map-side partial aggregation limits skew: a patient with a
large share of the entries still shuffles only a few rows to the state store.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    datediff,
    size,
    to_date,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from formloom.functions.aggregates import first_time_if_still_true, last_non_null
from formloom.functions.cells import DATE, parse_cells
from formloom.operators.rows import drop_incomplete_rows
from formloom.plans import clinic
from formloom.plans.course import BREATHING_COLUMN
from formloom.sources.tables import KeyedTable
from formloom.storage import Folder
from formloom.streaming.runtime import start_upserts

LATE_THRESHOLD_DAYS = 30

_SCALE_DATE_COLUMN = "fecha_visita_esc_val_ela"


def _parse_scale_cells(entries_df: DataFrame, *columns: str) -> DataFrame:
    return parse_cells(
        entries_df, {name: clinic.SCALE_COLUMN_TYPES[name] for name in columns}
    )


@dataclass(frozen=True)
class FollowUp:
    """Tracks each patient's first visit, last visit and distinct visit days across all visit types."""

    folder: Folder

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.folder / "follow_up", ["pid"])

    def start(
        self,
        visit_streams: Mapping[str, DataFrame],
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query. ``visit_streams`` maps each visit table name to its raw stream."""
        visits_df = clinic.dated_visits(
            stream.withColumn("fecha_visita", DATE(f"fecha_visita_{table_name}"))
            for table_name, stream in visit_streams.items()
        )
        # Per-patient state is a set of dates, so it is bounded by the date range regardless of row count.
        summary_df = visits_df.groupBy("pid").agg(
            F.min("fecha_visita").alias("first_visit"),
            F.max("fecha_visita").alias("last_visit"),
            size(collect_set("fecha_visita")).cast("bigint").alias("visit_days"),
        )
        return start_upserts(summary_df, self.table, self.folder, trigger_interval)


@dataclass(frozen=True)
class VentilationState:
    """Tracks each patient's latest breathing score by visit date and the start of any ongoing invasive ventilation."""

    folder: Folder

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.folder / "ventilation", ["pid"])

    def start(
        self, entries_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        scores_df = drop_incomplete_rows(
            _parse_scale_cells(entries_df, _SCALE_DATE_COLUMN, BREATHING_COLUMN),
            "pid",
            _SCALE_DATE_COLUMN,
            BREATHING_COLUMN,
        )
        summary_df = scores_df.groupBy("pid").agg(
            F.max(_SCALE_DATE_COLUMN).alias("state_date"),
            last_non_null(BREATHING_COLUMN, _SCALE_DATE_COLUMN, "row_id").alias(
                "last_state"
            ),
            first_time_if_still_true(
                col(BREATHING_COLUMN) == 0, _SCALE_DATE_COLUMN, "row_id"
            ).alias("lasting_invasive_date"),
        )
        return start_upserts(summary_df, self.table, self.folder, trigger_interval)


@dataclass(frozen=True)
class MonthlyEntries:
    """Tracks scale entry counts and the delay between visit and data entry, per visit month."""

    folder: Folder

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.folder / "months", ["visit_month"])

    def start(
        self, entries_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        dated_df = drop_incomplete_rows(
            _parse_scale_cells(entries_df, _SCALE_DATE_COLUMN, "created_datetime"),
            _SCALE_DATE_COLUMN,
        )
        delay_days = datediff(to_date("created_datetime"), _SCALE_DATE_COLUMN)
        summary_df = dated_df.groupBy(
            trunc(_SCALE_DATE_COLUMN, "month").alias("visit_month")
        ).agg(
            count("*").alias("entry_count"),
            count_if(delay_days > LATE_THRESHOLD_DAYS).alias("late_count"),
            F.max(delay_days).alias("max_delay_days"),
        )
        return start_upserts(summary_df, self.table, self.folder, trigger_interval)
