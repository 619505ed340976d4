"""Write the clean layer as Parquet. Each load replaces all of its tables atomically."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from formloom.jobs.account import summarize_outputs
from formloom.jobs.correct import quarantine_rejected
from formloom.plans import clinic, cohort
from formloom.plans.registry import Registry
from formloom.session import run_concurrently
from formloom.sources.schemas import CLINIC_TABLES, WORKBOOK_TABLES
from formloom.storage import Folder

# The date column used to summarize each clean clinic table.
PRIMARY_DATE_COLUMNS = {
    "patients": "fecha_nacimiento",
    "clinical": "fecha_diagnostico_ela",
    "scale": "fecha_visita",
    "respiratory": "fecha_visita",
    "nutrition": "fecha_visita",
    "visits": "fecha_visita",
    "follow_up": "fecha_ultima_visita",
}


def _write_and_reload(folder: Folder, name: str, df: DataFrame) -> DataFrame:
    df.write.parquet((folder / name).path)
    return _read_table(folder, name, df)


def _read_table(folder: Folder, name: str, template_df: DataFrame) -> DataFrame:
    return folder.spark.read.schema(template_df.schema).parquet((folder / name).path)


def _build_write_tasks(
    folder: Folder, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, Callable[[], DataFrame]]:
    return {
        name: lambda name=name: _write_and_reload(folder, name, builders[name]())
        for name in builders
    }


def load_clinic(registry: Registry, output: Folder) -> DataFrame:
    """Publish the seven clean clinic tables under ``clinic`` and return one summary row per table."""
    registry.snapshot.verify([*CLINIC_TABLES, "corrections"])
    builders = {
        "scale": lambda: registry.scale_visits,
        "respiratory": lambda: registry.respiratory_visits,
        "nutrition": lambda: registry.nutrition_visits,
        "clinical": lambda: registry.histories_with_genes,
        "patients": lambda: registry.patients,
    }
    with output.publish("clinic") as staging:
        tasks = {
            **_build_write_tasks(staging, builders),
            "quarantine": partial(quarantine_rejected, registry, staging),
        }
        staged_tables = run_concurrently(registry.spark, tasks)
        visit_dates_df = clinic.dated_visits(
            staged_tables[name] for name in ("scale", "respiratory", "nutrition")
        ).distinct()
        staged_tables["visits"] = _write_and_reload(staging, "visits", visit_dates_df)
        staged_tables["follow_up"] = _write_and_reload(
            staging, "follow_up", clinic.get_last_visit_dates(staged_tables["visits"])
        )

    published_tables = {
        name: _read_table(output / "clinic", name, staged_tables[name]).selectExpr(
            "pid", f"{date_column} AS main_date"
        )
        for name, date_column in PRIMARY_DATE_COLUMNS.items()
    }
    return summarize_outputs(
        published_tables,
        "count(DISTINCT pid) AS patient_count",
        "min(main_date) AS first_date",
        "max(main_date) AS last_date",
        "count(written) - count(main_date) AS undated_count",
    )


def load_workbooks(registry: Registry, output: Folder) -> DataFrame:
    """Publish the six clean workbook tables under ``workbooks`` and return one summary row per table."""
    registry.snapshot.verify(WORKBOOK_TABLES)
    builders = {
        "biobank_log": lambda: registry.typed_log,
        "biobank_list": lambda: registry.listed_samples,
        "cohort_questionnaires": lambda: cohort.with_sheet_position(
            registry.questionnaires
        ),
        "cognitive_screens": lambda: registry.cognitive_screens,
        "cohort_roster": lambda: registry.roster,
        "consents": lambda: registry.consents,
    }
    with output.publish("workbooks") as staging:
        staged_tables = run_concurrently(
            registry.spark, _build_write_tasks(staging, builders)
        )

    def read_patient_keys(name: str) -> DataFrame:
        df = _read_table(output / "workbooks", name, staged_tables[name])
        return df.withColumnRenamed("nhc_dni", "nhc").select("nhc")

    # Only the biobank tables drop rows during cleaning: banners, headers, and unidentified or unreceived samples.
    raw_count_clauses = " ".join(
        f"WHEN '{name}' THEN {registry.raw(name).count()}L"
        for name in ("biobank_list", "biobank_log")
    )
    return summarize_outputs(
        {name: read_patient_keys(name) for name in builders},
        "count(DISTINCT nhc) AS patient_count",
        "count(written) - count(nhc) AS unidentified_count",
        f"coalesce(CASE output_name {raw_count_clauses} END - count(written), 0) AS dropped_count",
    )
