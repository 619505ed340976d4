"""Entry points for the jobs that write data. Each takes a snapshot folder and returns a report of its output.

If ``output_dir`` is omitted, the job writes to a new location in the shared folder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formloom.forms.upload import MAX_FILE_BYTES
from formloom.jobs.clean_layer import CleanLayer
from formloom.jobs.correct import publish_corrected_tables
from formloom.jobs.erase import erase_withdrawn
from formloom.jobs.export import export_clean_layer, export_registry, package_registry
from formloom.jobs.ledger import LedgerStore
from formloom.jobs.loads import load_clinic, load_workbooks
from formloom.jobs.merge import merge_patients
from formloom.jobs.share import write_research_extract
from formloom.plans.registry import Registry
from formloom.session import run_concurrently
from formloom.settings import RunSettings
from formloom.sources.import_csv import read_import_csv, write_import_csv
from formloom.storage import (
    EARLIER,
    Folder,
    allocate_folder,
    resolve_output_folder,
    scratch_scope,
)


def registry_export_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: RunSettings | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Correct and clean every source, allocate study ids, and write the thirteen import files."""
    ledger = LedgerStore(Folder(spark, ledger_dir)) if ledger_dir else None
    with scratch_scope():
        registry = Registry(spark, source_dir, settings)
        return export_registry(
            registry, resolve_output_folder(spark, output_dir, "export"), ledger
        )


def package_upload_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: RunSettings | None = None,
    ledger_dir: str | None = None,
    max_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Write the full export as named, size-limited CSV files for upload, never splitting a record across files."""
    ledger = LedgerStore(Folder(spark, ledger_dir)) if ledger_dir else None
    with scratch_scope():
        registry = Registry(spark, source_dir, settings)
        return package_registry(
            registry,
            resolve_output_folder(spark, output_dir, "upload"),
            ledger,
            max_bytes,
        )


def merge_duplicate_patients(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Write one record per person with all their visits, and report fields that conflict between registrations."""
    with scratch_scope():
        return merge_patients(
            Registry(spark, source_dir, settings),
            resolve_output_folder(spark, output_dir, "merged"),
        )


def clinic_database_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Load the clinic database into seven corrected, typed tables."""
    return load_clinic(
        Registry(spark, source_dir, settings),
        resolve_output_folder(spark, output_dir, "clean"),
    )


def workbook_sources_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Load the consent, cohort and biobank sheets into six typed tables."""
    with scratch_scope():
        return load_workbooks(
            Registry(spark, source_dir, settings),
            resolve_output_folder(spark, output_dir, "clean"),
        )


def _create_clean_layer(registry: Registry) -> CleanLayer:
    folder = allocate_folder(registry.spark, "clean")
    run_concurrently(
        registry.spark,
        {
            load: partial(load, registry, folder)
            for load in (load_clinic, load_workbooks)
        },
    )
    return CleanLayer(folder)


def export_from_clean_layer(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Build the clean layer, write the import files from that layer alone, and report each field's completeness."""
    with scratch_scope():
        layer = _create_clean_layer(Registry(spark, source_dir, settings))
        return export_clean_layer(
            layer,
            source_dir,
            resolve_output_folder(spark, output_dir, "export"),
            settings,
        )


def erase_withdrawn_people(
    spark: SparkSession, source_dir: str, settings: RunSettings | None = None
) -> DataFrame:
    """Build a copy of the clean layer and erase from it everyone who has withdrawn consent."""
    registry = Registry(spark, source_dir, settings)
    with scratch_scope():
        layer = _create_clean_layer(registry)
        report = erase_withdrawn(layer, registry.settings.run_date)
    # This call created the whole layer, so it is safe to delete the previous table versions here.
    (layer.folder / EARLIER).discard()
    return report


def shared_research_extract(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Export consenting patients' visits for other groups, without identifiers, dates or rare quasi-identifiers."""
    return write_research_extract(
        Registry(spark, source_dir, settings),
        resolve_output_folder(spark, output_dir, "extract"),
    )


def apply_corrections(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Write corrected copies of the raw clinic tables, and report the old and new value of each corrected cell."""
    return publish_corrected_tables(
        Registry(spark, source_dir, settings),
        resolve_output_folder(spark, output_dir, "corrections"),
    )


def allocate_study_ids(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Assign the next study id to each newly eligible patient, extending the ledger from the previous run."""
    return (
        LedgerStore(resolve_output_folder(spark, output_dir, "ledger"))
        .extend(Registry(spark, source_dir, settings))
        .records
    )


def csv_round_trip(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the patient columns most prone to CSV serialization errors in the import format, and read them back."""
    columns = (
        "pid",
        "nhc",
        "codigo_postal",
        "fecha_nacimiento",
        "created_datetime",
        "situacion_laboral_actual_otra",
    )
    output = resolve_output_folder(spark, output_dir, "round-trip")
    with output.publish("patients") as staging:
        write_import_csv(Registry(spark, source_dir).patients.select(*columns), staging)
    return read_import_csv(output / "patients", columns)
