"""Full export of the thirteen import files, from either a snapshot's raw tables or the stored clean layer."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict
from functools import cache, partial

from pyspark.sql import DataFrame

from formloom.forms import baseline, laboratory, visits
from formloom.forms.files import quarantine_ambiguous_entries, write_form
from formloom.forms.repeating import Form
from formloom.forms.upload import MAX_FILE_BYTES, write_upload_files
from formloom.jobs.account import summarize_outputs, field_fill
from formloom.jobs.clean_layer import CleanLayer
from formloom.jobs.correct import quarantine_rejected
from formloom.jobs.ledger import LedgerStore
from formloom.plans.registry import Registry
from formloom.session import run_concurrently
from formloom.settings import RunSettings
from formloom.sources.schemas import SOURCE_TABLES
from formloom.storage import Folder

# Builder function for each output, ordered slowest first.
OUTPUTS: dict[str, Callable[[Registry], Form]] = {
    "baseline": baseline.baseline,
    "functional_scale": visits.functional_scale,
    "samples": laboratory.samples,
    "kings_stage": visits.kings_stage,
    "cognitive_assessment": visits.cognitive_assessment,
    "advanced_respiratory": visits.advanced_respiratory,
    "vital_capacity": visits.vital_capacity,
    "weight": visits.weight,
    "quality_of_life": visits.quality_of_life,
    "genetic_study": laboratory.genetic_study,
    "genetic_variations": laboratory.genetic_variations,
    "drug_treatment": visits.drug_treatment,
    "patient_ids": lambda registry: Form(registry.records),
}

# Clean tables shared by several outputs. They are parsed once and materialized for the run.
_SHARED = (
    "scale_visits",
    "logged_samples",
    "respiratory_visits",
    "nutrition_visits",
    "listed_samples",
    "histories",
    "patients",
    "records",
)
_SUMMARY = "_run/summary"


def export_registry(
    registry: Registry, output: Folder, ledger: LedgerStore | None = None
) -> DataFrame:
    """Publish all ``OUTPUTS`` under ``<run date>-<mode>`` and return one summary row per output.

    The folder is published only after the last output is written, so a failed run can be retried without
    cleanup. If ``ledger`` is given, ids are allocated on top of its latest version and saved to it before
    any form that uses them is published. Run metadata is written to ``_run/manifest.json``.
    """
    registry.snapshot.verify(SOURCE_TABLES)
    return _run_export(
        registry,
        output,
        ledger,
        _clean_sources,
        partial(_write_output_folders, _count_output_rows),
    )


def package_registry(
    registry: Registry,
    output: Folder,
    ledger: LedgerStore | None = None,
    max_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Like ``export_registry``, but write size-limited files (see ``write_upload_files``); return each record's file."""

    def write_files(
        registry: Registry, folder: Folder
    ) -> tuple[dict[str, Form], DataFrame]:
        forms = _build_outputs(
            registry,
            lambda name, form: quarantine_ambiguous_entries(form, folder, name),
        )
        outputs = {name: form.rows for name, form in forms.items()}
        return forms, write_upload_files(
            outputs, folder, max_bytes, registry.settings.system_prefix
        )

    registry.snapshot.verify(SOURCE_TABLES)
    return _run_export(registry, output, ledger, _clean_sources, write_files)


def export_clean_layer(
    layer: CleanLayer,
    rules_dir: str,
    output: Folder,
    settings: RunSettings | None = None,
    ledger: LedgerStore | None = None,
) -> DataFrame:
    """Like ``export_registry``, but read the stored clean tables and return fill counts per output and field.

    Only ``study_ids`` and ``code_lists`` are read from the snapshot in ``rules_dir``. The layer is not modified.
    """
    registry = layer.registry(rules_dir, settings)
    registry.snapshot.verify(["study_ids", "code_lists"])
    write_outputs = partial(_write_output_folders, field_fill)
    return _run_export(
        registry,
        output,
        ledger,
        lambda registry, _: registry.keep("records"),
        write_outputs,
    )


def _run_export(
    registry: Registry,
    output: Folder,
    ledger: LedgerStore | None,
    prepare: Callable[[Registry, Folder], object],
    write_outputs: Callable[[Registry, Folder], tuple[dict[str, Form], DataFrame]],
) -> DataFrame:
    registry, ledger_version = (
        ledger.latest_for(registry) if ledger else (registry, None)
    )
    with output.publish(registry.settings.run_name) as staging:
        prepare(registry, staging)
        forms, summary_df = write_outputs(registry, staging)
        summary_df.write.parquet((staging / _SUMMARY).path)
        (staging / "_run" / "manifest.json").write_text(
            _build_manifest(registry, forms, ledger_version)
        )
        if ledger:
            ledger.store(registry.records, ledger_version)
    return registry.spark.read.schema(summary_df.schema).parquet(
        (output / registry.settings.run_name / _SUMMARY).path
    )


def _clean_sources(registry: Registry, folder: Folder) -> None:
    tasks = {
        "clean": partial(registry.keep, *_SHARED),
        "check": partial(quarantine_rejected, registry, folder),
    }
    run_concurrently(registry.spark, tasks)


def _count_output_rows(outputs: Mapping[str, DataFrame]) -> DataFrame:
    def select_keys(df: DataFrame) -> DataFrame:
        instance_expr = "repeat_instance" if "repeat_instance" in df.columns else "NULL"
        return df.selectExpr("record_id", f"int({instance_expr}) AS instance")

    return summarize_outputs(
        {name: select_keys(df) for name, df in outputs.items()},
        "count(DISTINCT record_id) AS record_count",
        "max(instance) AS max_instance",
    )


def _build_manifest(
    registry: Registry, forms: Mapping[str, Form], ledger_version: int | None
) -> str:
    """Return the JSON metadata needed to trace an imported value's lineage or reproduce the run."""
    manifest = {
        "snapshot": registry.snapshot.folder,
        "settings": asdict(registry.settings),
        "ledger_copy": ledger_version,
        "outputs": sorted(forms),
        "outputs_with_quarantine": sorted(
            name for name, form in forms.items() if form.disputed is not None
        ),
    }
    return json.dumps(manifest, indent=2, default=str)


def _write_output_folders(
    summarise: Callable[[Mapping[str, DataFrame]], DataFrame],
    registry: Registry,
    folder: Folder,
) -> tuple[dict[str, Form], DataFrame]:
    forms = _build_outputs(
        registry,
        lambda name, form: write_form(
            form, folder, name, registry.settings.system_prefix
        ),
    )
    return forms, summarise({name: form.rows for name, form in forms.items()})


def _build_outputs(
    registry: Registry, writer: Callable[[str, Form], None]
) -> dict[str, Form]:
    spark = registry.spark
    builders = {
        name: cache(partial(build, registry)) for name, build in OUTPUTS.items()
    }
    if registry.settings.strict:
        # Building a form runs its checks, so build all forms before writing any.
        run_concurrently(spark, builders)

    def build_and_write(name: str) -> Form:
        form = builders[name]()
        writer(name, form)
        return form

    return run_concurrently(
        spark, {name: partial(build_and_write, name) for name in OUTPUTS}
    )
