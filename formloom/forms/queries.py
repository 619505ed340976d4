"""Entry points that build individual forms from a snapshot directory.

Complete forms are also written as import files to ``<output_dir>/<run date>-<mode>-<form>``. If
``output_dir`` is not set, they are written to a new location in the shared folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formloom.forms import baseline, laboratory, visits
from formloom.forms.files import write_form
from formloom.forms.repeating import Form
from formloom.plans.registry import Registry
from formloom.session import run_concurrently
from formloom.settings import RunSettings
from formloom.storage import resolve_output_folder


def _export_form(
    build_form: Callable[[Registry], Form], registry: Registry, output_dir: str | None
) -> DataFrame:
    form = registry.while_allocating(build_form)
    form_name = build_form.__name__
    with resolve_output_folder(registry.spark, output_dir, "form").publish(
        f"{registry.settings.run_name}-{form_name}"
    ) as folder:
        write_task = partial(
            write_form, form, folder, form_name, registry.settings.system_prefix
        )
        run_concurrently(
            registry.spark, {"verify": registry.verify_sources, "write": write_task}
        )
    return form.rows


def form_status(
    spark: SparkSession, source_dir: str, settings: RunSettings | None = None
) -> DataFrame:
    """Build the baseline form's vital status and follow-up status section."""
    return Registry(spark, source_dir, settings).while_allocating(baseline.status)


def form_consent(
    spark: SparkSession, source_dir: str, settings: RunSettings | None = None
) -> DataFrame:
    """Build the baseline form's informed consent section, including the consent options."""
    return Registry(spark, source_dir, settings).while_allocating(baseline.consent)


def form_personal_information(
    spark: SparkSession, source_dir: str, settings: RunSettings | None = None
) -> DataFrame:
    """Build the baseline form's contact details section."""
    return Registry(spark, source_dir, settings).while_allocating(
        baseline.personal_information
    )


def form_demographics(
    spark: SparkSession, source_dir: str, settings: RunSettings | None = None
) -> DataFrame:
    """Build the baseline form's demographics section: sex, smoking, education, occupation and family history."""
    return Registry(spark, source_dir, settings).while_allocating(baseline.demographics)


def form_clinical_data(
    spark: SparkSession, source_dir: str, settings: RunSettings | None = None
) -> DataFrame:
    """Build the baseline form's clinical data section: onset, weight at diagnosis and milestones."""
    return Registry(spark, source_dir, settings).while_allocating(
        baseline.clinical_data
    )


def form_diagnosis(
    spark: SparkSession, source_dir: str, settings: RunSettings | None = None
) -> DataFrame:
    """Build the baseline form's initial and final diagnosis section."""
    return Registry(spark, source_dir, settings).while_allocating(baseline.diagnosis)


def form_treatment(
    spark: SparkSession, source_dir: str, settings: RunSettings | None = None
) -> DataFrame:
    """Build the baseline form's treatment section: medication, ventilation and feeding."""
    return Registry(spark, source_dir, settings).while_allocating(baseline.treatment)


def export_baseline_form(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Export the baseline form, combining the columns of its seven sections and excluding withheld records."""
    return _export_form(
        baseline.baseline, Registry(spark, source_dir, settings), output_dir
    )


def form_drug_treatment(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Export the riluzole treatments."""
    return _export_form(
        visits.drug_treatment, Registry(spark, source_dir, settings), output_dir
    )


def form_functional_scale(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Export the functional scale entries, selecting the food-cutting item by feeding tube status."""
    return _export_form(
        visits.functional_scale, Registry(spark, source_dir, settings), output_dir
    )


def form_kings_stage(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Export the King's clinical stages that have a visit date."""
    return _export_form(
        visits.kings_stage, Registry(spark, source_dir, settings), output_dir
    )


def form_quality_of_life(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Export the quality-of-life questionnaires."""
    return _export_form(
        visits.quality_of_life, Registry(spark, source_dir, settings), output_dir
    )


def form_vital_capacity(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Export the vital capacity measurements."""
    return _export_form(
        visits.vital_capacity, Registry(spark, source_dir, settings), output_dir
    )


def form_advanced_respiratory(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Export the respiratory muscle strength, blood gas and nocturnal oximetry measurements."""
    return _export_form(
        visits.advanced_respiratory, Registry(spark, source_dir, settings), output_dir
    )


def form_weight(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Export the weight measurements that have a visit date."""
    return _export_form(
        visits.weight, Registry(spark, source_dir, settings), output_dir
    )


def form_cognitive_assessment(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Export the cognitive screens, joined to the behaviour scores from the same session."""
    return _export_form(
        visits.cognitive_assessment, Registry(spark, source_dir, settings), output_dir
    )


def form_genetic_study(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Export the genetic tests performed, one entry per technique."""
    return _export_form(
        laboratory.genetic_study, Registry(spark, source_dir, settings), output_dir
    )


def form_genetic_variations(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Export the genetic variations, one entry per altered gene."""
    return _export_form(
        laboratory.genetic_variations, Registry(spark, source_dir, settings), output_dir
    )


def form_samples(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Export the biobank samples from the sample lists and laboratory logs."""
    return _export_form(
        laboratory.samples, Registry(spark, source_dir, settings), output_dir
    )
