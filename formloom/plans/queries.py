"""Queries that build the clean layer and its derived tables from a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formloom.operators.groups import with_group_min
from formloom.operators.ordered import number_rows
from formloom.operators.sheets import extract_header_cells
from formloom.plans import (
    biobank,
    clinic,
    cohort,
    course,
    genetics,
    phenotypes,
    study_ids,
)
from formloom.plans.registry import Registry
from formloom.settings import RunSettings


def clean_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the corrected and typed patient registrations."""
    return Registry(spark, source_dir).patients


def clean_clinical_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the corrected and typed clinical histories, with "don't know" mapped to null."""
    return Registry(spark, source_dir).histories


def extract_gene_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each patient's tested genes, repeat counts and results from the free-text genetic notes."""
    return Registry(spark, source_dir).histories_with_genes.select(
        "pid", *genetics.GENE_COLUMNS
    )


def clean_scale_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the validated functional scale entries with subtotals, total and stage."""
    return Registry(spark, source_dir).scale_visits


def clean_respiratory_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the corrected and typed respiratory visits, with pH repaired and out-of-range blood gases set to null."""
    return Registry(spark, source_dir).respiratory_visits


def clean_nutrition_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the typed nutrition visits, with heights in centimetres and the body mass index recomputed."""
    return Registry(spark, source_dir).nutrition_visits


def visit_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each patient's distinct visit dates across all visit types."""
    return Registry(spark, source_dir).dated_visits.distinct()


def last_follow_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each patient's latest visit date across all visit types."""
    return clinic.get_last_visit_dates(Registry(spark, source_dir).dated_visits)


def sort_visits_stable(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number the scale visits in patient and date order, both globally and per patient."""
    visits_df = Registry(spark, source_dir).scale_visits.select(
        "row_id", "pid", "fecha_visita"
    )
    numbered_df = number_rows(
        visits_df, "sort_position", ["pid", "fecha_visita", "row_id"]
    )
    first_position_df = with_group_min(
        numbered_df, "sort_position", "first_position", ["pid"], spread_by=["row_id"]
    )
    return first_position_df.selectExpr(
        *numbered_df.columns, "sort_position - first_position + 1 AS visit_no"
    )


def phenotype_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each patient's phenotype codes at diagnosis and at death, with the site of onset."""
    registry = Registry(spark, source_dir)
    coded_df = phenotypes.with_phenotype_codes(registry.histories, registry.code_lists)
    return coded_df.withColumns(phenotypes.onset_checkbox_columns()).select(
        "pid", "initial_code", "final_code", *phenotypes.ONSET_CHECKBOXES
    )


def disease_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the dates on which each patient lost speech, ambulation and unassisted breathing."""
    return Registry(spark, source_dir).milestones


def weight_at_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """As-of join each diagnosis to the first nutrition visit on or after it, keeping all ties."""
    return Registry(spark, source_dir).weight_at_diagnosis


def nutrition_before_visit(spark: SparkSession, source_dir: str) -> DataFrame:
    """As-of join each scale visit to the patient's latest nutrition visit on or before it."""
    registry = Registry(spark, source_dir)
    visits_df = registry.scale_visits.select("row_id", "pid", "fecha_visita")
    return course.with_latest_nutrition(visits_df, registry.nutrition_visits)


def first_tube_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each patient's earliest nutrition visits with a feeding tube, keeping all ties."""
    return Registry(spark, source_dir).first_tube_visits


def clean_consents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the typed consent forms, treating blank opt-out checkboxes as consent."""
    return Registry(spark, source_dir).consents


def clean_cohort_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cohort roster, with its missing-value token mapped to null."""
    return Registry(spark, source_dir).roster


def clean_cognitive_screens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cognitive screens, with scores parsed as numbers."""
    return Registry(spark, source_dir).cognitive_screens


def clean_cohort_questionnaires(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the behaviour and quality-of-life questionnaires, numbered per sheet by cohort id and date."""
    return cohort.with_sheet_position(Registry(spark, source_dir).questionnaires)


def pair_cognitive_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full outer join cognitive screens to behaviour questionnaires on the session key."""
    registry = Registry(spark, source_dir)
    screens_df = registry.cognitive_screens.select(
        *cohort.SESSION_KEY, "row_id", "total"
    )
    return cohort.join_behaviour_questionnaires(
        screens_df, registry.questionnaires, "full"
    )


def normalize_sheet_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each header cell of the sample lists with its normalized column name."""
    return extract_header_cells(
        Registry(spark, source_dir).raw("biobank_list"), biobank.LIST_HEADER_ROW
    )


def clean_biobank_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combine the sample lists, whose headers may differ, into one typed table."""
    return Registry(spark, source_dir).listed_samples


def fill_biobank_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the tubes received by the biobank, with the logs' merged cells forward-filled."""
    return Registry(spark, source_dir).filled_log


def fill_down_whole_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forward-fill the logs' merged cells across the whole table, ignoring file boundaries."""
    log_df = Registry(spark, source_dir).raw("biobank_log")
    return biobank.fill_merged_cells(
        log_df.select("row_id", *biobank.MERGED_COLUMNS), by=()
    )


def clean_biobank_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the typed laboratory logs, with the number of half-years since the donor's first draw for each tube."""
    return Registry(spark, source_dir).typed_log


def read_id_ledger(
    spark: SparkSession, source_dir: str, settings: RunSettings | None = None
) -> DataFrame:
    """Validate and return the study id ledger, with ids split into site and number and ranked in natural sort order."""
    registry = Registry(spark, source_dir, settings)
    study_ids.check_ledger(registry.ledger, registry.settings)
    return study_ids.with_ledger_position(registry.ledger)


def eligible_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the hospital numbers of eligible patients: those who consented or died of the disease."""
    registry = Registry(spark, source_dir)
    return study_ids.find_eligible_patients(
        registry.patients, registry.histories, registry.consents
    )
