"""Entry points for the data quality reports. Each takes a snapshot directory and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formloom.functions.cells import DATE, NUMBER, SHEET_DATE, TIMESTAMP, WHOLE_NUMBER
from formloom.operators.rows import union_with_label
from formloom.plans import clinic, corrections
from formloom.plans.registry import Registry
from formloom.quality import cells, keys, records, release
from formloom.settings import RunSettings
from formloom.sources.snapshot import Snapshot


def parse_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each distinct raw value of the respiratory measures with its parsed numeric value."""
    measures = (
        Snapshot(spark, source_dir).read("fun_res").select(*clinic.RESPIRATORY_MEASURES)
    )
    return cells.profile_distinct_values(
        [measures], {"as_number": NUMBER, "as_whole": WHOLE_NUMBER}
    )


def parse_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each distinct raw value of the main date columns, parsed as a date, a sheet date and a timestamp."""
    snapshot = Snapshot(spark, source_dir)
    date_dfs = [
        snapshot.read("pacientes").select("fecha_nacimiento", "created_datetime"),
        snapshot.read("esc_val_ela").select("fecha_visita_esc_val_ela"),
        snapshot.read("biobank_log").select("data_obtencio"),
    ]
    return cells.profile_distinct_values(
        date_dfs,
        {"as_date": DATE, "as_sheet_date": SHEET_DATE, "as_timestamp": TIMESTAMP},
    )


def cell_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the missing, unparseable, out-of-range and valid cells in each typed column of the raw visit tables."""
    snapshot = Snapshot(spark, source_dir)
    column_types = {
        "esc_val_ela": clinic.SCALE_COLUMN_TYPES,
        "fun_res": clinic.RESPIRATORY_COLUMN_TYPES,
        "datos_antro": clinic.NUTRITION_COLUMN_TYPES,
    }
    counts = {
        table: cells.count_cells_by_validity(snapshot.read(table), column_types[table])
        for table in column_types
    }
    return union_with_label(counts, "source_table")


def scale_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the scale entries whose total doesn't match their items, due to a wrong sum or a mistyped item."""
    return cells.find_mismatched_totals(Snapshot(spark, source_dir).read("esc_val_ela"))


def unmapped_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the labels missing from the code lists, which the forms would export as blank or "other"."""
    return cells.find_unmapped_labels(Registry(spark, source_dir))


def audit_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each manual correction is applied, and the reason if it is not."""
    registry = Registry(spark, source_dir)
    audited = corrections.audit(
        registry.raw("corrections"), registry.correction_targets
    )
    return audited.select("row_id", *corrections.CELL_KEY, "outcome", "winner_id")


def source_coverage_by_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return row counts per source for every hospital number, including those found in only one source."""
    return keys.compute_source_coverage(Registry(spark, source_dir))


def join_cardinality_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the join keys that would match a source row to more than one study record."""
    return Registry(spark, source_dir).while_allocating(keys.cardinality_violations)


def join_fan_out_report(
    spark: SparkSession, source_dir: str, settings: RunSettings | None = None
) -> DataFrame:
    """Return the records that fan out to multiple baseline rows, with counts of the source rows that cause it."""
    return Registry(spark, source_dir, settings).while_allocating(keys.fan_out)


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the clinic rows that have no registered patient, per table and patient."""
    return keys.find_orphan_patients(Registry(spark, source_dir))


def repeated_sample_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate sample codes, flagging those assigned to different donors."""
    return keys.find_duplicate_sample_codes(Registry(spark, source_dir))


def link_patient_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group registrations into people by shared hospital numbers and health cards."""
    return keys.resolve_patient_identities(Registry(spark, source_dir).patients)


def chronology_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the patients whose birth, onset, diagnosis, visit and death dates are in an impossible order."""
    return records.find_date_violations(Registry(spark, source_dir))


def same_day_visit_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the days with multiple scale entries for one patient, and whether those entries conflict."""
    return records.find_same_day_entries(Registry(spark, source_dir).scale_visits)


def consent_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the people whose consent forms conflict, have out-of-order dates, or were never signed."""
    return records.find_ambiguous_consents(Registry(spark, source_dir).consents)


def form_completeness(
    spark: SparkSession, source_dir: str, settings: RunSettings | None = None
) -> DataFrame:
    """Count the complete and unverified records per site and baseline section."""
    return Registry(spark, source_dir, settings).while_allocating(records.completeness)


def overdue_follow_up(
    spark: SparkSession, source_dir: str, settings: RunSettings | None = None
) -> DataFrame:
    """Return the records of living patients still in follow-up who have had no visit for over six months."""
    return Registry(spark, source_dir, settings).while_allocating(records.overdue)


def visit_export_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the source rows exported for each clinic visit form, and the excluded rows by reason."""
    return Registry(spark, source_dir).while_allocating(release.visit_accounting)


def stale_ledger_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the study records with a missing or inconsistent patient link, which drops or misassigns visits."""
    return release.find_stale_links(
        *Registry(spark, source_dir).several("ledger", "patients")
    )


def data_after_withdrawal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the visits, tests and samples dated after the person withdrew consent."""
    return release.get_rows_after_withdrawal(Registry(spark, source_dir))


def unread_gene_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the genetic notes with no parsed result, which need manual review."""
    return release.get_unparsed_genetic_notes(
        Registry(spark, source_dir).histories_with_genes
    )
