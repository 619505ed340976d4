"""Biobank sample analyses: score matching and inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by

from formloom.forms.laboratory import build_coded_samples
from formloom.operators.asof import nearest_day_join
from formloom.operators.rows import drop_incomplete_rows
from formloom.plans import cohort, phenotypes
from formloom.plans.registry import Registry

MAX_DAYS_FROM_DRAW = 90


def match_draws_to_scores(registry: Registry) -> DataFrame:
    """Match each donor's draw dates to the total score nearest in time, across all of the donor's registrations."""
    draws = (
        drop_incomplete_rows(registry.logged_samples, "nhc_dni", "data_obtencio")
        .groupBy("nhc_dni", "data_obtencio")
        .agg(count("*").alias("tube_count"))
    )

    def get_first_score_per_day(visits: DataFrame, key_col: str) -> DataFrame:
        first_score_aggs = F.min("row_id").alias("row_id"), min_by(
            "total", "row_id"
        ).alias("total")
        return visits.groupBy(key_col, "fecha_visita").agg(*first_score_aggs)

    patient_scores = get_first_score_per_day(
        drop_incomplete_rows(registry.scale_visits, "fecha_visita", "total"), "pid"
    )
    donors = registry.patients.selectExpr("pid", "nhc AS nhc_dni")
    donor_scores = get_first_score_per_day(
        patient_scores.join(donors, "pid"), "nhc_dni"
    )
    matched = nearest_day_join(
        draws,
        donor_scores,
        ["nhc_dni"],
        "data_obtencio",
        "fecha_visita",
        max_days=MAX_DAYS_FROM_DRAW,
    )
    return matched.selectExpr(
        *draws.columns,
        "row_id AS scale_row_id",
        "total",
        "datediff(fecha_visita, data_obtencio) AS gap_days",
    )


def inventory(registry: Registry) -> DataFrame:
    """Count the samples, donors and shareable samples in the samples form, by sample type and initial diagnosis.

    Samples are pre-aggregated by donor and sample type, so every join has only a few rows per key.
    """
    donor_samples = (
        build_coded_samples(registry)
        .groupBy("nhc", "sample_type")
        .agg(
            count("*").alias("samples"),
            F.min("collected").alias("first"),
            F.max("collected").alias("last"),
        )
    )
    records_per_nhc = registry.records.groupBy("nhc").agg(
        F.min("pid").alias("pid"), count("*").alias("claims")
    )
    per_patient = (
        donor_samples.join(records_per_nhc.filter("claims = 1"), "nhc")
        .join(cohort.get_sharing_consent(registry.consents), "nhc", "left")
        .groupBy("pid", "sample_type")
        .agg(
            expr("sum(samples) AS samples"),
            expr("count(*) AS donors"),
            expr("min(first) AS first"),
            expr("max(last) AS last"),
            expr("sum(IF(may_share, samples, 0)) AS shareable"),
        )
    )
    diagnoses = phenotypes.with_phenotype_codes(
        registry.histories, registry.code_lists, final=False
    )
    return (
        per_patient.join(diagnoses.select("pid", "initial_code"), "pid", "left")
        .groupBy("sample_type", "initial_code")
        .agg(
            expr("sum(samples) AS sample_count"),
            expr("sum(donors) AS donor_count"),
            expr("min(first) AS first_collected"),
            expr("max(last) AS last_collected"),
            expr("sum(shareable) AS shareable_count"),
        )
    )
