"""Derive disease progression tables from the cleaned visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from formloom.functions.aggregates import (
    any_true,
    any_value_present,
    first_time_true,
    first_time_if_still_true,
)
from formloom.operators.asof import asof_join
from formloom.operators.groups import filter_to_group_min
from formloom.operators.rows import filter_without_pushdown

BREATHING_COLUMN = "insuficiencia_respiratoria"


def milestones(scale_visits_df: DataFrame) -> DataFrame:
    """Return the dates on which each patient first lost speech, ambulation and unassisted breathing.

    A breathing score of 0 means invasive ventilation. It is sometimes a data entry error, so
    ``lasting_invasive_date`` is set only if the latest non-null score is still 0.
    """
    visit_date = col("fecha_visita")
    is_invasive = col(BREATHING_COLUMN) == 0
    return (
        scale_visits_df.filter(isnotnull("pid"))
        .groupBy("pid")
        .agg(
            any_value_present("total").alias("has_total"),
            any_value_present("kings").alias("has_kings"),
            first_time_true(col("lenguaje") == 0, visit_date).alias("speech_loss_date"),
            first_time_true(col("caminar") <= 1, visit_date).alias(
                "ambulation_loss_date"
            ),
            first_time_true(col(BREATHING_COLUMN) <= 1, visit_date).alias(
                "niv_22h_date"
            ),
            first_time_true(is_invasive, visit_date).alias("first_invasive_date"),
            first_time_if_still_true(is_invasive, visit_date, "row_id").alias(
                "lasting_invasive_date"
            ),
        )
    )


def respiratory_summary(respiratory_visits_df: DataFrame) -> DataFrame:
    """Return each patient's first ventilation indication date, with flags for ventilator use and a recorded FVC."""
    return respiratory_visits_df.groupBy("pid").agg(
        F.min("fecha_indicacion_vmni").alias("niv_indicated_date"),
        any_true("portador_vmni").alias("ventilated"),
        any_value_present("fvc_sentado").alias("has_capacity"),
    )


def nutrition_summary(nutrition_visits_df: DataFrame) -> DataFrame:
    """Return each patient's first feeding tube indication date and whether they ever took supplements."""
    is_supplemented = col("suplementacion_nutricional_oral") | col(
        "suplementacion_nutricional_entera"
    )
    return nutrition_visits_df.groupBy("pid").agg(
        F.min("fecha_indicacion_peg").alias("gast_ind_date"),
        any_true(is_supplemented).alias("supplemented"),
    )


def weight_at_diagnosis(
    histories_df: DataFrame, nutrition_visits_df: DataFrame
) -> DataFrame:
    """As-of join each diagnosis to the first nutrition visit on or after it, keeping all ties."""
    measurements_df = nutrition_visits_df.selectExpr(
        "pid",
        "row_id AS nutrition_row_id",
        "fecha_visita AS nutrition_date",
        "estatura AS height",
        "peso AS weight_at_diagnosis",
        "peso_premorbido AS weight_reference",
        "fecha_peso_premorbido AS weight_reference_date",
    )
    return asof_join(
        histories_df.select("pid", "fecha_diagnostico_ela"),
        measurements_df,
        ["pid"],
        "fecha_diagnostico_ela",
        "nutrition_date",
        left_id="pid",
        right_id="nutrition_row_id",
        direction="forward",
        ties="all",
    )


def with_latest_nutrition(
    visits_df: DataFrame, nutrition_visits_df: DataFrame
) -> DataFrame:
    """Add the feeding tube placement date from the patient's latest nutrition visit on or before each visit."""
    tube_dates_df = nutrition_visits_df.selectExpr(
        "pid",
        "row_id AS nutrition_row_id",
        "fecha_visita AS nutrition_date",
        "fecha_colocacion_peg",
    )
    return asof_join(
        visits_df,
        tube_dates_df,
        ["pid"],
        "fecha_visita",
        "nutrition_date",
        left_id="row_id",
        right_id="nutrition_row_id",
    )


def first_tube_visits(nutrition_visits_df: DataFrame) -> DataFrame:
    """Return each patient's earliest visits with a feeding tube, keeping all ties."""
    tube_visits_df = filter_without_pushdown(
        nutrition_visits_df.filter(isnotnull("pid")), col("portador_peg")
    )
    projected_df = tube_visits_df.select(
        "pid", "row_id", "fecha_visita", "fecha_colocacion_peg"
    )
    return filter_to_group_min(
        projected_df, "fecha_visita", ["pid"], spread_by=["row_id"]
    )
