"""Repeating forms built from clinic visits and cohort sessions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from formloom.forms.fields import (
    COMPLETE,
    VISITS_EVENT,
    Fields,
    blank_fields,
    passthrough_fields,
)
from formloom.forms.repeating import (
    Form,
    Instrument,
    build_form_from_entries,
    build_form_from_history,
)
from formloom.functions.logic import (
    all_not_null,
    encode_boolean,
    any_not_null,
    recode,
    to_checkbox,
)
from formloom.operators.rows import drop_incomplete_rows
from formloom.plans import cohort, course
from formloom.plans.clinic import SCALE_ITEMS
from formloom.plans.registry import Registry
from formloom.storage import materialize

# Form codes for the cognitive screen's version, language and mode.
SCREEN_VERSIONS = {"A": 1, "B": 2, "C": 3}
SCREEN_LANGUAGES = {"Español": 24}
SCREEN_MODES = {"Oral": 1, "Escrito": 2}

# Form field to source column mappings for the two respiratory forms.
CAPACITY_FIELDS = {
    "fvc_basal_perc": "fvc_sentado",
    "fvc_basal_ml": "fvc_sentado_absoluto",
    "fvc_decub_perc": "fvc_estirado",
    "fvc_decub_ml": "fvc_estirado_absoluto",
}
BREATHING_FIELDS = {
    "mip_cmh2o": "pim",
    "mep_cmh2o": "pem",
    "snip": "pns",
    "sleep_under90": "ct90",
    "spo2_media": "sao2_media",
    "ph": "ph_sangre_arterial",
    "pco2": "paco2",
    "po2": "pao2",
    "hco3": "hco3",
}

_VISIT_ORDER = ("fecha_visita", "row_id")
_SCORES = (*SCALE_ITEMS, "total")


class VisitRule(NamedTuple):
    """A form's source visit type, and the filter condition a visit must meet to produce a row."""

    kind: str
    due: Callable[[], Column]


VISIT_RULES = {
    "functional_scale": VisitRule("scale", lambda: any_not_null(_SCORES)),
    "kings_stage": VisitRule("scale", lambda: all_not_null(["fecha_visita", "kings"])),
    "vital_capacity": VisitRule(
        "respiratory", lambda: any_not_null(CAPACITY_FIELDS.values())
    ),
    "advanced_respiratory": VisitRule(
        "respiratory", lambda: any_not_null(BREATHING_FIELDS.values())
    ),
    "weight": VisitRule("nutrition", lambda: all_not_null(["fecha_visita", "peso"])),
}


def _completion_fields(
    registry: Registry, update_field: str, instrument_name: str
) -> Fields:
    return {
        update_field: registry.settings.run_date,
        f"{instrument_name}_complete": COMPLETE,
    }


def _build_measurement_form(
    registry: Registry,
    instrument_name: str,
    update_field: str,
    visits_df: DataFrame,
    field_mapping: Mapping[str, str],
    condition: Column,
) -> Form:
    """Build a form by copying the mapped columns from visits that meet ``condition``."""
    entries_df = visits_df.select("pid", "row_id", *field_mapping.values())
    fields = passthrough_fields(**field_mapping) | _completion_fields(
        registry, update_field, instrument_name
    )
    return build_form_from_entries(
        registry,
        Instrument(VISITS_EVENT, instrument_name),
        entries_df,
        "pid",
        _VISIT_ORDER,
        fields,
        condition,
    )


def kings_stage(registry: Registry) -> Form:
    field_mapping = {"kings_date": "fecha_visita", "kings_total": "kings"}
    condition = VISIT_RULES["kings_stage"].due()
    return _build_measurement_form(
        registry,
        "kings_scale",
        "kings_update",
        registry.scale_visits,
        field_mapping,
        condition,
    )


def weight(registry: Registry) -> Form:
    field_mapping = {"weight_current_date": "fecha_visita", "weight_current": "peso"}
    condition = VISIT_RULES["weight"].due()
    return _build_measurement_form(
        registry,
        "weight_and_bmi",
        "bmi_update",
        registry.nutrition_visits,
        field_mapping,
        condition,
    )


def vital_capacity(registry: Registry) -> Form:
    field_mapping = {"fvc_date": "fecha_visita"} | CAPACITY_FIELDS
    condition = VISIT_RULES["vital_capacity"].due()
    return _build_measurement_form(
        registry,
        "fvc_info",
        "fvc_update",
        registry.respiratory_visits,
        field_mapping,
        condition,
    )


def advanced_respiratory(registry: Registry) -> Form:
    field_mapping = {"respiratory_date": "fecha_visita"} | BREATHING_FIELDS
    condition = VISIT_RULES["advanced_respiratory"].due()
    visits_df = registry.respiratory_visits
    return _build_measurement_form(
        registry,
        "advanced_respiratory_data",
        "resp_update",
        visits_df,
        field_mapping,
        condition,
    )


def functional_scale(registry: Registry) -> Form:
    """Build the ALSFRS form, selecting one of the two food-cutting items by feeding tube status on the visit date."""
    entries_df = registry.scale_visits.selectExpr(
        "pid", *_VISIT_ORDER, *_SCORES, "mitos", "true AS is_scored"
    )
    # Nutrition visits sort before same-day scale visits, in reverse row_id order so the forward fill uses the first one.
    nutrition_df = drop_incomplete_rows(
        registry.nutrition_visits, "pid", "fecha_visita"
    ).selectExpr(
        "pid",
        "fecha_visita",
        "false AS is_scored",
        "~row_id AS row_id",
        "struct(fecha_colocacion_peg) AS tube",
    )
    has_tube = coalesce(
        col("tube.fecha_colocacion_peg") <= col("fecha_visita"), lit(False)
    )
    fields = {
        **passthrough_fields(
            alsfrs_date="fecha_visita",
            alsfrs_total_man="total",
            mitos_staging_man="mitos",
        ),
        "alsfrs_gast_use": to_checkbox(has_tube),
        **passthrough_fields(
            alsfrs_language="lenguaje",
            alsfrs_salivation="salivacion",
            alsfrs_deglution="deglucion",
        ),
        **passthrough_fields(alsfrs_writing="escritura"),
        "alsfrs_cutting_nopeg": when(~has_tube, col("cortar_sin_peg")),
        "alsfrs_cutting_peg": when(has_tube, col("cortar_con_peg")),
        **passthrough_fields(alsfrs_clothing="vestido", alsfrs_bed="cama"),
        **passthrough_fields(alsfrs_walking="caminar", alsfrs_stairs="subir_escaleras"),
        **passthrough_fields(
            alsfrs_dyspnea="disnea",
            alsfrs_orthopnea="ortopnea",
            alsfrs_resp_failure=course.BREATHING_COLUMN,
        ),
        **_completion_fields(registry, "alsfrs_update", "alsfrs"),
    }
    instrument = Instrument(VISITS_EVENT, "alsfrs")
    condition = VISIT_RULES["functional_scale"].due()
    order_by = ("fecha_visita", "is_scored", "row_id")
    return build_form_from_entries(
        registry,
        instrument,
        entries_df,
        "pid",
        order_by,
        fields,
        condition,
        facts=nutrition_df,
    )


def drug_treatment(registry: Registry) -> Form:
    riluzole_entry = when(col("riluzol"), struct("fecha_inicio_riluzol"))
    fields = {
        "treat_type": 1,
        **passthrough_fields(med_start_date="fecha_inicio_riluzol"),
        "treat_status": 1,
        "als_treatment_data_complete": COMPLETE,
        "medication_update": registry.settings.run_date,
    }
    instrument = Instrument(VISITS_EVENT, "als_treatment_data")
    return build_form_from_history(
        registry, instrument, registry.histories, [riluzole_entry], fields
    )


def quality_of_life(registry: Registry) -> Form:
    entries_df = registry.questionnaires.filter(col("hoja") == cohort.QUALITY_OF_LIFE)
    fields = {
        **passthrough_fields(
            eq_5d_5l_date="fecha",
            mobility="movilidad",
            selfcare="autocuidado",
            usual_act="actividades",
        ),
        **passthrough_fields(
            pain="dolor_malestar", anxiety="ansiedad_depresion", health_status="eva"
        ),
        **_completion_fields(registry, "hrqol_update", "eq_5d_5l"),
    }
    order_by = ("cohort_id", "fecha", "row_id")
    return build_form_from_entries(
        registry,
        Instrument(VISITS_EVENT, "eq_5d_5l"),
        entries_df,
        "nhc",
        order_by,
        fields,
    )


def cognitive_assessment(registry: Registry) -> Form:
    """Build the cognitive assessment form by left-joining dated screens to same-session behaviour questionnaires."""
    screens_df = drop_incomplete_rows(registry.cognitive_screens, "nhc", "fecha")
    entries_df = materialize(
        cohort.join_behaviour_questionnaires(
            screens_df, registry.questionnaires, "left"
        ),
        "paired-screens",
    )
    fields = {
        **passthrough_fields(cognitive_date="fecha"),
        "nps_cognitive_test___1": encode_boolean(col("version_ecas") != "-"),
        "ecas_version": recode("version_ecas", SCREEN_VERSIONS),
        "ecas_language": recode("idioma", SCREEN_LANGUAGES),
        "ecas_modality": recode("modo", SCREEN_MODES),
        **passthrough_fields(
            ecas_language_naming="nombrar",
            ecas_language_comprehension="comprension",
            ecas_memory_immediate="recuerdo",
            ecas_language_spelling="deletreo",
            ecas_fluency_letter_p="fluidez_p",
        ),
        **blank_fields("ecas_verbal_fluency_index"),
        **passthrough_fields(
            ecas_executive_reverse_digits="secuencia",
            ecas_executive_alternation="alternancia",
            ecas_fluency_letter_t="fluidez_t",
            ecas_visuospatial_dots="puntos",
            ecas_visuospatial_cubes="cubos",
            ecas_visuospatial_numbers="numeros",
            ecas_executive_sentences="frases",
            ecas_social_cognition="social",
            ecas_memory_delayed_recall="retencion",
            ecas_memory_delayed_recognition="reconocimiento",
            ecas_language_total_man="lenguaje",
            ecas_verbal_fluency_total_man="fluidez",
            ecas_executive_total_man="ejecutiva",
            ecas_memory_total_man="memoria",
            ecas_visuospatial_total_man="visuoespacial",
            ecas_als_specific_man="ela_e",
            ecas_als_non_specific_man="ela_ne",
            ecas_total_man="screen_total",
        ),
        "nps_cognitive_test___3": to_checkbox(isnotnull("total_ec")),
        **passthrough_fields(
            ecas_beh_total_man="conducta_total", psychosis_total_man="psicosis"
        ),
        "nps_cognitive_test___99": to_checkbox(isnotnull("behaviour_total")),
        "nps_cognitive_test_other": cohort.BEHAVIOUR,
        **passthrough_fields(nps_cognitive_test_other_score="behaviour_total"),
        **_completion_fields(registry, "cog_update", "cognitive_assessment"),
    }
    order_by = ("cohort_id", "fecha", "screen_row_id", "behaviour_row_id")
    return build_form_from_entries(
        registry,
        Instrument(VISITS_EVENT, "cognitive_assessment"),
        entries_df,
        "nhc",
        order_by,
        fields,
    )
