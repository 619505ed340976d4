"""The baseline form and its seven sections.

Each section has one row per record when the sources have no duplicate keys. A duplicate, such as a
second consent, produces an extra row for the record instead of being dropped silently. The fan-out
report in ``formloom.quality`` shows where this happens.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    isnotnull,
    lit,
    nullif,
    regexp_substr,
    struct,
    when,
)

from formloom.forms.fields import (
    BASELINE_EVENT,
    COMPLETE,
    UNKNOWN,
    UNVERIFIED,
    Fields,
    blank_fields,
    passthrough_fields,
    select_fields,
    restore_constant_fields,
    get_non_constant_fields,
)
from formloom.forms.repeating import Form
from formloom.functions.aggregates import any_true
from formloom.functions.logic import (
    encode_boolean,
    any_not_null,
    bucketize,
    to_checkbox,
)
from formloom.operators.codes import label_lookup_key, with_codes
from formloom.operators.fan_out import fan_out_join, multiway_join
from formloom.operators.joins import lookup_join, with_lookups
from formloom.operators.rows import union_by_name
from formloom.plans import cohort, phenotypes
from formloom.plans.phenotypes import (
    ALS,
    FACIAL_ONSET,
    LOWER_MOTOR_NEURON,
    UPPER_MOTOR_NEURON,
)
from formloom.plans.registry import Registry
from formloom.session import run_concurrently
from formloom.storage import materialize

# Form codes for vital and follow-up status, and for permanent incapacity to work.
DECEASED, ALIVE, LOST, WITHDRAWN = 0, 1, 2, 3
INCAPACITATED = 7
# ISCED education level by exclusive upper bound on years of schooling, and the level beyond the last bound.
EDUCATION_LEVEL_BELOW_YEARS = {6: 0, 10: 1, 13: 3, 15: 5, 17: 6, 19: 7}
TOP_EDUCATION_LEVEL = 8
# Isolated upper or lower motor neuron disease counts as ALS if the patient dies within four years of onset.
EARLY_DEATH_DAYS = 1461
CONSENT_VERSION = 6


class Section:
    """Decorator that defines a form section from a function returning its source DataFrame and fields.

    Calling the section selects those fields from the DataFrame.
    """

    def __init__(self, builder: Callable[[Registry], tuple[DataFrame, Fields]]) -> None:
        self.parts = builder
        self.name = builder.__name__
        self.__doc__ = builder.__doc__

    def __call__(self, registry: Registry) -> DataFrame:
        return select_fields(*self.parts(registry))


def _join_to_records(registry: Registry, **lookups: Sequence[DataFrame]) -> DataFrame:
    """Join the study records to lookup tables that are unique on their join key, ``pid`` or ``nhc``."""
    return with_lookups(registry.records, lookups, spread_by=["record_id"])


def _aggregate_by_key(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    return df.groupBy(key).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def _has_date_flag(column: str) -> Column:
    return to_checkbox(isnotnull(column))


@Section
def status(registry: Registry) -> tuple[DataFrame, Fields]:
    """Build the vital and follow-up status section.

    Patients not known to be alive are marked unverified because the place of death is missing.
    """
    status_code = (
        when(col("exitus") | isnotnull("fecha_exitus"), DECEASED)
        .when(isnotnull("fecha_perdida_seguimiento"), LOST)
        .when(isnotnull("fecha_retirada_ci"), WITHDRAWN)
        .otherwise(ALIVE)
    )
    fields = {
        **passthrough_fields(ci_date_entry="fecha_ci"),
        "status": status_code,
        **passthrough_fields(
            dob="fecha_nacimiento", lost_date="fecha_perdida_seguimiento"
        ),
        **passthrough_fields(
            ci_optedout_date="fecha_retirada_ci", death_date="fecha_exitus"
        ),
        **blank_fields("status_related_exitus"),
        "death_place": encode_boolean("exitus", yes=UNKNOWN, no=None),
        "status_update": registry.settings.run_date,
        "substudy": to_checkbox(isnotnull("subestudio")),
        "status_complete": encode_boolean(
            "exitus", yes=UNVERIFIED, no=COMPLETE, unknown=UNVERIFIED
        ),
    }
    return registry.enrolments, fields


@Section
def consent(registry: Registry) -> tuple[DataFrame, Fields]:
    """Build one row per signed consent with its option checkboxes. Records without one are excluded."""
    signed_consents_df = registry.consents.filter(isnotnull("fecha_ci"))
    may_contact = col("consiente_contacto")
    has_email = isnotnull("email")
    wants_trials = col("interesado_ensayos")
    fields = {
        "ci": 1,
        "ci_type": 1,
        **passthrough_fields(ci_date="fecha_ci"),
        "ci_version": CONSENT_VERSION,
        "ci_options___1": 1,
        "ci_options___2": to_checkbox("comparte_con_grupos"),
        "ci_options___3": to_checkbox("comparte_con_registros"),
        "ci_options___4": to_checkbox("consiente_relacionados"),
        "ci_opt_pers_data___0": to_checkbox(~(may_contact | has_email)),
        "ci_opt_pers_data___1": to_checkbox(has_email & ~may_contact),
        "ci_opt_pers_data___2": to_checkbox(has_email & may_contact),
        "ci_options_assays___0": to_checkbox(~wants_trials),
        "ci_options_assays___1": to_checkbox(wants_trials),
        **passthrough_fields(ci_date_remove="fecha_retirada_ci"),
        "ci_update": registry.settings.run_date,
        "consent_complete": COMPLETE,
    }
    return (
        fan_out_join(
            registry.records.select("record_id", "nhc"),
            signed_consents_df,
            ["nhc"],
            "inner",
        ),
        fields,
    )


@Section
def personal_information(registry: Registry) -> tuple[DataFrame, Fields]:
    """Build the contact details section.

    The form's ``nhc`` field holds the health card code, which is valid across hospitals.
    """
    fields = {
        **passthrough_fields(pat_mail="email", nhc="cip"),
        **blank_fields(
            "pat_referred hosp_refer_reason pat_derived hosp_deriv_reason pat_ref_hosp_follow"
        ),
        "personal_update": registry.settings.run_date,
        "personal_information_complete": COMPLETE,
    }
    return registry.enrolments, fields


def demographics_need_review() -> Column:
    """Return whether manual review is needed due to cohort membership, free-text employment or family history."""
    has_employment_text = col("situacion_laboral_actual_otra") != ""
    return col("in_cohort") | has_employment_text | col("historia_familiar_motoneurona")


@Section
def demographics(registry: Registry) -> tuple[DataFrame, Fields]:
    """Build the section with coded sex, smoking status, education, employment and family history.

    Years of schooling take precedence over the clinic's education label.
    """
    lookup_keys = {
        "sex": label_lookup_key("sex", "sexo"),
        "smoke": label_lookup_key("smoking", "fumador"),
        "education": label_lookup_key("education", "estudios"),
        "employment": label_lookup_key("employment", "situacion_laboral_actual"),
    }
    records_df = _join_to_records(
        registry,
        pid=[
            registry.patients.drop(
                "nhc",
                "cip",
                "fecha_nacimiento",
                "exitus",
                "fecha_exitus",
                "created_datetime",
            ),
            registry.histories.select(
                "pid", "fumador", "historia_familiar_motoneurona"
            ),
        ],
    )
    coded_df = with_codes(
        records_df, registry.code_lists, lookup_keys, spread_by=["record_id"]
    )
    roster_df = registry.roster.selectExpr(
        "nhc", "visita_inclusion IS NOT NULL AS in_cohort"
    )
    joined_df = multiway_join(
        [coded_df, roster_df, registry.cognitive_screens.select("nhc", "escolaridad")],
        ["nhc"],
        "left",
    )

    incapacity_flag = encode_boolean(col("employment") == INCAPACITATED)
    fields = {
        "family_history_dic": encode_boolean("historia_familiar_motoneurona"),
        "als_fam_hist_type": encode_boolean(
            "historia_familiar_motoneurona", yes=1, no=2
        ),
        "adopted": UNKNOWN,
        **blank_fields(
            "father_alive father_death_cause father_death_age mother_alive mother_death_cause mother_death_age"
        ),
        "fam_tree": 0,
        "adv_fam": to_checkbox("in_cohort"),
        "sex": coalesce("sex", lit(UNKNOWN)),
        "cp_current": regexp_substr("codigo_postal", lit(r"\A[0-9]+\z")),
        **blank_fields("res_type_current cp_life res_type_life country_origin"),
        **passthrough_fields(province_origin="provincia_nacimiento"),
        **blank_fields("ethnicity ethnicity_2_yn ethnicity_2"),
        "consanguinity": UNKNOWN,
        **blank_fields("consanguinity_type dominance"),
        **passthrough_fields(smoke="smoke"),
        **blank_fields("start_smoke_age cigar_smoked end_smoke_age"),
        **blank_fields(
            "alcohol alcohol_freq alcohol_units start_alcohol_age end_alcohol_age"
        ),
        "adv_risk": 0,
        "adv_med_history": to_checkbox("in_cohort"),
        **blank_fields("marital convivence_status"),
        "educ_level": coalesce(
            bucketize("escolaridad", EDUCATION_LEVEL_BELOW_YEARS, TOP_EDUCATION_LEVEL),
            "education",
        ),
        **blank_fields("educ_old"),
        **passthrough_fields(educ_years="escolaridad"),
        **blank_fields("employ_premorbid net_income_bef_onset income_periods"),
        **passthrough_fields(employ_current="employment"),
        **blank_fields("employ_current_other"),
        "incapacity": incapacity_flag,
        "incapacity_type": UNKNOWN,
        **blank_fields("perm_incapacity_date"),
        "disability": incapacity_flag,
        **blank_fields("disability_perc"),
        "dependency": UNKNOWN,
        "dependency_grade": UNKNOWN,
        "previous_jobs": 0,
        "demo_update": registry.settings.run_date,
        "demographics_complete": encode_boolean(
            demographics_need_review(), yes=UNVERIFIED, no=COMPLETE, unknown=COMPLETE
        ),
    }
    return joined_df, fields


@Section
def clinical_data(registry: Registry) -> tuple[DataFrame, Fields]:
    """Build the section with onset, weight at diagnosis, milestones and flags for repeating forms that have data."""
    coded_df = phenotypes.with_phenotype_codes(
        registry.histories, registry.code_lists, final=False
    )
    patient_lookups = [
        coded_df.select(
            "pid", "fecha_inicio_clinica", phenotypes.AT_DIAGNOSIS, "initial_code"
        ),
        registry.milestones,
        registry.respiratory_summary.select("pid", "niv_indicated_date"),
        registry.nutrition_summary.select("pid", "gast_ind_date"),
    ]
    assessment_flags_df = _aggregate_by_key(
        registry.cohort_rows.filter(isnotnull("fecha")),
        "nhc",
        has_screen=any_true(col("hoja") == cohort.COGNITIVE_SCREEN),
        has_quality_of_life=any_true(col("hoja") == cohort.QUALITY_OF_LIFE),
    )
    weights_df = materialize(registry.weight_at_diagnosis, "weights")
    records_df = _join_to_records(
        registry, pid=patient_lookups, nhc=[assessment_flags_df]
    )
    joined_df = fan_out_join(
        records_df, weights_df, ["pid"], keys_like=registry.records
    )

    *site_checkboxes, other_checkbox = phenotypes.onset_checkbox_columns().items()
    fields = {
        **passthrough_fields(date_clinical_onset="fecha_inicio_clinica"),
        **blank_fields("simmetry laterality_onset"),
        **dict([*site_checkboxes, ("orpha_code", None), other_checkbox]),
        **passthrough_fields(
            height="height", weight_at_diagnosis="weight_at_diagnosis"
        ),
        **passthrough_fields(
            weight_reference="weight_reference",
            weight_reference_date="weight_reference_date",
        ),
        "metabolic": 0,
        "vital_signs": 0,
        "clinical_phenotype": nullif("initial_code", lit(FACIAL_ONSET)),
        "strength": 0,
        "neuromus_data": 0,
        "speech_loss": _has_date_flag("speech_loss_date"),
        **passthrough_fields(speech_loss_date="speech_loss_date"),
        "ambulation_loss": _has_date_flag("ambulation_loss_date"),
        **passthrough_fields(ambulation_loss_date="ambulation_loss_date"),
        "tracheostomy_ind": _has_date_flag("lasting_invasive_date"),
        **passthrough_fields(
            tracheostomy_ind_date="lasting_invasive_date",
            niv_indicated_date="niv_indicated_date",
        ),
        "niv_indicated": _has_date_flag("niv_indicated_date"),
        "niv_22h": _has_date_flag("niv_22h_date"),
        **passthrough_fields(niv_22h_date="niv_22h_date"),
        "gast_carrier_ind": _has_date_flag("gast_ind_date"),
        **passthrough_fields(gast_ind_date="gast_ind_date"),
        "alsfrs_data": to_checkbox("has_total"),
        "cognitive_data": to_checkbox("has_screen"),
        "kings_data": to_checkbox("has_kings"),
        "eq_5d_5l_data": to_checkbox("has_quality_of_life"),
        "cgic_data": 0,
        "pgic_data": 0,
        "clinical_update": registry.settings.run_date,
        "clinical_data_complete": COMPLETE,
    }
    return joined_df, fields


def _died_early() -> Column:
    return col("exitus") & (
        datediff("fecha_exitus", "fecha_inicio_clinica") < EARLY_DEATH_DAYS
    )


def is_diagnosis_final() -> Column:
    """Return whether the diagnosis can no longer change and therefore needs no verification."""
    return col("initial_code").isin(ALS, FACIAL_ONSET) | _died_early()


@Section
def diagnosis(registry: Registry) -> tuple[DataFrame, Fields]:
    """Build the section with initial and final diagnosis and flags for available tests and samples.

    The result always has one row per record.
    """
    coded_df = phenotypes.with_phenotype_codes(registry.histories, registry.code_lists)
    has_gene_result = any_not_null(
        ["resultado_estudio_c9", "resultado_estudio_sod1"]
    ).alias("has_gene_result")
    histories_df = coded_df.select(
        "pid",
        "fecha_inicio_clinica",
        "fecha_diagnostico_ela",
        "initial_code",
        "final_code",
        has_gene_result,
    )
    respiratory_df = registry.respiratory_summary.select("pid", "has_capacity")
    donors_df = union_by_name(
        [
            registry.listed_samples.select("nhc"),
            registry.logged_samples.selectExpr("nhc_dni AS nhc"),
        ]
    )
    joined_df = _join_to_records(
        registry,
        pid=[
            registry.patients.select("pid", "exitus", "fecha_exitus"),
            histories_df,
            respiratory_df,
        ],
        nhc=[_aggregate_by_key(donors_df, "nhc", is_donor=lit(True))],
    )

    initial_code = col("initial_code")
    is_isolated_umn_or_lmn = initial_code.isin(UPPER_MOTOR_NEURON, LOWER_MOTOR_NEURON)
    revised_code = encode_boolean(_died_early(), yes=ALS, no=col("final_code"))
    fields = {
        **passthrough_fields(
            initial_diagnosis="initial_code", date_diagnosis="fecha_diagnostico_ela"
        ),
        "final_diagnosis": when(is_isolated_umn_or_lmn, revised_code).when(
            initial_code == ALS, ALS
        ),
        **blank_fields("eer_category"),
        "gold_coast_crit_yn": when(initial_code.isin(ALS, LOWER_MOTOR_NEURON), 1),
        "fvc_dic": to_checkbox("has_capacity"),
        "respiratory_data": to_checkbox(isnotnull("has_capacity")),
        **dict.fromkeys(
            ("nfl_data", "other_liquid_biomarkers", "blood_analysis", "emg"), UNKNOWN
        ),
        "tms": 0,
        "pet": 0,
        "rm": UNKNOWN,
        "genetic_data": to_checkbox("has_gene_result"),
        "samples_data": to_checkbox("is_donor"),
        "diagnosis_update": registry.settings.run_date,
        "diagnosis_complete": encode_boolean(
            is_diagnosis_final(), yes=COMPLETE, no=UNVERIFIED, unknown=UNVERIFIED
        ),
    }
    return joined_df, fields


@Section
def treatment(registry: Registry) -> tuple[DataFrame, Fields]:
    """Build the section with medication, ventilation, tracheostomy, feeding tube and supplements."""
    patient_lookups = [
        registry.histories.select("pid", "riluzol"),
        registry.milestones.selectExpr("pid", "first_invasive_date AS first_invasive"),
        registry.respiratory_summary.select("pid", "ventilated"),
        registry.nutrition_summary.select("pid", "supplemented"),
    ]
    peg_dates_df = registry.first_tube_visits.select("pid", "fecha_colocacion_peg")
    joined_df = fan_out_join(
        _join_to_records(registry, pid=patient_lookups),
        peg_dates_df,
        ["pid"],
        keys_like=registry.records,
    )
    fields = {
        "treatment_dic": encode_boolean("riluzol", unknown=UNKNOWN),
        "other_treatment_dic": UNKNOWN,
        "clinical_trials_dic": UNKNOWN,
        "niv_dic": to_checkbox("ventilated"),
        "cough": UNKNOWN,
        "tracheostomy": _has_date_flag("first_invasive"),
        **passthrough_fields(tracheostomy_date="first_invasive"),
        "gast_carrier_dic": _has_date_flag("fecha_colocacion_peg"),
        "gast_carrier_type": when(isnotnull("fecha_colocacion_peg"), 0),
        **passthrough_fields(gast_date="fecha_colocacion_peg"),
        "nut_sup": encode_boolean("supplemented", unknown=UNKNOWN),
        "trmt_update": registry.settings.run_date,
        "treatment_complete": COMPLETE,
    }
    return joined_df, fields


SECTIONS = (
    status,
    consent,
    personal_information,
    demographics,
    clinical_data,
    diagnosis,
    treatment,
)


def baseline(registry: Registry) -> Form:
    """Join all sections on ``record_id``, excluding withheld records.

    A record with multiple rows in several sections yields their Cartesian product. Each section's
    non-constant fields are packed into one struct for the joins, which Spark copies as a single value.
    """

    def materialize_section(section: Section) -> tuple[DataFrame, Fields]:
        source_df, fields = section.parts(registry)
        non_constant_fields = get_non_constant_fields(fields)
        packed_df = select_fields(source_df, non_constant_fields).select(
            "record_id", struct(*non_constant_fields).alias(f"_{section.name}")
        )
        return materialize(packed_df, section.name), fields

    registry.keep_when_built(
        "enrolments", "milestones", "respiratory_summary", "nutrition_summary"
    )
    sections = run_concurrently(
        registry.spark,
        {
            f"_{section.name}": partial(materialize_section, section)
            for section in SECTIONS
        },
    )
    # The status section contains every record, so the left joins drop no rows.
    status_df, *other_dfs = (section_df for section_df, _ in sections.values())
    exportable_df = lookup_join(
        status_df, registry.withheld, ["record_id"], "anti", spread_by=status_df.columns
    )
    joined_df = multiway_join(
        [exportable_df, *other_dfs], ["record_id"], "left", keys_like=status_df
    )
    presence_flags = (isnotnull(name).alias(name) for name in sections)
    form_df = materialize(
        joined_df.select(
            "record_id", *presence_flags, *(f"{name}.*" for name in sections)
        ),
        "baseline",
    )
    output_fields = {"event_name": BASELINE_EVENT}
    for name, (_, fields) in sections.items():
        output_fields |= restore_constant_fields(fields, present=col(name))
    return Form(select_fields(form_df, output_fields))
