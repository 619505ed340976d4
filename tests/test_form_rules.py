"""Test cleaning and form rules against hand-written expected rows. All patient data is synthetic."""

import pytest

from formloom import Registry
from formloom.forms import baseline, laboratory, visits
from formloom.plans import queries
from formloom.plans.clinic import SCALE_ITEMS
from tests.by_hand import (
    select_rows_by_record,
    codes,
    day,
    ledger,
    assign_patient_ids,
    select_rows,
    make_sample_list,
    make_tube,
    format_day,
    make_visit,
)
from tests.support import collect_sorted, write_snapshot

PHENOTYPES = codes(
    phenotype={"ELA Bulbar": 1, "ELA Espinal": 1, "Upper": 2, "Lower": 3, "Facial": 4},
    phenotype_other={"MILLS È": 2},
)


@pytest.fixture
def registry(spark, tmp_path):
    """Return a factory that builds a registry from a record count and source table rows."""

    def make_registry(record_count=0, **tables):
        raw_registry = Registry(
            spark, write_snapshot(tmp_path, study_ids=ledger(record_count), **tables)
        )
        return raw_registry.with_datasets(records=raw_registry.ledger)

    return make_registry


def test_cutting_score_merges_peg_and_non_peg_items(registry):
    expected = [
        (0, 0, 0),
        (0, 3, 3),
        (0, None, 0),
        (1, 2, None),
        (2, 0, 2),
        (2, 2, 2),
        (4, None, 4),
        (None, 1, 1),
    ]
    expected += [(None, None, None)]
    rows = [
        make_visit("scale", 0, 0, cortar_sin_peg=without_peg, cortar_con_peg=with_peg)
        for without_peg, with_peg, _ in expected
    ]
    assert (
        select_rows(
            registry(esc_val_ela=rows).scale_visits,
            "cortar_sin_peg cortar_con_peg cortar",
        )
        == expected
    )


def test_mitos_stage_counts_lost_functions_and_total_falls_back_to_recorded_value(
    registry,
):
    cases = [
        (
            {
                "caminar": 2,
                "vestido": 2,
                "deglucion": 2,
                "disnea": 2,
                "insuficiencia_respiratoria": 3,
            },
            0,
            39,
        ),
        ({"caminar": 1}, 1, 45),
        ({"vestido": 1, "caminar": None}, 1, 7),
        ({"vestido": 2, "caminar": None}, None, 7),
        ({"deglucion": 1}, 1, 45),
        ({"lenguaje": 1, "escritura": 2}, 0, 43),
        ({"lenguaje": 2, "escritura": 1}, 0, 43),
        ({"lenguaje": 1, "escritura": 1}, 1, 42),
        ({"lenguaje": 5, "total": 49}, 0, None),
        ({"disnea": 1}, 1, 45),
        ({"insuficiencia_respiratoria": 2}, 1, 46),
        (dict.fromkeys(SCALE_ITEMS, 0), 4, 0),
    ]
    rows = [
        make_visit(
            "scale", 0, 0, **dict.fromkeys(SCALE_ITEMS, 4) | {"total": 7} | case[0]
        )
        for case in cases
    ]
    actual = select_rows(registry(esc_val_ela=rows).scale_visits, "row_id mitos total")
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


def test_bmi_is_recomputed_when_weight_and_height_are_available(registry):
    cases = [
        (70, 1.75),
        (70, 175),
        (20, 1),
        (80, 2),
        (1, 2.5),
        (1, 0.5),
        (70, 0),
        (70, None),
        (None, 170),
    ]
    rows = [
        make_visit("nutrition", 0, 0, peso=weight_kg, estatura=height, imc_actual=19.55)
        for weight_kg, height in cases
    ]
    actual = select_rows(
        registry(datos_antro=rows).nutrition_visits, "row_id estatura imc_actual"
    )
    assert [row[1] for row in actual] == [175, 175, 100, 200, 2.5, 0.5, 0, None, 170]
    assert [row[2] for row in actual] == [
        22.9,
        22.9,
        20,
        20,
        1600,
        40000,
        19.55,
        19.55,
        19.55,
    ]


def test_sample_index_counts_half_years_since_first_collection_per_donor(registry):
    expected = [
        (1, 0, 0),
        (1, 91, 0),
        (1, 92, 1),
        (1, 273, 1),
        (1, 274, 2),
        (1, None, None),
        (2, 274, 0),
    ]
    expected += [(None, 10, 0), (None, 3753, 20), (None, 3754, 21)]
    log_df = registry(
        biobank_log=[
            make_tube(donor, collection_day) for donor, collection_day, _ in expected
        ]
    ).typed_log
    assert select_rows(log_df, "nhc_dni data_obtencio index_mostra") == [
        (donor, day(n), index) for donor, n, index in expected
    ]


def test_phenotypes_are_coded_from_label_or_free_text(spark, tmp_path):
    labels = [
        "ELA Bulbar",
        "Flail arm",
        "Flail leg",
        "ELA Espinal",
        "ELA Respiratoria",
        "Otro",
        "ela bulbar",
        None,
    ]
    histories = [
        {"fenotipo_al_diagnostico": label, "fenotipo_al_diagnostico_otro": "Mills è"}
        for label in labels
    ]
    histories[0] |= {
        "fenotipo_al_exitus": "Otro",
        "fenotipo_al_exitus_otro": "MILLS È ",
    }
    histories[1] |= {"fenotipo_al_exitus": "Lower"}
    input_dir = write_snapshot(
        tmp_path, datos_clinicos=assign_patient_ids(*histories), code_lists=PHENOTYPES
    )
    assert [
        row[1:] for row in collect_sorted(queries.phenotype_codes(spark, input_dir))
    ] == [
        (1, None, 1, 0, 0, 0, 0, 0),
        (None, 3, 0, 1, 0, 0, 0, 0),
        (None, None, 0, 0, 1, 0, 0, 0),
        (1, None, 0, 0, 0, 1, 0, 0),
        (None, None, 0, 0, 0, 0, 1, 0),
        (2, None, 0, 0, 0, 0, 0, 1),
        (None, None, 0, 0, 0, 0, 0, 0),
        (None, None, 0, None, None, 0, None, None),
    ]


def test_consent_form_encodes_checkboxes(registry):
    email = {"email": "someone@example.org"}
    cases = [
        {},
        email | {"comparte_con_grupos": "X"},
        email | {"comparte_con_registros": "no", "consiente_contacto": "X"},
        {
            "consiente_relacionados": "X",
            "consiente_contacto": "X",
            "interesado_ensayos": "X",
            "email": " ",
        },
        {"fecha_ci": None},
    ]
    consents = [
        {"nhc": str(i), "fecha_ci": day(0)} | overrides
        for i, overrides in enumerate(cases)
    ]
    form_df = baseline.consent(registry(5, consents=consents))
    assert select_rows_by_record(
        form_df, " ".join(name for name in form_df.columns if "___" in name)
    ) == [
        (1, 1, 1, 1, 0, 0, 0, 0, 1),
        (1, 0, 1, 1, 0, 0, 1, 0, 1),
        (1, 1, 0, 1, 0, 1, 0, 0, 1),
        (1, 1, 1, 0, 1, 0, 0, 1, 0),
    ]


def test_education_level_prefers_years_of_schooling_over_label(registry):
    levels = {
        5.9: 0,
        6: 1,
        9.9: 1,
        10: 3,
        12.9: 3,
        13: 5,
        14.9: 5,
        15: 6,
        16.9: 6,
        17: 7,
        18.9: 7,
        19: 8,
        None: 2,
    }
    reg = registry(
        1,
        pacientes=assign_patient_ids({"estudios": "ESO"}),
        cohort_book=[
            {"hoja": "ECAS", "nhc": "0", "escolaridad": years} for years in levels
        ],
        code_lists=codes(education={"ESO": 2}),
    )
    assert select_rows(baseline.demographics(reg), "educ_years educ_level") == list(
        levels.items()
    )


def test_demographics_form_encodes_fields_and_flags_unverified_records(registry):
    employment_col = "situacion_laboral_actual"
    employment_other_col = "situacion_laboral_actual_otra"
    reg = registry(
        4,
        pacientes=assign_patient_ids(
            {
                "sexo": "Mujer",
                employment_col: "Unable",
                employment_other_col: "",
                "codigo_postal": "08001",
            },
            {"sexo": "mujer", employment_col: "Working", "codigo_postal": "08001 "},
            {employment_other_col: "potter"},
        ),
        datos_clinicos=assign_patient_ids(
            {"historia_familiar_motoneurona": "No", "fumador": "Never"},
            {"historia_familiar_motoneurona": "Sí"},
        ),
        cohort_book=[
            {"hoja": "Pacientes", "nhc": n, "visita_inclusion": v}
            for n, v in [("0", "N/A"), ("3", "V1")]
        ],
        code_lists=codes(
            sex={"Mujer": 2},
            smoking={"Never": 0},
            employment={"Unable": 7, "Working": 1},
        ),
    )
    fields = "sex smoke cp_current incapacity disability family_history_dic als_fam_hist_type adv_fam"
    assert select_rows_by_record(
        baseline.demographics(reg), f"{fields} demographics_complete"
    ) == [
        (2, 0, "08001", 1, 1, 0, 2, 0, 2),
        (98, None, None, 0, 0, 1, 1, 0, 1),
        (98, None, None, None, None, None, None, 0, 1),
        (98, None, None, None, None, None, None, 1, 1),
    ]


def test_upper_or_lower_motor_neuron_disease_is_reclassified_as_als_on_early_death(
    registry,
):
    cases = [
        ("ELA Bulbar", "No", None, (1, 1, 1, 2)),
        ("Upper", "Sí", 1460, (2, 1, None, 2)),
        ("Upper", "Sí", 1461, (2, 4, None, 1)),
        ("Lower", "No", None, (3, 4, 1, 1)),
        ("Lower", "Sí", None, (3, None, 1, 1)),
        ("Lower", None, 100, (3, None, 1, 1)),
        ("Lower", None, 2000, (3, 4, 1, 1)),
        ("Facial", "No", None, (4, None, None, 2)),
        (None, "Sí", 100, (None, None, None, 2)),
    ]
    base_history = {
        "fecha_inicio_clinica": format_day(0),
        "fenotipo_al_exitus": "Facial",
    }
    reg = registry(
        len(cases),
        pacientes=assign_patient_ids(
            *(
                {"exitus": died, "fecha_exitus": format_day(death_day)}
                for _, died, death_day, _ in cases
            )
        ),
        datos_clinicos=assign_patient_ids(
            *(base_history | {"fenotipo_al_diagnostico": label} for label, *_ in cases)
        ),
        code_lists=PHENOTYPES,
    )
    fields = "initial_diagnosis final_diagnosis gold_coast_crit_yn diagnosis_complete"
    assert select_rows_by_record(baseline.diagnosis(reg), fields) == [
        case[-1] for case in cases
    ]


def test_diagnosis_form_flags_available_tests_and_samples(registry):
    reg = registry(
        3,
        datos_clinicos=assign_patient_ids(
            {"resultado_estudio_c9": "NS/NC"}, {"resultado_estudio_sod1": ""}
        ),
        fun_res=[
            make_visit("respiratory", 0, 0, fvc_estirado=50),
            make_visit("respiratory", 1, None, fvc_sentado=50),
        ],
        biobank_list=make_sample_list(["1"]),
        biobank_log=[make_tube(2, 0)],
    )
    actual = select_rows_by_record(
        baseline.diagnosis(reg), "fvc_dic respiratory_data genetic_data samples_data"
    )
    assert actual == [(0, 1, 0, 0), (1, 1, 1, 1), (0, 0, 0, 1)]


def test_clinical_form_derives_milestone_dates(registry):
    respiratory_col = "insuficiencia_respiratoria"
    reg = registry(
        3,
        datos_clinicos=assign_patient_ids(
            {
                "fecha_diagnostico_ela": format_day(10),
                "fenotipo_al_diagnostico": "Upper",
            },
            {"fenotipo_al_diagnostico": "Facial"},
        ),
        esc_val_ela=[
            make_visit(
                "scale", 0, 1, lenguaje=1, caminar=2, total=30, **{respiratory_col: 2}
            ),
            make_visit("scale", 0, 2, caminar=1),
            make_visit("scale", 0, 3, lenguaje=0, caminar=0),
            *(
                make_visit("scale", 0, visit_day, **{respiratory_col: score})
                for visit_day, score in [(4, 1), (5, 0), (6, 0), (None, 4)]
            ),
            *(
                make_visit("scale", 1, visit_day, kings=4, **{respiratory_col: score})
                for visit_day, score in [(5, 0), (5, 3)]
            ),
        ],
        fun_res=[
            make_visit(
                "respiratory", 0, 0, fecha_indicacion_vmni=format_day(indication_day)
            )
            for indication_day in (21, 20)
        ],
        datos_antro=[
            make_visit(
                "nutrition",
                0,
                visit_day,
                peso=visit_day,
                fecha_indicacion_peg=format_day(40 - visit_day),
            )
            for visit_day in (9, 10, 11)
        ],
        cohort_book=[
            {"hoja": sheet, "nhc": nhc, "fecha": day(assessment_day)}
            for sheet, nhc, assessment_day in [
                ("ECAS", "0", 0),
                ("ECAS", "1", None),
                ("EQ-5D-5L", "1", 0),
            ]
        ],
        code_lists=PHENOTYPES,
    )
    expected = {
        "speech_loss_date": [day(3), None, None],
        "ambulation_loss_date": [day(2), None, None],
        "niv_22h_date": [day(4), day(5), None],
        "tracheostomy_ind_date": [day(5), None, None],
        "niv_indicated_date": [day(20), None, None],
        "gast_ind_date": [day(29), None, None],
        "weight_at_diagnosis": [10, None, None],
        "clinical_phenotype": [2, None, None],
        "niv_22h": [1, 1, 0],
        **dict.fromkeys(
            ["speech_loss", "ambulation_loss", "tracheostomy_ind", "niv_indicated"],
            [1, 0, 0],
        ),
        **dict.fromkeys(
            ["gast_carrier_ind", "alsfrs_data", "cognitive_data"], [1, 0, 0]
        ),
        **dict.fromkeys(["kings_data", "eq_5d_5l_data"], [0, 1, 0]),
    }
    assert select_rows_by_record(
        baseline.clinical_data(reg), " ".join(expected)
    ) == list(zip(*expected.values()))


def test_treatment_form_keeps_ties_for_first_peg_visit(registry):
    peg_visits = [
        (0, "No", 1),
        (None, "Sí", 2),
        (5, "Sí", 3),
        (5, "Sí", None),
        (6, "Sí", 4),
    ]
    reg = registry(
        3,
        datos_clinicos=assign_patient_ids({"riluzol": "Sí"}, {"riluzol": "No"}),
        esc_val_ela=[
            make_visit("scale", 1, n, insuficiencia_respiratoria=score)
            for n, score in [(6, 1), (7, 0), (8, 4)]
        ],
        fun_res=[
            make_visit("respiratory", 0, 0, portador_vmni="No"),
            make_visit("respiratory", 1, None, portador_vmni="Sí"),
        ],
        datos_antro=[
            *(
                make_visit(
                    "nutrition",
                    0,
                    visit_day,
                    portador_peg=has_peg,
                    fecha_colocacion_peg=format_day(n),
                )
                for visit_day, has_peg, n in peg_visits
            ),
            make_visit("nutrition", 1, None, suplementacion_nutricional_entera="Sí"),
        ],
    )
    fields = "gast_date gast_carrier_dic gast_carrier_type treatment_dic niv_dic tracheostomy tracheostomy_date nut_sup"
    assert select_rows_by_record(baseline.treatment(reg), fields) == [
        (day(3), 1, 0, 1, 0, 0, None, 0),
        (None, 0, None, 1, 0, 0, None, 0),
        (None, 0, None, 0, 1, 1, day(7), 1),
        (None, 0, None, 98, 0, 0, None, 98),
    ]


def test_peg_status_uses_first_nutrition_visit_of_latest_as_of_date(registry):
    reg = registry(
        1,
        esc_val_ela=[
            make_visit("scale", 0, n, cortar_sin_peg=1, cortar_con_peg=2)
            for n in (None, 30, 20, 15, 14, 10, 9)
        ]
        + [make_visit("scale", 0, 12), make_visit("scale", 7, 12, total=5)],
        datos_antro=[
            make_visit(
                "nutrition",
                0,
                visit_day,
                fecha_colocacion_peg=format_day(placement_day),
            )
            for visit_day, placement_day in [
                (10, 5),
                (10, None),
                (12, 15),
                (20, None),
                (20, 5),
                (None, 5),
                (25, 5),
            ]
        ],
    )
    fields = "repeat_instance alsfrs_date alsfrs_gast_use alsfrs_cutting_nopeg alsfrs_cutting_peg"
    assert select_rows(visits.functional_scale(reg).rows, fields) == [
        (1, day(9), 0, 1, None),
        (2, day(10), 1, None, 2),
        (3, day(14), 0, 1, None),
        (4, day(15), 1, None, 2),
        (5, day(20), 0, 1, None),
        (6, day(30), 1, None, 2),
        (7, None, 0, 1, None),
    ]


def test_weight_form_requires_date_and_skips_range_check(registry):
    measurements = [
        (0, 2, 700.25),
        (0, 1, 70),
        (0, 1, 60),
        (0, None, 50),
        (0, 3, "70,5"),
        (9, 1, 80),
    ]
    form = visits.weight(
        registry(
            1,
            datos_antro=[
                make_visit("nutrition", pid, n, peso=weight_kg)
                for pid, n, weight_kg in measurements
            ],
        )
    )
    actual = select_rows(
        form.rows, "repeat_instance weight_current_date weight_current"
    )
    assert actual == [(1, day(1), 70), (2, day(1), 60), (3, day(2), 700.25)]


def test_respiratory_forms_keep_visits_with_at_least_one_relevant_measure(registry):
    blood_gases = {"ph_sangre_arterial": 740, "paco2": 10, "pao2": 250, "hco3": 45}
    reg = registry(
        1,
        fun_res=[
            make_visit("respiratory", 0, None, fvc_estirado_absoluto=900),
            make_visit(
                "respiratory",
                0,
                5,
                fvc_sentado=80,
                fvc_sentado_absoluto=3000,
                fvc_estirado=70.9,
            ),
            make_visit(
                "respiratory",
                0,
                6,
                pim=1,
                pem=2,
                pns=3,
                ct90=4,
                sao2_media=5,
                **blood_gases,
            ),
            make_visit(
                "respiratory", 0, 7, ph_sangre_arterial=74, paco2=9, pao2=251, hco3=46
            ),
        ],
    )
    fvc_rows = [row[3:-2] for row in collect_sorted(visits.vital_capacity(reg).rows)]
    assert fvc_rows == [
        (1, day(5), 80, 3000, 70, None),
        (2, None, None, None, None, 900),
    ]
    advanced_rows = [
        row[3:-2] for row in collect_sorted(visits.advanced_respiratory(reg).rows)
    ]
    assert advanced_rows == [(1, day(6), 1, 2, 3, 4, 5, 7.4, 10, 250, 45)]


def test_questionnaires_are_numbered_by_cohort_id_then_date(registry):
    answers = {
        "movilidad": 1,
        "autocuidado": 2,
        "actividades": 3,
        "dolor_malestar": 4,
        "ansiedad_depresion": 9,
    }
    rows = [
        {"fecha": day(0)},
        {"cohort_id": "B", "fecha": day(1), "eva": 60} | answers,
        {"cohort_id": "A"},
    ]
    rows += [{"cohort_id": "A", "fecha": day(2)}, {"hoja": "ALS-FTD-Q"}]
    form = visits.quality_of_life(
        registry(
            1, cohort_book=[{"hoja": "EQ-5D-5L", "nhc": "0"} | row for row in rows]
        )
    )
    assert [row[3:-2] for row in collect_sorted(form.rows)] == [
        (1, day(2), *[None] * 6),
        (2, None, *[None] * 6),
        (3, day(1), 1, 2, 3, 4, 9, 60),
        (4, day(0), *[None] * 6),
    ]


def test_ecas_rows_join_to_all_behaviour_scores_from_same_session(registry):
    ecas_rows = [
        {
            "fecha": day(1),
            "version_ecas": "B",
            "idioma": "Español",
            "modo": "Escrito",
            "total": "99",
            "total_ec": "0",
        },
        {
            "fecha": day(2),
            "version_ecas": "-",
            "idioma": "Catalán",
            "modo": "Oral",
            "total": "-",
        },
        {"fecha": day(3)},
        {"version_ecas": "A"},
    ]
    behaviour_rows = [
        {"fecha": day(1), "total": "8"},
        {"fecha": day(1)},
        {"fecha": day(2), "cohort_id": "X", "total": "7"},
    ]
    sheets = {"ECAS": ecas_rows, "ALS-FTD-Q": behaviour_rows}
    workbook_rows = [
        {"hoja": sheet, "nhc": "0"} | row
        for sheet, rows in sheets.items()
        for row in rows
    ]
    fields = "repeat_instance nps_cognitive_test___1 ecas_version ecas_language ecas_modality ecas_total_man"
    fields += (
        " nps_cognitive_test___3 nps_cognitive_test___99 nps_cognitive_test_other_score"
    )
    assert select_rows(
        visits.cognitive_assessment(registry(1, cohort_book=workbook_rows)).rows, fields
    ) == [
        (1, 1, 2, 24, 2, 99, 1, 1, 8),
        (2, 1, 2, 24, 2, 99, 1, 0, None),
        (3, 0, None, None, 1, None, 0, 0, None),
        (4, None, None, None, None, None, 0, 0, None),
    ]


def test_samples_from_both_sources_are_coded_and_numbered_together(registry):
    reg = registry(
        2,
        biobank_list=make_sample_list(
            ["1", format_day(5), format_day(1), format_day(0), "Suero", "L1"],
            ["1", None, format_day(2), format_day(0), "Serum", "L2"],
            ["1", "?", None, format_day(3), None, "L3"],
            ["1"],
        ),
        biobank_log=[
            make_tube(1, 5, "T1", "Serum"),
            make_tube(1, 5, "A1", "Suero"),
            make_tube(1, 5) | {"estat_mostra": "NO ARRIBA"},
        ],
        code_lists=codes(list_sample={"Suero": 4}, log_sample={"Serum": 3}),
    )
    fields = "repeat_instance sample_collection_date sample_type biobank_code"
    assert select_rows(laboratory.samples(reg).rows, fields) == [
        (1, day(2), 99, "L2"),
        (2, day(3), 99, "L3"),
        (3, day(5), 3, "T1"),
        (4, day(5), 4, "L1"),
        (5, day(5), 99, "A1"),
        (6, None, 99, None),
    ]
