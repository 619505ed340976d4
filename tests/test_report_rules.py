"""Tests for the analyses and reports against hand-written expected rows. All patients are synthetic."""

import pytest

from formloom import RunSettings
from formloom.analysis import queries as analyses
from formloom.jobs.queries import shared_research_extract
from formloom.plans.clinic import SCALE_ITEMS
from formloom.quality import queries as reports
from tests.by_hand import (
    codes,
    day,
    ledger,
    assign_patient_ids,
    make_sample_list,
    make_tube,
    format_day,
    make_visit,
)
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    collect_sorted,
    write_snapshot,
)


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on a snapshot of the given tables and collects the sorted rows."""
    return lambda query, *args, **tables: collect_sorted(
        query(spark, write_snapshot(tmp_path, **tables), *args)
    )


def test_kaplan_meier_table_for_small_cohort(result):
    death_offsets = [30, 31, None, 100, 100, None, -1]
    actual = result(
        analyses.survival_curves,
        pacientes=assign_patient_ids(
            *(
                {"exitus": "Sí", "fecha_exitus": format_day(offset)}
                for offset in death_offsets
            )
        ),
        datos_clinicos=assign_patient_ids(
            *[{"fecha_inicio_clinica": format_day(0)}] * len(death_offsets)
        ),
        datos_antro=[
            make_visit("nutrition", 2, 5),
            make_visit("nutrition", 2, 60),
            make_visit("nutrition", 0, 500),
        ],
    )
    assert_same_rows(
        actual,
        [(None, 0, 5, 1, 0, 0.8), (None, 1, 4, 1, 1, 0.6), (None, 3, 2, 2, 0, 0.0)],
    )


def test_stage_transitions_use_last_entry_per_day(result):
    stages = [(0, 0, 3), (0, 0, 1), (0, 10, 2), (0, 20, None), (0, 40, 1), (0, 41, 2)]
    stages += [(1, 0, 1), (1, 7, 1), (None, 9, 4)]
    actual = result(
        analyses.stage_transitions,
        esc_val_ela=[make_visit("scale", pid, n, kings=k) for pid, n, k in stages],
    )
    assert_same_rows(
        actual,
        [(1, 1, 1, 1, 7.0, 1 / 3), (1, 2, 2, 1, 5.5, 2 / 3), (2, 1, 1, 1, 30.0, 1.0)],
    )


def test_slope_requires_two_distinct_dates_and_includes_same_day_entries(result):
    totals = [
        (0, 0, 48),
        (0, 0, 44),
        (0, 487, 30),
        (0, None, 0),
        (1, 5, 40),
        (1, 5, 30),
    ]
    actual = result(
        analyses.progression_slopes,
        esc_val_ela=[make_visit("scale", pid, n, total=t) for pid, n, t in totals],
    )
    assert_same_rows(actual, [("0", 3, day(0), day(487), 122 / 3, -1.0)])


def test_panel_interpolates_gaps_up_to_one_year_and_never_extrapolates(result):
    totals = [(0, -91, 48), (0, -91, 44), (0, 91, 40), (1, 0, 9)]
    actual = result(
        analyses.quarterly_measure_panel,
        datos_clinicos=assign_patient_ids({"fecha_diagnostico_ela": format_day(0)}, {}),
        esc_val_ela=[make_visit("scale", pid, n, total=t) for pid, n, t in totals],
        fun_res=[
            make_visit("respiratory", 0, n, fvc_sentado=value)
            for n, value in [(-90, 500), (275, 135)]
        ],
        datos_antro=[
            make_visit("nutrition", 0, n, peso=weight)
            for n, weight in [(-93, 80), (273, 70), (400, None)]
        ],
    )
    expected = [
        (-1, 46, None, None),
        (0, 43, 410, None),
        (1, 40, 319, None),
        (2, None, 228, None),
        (3, None, 137, 70),
    ]
    assert actual == [
        ("0", n, day(91 * n), *map(pytest.approx, values)) for n, *values in expected
    ]


def test_only_samples_with_active_consent_are_shareable(result):
    signed = {"fecha_ci": day(0)}
    forms = [
        ("1", signed),
        ("1", signed),
        ("2", signed | {"comparte_con_grupos": "X"}),
        ("3", signed),
        ("4", {}),
    ]
    actual = result(
        analyses.sample_inventory,
        study_ids=ledger(5),
        consents=[
            {"nhc": nhc} | form
            for nhc, form in [*forms, ("3", {"fecha_retirada_ci": day(1)})]
        ],
        datos_clinicos=[{"pid": "4", "fenotipo_al_diagnostico": "Upper"}],
        biobank_log=[
            make_tube(1, 3),
            make_tube(1, None),
            make_tube(2, 9),
            make_tube(3, 5),
            make_tube(4, None),
            make_tube(77, 0),
        ],
        code_lists=codes(phenotype={"Upper": 2}),
    )
    assert actual == [(99, 2, 1, 1, None, None, 0), (99, None, 4, 3, day(3), day(9), 2)]


def test_research_extract_suppresses_quasi_identifiers_in_groups_under_five(
    result, tmp_path
):
    patients = (
        [("1-1-1959", "Lugo")] * 5
        + [("1-1-1950", "Soria")] * 4
        + [("1-1-1955", ""), ("1-1-1960", "Lugo")]
    )
    patients += [("1-1-1950", "Soria")] * 3
    actual = result(
        shared_research_extract,
        f"{tmp_path}/out",
        study_ids=[*ledger(14), {"record_id": "2-1", "pid": "13"}],
        pacientes=assign_patient_ids(
            *(
                {"fecha_nacimiento": dob, "provincia_nacimiento": province}
                for dob, province in patients
            )
        ),
        datos_clinicos=assign_patient_ids(
            *[{"fecha_diagnostico_ela": format_day(10)}] * 14
        ),
        datos_antro=[make_visit("nutrition", i, 3, peso=70) for i in range(14)],
        consents=[{"nhc": str(i), "fecha_ci": day(0)} for i in range(14) if i != 12]
        * 2,
        code_lists=codes(withheld={"1-11": None}),
    )
    quasi_ids = [(98, 1950, "Lugo")] * 5 + [(98, 1950, None)] * 5 + [(None, None, None)]
    assert actual == [
        (f"1-{i:02d}", 1, "nutrition", -7, *values, None, None, 70)
        for i, values in enumerate(quasi_ids)
    ]
    csv_rows = read_csv_rows(tmp_path / "out" / f"{RunSettings().run_name}-research")
    assert [row["record_id"] for row in csv_rows] == [row[0] for row in actual] and len(
        csv_rows[0]
    ) == 10


def test_record_with_any_unverified_row_is_incomplete(result):
    actual = result(
        reports.form_completeness,
        study_ids=[*ledger(3), {"record_id": "odd"}],
        pacientes=assign_patient_ids(
            {"nhc": "0", "exitus": "No"}, {"nhc": "1", "exitus": "No"}, {"nhc": "1"}
        ),
        datos_clinicos=assign_patient_ids(
            {"historia_familiar_motoneurona": "Sí", "fenotipo_al_diagnostico": "ELA"}
        ),
        code_lists=codes(withheld={"1-02": None}, phenotype={"ELA": 1}),
    )
    assert actual == [
        ("demographics", 1, 2, 1, 1),
        ("demographics", None, 1, 0, 1),
        ("diagnosis", 1, 2, 1, 1),
        ("diagnosis", None, 1, 1, 0),
        ("status", 1, 2, 1, 1),
        ("status", None, 1, 1, 0),
    ]


def test_follow_up_is_overdue_from_day_183(result):
    actual = result(
        reports.overdue_follow_up,
        RunSettings(run_date=day(200)),
        study_ids=ledger(5),
        pacientes=[{"pid": "3", "nhc": "3", "exitus": "Sí"}],
        consents=[{"nhc": "4"}, {"nhc": "4", "fecha_perdida_seguimiento": day(0)}],
        datos_antro=[
            make_visit("nutrition", pid, offset)
            for pid, offset in [(0, 18), (1, 17), (1, 201)]
        ],
    )
    assert actual == [("1-01", "1", day(17), 183), ("1-02", "2", None, None)]


def test_reports_each_chronology_violation_and_allows_equal_dates(result):
    actual = result(
        reports.chronology_violations,
        pacientes=assign_patient_ids(
            *(
                {"fecha_nacimiento": format_day(a), "fecha_exitus": format_day(b)}
                for a, b in [(10, 4), (0, 0)]
            )
        ),
        datos_clinicos=assign_patient_ids(
            *(
                {
                    "fecha_inicio_clinica": format_day(a),
                    "fecha_diagnostico_ela": format_day(b),
                }
                for a, b in [(9, 7), (0, 0)]
            )
        ),
        esc_val_ela=[
            make_visit("scale", pid, offset)
            for pid, offset in [(0, 5), (0, 20), (1, 0)]
        ],
    )
    assert actual == [
        ("0", "death_before_diagnosis", day(4), day(7), 3),
        ("0", "death_before_visit", day(4), day(20), 16),
        ("0", "diagnosis_before_onset", day(7), day(9), 2),
        ("0", "onset_before_birth", day(9), day(10), 1),
        ("0", "visit_before_onset", day(5), day(9), 4),
    ]


def test_distinguishes_same_day_duplicates_from_conflicts(result):
    entries = [make_visit("scale", 0, 1, cama=score) for score in ("3", "3.0")]
    entries += [make_visit("scale", 0, 2, total=total) for total in (30, 35, None, 30)]
    entries += [
        make_visit("scale", 0, 3),
        *[make_visit("scale", None, 1), make_visit("scale", 0, None)] * 2,
    ]
    actual = result(reports.same_day_visit_conflicts, esc_val_ela=entries)
    assert actual == [
        ("0", day(1), 2, 1, None, None, 1, 2),
        ("0", day(2), 4, 3, 30, 35, 3, 6),
    ]


def test_label_is_mapped_on_exact_match_even_with_null_code(result):
    actual = result(
        reports.unmapped_labels,
        pacientes=assign_patient_ids(
            *({"sexo": label} for label in ("Mujer", "Mujer ", "Mujer ", "", "Other"))
        ),
        datos_clinicos=assign_patient_ids(
            {
                "fenotipo_al_diagnostico": "Otro",
                "fenotipo_al_diagnostico_otro": "né",
                "fenotipo_al_exitus": "Rare",
            }
        ),
        biobank_log=[make_tube(1, 0, material="Mujer")],
        code_lists=codes(sex={"Mujer": 2, "Other": None}),
    )
    assert actual == [
        ("log_sample", "Mujer", 1),
        ("phenotype", "Rare", 1),
        ("phenotype_other", "NÉ", 1),
        ("sex", "Mujer ", 2),
    ]


def test_counts_orphan_rows_per_source_and_patient(result):
    actual = result(
        reports.orphan_rows,
        pacientes=[{"pid": "a"}],
        datos_clinicos=[{"pid": "a"}, {"pid": "A"}],
        esc_val_ela=[
            make_visit("scale", pid, offset)
            for pid, offset in [("a", 1), ("b", 4), ("b", 2), ("b", None), (None, 7)]
        ],
    )
    assert actual == [
        ("clinical", "A", 1, None, None),
        ("scale", "b", 3, day(2), day(4)),
        ("scale", None, 1, day(7), day(7)),
    ]


def test_reports_each_consent_conflict_type(result):
    signed = {"fecha_ci": day(5)}
    forms_by_nhc = {
        "0": [signed, signed, {"consiente_contacto": "X"}],
        "1": [signed, signed | {"interesado_ensayos": "X"}],
        "2": [signed | {"fecha_retirada_ci": day(4)}],
        "3": [signed | {"fecha_retirada_ci": day(5)}, signed],
        "4": [{}],
    }
    actual = result(
        reports.consent_conflicts,
        consents=[
            {"nhc": nhc} | form for nhc, forms in forms_by_nhc.items() for form in forms
        ],
    )
    assert actual == [
        (1, 2, True, False, False, False),
        (2, 1, False, True, False, False),
        (3, 2, False, False, True, False),
        (4, 1, False, False, False, True),
    ]


def test_reports_total_mismatches_only_for_complete_entries(result):
    items = dict.fromkeys(SCALE_ITEMS, 3)
    entries = [
        make_visit("scale", 0, 0, total=total, **items) for total in (36, 39, 360, None)
    ]
    actual = result(
        reports.scale_total_mismatches,
        esc_val_ela=[*entries, make_visit("scale", 0, 0, total=39, cama=3)],
    )
    assert actual == [(2, "0", day(0), 39, 36), (3, "0", day(0), 360, 36)]


def test_duplicate_sample_codes_flag_conflicting_donors(result):
    actual = result(
        reports.repeated_sample_codes,
        biobank_list=make_sample_list(
            *(
                ["1", None, None, None, None, code]
                for code in ("A", "B", "C", None, None)
            )
        ),
        biobank_log=[
            make_tube(1, 0, "A"),
            make_tube(None, 0, "A"),
            make_tube(2, 0, "B"),
        ],
    )
    assert actual == [("A", 3, False), ("B", 2, True)]
