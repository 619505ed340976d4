"""Tests for duplicate patient merging, scores around treatment and the yearly census, using synthetic patients."""

from datetime import date

import pytest

from formloom.analysis.queries import scores_around_treatment, yearly_registry_census
from formloom.jobs.queries import merge_duplicate_patients
from tests.support import assert_same_rows, collect_sorted, write_snapshot


def test_merges_duplicate_patients_by_field_and_reassigns_visits(spark, tmp_path):
    source_dir = write_snapshot(
        tmp_path / "in",
        pacientes=[
            {
                "pid": "a",
                "nhc": "1",
                "sexo": "Mujer",
                "fecha_nacimiento": "1-1-1950",
                "exitus": "Sí",
            },
            {
                "pid": "b",
                "nhc": "01",
                "cip": "X ",
                "sexo": " ",
                "created_datetime": "2011-01-01 00:00:00",
            },
            {
                "pid": "c",
                "nhc": "2",
                "cip": "X",
                "exitus": "No",
                "created_datetime": "2010-01-01 00:00:00",
            },
            {"pid": "d"},
        ],
        esc_val_ela=[{"pid": pid} for pid in ("a", "c", "c", "unknown", None)],
        datos_antro=[{"pid": "d"}],
    )
    assert collect_sorted(
        merge_duplicate_patients(spark, source_dir, f"{tmp_path}/out")
    ) == [
        ("a", 3, 2, "X", "Mujer", date(1950, 1, 1), True, None, "nhc,exitus", 3, 0, 0),
        ("d", 1, *[None] * 7, 0, 0, 1),
    ]
    pid_map_df, visits_df = (
        spark.read.parquet(f"{tmp_path}/out/merged/{name}")
        for name in ("person_of_pid", "scale")
    )
    assert collect_sorted(pid_map_df) == [
        ("a", "a"),
        ("b", "a"),
        ("c", "a"),
        ("d", "d"),
    ]
    assert collect_sorted(visits_df.select("row_id", "person_pid")) == [
        (1, "a"),
        (2, "a"),
        (3, "a"),
        (4, None),
        (5, None),
    ]


@pytest.mark.parametrize("max_days, undated_match", [(20, True), (19, False)])
def test_matches_scores_before_and_after_treatment_start_within_max_days(
    spark, tmp_path, max_days, undated_match
):
    scores = [
        ("1-1-2020", "44"),
        ("11-1-2020", None),
        ("11-1-2020", "40"),
        ("11-1-2020", "9"),
        ("31-1-2020", "36"),
    ]
    source_dir = write_snapshot(
        tmp_path,
        datos_clinicos=[{"pid": "p", "riluzol": "Sí"}, {"pid": "q", "riluzol": "No"}],
        datos_antro=[
            {"pid": "p", "fecha_visita_datos_antro": day, "portador_peg": has_peg}
            for day, has_peg in [
                ("1-1-2020", "No"),
                ("12-1-2020", "Sí"),
                ("11-1-2020", "Sí"),
                (None, "Sí"),
            ]
        ],
        esc_val_ela=[
            {"pid": "p", "fecha_visita_esc_val_ela": day, "total": total}
            for day, total in [*scores, (None, "20"), (None, "21")]
        ],
    )
    expected_after = (
        (5, date(2020, 1, 31), 36, -4 / 20 * 30.4375) if max_days == 20 else [None] * 4
    )
    expected = [
        (
            "p",
            "riluzole",
            None,
            *((6, None, 20) if undated_match else [None] * 3),
            *[None] * 4,
        ),
        ("p", "tube", date(2020, 1, 11), 3, date(2020, 1, 11), 40, *expected_after),
    ]
    assert_same_rows(
        collect_sorted(
            scores_around_treatment(spark, source_dir, max_days, undated_match)
        ),
        expected,
    )


def test_census_splits_follow_up_days_by_calendar_year(spark, tmp_path):
    dates_by_pid = {
        "dies": ("31-12-2019", "2-1-2021"),
        "lost": ("1-1-2021", "1-1-2030"),
        "never seen": ("5-5-2021", None),
        "dies first": ("1-1-2021", "1-1-2020"),
        "mistyped": ("1-1-2030", None),
    }
    source_dir = write_snapshot(
        tmp_path,
        pacientes=[
            {"pid": pid, "exitus": "Sí", "fecha_exitus": death}
            for pid, (_, death) in dates_by_pid.items()
        ],
        datos_clinicos=[
            {"pid": pid, "fecha_diagnostico_ela": diagnosis}
            for pid, (diagnosis, _) in dates_by_pid.items()
        ],
        esc_val_ela=[
            {"pid": "lost", "fecha_visita_esc_val_ela": day}
            for day in ("10-1-2021", "1-1-2029")
        ],
    )
    expected = [
        (None, 2019, 1, 0, 0, 1, 1 / 365.25, 0.0),
        (None, 2020, 0, 0, 0, 1, 366 / 365.25, 0.0),
        (None, 2021, 2, 1, 2, 0, 13 / 365.25, 100 * 365.25 / 13),
    ]
    assert_same_rows(
        collect_sorted(yearly_registry_census(spark, source_dir)), expected
    )
