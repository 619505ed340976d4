"""Tests for the data quality reports reviewed before an export is released. All patients and notes are synthetic."""

from datetime import date

from formloom.forms.visits import VISIT_RULES
from formloom.quality import queries
from tests.support import query_duckdb, collect_sorted, write_snapshot


def test_export_row_counts_reconcile_with_forms(spark, messy_dir):
    form_counts = collect_sorted(queries.visit_export_accounting(spark, messy_dir))
    assert [name for name, *_ in form_counts] == sorted(VISIT_RULES)
    for name, source_count, *excluded_counts, exported_count in form_counts:
        assert sum(excluded_counts) + exported_count == source_count
        assert query_duckdb(messy_dir, f"SELECT count(*) FROM {{form_{name}}}") == [
            (exported_count,)
        ]


def test_reports_each_stale_ledger_link_type(spark, tmp_path):
    patients = [
        {"pid": "undated", "nhc": "1"},
        {
            "pid": "with date",
            "nhc": "001",
            "cip": " C1 ",
            "created_datetime": "2020-01-01 00:00:00",
        },
        {"pid": "no number"},
    ]
    ledger = [
        {"record_id": "1-1", "nhc": "1", "pid": "with date", "cip": "C1"},
        {"record_id": "1-2", "nhc": "1"},
        {"record_id": "1-3", "nhc": "1", "pid": "gone"},
        {"record_id": "1-4", "nhc": "2", "pid": "undated"},
        {"record_id": "1-5", "pid": "with date", "cip": "C2"},
        {"record_id": "1-6"},
    ]
    stale_df = queries.stale_ledger_links(
        spark, write_snapshot(tmp_path, pacientes=patients, study_ids=ledger)
    )
    assert collect_sorted(stale_df.select("record_id", "finding", "suggested_pid")) == [
        ("1-2", "unlinked", "with date"),
        ("1-3", "unknown_patient", "with date"),
        ("1-4", "other_number", None),
        ("1-5", "other_card", None),
        ("1-6", "unlinked", None),
    ]


def test_withdrawal_applies_from_next_day_until_new_consent(spark, tmp_path):
    withdrawal_date = date(2020, 5, 1)
    next_day = date(2020, 5, 2)
    source_dir = write_snapshot(
        tmp_path,
        pacientes=[
            {"pid": "a", "nhc": "1"},
            {"pid": "a again", "nhc": "1"},
            {"pid": "b", "nhc": "2"},
            {"pid": "c"},
        ],
        consents=[
            {"nhc": nhc, "fecha_retirada_ci": withdrawal_date}
            for nhc in ("1", "1", "2", None)
        ]
        + [{"nhc": "2", "fecha_ci": next_day}],
        datos_antro=[
            {"pid": pid, "fecha_visita_datos_antro": visit_date}
            for pid in ("a", "a again", "b", "c", None)
            for visit_date in ("1-5-2020", "2-5-2020", None)
        ],
    )
    assert collect_sorted(queries.data_after_withdrawal(spark, source_dir)) == [
        (1, "nutrition", withdrawal_date, 2, next_day, next_day)
    ]


def test_reports_gene_notes_without_parsed_result(spark, tmp_path):
    notes = ["FUS POSITIVO", "FUS", "tbk1 positivo", " ", None]
    histories = [
        {"pid": str(i), "estudio_genetico_otro": note} for i, note in enumerate(notes)
    ]
    unparsed_df = queries.unread_gene_notes(
        spark, write_snapshot(tmp_path, datos_clinicos=histories)
    )
    assert collect_sorted(unparsed_df) == [
        ("1", "FUS", True, False),
        ("2", "tbk1 positivo", False, True),
    ]
