"""Test the output that jobs write to disk, including after interruptions and reruns. All patient data is synthetic."""

import json
import logging
from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from formloom import Registry, RunSettings, cli
from formloom.errors import CheckFailed, RegistryError, SourceSchemaError
from formloom.forms import baseline, visits
from formloom.forms.files import write_sorted_import_file
from formloom.forms.queries import form_kings_stage
from formloom.jobs import export, queries
from formloom.jobs.delta import StoredForm
from formloom.jobs.ledger import LedgerStore
from formloom.plans.clinic import SCALE_ITEMS
from tests.support import read_csv_rows, collect_sorted, write_snapshot

CONSENT_DATE = date(2020, 5, 1)


def make_scale_entry(pid, visit_date, score):
    return {
        "pid": pid,
        "fecha_visita_esc_val_ela": visit_date,
        "kings": "2",
    } | dict.fromkeys(SCALE_ITEMS, score)


def make_correction(table, key, column, value=None):
    return {
        "target_table": table,
        "target_key": key,
        "target_column": column,
        "new_value": value,
    }


def make_tables():
    return {
        "pacientes": [
            {"pid": "listed", "nhc": "1", "exitus": "No"},
            {
                "pid": "late",
                "nhc": "2",
                "cip": "C2",
                "created_datetime": "2021-01-01 00:00:00",
            },
            {
                "pid": "died",
                "nhc": "003",
                "exitus": "No",
                "created_datetime": "2019-01-01 00:00:00",
            },
            {"pid": "other disease", "nhc": "4", "exitus": "Sí"},
        ],
        "datos_clinicos": [
            {"pid": "listed", "riluzol": "Sí", "estudio_genetico_otro": "FUS POSITIVO"},
            {
                "pid": "died",
                "fenotipo_al_diagnostico": "ELA Bulbar",
                "estudio_genetico_otro": "TARDBP NORMAL@ATXN2 22/31",
            },
            {
                "pid": "other disease",
                "fenotipo_al_diagnostico": "Otro",
                "fenotipo_al_diagnostico_otro": "KENNEDY",
            },
        ],
        "esc_val_ela": [
            make_scale_entry("listed", "1/6/2020", "3"),
            make_scale_entry("listed", "01-02-2020", "4"),
        ],
        "datos_antro": [
            {
                "pid": "listed",
                "fecha_visita_datos_antro": "1-5-20",
                "fecha_colocacion_peg": "20-5-20",
            }
        ],
        "consents": [
            {"nhc": "2.0", "fecha_ci": CONSENT_DATE},
            {"nhc": "9", "fecha_ci": CONSENT_DATE},
            {"nhc": "8"},
        ],
        "study_ids": [{"record_id": "730-9", "nhc": "1", "pid": "listed"}],
        "corrections": [
            make_correction("pacientes", "died", "fecha_exitus", "2024-07-09")
        ],
        "code_lists": [{"list_name": "withheld", "label_text": "730-9"}],
    }


def write_snapshot_with_rows(path, **extra_rows):
    tables = make_tables()
    return write_snapshot(
        path,
        **tables
        | {name: tables.get(name, []) + rows for name, rows in extra_rows.items()},
    )


def read_csv_columns(directory, *columns):
    return [
        tuple(row[column] for column in columns) for row in read_csv_rows(directory)
    ]


def test_cli_export_succeeds_after_interrupted_run(spark, tmp_path, monkeypatch):
    args = [
        "export",
        write_snapshot_with_rows(tmp_path / "in"),
        f"{tmp_path}/out",
        "--ledger",
        f"{tmp_path}/ledger",
    ]
    args += [
        "--site",
        "55",
        "--run-date",
        "2026-03-04",
        "--mode",
        "test",
        "--strict",
        "--system-prefix",
        "edc_",
    ]
    run_dir = tmp_path / "out" / "20260304-test"
    original_write_form = export.write_form

    def interrupt_on_samples(form, directory, name, prefix):
        if name == "samples":
            raise InterruptedError
        original_write_form(form, directory, name, prefix)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(export, "write_form", interrupt_on_samples)
        cli.main(args)
    assert not run_dir.exists() and not (tmp_path / "ledger").exists()

    assert cli.main(args) == 0
    assert (
        len([path for path in run_dir.iterdir() if not path.name.startswith("_")]) == 13
    )
    expected_ids = [
        ("55-10", "3", "died"),
        ("55-11", "2", "late"),
        ("55-12", "9", ""),
        ("730-9", "1", "listed"),
    ]
    assert (
        read_csv_columns(run_dir / "patient_ids", "record_id", "nhc", "pid")
        == expected_ids
    )
    assert (
        read_csv_columns(
            tmp_path / "ledger" / "ledger-000001", "record_id", "nhc", "pid"
        )
        == expected_ids
    )
    manifest = json.loads((run_dir / "_run" / "manifest.json").read_text())
    assert (
        manifest["ledger_copy"],
        manifest["settings"]["site"],
        manifest["outputs_with_quarantine"],
    ) == (1, 55, [])
    baseline_columns = (
        "record_id",
        "edc_event_name",
        "status",
        "death_date",
        "ci",
        "nhc",
        "status_update",
    )
    assert read_csv_columns(run_dir / "baseline", *baseline_columns) == [
        ("55-10", "basic_arm_1", "0", "2024-07-09", "", "", "2026-03-04"),
        ("55-11", "basic_arm_1", "1", "", "1", "C2", "2026-03-04"),
        ("55-12", "basic_arm_1", "1", "", "1", "", "2026-03-04"),
    ]
    scale_columns = (
        "alsfrs_date",
        "alsfrs_total_man",
        "alsfrs_cutting_nopeg",
        "alsfrs_cutting_peg",
    )
    assert read_csv_columns(
        run_dir / "functional_scale", "edc_repeat_instance", *scale_columns
    ) == [
        ("1", "2020-02-01", "48", "4", ""),
        ("2", "2020-06-01", "36", "", "3"),
    ]
    assert read_csv_columns(
        run_dir / "genetic_study", "analy_seq", "analy_gene_triplepcr___ar"
    ) == [("6", "0"), ("1", "")]
    variations = read_csv_columns(
        run_dir / "genetic_variations", "record_id", "gen_gene", "gen_alle2_cnv_n"
    )
    assert variations == [("55-10", "HGNC:10555", "31")]
    assert [
        file.read_text()[:25] for file in (run_dir / "drug_treatment").glob("*.csv")
    ] == ["record_id,edc_event_name,"]
    assert read_csv_rows(run_dir / "drug_treatment") == []


def test_strict_export_writes_no_forms_when_visit_matches_multiple_records(
    spark, tmp_path, capsys
):
    source_dir = write_snapshot_with_rows(
        tmp_path / "in", study_ids=[{"record_id": "730-2", "pid": "listed"}]
    )
    assert cli.main(["export", source_dir, f"{tmp_path}/out", "--strict"]) == 1
    assert "several study records" in capsys.readouterr().err
    assert not list((tmp_path / "out").rglob("*.csv"))


def test_entries_matching_multiple_records_are_logged_and_quarantined(
    spark, tmp_path, caplog
):
    source_dir = write_snapshot_with_rows(
        tmp_path, study_ids=[{"record_id": "730-2", "pid": "listed"}]
    )
    with caplog.at_level(logging.WARNING):
        form = visits.kings_stage(Registry(spark, source_dir))
    assert "2 entries of kings_scale belong to several study records" in caplog.text
    assert collect_sorted(form.rows) == []
    quarantined_df = form.disputed.select(
        "row_id", "pid", "claims", "first_claimant", "last_claimant"
    )
    assert collect_sorted(quarantined_df) == [
        (row_id, "listed", 2, "730-2", "730-9") for row_id in (1, 2)
    ]


@pytest.mark.parametrize(
    "job, more_rows",
    [
        (queries.allocate_study_ids, {"study_ids": [{"record_id": "TEST_1"}]}),
        (queries.apply_corrections, {"corrections": [make_correction("x", "y", "z")]}),
    ],
)
def test_strict_jobs_publish_nothing_after_failed_check(
    spark, tmp_path, job, more_rows
):
    with pytest.raises(CheckFailed):
        job(
            spark,
            write_snapshot_with_rows(tmp_path / "in", **more_rows),
            f"{tmp_path}/out",
            RunSettings(strict=True),
        )
    assert not list(tmp_path.glob("out/[!_]*"))


def test_clinic_database_load_is_idempotent(spark, tmp_path):
    unmatched_correction = make_correction("pacientes", "nobody", "nhc")
    source_dir = write_snapshot_with_rows(
        tmp_path / "in", corrections=[unmatched_correction]
    )
    first_result = collect_sorted(
        queries.clinic_database_load(spark, source_dir, f"{tmp_path}/out")
    )
    assert (
        collect_sorted(
            queries.clinic_database_load(spark, source_dir, f"{tmp_path}/out")
        )
        == first_result
    )

    def read_output(name):
        return spark.read.parquet(f"{tmp_path}/out/clinic/{name}")

    assert collect_sorted(read_output("scale")) == collect_sorted(
        Registry(spark, source_dir).scale_visits
    )
    assert collect_sorted(read_output("follow_up")) == [("listed", date(2020, 6, 1))]
    assert collect_sorted(
        read_output("_quarantine/corrections").select("target_key", "outcome")
    ) == [("nobody", "unknown_key")]


def test_unparseable_log_dates_are_counted_without_failing_the_job(
    spark, tmp_path, caplog
):
    log_rows = [
        {"file_name": "f", "estat_mostra": "OK", "codi_mostra": code}
        for code in ("T1", "T2")
    ]
    log_rows[0] |= {"data_obtencio": "soon", "data_entrada_bb": "45000"}
    source_dir = write_snapshot(tmp_path, biobank_log=log_rows)
    with caplog.at_level(logging.WARNING):
        summary_df = queries.workbook_sources_load(
            spark, source_dir, None, RunSettings(strict=True)
        )
    assert "2 dates in the laboratory logs could not be read" in caplog.text
    assert ("biobank_log", 2, 0, 2, 0) in collect_sorted(summary_df)


def test_record_ids_are_stable_across_runs(spark, folder, tmp_path):
    store = LedgerStore(folder / "ledger")
    first_records = collect_sorted(
        store.extend(
            Registry(spark, write_snapshot_with_rows(tmp_path / "first"))
        ).records
    )
    later_snapshot = write_snapshot_with_rows(
        tmp_path / "later",
        pacientes=[
            {"pid": "found", "nhc": "9"},
            {"pid": "oldest", "nhc": "5", "created_datetime": "2001-01-01 00:00:00"},
        ],
        consents=[{"nhc": "5", "fecha_ci": CONSENT_DATE}],
    )
    second_records = collect_sorted(
        store.extend(Registry(spark, later_snapshot)).records
    )
    assert (
        set(second_records) - set(first_records) == {("4100-13", 5, None, "oldest")}
        and len(second_records) == len(first_records) + 1
    )
    assert ("4100-12", 9, None, None) in second_records
    assert (
        collect_sorted(store.extend(Registry(spark, later_snapshot)).records)
        == second_records
        == collect_sorted(store.read(3))
    )
    with pytest.raises(RegistryError, match="another run"):
        store.store(store.read(1), 3)


def test_externally_assigned_ids_are_merged_into_stored_ledger(spark, folder, tmp_path):
    store = LedgerStore(folder / "ledger")
    first_records = collect_sorted(
        store.extend(
            Registry(spark, write_snapshot_with_rows(tmp_path / "first"))
        ).records
    )
    later_snapshot = write_snapshot_with_rows(
        tmp_path / "later",
        study_ids=[
            {"record_id": "730-13", "nhc": "5"},
            {"record_id": "4100-12", "nhc": "77"},
        ],
        consents=[{"nhc": nhc, "fecha_ci": CONSENT_DATE} for nhc in ("5", "6")],
    )
    with pytest.raises(CheckFailed, match="1 record ids name one person"):
        store.extend(Registry(spark, later_snapshot, RunSettings(strict=True)))
    second_records = collect_sorted(
        store.extend(Registry(spark, later_snapshot)).records
    )
    assert set(second_records) - set(first_records) == {
        ("730-13", 5, None, None),
        ("4100-14", 6, None, None),
    }
    assert len(second_records) == len(first_records) + 2


def write_snapshot_without_column(path, table, column):
    parquet_path = f"{write_snapshot_with_rows(path)}/{table}.parquet"
    pq.write_table(pq.read_table(parquet_path).drop_columns(column), parquet_path)
    return str(path)


@pytest.mark.parametrize(
    "job, table, column",
    [
        (queries.allocate_study_ids, "study_ids", "nhc"),
        (queries.apply_corrections, "corrections", "new_value"),
        (form_kings_stage, "esc_val_ela", "kings"),
    ],
)
def test_jobs_publish_nothing_when_source_column_is_missing(
    spark, tmp_path, job, table, column
):
    with pytest.raises(SourceSchemaError, match=f"{table}.{column}"):
        job(
            spark,
            write_snapshot_without_column(tmp_path / "in", table, column),
            f"{tmp_path}/out",
        )
    assert not list(tmp_path.glob("out/[!_]*"))


def test_error_message_names_missing_table(spark, tmp_path, capsys):
    assert cli.main(["query", "clean_consents", str(tmp_path)]) == 1
    assert "consents has not been landed" in capsys.readouterr().err


def test_missing_column_is_not_exported_as_a_change(spark, tmp_path):
    source_dir = write_snapshot_without_column(
        tmp_path / "in", "fun_res", "fvc_sentado"
    )
    assert (
        cli.main(
            [
                "delta",
                source_dir,
                f"{tmp_path}/out",
                "--form",
                "vital_capacity",
                "--ledger",
                f"{tmp_path}/l",
            ]
        )
        == 1
    )
    assert not (tmp_path / "out").exists()


def test_delta_contains_only_inserted_and_updated_rows(spark, folder, tmp_path):
    def merge_rows(form_update, *rows):
        schema = "record_id STRING, repeat_instance INT, score INT, form_update INT"
        changes_df = stored_form.merge(
            spark.createDataFrame([(*row, form_update) for row in rows], schema)
        )
        return [
            kind
            for *_, kind in collect_sorted(
                changes_df.select("record_id", "repeat_instance", "change_kind")
            )
        ]

    stored_form = StoredForm(folder)
    second_batch = [("1-1", 1, None), ("1-1", 2, 5), ("1-1", 3, 6)]
    assert (
        merge_rows(1, ("1-1", 1, None), ("1-1", 2, None), ("1-2", 1, 4))
        == ["inserted"] * 3
    )
    assert merge_rows(2, *second_batch) == [
        "unchanged",
        "updated",
        "inserted",
        "vanished",
    ]
    assert read_csv_columns(tmp_path / "delta-000001", "repeat_instance", "score") == [
        ("2", "5"),
        ("3", "6"),
    ]
    rows_before = collect_sorted(stored_form.table.read())
    assert merge_rows(3, *second_batch) == ["unchanged"] * 3 + ["vanished"]
    assert (
        read_csv_rows(tmp_path / "delta-000002") == []
        and collect_sorted(stored_form.table.read()) == rows_before
    )


def test_cli_delta_exports_changed_rows(spark, tmp_path):
    new_entries = [
        make_scale_entry("listed", "1-3-2020", "4"),
        make_scale_entry("late", "1-3-2020", "4"),
    ]
    for source_dir in write_snapshot_with_rows(
        tmp_path / "first"
    ), write_snapshot_with_rows(tmp_path / "later", esc_val_ela=new_entries):
        args = [
            source_dir,
            f"{tmp_path}/out",
            "--form",
            "kings_stage",
            "--ledger",
            f"{tmp_path}/ledger",
        ]
        assert cli.main(["delta", *args]) == 0
    delta_rows = read_csv_columns(
        tmp_path / "out" / "kings_stage" / "delta-000001",
        "record_id",
        "repeat_instance",
        "kings_date",
    )
    assert delta_rows == [("730-9", "2", "2020-03-01"), ("730-9", "3", "2020-06-01")]


def test_cli_lists_and_runs_queries_by_name(spark, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "eligible_patients" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "query",
                "eligible_patients",
                write_snapshot_with_rows(tmp_path / "in"),
                "--csv",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert sorted(read_csv_columns(tmp_path / "out", "nhc", "deceased")) == [
        ("2", "FALSE"),
        ("3", "TRUE"),
        ("9", "FALSE"),
    ]
    assert (
        cli.main(["query", "eligible_patients", f"{tmp_path}/in", "--rows", "2"]) == 0
    )
    assert "2 of 3 rows shown" in capsys.readouterr().out


def test_record_with_duplicate_source_rows_does_not_skew_joins_or_writes(
    spark, folder, tmp_path
):
    study_ids = [{"record_id": f"1-{i}", "nhc": str(i)} for i in range(2000)]
    consents = [{"nhc": "900", "fecha_ci": CONSENT_DATE}] * 15
    registrations = [{"pid": str(i), "nhc": "900"} for i in range(12)]
    registry = Registry(
        spark,
        write_snapshot(
            tmp_path, study_ids=study_ids, consents=consents, pacientes=registrations
        ),
    )
    form = baseline.baseline(registry)
    write_sorted_import_file(form.rows, folder / "out")

    join_row_counts = [
        pq.read_metadata(urlparse(file).path).num_rows
        for file in form.rows.inputFiles()
    ]
    csv_files = sorted((tmp_path / "out").glob("*.csv"))
    ids_per_file = [
        [line.partition(b",")[0] for line in file.read_bytes().splitlines()[1:]]
        for file in csv_files
    ]
    expected_ids = [
        b"1-%d" % i
        for i in range(2000)
        for _ in range(15**3 * 12**2 if i == 900 else 1)
    ]
    assert [
        record_id for file_ids in ids_per_file for record_id in file_ids
    ] == expected_ids
    assert max(*join_row_counts, *map(len, ids_per_file)) <= 2 * len(expected_ids) / 8
