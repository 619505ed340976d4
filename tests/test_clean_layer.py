"""Tests for jobs that run on a persisted clean layer. All personal data is synthetic."""

import shutil
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from formloom import cli
from formloom.jobs import queries
from formloom.jobs.clean_layer import CleanLayer
from formloom.jobs.erase import erase_withdrawn, list_files_to_purge
from formloom.storage import Folder
from tests.support import connect_duckdb, collect_sorted, write_snapshot


def load_clean_layer(spark, source_dir, path):
    for load in queries.clinic_database_load, queries.workbook_sources_load:
        load(spark, source_dir, str(path))
    return path


@pytest.fixture(scope="module")
def layer(spark, messy_dir, tmp_path_factory):
    return load_clean_layer(spark, messy_dir, tmp_path_factory.mktemp("layer"))


def test_export_fails_before_writing_when_layer_is_incomplete(
    layer, messy_dir, tmp_path, capsys
):
    layer_copy = shutil.copytree(
        layer, tmp_path / "copy", ignore=shutil.ignore_patterns("scale")
    )
    args = ["export-clean", messy_dir, f"{tmp_path}/out", "--layer", str(layer_copy)]
    assert cli.main(args) == 1 and "has no table scale" in capsys.readouterr().err
    incomplete_table = (
        pq.read_table(layer / "clinic" / "scale")
        .drop_columns("kings")
        .replace_schema_metadata()
    )
    pq.write_table(incomplete_table, layer_copy / "clinic" / "scale")
    assert cli.main(args) == 1 and "scale lacks kings" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


@pytest.fixture
def sources(tmp_path):
    early = date(2020, 1, 1)
    late = date(2021, 1, 1)
    future = date(2030, 1, 1)
    nhc_by_pid = {
        "gone": "1",
        "gone again": "2",
        "signed anew": "3",
        "not yet": "4",
        "no number": None,
    }
    correction_targets = [
        ("pacientes", "gone"),
        ("pacientes", "not yet"),
        ("consents", "09"),
        ("fun_res", "visit of gone"),
    ]
    correction_targets += [("esc_val_ela", "2"), ("esc_val_ela", "9")]
    return write_snapshot(
        tmp_path / "in",
        corrections=[
            {"target_table": table, "target_key": key, "target_column": "typo"}
            for table, key in correction_targets
        ],
        fun_res=[{"id": "visit of gone", "pid": "gone"}],
        pacientes=[
            {"pid": pid, "nhc": nhc, "cip": pid[:4]} for pid, nhc in nhc_by_pid.items()
        ],
        esc_val_ela=[
            {"pid": pid, "fecha_visita_esc_val_ela": "1-1-2015"}
            for pid in [*nhc_by_pid, None]
        ],
        cohort_book=[
            {"hoja": "ECAS", "nhc": nhc} for nhc in [*nhc_by_pid.values(), "9"]
        ],
        consents=[
            {"nhc": "1", "fecha_ci": future, "fecha_retirada_ci": early},
            {"nhc": "3", "fecha_ci": late, "fecha_retirada_ci": early},
            {"nhc": "4", "fecha_retirada_ci": future},
            {"nhc": "9", "fecha_ci": late, "fecha_retirada_ci": late},
            {"fecha_retirada_ci": early},
        ],
    )


def find_files_containing(pid, folder):
    return {
        str(file)
        for file in folder.rglob("part-*.parquet")
        if pid in str(pq.read_table(file).to_pylist())
    }


def test_erased_layer_copy_has_no_files_containing_erased_person(spark, sources):
    report_df = queries.erase_withdrawn_people(spark, sources)
    layer_copy = Path(urlparse(report_df.inputFiles()[0]).path).parents[2]
    assert find_files_containing("not yet", layer_copy) and not find_files_containing(
        "gone", layer_copy
    )


def test_rerun_completes_interrupted_erasure(spark, sources, tmp_path, monkeypatch):
    layer = CleanLayer(
        Folder(spark, str(load_clean_layer(spark, sources, tmp_path / "layer")))
    )
    original_move_in = Folder.move_in

    def fail_on_workbooks(self, staging, name, **options):
        if name == "workbooks":
            raise InterruptedError
        original_move_in(self, staging, name, **options)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_in", fail_on_workbooks)
        cli.main(["erase", layer.folder.path, "--run-date", "2026-01-01"])
    erased_counts = {
        name: row_count
        for name, row_count, *_ in collect_sorted(
            erase_withdrawn(layer, date(2026, 1, 1))
        )
        if row_count
    }
    two_row_counts = dict.fromkeys(
        ["patients", "scale", "visits", "follow_up", "consents"], 2
    )
    assert erased_counts == two_row_counts | {"respiratory": 1, "cognitive_screens": 3}
    assert {
        row[1] for row in collect_sorted(erase_withdrawn(layer, date(2026, 1, 1)))
    } == {0}

    rejected_df = spark.read.parquet(f"{tmp_path}/layer/clinic/_quarantine/corrections")
    assert collect_sorted(rejected_df.select("target_table", "target_key")) == [
        ("esc_val_ela", "9"),
        ("pacientes", "not yet"),
    ]
    residual_files = find_files_containing("gone", tmp_path / "layer")
    assert residual_files and residual_files <= {
        urlparse(file).path for file in list_files_to_purge(layer)
    }

    tables = layer.read()
    retained_pids = [("no number",), ("not yet",), ("signed anew",)]
    assert (
        collect_sorted(tables["patients"].select("pid"))
        == collect_sorted(tables["follow_up"].select("pid"))
        == retained_pids
    )
    assert collect_sorted(tables["scale"].select("pid")) == [*retained_pids, (None,)]
    for name in "cognitive_screens", "consents":
        assert collect_sorted(tables[name].select("nhc")) == [(3,), (4,), (None,)]
