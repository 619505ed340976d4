"""Streaming tests. Each stream gets out-of-order rows over two runs and replays a batch to simulate a pre-commit crash."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from formloom import Registry, cli
from formloom.sources.snapshot import Snapshot
from formloom.streaming.corrections import CorrectedTable
from formloom.streaming.intake import ScaleIntake
from formloom.streaming.runtime import read_landing_stream
from formloom.streaming.study_ids import StreamingLedger
from formloom.streaming.summaries import FollowUp, MonthlyEntries, VentilationState
from tests.support import (
    assert_matches_sql,
    query_duckdb,
    sort_rows,
    collect_sorted,
    source_table,
)


def delete_first_commit(job):
    commits = list(Path(job.folder.path).glob("checkpoint/commits/*0*"))
    assert commits
    for commit in commits:
        commit.unlink()


class Inbox:
    def __init__(self, spark, path: Path, source_dir: str):
        self.spark = spark
        self.path = path
        self.source_dir = source_dir

    def deliver(self, table, rows):
        table_dir = self.path / table
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            source_table(table, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
        return read_landing_stream(self.spark, str(table_dir), table, files_per_batch=1)

    def third(self, table, split_index):
        rows = pq.read_table(f"{self.source_dir}/{table}.parquet").to_pylist()
        return self.deliver(
            table, random.Random(7).sample(rows, len(rows))[split_index::3]
        )

    def run_interrupted(self, job, start_query, *tables, in_between=lambda: None):
        start_query(*(self.third(table, 0) for table in tables)).awaitTermination()
        in_between()
        delete_first_commit(job)
        for split_index in (1, 2):
            streams = [self.third(table, split_index) for table in tables]
        start_query(*streams).awaitTermination()


@pytest.fixture
def inbox(spark, tmp_path, messy_dir):
    return Inbox(spark, tmp_path / "inbox", messy_dir)


def test_intake_writes_each_entry_exactly_once(spark, folder, inbox, messy_dir):
    job = ScaleIntake(folder / "job")
    patients_df = Snapshot(spark, messy_dir).read("pacientes")
    inbox.run_interrupted(
        job, lambda entries_df: job.start(entries_df, patients_df), "esc_val_ela"
    )
    assert_matches_sql(
        job.accepted().union(job.quarantine()).drop("outcome"),
        "clean_scale_visits",
        messy_dir,
    )
    assert collect_sorted(job.accepted().select("outcome").distinct()) == [
        ("accepted",)
    ]


def test_intake_quarantines_with_first_validation_failure(spark, folder, inbox):
    dated_entry = {"pid": "p", "fecha_visita_esc_val_ela": "1-1-2020"}
    entries = [
        {},
        dated_entry | {"pid": "q"},
        {"pid": "p"},
        dated_entry | {"lenguaje": "7"},
        dated_entry | {"kings": "0"},
    ]
    job = ScaleIntake(folder / "job")
    job.start(
        inbox.deliver("esc_val_ela", entries), spark.sql("SELECT 'p' AS pid")
    ).awaitTermination()
    reasons = ["unknown_patient", "unknown_patient", "no_date", "no_scores"]
    assert collect_sorted(job.quarantine().select("row_id", "outcome")) == list(
        enumerate(reasons, 1)
    )
    assert collect_sorted(job.accepted().select("row_id")) == [(5,)]


def test_follow_up_deduplicates_visit_dates_across_sources_and_batches(folder, inbox):
    job = FollowUp(folder / "job")
    tables = ("esc_val_ela", "fun_res", "datos_antro")

    def run(*days_by_table):
        streams = {
            table: inbox.deliver(
                table, [{"pid": "p", f"fecha_visita_{table}": day} for day in days]
            )
            for table, days in zip(tables, days_by_table)
        }
        job.start(streams).awaitTermination()
        return [
            (str(first), str(last), day_count)
            for _, first, last, day_count in collect_sorted(job.table.read())
        ]

    assert run(["2-2-2020", "x"], ["02/02/20"], ["3-2-2020"]) == [
        ("2020-02-02", "2020-02-03", 2)
    ]
    delete_first_commit(job)
    assert run(["3.2.2020"], ["1-1-2001"], []) == [("2001-01-01", "2020-02-03", 3)]


def test_ventilation_state_matches_batch_result(folder, inbox):
    job = VentilationState(folder / "job")
    inbox.run_interrupted(job, job.start, "esc_val_ela")
    sql = "SELECT s.*, lasting_invasive_date FROM {last_breathing_state} s JOIN {disease_milestones} USING (pid)"
    assert collect_sorted(job.table.read()) == query_duckdb(inbox.source_dir, sql)


def test_invasive_date_is_cleared_by_patient_recovery_but_not_by_late_data(
    folder, inbox
):
    job = VentilationState(folder / "job")
    for row_id, (day, state) in enumerate(
        [("5-1-2020", "0"), ("1-1-2020", "3"), ("9-1-2020", "2")]
    ):
        entry = {
            "row_id": row_id,
            "pid": "p",
            "fecha_visita_esc_val_ela": day,
            "insuficiencia_respiratoria": state,
        }
        job.start(inbox.deliver("esc_val_ela", [entry])).awaitTermination()
    changes_df = job.table.changes.read_batches([0, 1, 2]).selectExpr(
        "batch_id", "day(lasting_invasive_date)"
    )
    assert collect_sorted(changes_df) == [(0, 5), (1, 5), (2, None)]


def test_monthly_counts_include_late_data(folder, inbox):
    job = MonthlyEntries(folder / "job")

    def run(*entries):
        rows = [
            {"fecha_visita_esc_val_ela": day, "created_datetime": created_at}
            for day, created_at in entries
        ]
        job.start(inbox.deliver("esc_val_ela", rows)).awaitTermination()
        return [
            (str(month), *counts) for month, *counts in collect_sorted(job.table.read())
        ]

    on_time = ("1-1-2020", "2020-01-31 23:59:59")
    assert run(on_time, ("5-6-2024", None), ("x", None)) == [
        ("2020-01-01", 1, 0, 30),
        ("2024-06-01", 1, 0, None),
    ]
    delete_first_commit(job)
    assert run(on_time, ("1-1-2020", "2020-02-01 00:00:00")) == [
        ("2020-01-01", 3, 1, 31),
        ("2024-06-01", 1, 0, None),
    ]


@pytest.mark.parametrize(
    "table, twin",
    [("fun_res", "corrected_respiratory"), ("pacientes", "corrected_patients")],
)
def test_out_of_order_corrections_match_batch_result(
    spark, folder, inbox, messy_dir, table, twin
):
    job = CorrectedTable(folder / "job", table)
    raw_df = Snapshot(spark, messy_dir).read(table)
    inbox.run_interrupted(
        job, lambda corrections_df: job.start(corrections_df, raw_df), "corrections"
    )
    assert_matches_sql(job.read(), twin, messy_dir)
    sql = f"SELECT row_id, outcome FROM {{audit_corrections}} WHERE target_table = '{table}' AND winner_id IS NULL"
    assert collect_sorted(
        job.quarantine.read().select("row_id", "outcome")
    ) == query_duckdb(messy_dir, sql)


def test_study_ids_are_contiguous_and_stable(spark, folder, inbox, messy_dir):
    job = StreamingLedger(folder / "job", site=55)
    ledger_df = Registry(spark, messy_dir).ledger
    initial_records = []
    inbox.run_interrupted(
        job,
        lambda consents_df: job.start(consents_df, ledger_df),
        "consents",
        in_between=lambda: initial_records.extend(collect_sorted(job.new_records())),
    )
    records = collect_sorted(job.new_records())
    [(max_number,)] = query_duckdb(
        messy_dir, "SELECT max(record_number) FROM {read_id_ledger}"
    )
    sql = "SELECT nhc FROM {eligible_patients} ANTI JOIN {read_id_ledger} USING (nhc) WHERE consented"
    assert [row[:1] for row in records] == query_duckdb(messy_dir, sql)
    expected_numbers = range(max_number + 1, max_number + 1 + len(records))
    assert sort_rows(row[1:] for row in records) == [
        (55, number, f"55-{number}") for number in expected_numbers
    ]
    assert initial_records and initial_records == [
        row for row in records if row[2] <= max_number + len(initial_records)
    ]


@pytest.mark.parametrize(
    "job", ["intake", "follow-up", "ventilation", "monthly", "corrections", "study-ids"]
)
def test_stream_command_processes_available_data(inbox, messy_dir, tmp_path, job):
    for table in "esc_val_ela", "fun_res", "datos_antro", "corrections", "consents":
        inbox.third(table, 0)
    assert (
        cli.main(["stream", job, messy_dir, str(inbox.path), f"{tmp_path}/state"]) == 0
    )
    assert list(tmp_path.glob("state/**/batch_id=0/**/*.parquet"))
