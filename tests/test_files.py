"""Tests for import CSV files, CSV sheets with banner rows, stored tables and the shared folder."""

import csv
import random
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from formloom.errors import RegistryError, SourceSchemaError
from formloom.forms.files import write_sorted_import_file
from formloom.session import run_concurrently
from formloom.sources.import_csv import read_import_csv, write_import_csv
from formloom.sources.sheets import read_banner_csv, read_csv_sheets
from formloom.sources.snapshot import Snapshot
from formloom.sources.tables import AppendTable, KeyedTable
from formloom.storage import Folder, materialize, scratch_scope, get_shared_folder
from tests.messy import DIRTY_TEXTS
from tests.support import read_csv_rows, sort_rows, collect_sorted, spark_conf


def test_write_import_csv_produces_expected_bytes(spark, folder, tmp_path):
    rows = [
        (1, 'x,"y', 70.0, date(1999, 1, 2), datetime(2020, 3, 4, 23, 59), True),
        (2, "", 7.4, None, None, False),
        (3, "a\\b ñ", 1e20, date(1000, 1, 1), None, None),
        (4, "two\nlines", None, None, None, None),
        (5, None, float("nan"), None, None, None),
    ]
    df = spark.createDataFrame(
        rows,
        "id INT, text STRING, amount DOUBLE, day DATE, at TIMESTAMP_NTZ, ok BOOLEAN",
    )
    write_import_csv(df, folder / "out", order_by=["id"])
    [file] = (tmp_path / "out").glob("*.csv")
    assert file.read_bytes().decode() == (
        "id,text,amount,day,at,ok\n"
        '1,"x,""y",70,1999-01-02,2020-03-04,TRUE\n'
        "2,,7.4,,,FALSE\n"
        "3,a\\b ñ,100000000000000000000,1000-01-01,,\n"
        '4,"two\nlines",,,,\n'
        "5,,,,,\n"
    )


def test_import_csv_round_trips_dirty_text(spark, folder, tmp_path):
    rows = [
        (first, second)
        for first in DIRTY_TEXTS + ['""', "x" * 50_000]
        for second in DIRTY_TEXTS
    ]
    write_import_csv(spark.createDataFrame(rows, "a STRING, b STRING"), folder / "out")
    expected = sort_rows((a or None, b or None) for a, b in rows)
    assert collect_sorted(read_import_csv(folder / "out", ["a", "b"])) == expected
    assert (
        sort_rows(
            (row["a"] or None, row["b"] or None)
            for row in read_csv_rows(tmp_path / "out")
        )
        == expected
    )


def test_form_rows_are_in_natural_sort_order_across_part_files(spark, folder, tmp_path):
    record_ids = ["98-10", "730-9", "730-10", "0730-11", "730-11", "4100-1", "A", "a"]
    rows = [
        (record_id, instance) for record_id in record_ids for instance in range(1, 40)
    ]
    form_df = spark.createDataFrame(
        random.Random(5).sample(rows, len(rows)),
        "record_id STRING, repeat_instance INT",
    )
    with spark_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_sorted_import_file(form_df, folder / "form")
    assert len(list((tmp_path / "form").glob("*.csv"))) > 1
    assert [
        (row["record_id"], int(row["repeat_instance"]))
        for row in read_csv_rows(tmp_path / "form")
    ] == rows


@pytest.mark.parametrize("split_bytes", ["200", "128m"])
def test_read_banner_csv_preserves_row_order_across_input_splits(
    spark, tmp_path, split_bytes
):
    rng, expected = random.Random(6), []
    cells = [text or "" for text in DIRTY_TEXTS] + [
        '"quoted"\n"again"',
        "a long note,\n\n" * 40,
    ]
    for name, line_end, row_count in (
        ("unix.csv", "\n", 90),
        ("windows.csv", "\r\n", 40),
        ("bare.csv", "\n", 0),
    ):
        rows = [rng.choices(cells, k=2) for _ in range(row_count)]
        with open(tmp_path / name, "w", encoding="utf-8-sig", newline="") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [["Banner\nin two lines"], [], ["A", "B"], *rows]
            )
        trimmed = ([cell.strip(" \t\r\n") for cell in row] for row in rows)
        expected += [
            (name, row_no, *(None if c in ("", "N/A") else c for c in row))
            for row_no, row in enumerate(trimmed, 1)
        ]
    with spark_conf(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual = collect_sorted(
            read_banner_csv(
                spark, str(tmp_path), ["a", "b"], skip=2, null_tokens=["N/A"]
            )
        )
    assert sort_rows((Path(path).name, *rest) for path, *rest in actual) == sort_rows(
        expected
    )


def test_unclosed_quote_raises(spark, tmp_path):
    # Synthetic, intentionally malformed CSV.
    (tmp_path / "cut.csv").write_text('A,B\n1,"never closed\n2,x\n')
    with pytest.raises(SourceSchemaError, match="unclosed quote in .*cut.csv, line 2$"):
        read_banner_csv(spark, str(tmp_path), ["a", "b"])


@pytest.mark.parametrize("split_bytes", ["16", "128m"])
def test_stray_quotes_raise_instead_of_merging_rows(spark, tmp_path, split_bytes):
    # Synthetic, intentionally malformed CSV.
    (tmp_path / "tubes.csv").write_text(
        'A,B\n1,"fine,\n""really"""\n2,5" tube\n3,x\n4,x\n5,3" tube\n'
    )
    with spark_conf(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        with pytest.raises(
            SourceSchemaError, match="stray quote in .*tubes.csv, line 4$"
        ):
            read_banner_csv(spark, str(tmp_path), ["a", "b"])


@pytest.mark.parametrize("split_bytes", ["100k", "128m"])
def test_large_multiline_quoted_cells_are_read_intact(spark, tmp_path, split_bytes):
    notes = [
        "x" * 600_000 + "\n" + "y" * 600_000,
        'a "line",\r\n' * 150_000 + "end",
        '"' * 300_000 + "\n.",
    ]
    with open(tmp_path / "notes.csv", "w", newline="") as file:
        csv.writer(file).writerows([["A", "B"], *([note, "after"] for note in notes)])
    with spark_conf(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual = collect_sorted(
            read_banner_csv(spark, str(tmp_path), ["a", "b"]).drop("file_name")
        )
    assert actual == [(row_no, note, "after") for row_no, note in enumerate(notes, 1)]


def test_quoted_cell_exceeding_max_row_bytes_raises(spark, tmp_path):
    # Synthetic, intentionally malformed CSV: two stray quotes enclose almost the whole file.
    (tmp_path / "far.csv").write_text(
        'A,B\n1,"5 tube\n' + f"2,{'x' * 1000}\n" * 1100 + '3,tube 3"\n'
    )
    with pytest.raises(
        SourceSchemaError, match="quoted cell beyond .*far.csv, line 2$"
    ):
        read_csv_sheets(spark, str(tmp_path), max_row_bytes=1 << 20)


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    spark.createDataFrame([], "RECORD_ID STRING, nhc BIGINT, pid STRING").write.parquet(
        f"{tmp_path}/study_ids.parquet"
    )
    with pytest.raises(
        SourceSchemaError,
        match="^study_ids.nhc should be string but is bigint; .*cip .* missing$",
    ):
        Snapshot(spark, str(tmp_path)).verify(["study_ids"])


def test_append_is_idempotent_per_batch_id(spark, folder):
    table = AppendTable(folder)
    for batch_id, batch_df in (
        (0, spark.range(2)),
        (1, spark.range(0)),
        (0, spark.range(9)),
        (2, spark.range(2, 3)),
    ):
        table.append(batch_df, batch_id)
    assert collect_sorted(table.read()) == [(0,), (1,), (2,)]


def test_keyed_table_reads_are_consistent_across_compaction(spark, folder):
    def make_df(values):
        return spark.createDataFrame(
            [(value, key) for key, value in values.items()], "v STRING, k INT"
        )

    table, expected = KeyedTable(folder, ["k"], max_pending=3), {0: "first", 1: "first"}
    table.load(make_df(expected))
    for batch_id, changes in enumerate(
        [{1: "a", 2: "a"}, {2: None}, {3: "c"}, {}, {1: "e"}]
    ):
        table.upsert(make_df(changes), batch_id)
        expected |= changes
        assert collect_sorted(table.read()) == sort_rows(
            (value, key) for key, value in expected.items()
        )
    assert len(table.read().inputFiles()) < len(
        list(Path(folder.path).rglob("*.parquet"))
    )


def test_keyed_table_writer_deletes_only_its_own_superseded_copies(spark, folder):
    for batch_ids in [0], [1, 2, 3]:
        table = KeyedTable(folder, ["id"], max_pending=1)
        for batch_id in batch_ids:
            table.upsert(spark.range(batch_id, batch_id + 1), batch_id)
    assert AppendTable(folder / "copies").batch_ids() == [0, 2, 3]
    assert collect_sorted(table.read()) == [(0,), (1,), (2,), (3,)]


def test_publish_is_atomic_and_archives_previous_version(folder, tmp_path):
    def publish(text, **options):
        with folder.publish("out", **options) as staging:
            (staging / "file").write_text(text)
            if text == "stopped":
                raise InterruptedError

    publish("first")
    with pytest.raises(InterruptedError):
        publish("stopped")
    with pytest.raises(RegistryError):
        publish("rival", replace=False)
    assert (folder / "out" / "file").read_text() == "first"
    publish("second")
    assert (folder / "out" / "file").read_text() == "second"
    assert [file.read_text() for file in tmp_path.glob("_earlier/*/file")] == ["first"]


def test_materialize_writes_to_shared_folder(spark):
    shared_path = get_shared_folder(spark).path.removeprefix("file:")
    assert all(
        shared_path in file for file in materialize(spark.range(3), "test").inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    unscoped_df = materialize(spark.range(3), "test")
    with scratch_scope():
        scoped_files = run_concurrently(
            spark, {"job": lambda: materialize(unscoped_df, "test")}
        )["job"].inputFiles()
    assert scoped_files and not any(
        Folder(spark, file).exists() for file in scoped_files
    )
    assert unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RegistryError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
