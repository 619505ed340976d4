"""Tests for per-workbook validation of deliveries. The files are synthetic, and some are deliberately corrupt."""

import random
import zipfile
from dataclasses import replace
from pathlib import Path

import pytest

from formloom import RunSettings, cli
from formloom.errors import CheckFailed
from formloom.jobs.land import (
    DEFAULT_LAYOUTS,
    land_files,
    read_quarantined_workbooks,
    read_sheet_audit,
)
from formloom.sources.deliveries import Delivery
from formloom.sources.snapshot import Snapshot
from tests.support import sort_rows, collect_sorted
from tests.test_landing import make_sheet, write_workbook

LAYOUT = replace(DEFAULT_LAYOUTS["cohort_book"], sheets=("Pacientes", "ECAS"))


def collect_by_file(df):
    return sort_rows((Path(book).stem, *rest) for book, *rest in collect_sorted(df))


def make_cohort_sheets(nhc, *sheet_names):
    return {
        name: make_sheet("cohort_book", {"nhc": nhc}, {"nhc": nhc})
        for name in sheet_names
    }


def test_lands_only_complete_workbooks_and_reports_the_rest(
    spark, folder, tmp_path, caplog, capsys
):
    workbooks = {
        "whole": make_cohort_sheets(1, "Notes", "ECAS")
        | {"Pacientes": make_sheet("cohort_book")},
        "misspelt": make_cohort_sheets(2, "Pacientes", "Ecas"),
        "headless": make_cohort_sheets(3, "Pacientes")
        | {"ECAS": make_sheet("cohort_book", {"nhc": 3}, total="Sum")},
        "cut": make_cohort_sheets(4, "Pacientes", "ECAS"),
    }
    for name, sheets in workbooks.items():
        input_dir = write_workbook(tmp_path / "sites 100%" / f"{name}.xlsx", sheets)
    content = Path(input_dir, "cut.xlsx").read_bytes()
    Path(input_dir, "cut.xlsx").write_bytes(content[: len(content) // 2])
    Path(input_dir, "no bytes.xlsx").touch()

    with pytest.raises(
        CheckFailed,
        match=r"^3 .*cut.xlsx \(BadZipFile.*misspelt.xlsx \(no sheet ECAS\).*is empty",
    ):
        land_files(
            input_dir,
            "cohort_book",
            folder / "snapshot",
            LAYOUT,
            RunSettings(strict=True),
        )
    assert not (tmp_path / "snapshot").exists()

    land_files(input_dir, "cohort_book", folder / "snapshot", LAYOUT)
    assert "misspelt.xlsx (no sheet ECAS)" in caplog.text
    assert collect_by_file(
        read_sheet_audit(folder / "snapshot", "cohort_book").drop("error")
    ) == [
        ("cut", None, "unreadable", None, False, None),
        ("headless", "ECAS", "found", 1, False, "total"),
        ("headless", "Pacientes", "found", 2, True, None),
        ("misspelt", "ECAS", "missing", None, False, None),
        ("misspelt", "Ecas", "unexpected", 2, False, None),
        ("misspelt", "Pacientes", "found", 2, False, None),
        ("no bytes", None, "unreadable", None, False, None),
        ("whole", "ECAS", "found", 2, True, None),
        ("whole", "Notes", "unexpected", 2, False, None),
        ("whole", "Pacientes", "found", 0, True, None),
    ]
    landed_df = Snapshot(spark, f"{tmp_path}/snapshot").read("cohort_book")
    assert (
        collect_sorted(landed_df.select("nhc", "hoja"))
        == [("1", "ECAS")] * 2 + [("3", "Pacientes")] * 2
    )
    quarantined_df = read_quarantined_workbooks(
        folder / "snapshot", "cohort_book"
    ).selectExpr("book", "row_no", "cells[0]")
    assert collect_by_file(quarantined_df) == [
        ("misspelt", 1, "nhc"),
        ("misspelt", 2, "2"),
        ("misspelt", 3, "2"),
    ]
    assert (
        cli.main(["audit", "cohort_book", f"{tmp_path}/snapshot"]) == 0
        and "Ecas" in capsys.readouterr().out
    )


def test_corruption_late_in_workbook_discards_its_earlier_rows(spark, folder, tmp_path):
    sheets = make_cohort_sheets(1, "Pacientes", "ECAS")
    input_dir = write_workbook(
        tmp_path / "books" / "other epoch.xlsx", sheets, options='date1904="1"'
    )
    write_workbook(tmp_path / "books" / "sound.xlsx", sheets)
    with zipfile.ZipFile(f"{input_dir}/sound.xlsx") as valid_zip, zipfile.ZipFile(
        f"{input_dir}/garbled.xlsx", "w"
    ) as corrupt_zip:
        for part in valid_zip.namelist():
            corrupt_zip.writestr(
                part, valid_zip.read(part)[: -5 if part.endswith("s1.xml") else None]
            )
    with zipfile.ZipFile(f"{input_dir}/foreign.xlsx", "w") as non_workbook_zip:
        non_workbook_zip.writestr("letter.txt", "no workbook")

    land_files(input_dir, "cohort_book", folder, LAYOUT)
    errors_df = (
        read_sheet_audit(folder, "cohort_book")
        .filter("NOT landed")
        .selectExpr("book", "split(error, ':')[0]")
    )
    assert collect_by_file(errors_df) == [
        ("foreign", "KeyError"),
        ("garbled", "ParseError"),
        ("other epoch", "ValueError"),
    ]
    assert Snapshot(spark, folder.path).read("cohort_book").count() == 4


def test_corrupt_file_is_rejected_or_read_unchanged_without_blocking_others(
    spark, tmp_path
):
    rng = random.Random(1)
    input_dir = write_workbook(
        tmp_path / "books" / "a.XLSX", make_cohort_sheets(1, *LAYOUT.sheets)
    )
    with zipfile.ZipFile(f"{input_dir}/a.XLSX") as source_zip, zipfile.ZipFile(
        f"{input_dir}/b.xlsm", "w"
    ) as compressed_zip:
        for part in source_zip.namelist():
            compressed_zip.writestr(part, source_zip.read(part), zipfile.ZIP_DEFLATED)
    for i in range(300):
        content = bytearray(Path(input_dir, ["a.XLSX", "b.xlsm"][i % 2]).read_bytes())
        content[-rng.randrange(1, rng.choice([400, len(content)]))] ^= rng.randrange(
            1, 256
        )
        Path(input_dir, f"{i}.xlsx").write_bytes(content)
    Path(input_dir, "binary.xls").write_bytes(b"\xd0\xcf\x11\xe0")
    Path(input_dir, "a.xlsx.bak").write_text("a backup")

    delivery = Delivery.of_workbooks(spark, input_dir, LAYOUT.sheets)
    accepted = dict(
        collect_by_file(delivery.audit().select("book", "accepted").distinct())
    )
    assert (
        len(accepted) == 303
        and accepted["a"]
        and accepted["b"]
        and not accepted["binary"]
    )
    rows = collect_by_file(delivery.rows.drop("file_name"))
    distinct_contents = {
        str([row[1:] for row in rows if row[0] == book])
        for book in accepted
        if accepted[book]
    }
    assert len(distinct_contents) == 1 and sum(accepted.values()) < 150


def test_each_csv_folder_must_contain_all_sheets(folder, tmp_path):
    for site, sheet_names in {
        "north": ("Pacientes", "ECAS"),
        "south": ("Pacientes", "Ecas"),
    }.items():
        (tmp_path / "in" / site).mkdir(parents=True)
        for name in sheet_names:
            (tmp_path / "in" / site / f"{name}.csv").write_text(
                ",".join(make_sheet("cohort_book")[0]) + "\n7\n"
            )
    with pytest.raises(CheckFailed, match=r"^1 .*south \(no sheet ECAS\)$"):
        land_files(
            f"{tmp_path}/in",
            "cohort_book",
            folder,
            replace(LAYOUT, csv=True),
            RunSettings(strict=True),
        )


def test_malformed_csv_is_reported_and_blocks_only_its_own_folder(
    spark, folder, tmp_path, as_if_large
):
    header = ",".join(make_sheet("cohort_book")[0]).encode()
    ecas_csv_by_site = {
        "sound": header + '\n1,"Sí,\nsegún"\n'.encode(),
        "stray": header + b'\n2\n2,5" tall\n',
        "unclosed": header + b'\n3,"open\n3\n',
        "latin": header + "\n4,Sí\n".encode("latin-1"),
        "no bytes 100%": b"",
    }
    for site, content in ecas_csv_by_site.items():
        (tmp_path / "in" / site).mkdir(parents=True)
        (tmp_path / "in" / site / "Pacientes.csv").write_bytes(
            header + f"\n0,{site}\n".encode()
        )
        (tmp_path / "in" / site / "ECAS.csv").write_bytes(content)
    layout = replace(LAYOUT, csv=True)

    with pytest.raises(CheckFailed, match=r"^4 .*stray \(ECAS: stray quote, line 3\)"):
        land_files(
            f"{tmp_path}/in", "cohort_book", folder, layout, RunSettings(strict=True)
        )
    land_files(f"{tmp_path}/in", "cohort_book", folder, layout)
    rejected_df = read_sheet_audit(folder, "cohort_book").filter("NOT landed")
    assert collect_by_file(rejected_df.selectExpr("url_decode(book)", "error")) == [
        ("latin", "ECAS: not UTF-8, line 2"),
        ("no bytes 100%", "ECAS: the file is empty"),
        ("stray", "ECAS: stray quote, line 3"),
        ("unclosed", "ECAS: unclosed quote, line 2"),
    ]
    landed_df = (
        Snapshot(spark, folder.path).read("cohort_book").select("nhc", "cohort_id")
    )
    assert collect_sorted(landed_df) == [("0", "sound"), ("1", "Sí,\nsegún")]


def test_reads_strict_open_xml_workbook(spark, tmp_path):
    main_ns = "http://purl.oclc.org/ooxml/spreadsheetml/main"
    office_ns = "http://purl.oclc.org/ooxml/officeDocument"
    timestamps = ("2023-03-15", "2023-03-15T18:00:00.000Z", "06:00:00")
    cells_xml = '<c t="s"><v>1</v></c>' + "".join(
        f'<c t="d"><v>{timestamp}</v></c>' for timestamp in timestamps
    )
    sheets_xml = f'<sheets xmlns:r="{office_ns}/relationships"><sheet name="Log" r:id="one"/></sheets>'
    parts = {
        "workbook.xml": f'<workbook xmlns="{main_ns}">{sheets_xml}</workbook>',
        "_rels/workbook.xml.rels": '<Relationships><Relationship Id="one" Target="log.xml"/></Relationships>',
        "SharedStrings.xml": f'<sst xmlns="{main_ns}"><si><t/></si><si><r><t>S</t></r><r><t>í</t></r></si></sst>',
        "log.xml": f'<worksheet xmlns="{main_ns}"><sheetData><row>{cells_xml}</row></sheetData></worksheet>',
    }
    with zipfile.ZipFile(tmp_path / "strict.xlsx", "w") as workbook_zip:
        for name, content in parts.items():
            workbook_zip.writestr(f"xl/{name}", content)
    rows_df = Delivery.of_workbooks(spark, str(tmp_path), ["Log"]).rows
    assert rows_df.first().cells == ["Sí", "45000", "45000.75", "0.25"]


def test_split_mode_accepts_workbooks_with_any_expected_sheet(spark, tmp_path):
    for i, name in enumerate(["Pacientes", "ECAS", "Ecas"]):
        input_dir = write_workbook(
            tmp_path / "books" / f"{i}.xlsx", make_cohort_sheets(1, name)
        )
    audit_df = Delivery.of_workbooks(spark, input_dir, LAYOUT.sheets).audit(split=True)
    assert collect_sorted(audit_df.select("sheet_name", "outcome", "accepted")) == [
        ("ECAS", "found", True),
        ("ECAS", "missing", False),
        ("Ecas", "unexpected", False),
        ("Pacientes", "found", True),
        ("Pacientes", "missing", False),
    ]


def test_strict_run_fails_on_folder_without_workbooks(folder):
    with pytest.raises(CheckFailed, match="in no file"):
        land_files(folder.path, "consents", folder, settings=RunSettings(strict=True))
