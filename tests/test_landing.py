"""Test landing databases and workbooks. The databases are file-based or in-process, so no server is started."""

import sqlite3
import zipfile
from contextlib import closing
from dataclasses import replace
from datetime import date
from xml.sax.saxutils import escape

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from formloom import Registry, cli
from formloom.jobs.land import (
    SHEET_TABLES,
    DEFAULT_LAYOUTS,
    land_files,
    get_sample_list_outcomes,
    read_quarantined_sheets,
)
from formloom.plans.biobank import LIST_COLUMN_TYPES
from formloom.sources.schemas import CLINIC_TABLES
from formloom.sources.sheets import read_csv_sheets
from formloom.sources.snapshot import Snapshot
from formloom.sources.workbooks import read_workbooks
from tests.support import collect_sorted

DAY = date(2026, 1, 2)


def write_sqlite(db_path, table, columns, rows):
    with closing(sqlite3.connect(db_path)) as connection, connection:
        connection.execute(f"CREATE TABLE {table} ({', '.join(columns)})")
        connection.executemany(
            f"INSERT INTO {table} VALUES ({', '.join('?' * len(columns))})", rows
        )
    return str(db_path)


@pytest.fixture
def clinic_file(messy_dir, tmp_path):
    for table, schema in CLINIC_TABLES.items():
        rows = [
            tuple(row.values())
            for row in pq.read_table(f"{messy_dir}/{table}.parquet").to_pylist()
        ]
        write_sqlite(tmp_path / "clinic.sqlite", table, schema.names, rows)
    return str(tmp_path / "clinic.sqlite")


def write_workbook(path, sheets, options="", styles=None):
    """Write a minimal XLSX workbook and return its parent directory.

    Strings are written as shared strings, tuples as inline rich text, and exceptions as error values.
    A list holds a number and the index of its cell format in ``styles``.
    """
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    shared_strings = []

    def render_cell(cell_ref, value):
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        if isinstance(value, list):
            return f'<c r="{cell_ref}" s="{value[1]}"><v>{value[0]}</v></c>'
        if isinstance(value, tuple):
            return f'<c r="{cell_ref}" t="inlineStr"><is>{"".join(f"<r><t>{run}</t></r>" for run in value)}</is></c>'
        return f'<c r="{cell_ref}" t="{"e" if isinstance(value, Exception) else "n"}"><v>{value}</v></c>'

    def render_row(row_no, values):
        cell_refs = (
            f"{'A' * (i // 26)}{chr(ord('A') + i % 26)}{row_no}"
            for i in range(len(values))
        )
        return f'<row r="{row_no}">{"".join(render_cell(*pair) for pair in zip(cell_refs, values) if pair[1] is not None)}</row>'

    path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(path, "w") as archive:
        for i, rows in enumerate(sheets.values()):
            rows_xml = "".join(
                render_row(row_no, values)
                for row_no, values in enumerate(rows, 1)
                if values
            )
            archive.writestr(
                f"xl/worksheets/s{i}.xml",
                f"<worksheet {main_ns}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
        sheets_xml = "".join(
            f'<sheet name="{name}" r:id="id{i}"/>' for i, name in enumerate(sheets)
        )
        rels_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
        workbook_xml = f"<workbook {main_ns} {rels_ns}><workbookPr {options}/><sheets>{sheets_xml}</sheets></workbook>"
        archive.writestr("xl/workbook.xml", workbook_xml)
        rels_xml = "".join(
            f'<Relationship Id="id{i}" Target="worksheets/s{i}.xml"/>'
            for i in range(len(sheets))
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {main_ns}>{''.join(shared_strings)}</sst>"
        )
        if styles:
            archive.writestr(
                "xl/styles.xml", f"<styleSheet {main_ns}>{styles}</styleSheet>"
            )
    return str(path.parent)


def test_read_workbooks_preserves_cell_positions(spark, tmp_path):
    sheets = {
        "One": [
            [" a<b ", None, 45000],
            [],
            [("ri", "ch"), ValueError("#REF!"), *[None] * 25, 0.5],
        ],
        "Two": [[1]],
    }
    sheets["Two"].append(["escaped_x000D_"])
    workbook_dir = write_workbook(tmp_path / "books" / "a.xlsx", sheets)
    (tmp_path / "books" / "~$a.xlsx").write_text("lock")
    assert collect_sorted(read_workbooks(spark, workbook_dir).drop("file_name")) == [
        ("One", 1, [" a<b ", None, "45000"]),
        ("One", 3, ["rich", *[None] * 26, "0.5"]),
        ("Two", 1, ["1"]),
        ("Two", 2, ["escaped\r"]),
    ]


def test_1904_epoch_dates_are_normalized_and_other_numbers_are_unchanged(
    spark, tmp_path
):
    date_formats = [
        14,
        22,
        "dd/mm/yyyy;@",
        r"[$-C0A]D\ &quot;de&quot;\ MMMM",
        "mmm",
        "yy-mm-dd h:mm",
    ]
    other_formats = [
        0,
        2,
        20,
        "General",
        "h:mm AM/PM",
        "[h]:mm",
        "[mm]",
        "0 &quot;days&quot;",
        r"0.0\ \m\l",
        "[Red]0",
    ]
    formats = dict(enumerate([*date_formats, *other_formats], 164))
    custom_formats = {
        format_id: code for format_id, code in formats.items() if isinstance(code, str)
    }
    num_fmts_xml = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode="{code}"/>'
        for format_id, code in custom_formats.items()
    )
    cell_xfs_xml = "".join(
        f'<xf numFmtId="{format_id if format_id in custom_formats else code}"/>'
        for format_id, code in formats.items()
    )
    styles = f"<numFmts>{num_fmts_xml}</numFmts><cellXfs><xf/>{cell_xfs_xml}</cellXfs>"
    for options, serial_date in (('date1904="1"', 43538.25), ("", 45000.25)):
        cells = [
            [serial_date if code in date_formats else 0.5, style_index]
            for style_index, code in enumerate(formats.values(), 1)
        ]
        workbook_dir = write_workbook(
            tmp_path / "books" / f"{serial_date}.xlsx",
            {"One": [[*cells, 7]]},
            options,
            styles,
        )
    expected = ["45000.25"] * len(date_formats) + ["0.5"] * len(other_formats) + ["7"]
    assert collect_sorted(read_workbooks(spark, workbook_dir).select("cells")) == [
        (expected,),
        (expected,),
    ]


def test_workbook_parts_with_nonstandard_names_are_resolved_via_relationships(
    spark, tmp_path
):
    sheets = {"One": [["shared", [43538, 1]]]}
    styles = '<cellXfs><xf/><xf numFmtId="14"/></cellXfs>'
    workbook_dir = write_workbook(
        tmp_path / "books" / "usual.xlsx", sheets, 'date1904="1"', styles
    )
    renamed_parts = {
        "xl/workbook.xml": "book/Workbook2.xml",
        "xl/worksheets/s0.xml": "book\\sheets\\first sheet.xml",
        "xl/sharedStrings.xml": "strings2.xml",
        "xl/styles.xml": "book/styles2.xml",
    }

    def render_relationships(**targets):
        base_uri = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
        rel_attrs = (
            f'Id="id{i}" Type="{base_uri}/{rel_type}" Target="{target}"'
            for i, (rel_type, target) in enumerate(targets.items())
        )
        return f"<Relationships>{''.join(f'<Relationship {attrs}/>' for attrs in rel_attrs)}</Relationships>"

    with zipfile.ZipFile(f"{workbook_dir}/usual.xlsx") as source_zip, zipfile.ZipFile(
        f"{workbook_dir}/unusual.xlsx", "w"
    ) as target_zip:
        for name, new_name in renamed_parts.items():
            target_zip.writestr(new_name, source_zip.read(name))
        target_zip.writestr(
            "_rels/.rels", render_relationships(officeDocument="/book/workbook2.xml")
        )
        parts = {
            "worksheet": "sheets/first%20sheet.xml",
            "sharedStrings": "../strings2.xml",
        }
        target_zip.writestr(
            "book/_rels/workbook2.xml.rels",
            render_relationships(**parts, styles="/book/styles2.xml"),
        )
    assert (
        collect_sorted(read_workbooks(spark, workbook_dir).drop("file_name"))
        == [("One", 1, ["shared", "45000"])] * 2
    )


def test_1904_epoch_workbook_without_styles_is_rejected(spark, tmp_path):
    workbook_dir = write_workbook(
        tmp_path / "books" / "a.xlsx", {"One": [[45000]]}, options='date1904="1"'
    )
    with pytest.raises(PythonException, match="counts days from 1904"):
        read_workbooks(spark, workbook_dir).collect()


def make_sheet(table, *rows, **header_overrides):
    """Return a header row with the table's columns, followed by ``rows`` (dicts keyed by column name) as lists.

    ``header_overrides`` maps a column name to the header text to use instead.
    """
    columns = (
        list(LIST_COLUMN_TYPES)
        if table == "biobank_list"
        else SHEET_TABLES[table].names
    )
    columns = [name for name in columns if name not in ("row_id", "file_name", "hoja")]
    return [
        [header_overrides.get(name, name) for name in columns],
        *([row.get(name) for name in columns] for row in rows),
    ]


def test_misspelled_opt_out_header_is_not_treated_as_consent(
    spark, folder, tmp_path, capsys, caplog
):
    for i, header in enumerate(["Comparte con grupos", "Comparte grupos"]):
        opt_out_sheet = make_sheet(
            "consents",
            {"nhc": i, "comparte_con_grupos": "X"},
            comparte_con_grupos=header,
        )
        workbook_dir = write_workbook(
            tmp_path / "books" / f"site{i}.xlsx", {"Hoja1": opt_out_sheet}
        )
    args, expected_message = [
        "land",
        "consents",
        workbook_dir,
        f"{tmp_path}/snapshot",
    ], "site1.xlsx#Hoja1 (comparte_con_grupos)"
    assert cli.main([*args, "--strict"]) == 1
    assert (
        expected_message in capsys.readouterr().err
        and not (tmp_path / "snapshot").exists()
    )

    assert cli.main(args) == 0 and expected_message in caplog.text
    consents_df = Registry(spark, f"{tmp_path}/snapshot").consents
    assert collect_sorted(consents_df.select("nhc", "comparte_con_grupos")) == [
        (0, False)
    ]
    assert collect_sorted(
        read_quarantined_sheets(folder / "snapshot", "consents").selectExpr("cells[0]")
    ) == [("1",), ("nhc",)]


def test_lands_only_selected_sheet_and_skips_banner_rows(spark, tmp_path):
    def make_log_sheet(*codes):
        return [
            ["Banner"],
            *make_sheet("biobank_log", *({"codi_mostra": code} for code in codes)),
        ]

    for i, codes in enumerate([("T1", "T2"), ("T3",)]):
        workbook_dir = write_workbook(
            tmp_path / "books" / f"lab-{i}.xlsx",
            {"Archive": make_log_sheet("old"), "Log": make_log_sheet(*codes)},
        )
    options = [
        "--sheet",
        "Log",
        "--banner-rows",
        "1",
        "--name-pattern",
        r"(\w+)-\d+\.xlsx",
        "--strict",
    ]
    assert (
        cli.main(
            ["land", "biobank_log", workbook_dir, f"{tmp_path}/snapshot", *options]
        )
        == 0
    )
    landed_df = (
        Snapshot(spark, f"{tmp_path}/snapshot")
        .read("biobank_log")
        .select("row_id", "file_name", "codi_mostra")
    )
    assert [row[1:] for row in collect_sorted(landed_df)] == [
        ("lab", "T1"),
        ("lab", "T2"),
        ("lab", "T3"),
    ]
    assert (
        cli.main(
            [
                "land",
                "biobank_log",
                workbook_dir,
                f"{tmp_path}/other",
                "--sheet",
                "Lgo",
                "--strict",
            ]
        )
        == 1
    )


def test_sample_list_header_matches_alias_and_list_missing_header_is_quarantined(
    spark, folder, tmp_path
):
    headers = {
        "own": "Código muestra",
        "bank": "Código muestra (banco)",
        "other": "Ref.",
    }
    for name, header in headers.items():
        rows = make_sheet(
            "biobank_list",
            {"nhc": 7, "codigo_muestra": name},
            {"nhc": "?"},
            codigo_muestra=header,
        )
        workbook_dir = write_workbook(
            tmp_path / "books" / f"{name}.xlsx", {"Hoja1": rows}
        )
    options = ["--banner-rows", "0", "--header", "codigo_muestra=codigo_muestra_banco"]
    assert (
        cli.main(
            ["land", "biobank_list", workbook_dir, f"{tmp_path}/snapshot", *options]
        )
        == 0
    )
    samples_df = Registry(spark, f"{tmp_path}/snapshot").listed_samples
    assert collect_sorted(samples_df.select("codigo_muestra")) == [("bank",), ("own",)]
    outcomes_df = (
        get_sample_list_outcomes(folder / "snapshot")
        .groupBy("outcome", "missing_headers")
        .count()
    )
    assert collect_sorted(outcomes_df) == [
        ("landed", None, 2),
        ("no_nhc", None, 2),
        ("quarantined", "codigo_muestra", 2),
    ]


def test_landed_workbooks_produce_expected_cleaned_tables(spark, folder, tmp_path):
    tube = {
        "nhc_dni": 7,
        "data_obtencio": 45000,
        "estat_mostra": "OK",
        "codi_mostra": "T1",
        "ubicacio_14": "F",
    }
    header_overrides = {
        "nhc_dni": "NHC/DNI",
        "data_obtencio": "Data obtenció",
        "ubicacio_14": "Ubicació",
        "x15": None,
    }
    log_sheet = make_sheet(
        "biobank_log", tube | {"x15": "B"}, {"codi_mostra": "T2"}, **header_overrides
    )
    # Duplicate and blank headers are named by column position, so these two must be at positions 14 and 15.
    header, *tube_rows = (row[1:] + row[:1] for row in log_sheet)
    consent = {
        "nhc": 7,
        "fecha_ci": 45000,
        "comparte_con_grupos": "X",
        "subestudio": "S-1",
    }
    eq5d_headers = [
        "Movilidad",
        "Autocuidado",
        "Actividades",
        "Dolor/malestar",
        "Ansiedad/depresión",
    ]
    workbooks = {
        "consents": {
            "Hoja1": make_sheet(
                "consents", consent, fecha_ci="Fecha CI", subestudio="Side study"
            )
        },
        "cohort_book": {
            "Pacientes": make_sheet("cohort_book"),
            "ALS-FTD-Q": make_sheet("cohort_book"),
            "ECAS": make_sheet(
                "cohort_book",
                {"nhc": 7, "fecha": 45000, "escolaridad": 12, "total": "-"},
            ),
            "EQ-5D-5L": [["EVA", "NHC", "Cohort id", "Fecha", *eq5d_headers], [80, 7]],
        },
        "biobank_list": {
            "Hoja1": [
                ["Banner"],
                *make_sheet("biobank_list", {"nhc": 7, "codigo_muestra": "M1"}),
            ]
        },
        "biobank_log": {"Log": [["Banner"], [], [*header, "Ubicació"], *tube_rows]},
    }
    for table, sheets in workbooks.items():
        layout = replace(
            DEFAULT_LAYOUTS[table],
            aliases={"subestudio": "side_study"} if table == "consents" else {},
        )
        land_files(
            write_workbook(tmp_path / table / "book.xlsx", sheets),
            table,
            folder / "snapshot",
            layout,
        )

    registry = Registry(spark, f"{tmp_path}/snapshot")
    expected_date = date(2023, 3, 15)
    registry.snapshot.verify(workbooks)
    consents_df = registry.consents.select(
        "nhc", "fecha_ci", "comparte_con_grupos", "subestudio"
    )
    assert collect_sorted(consents_df) == [(7, expected_date, False, "S-1")]
    assert collect_sorted(
        registry.cognitive_screens.select("nhc", "fecha", "escolaridad", "total")
    ) == [(7, expected_date, 12, None)]
    assert collect_sorted(registry.questionnaires.select("nhc", "eva")) == [(7, 80)]
    assert collect_sorted(registry.listed_samples.select("nhc", "codigo_muestra")) == [
        (7, "M1")
    ]
    tube_rows = registry.typed_log.select(
        "codi_mostra", "nhc_dni", "data_obtencio", "ubicacio_1", "ubicacio_2"
    )
    assert collect_sorted(tube_rows) == [
        ("T1", 7, expected_date, "F", "B"),
        ("T2", 7, expected_date, "F", None),
    ]


def test_csv_ledger_columns_are_mapped_by_header(spark, tmp_path, capsys):
    (tmp_path / "ids.csv").write_text("NHC,Record ID,pid\n007,730-9,p\n")
    args = ["land", "study_ids", f"{tmp_path}/ids.csv", f"{tmp_path}/snapshot", "--csv"]
    assert cli.main(args) == 1
    assert "ids.csv#ids (cip)" in capsys.readouterr().err
    assert cli.main([*args, "--header", "cip="]) == 0
    assert collect_sorted(Registry(spark, f"{tmp_path}/snapshot").ledger) == [
        ("730-9", 7, None, "p")
    ]


def test_wide_csv_rows_are_not_truncated(spark, tmp_path):
    numbers = [str(number) for number in range(130)]
    (tmp_path / "wide.csv").write_text(
        'banner\n"a,""b"",\nc",' + ",".join(numbers) + "\n"
    )
    rows = collect_sorted(
        read_csv_sheets(spark, str(tmp_path)).select("row_no", "cells")
    )
    assert rows == [(1, ["banner", *[None] * 130]), (2, ['a,"b",\nc', *numbers])]
