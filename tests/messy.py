"""Builds a synthetic test snapshot with far more dirty data and key skew than a real one."""

from __future__ import annotations

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from formloom.sources.schemas import SOURCE_TABLES
from tests.support import write_snapshot

DIRTY_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n",
    "N/A",
    " N/A ",
    "n/a",
    "-",
    "NS/NC",
    "Sí",
    "Sí ",
    "Sí",
    "No",
    "Otro",
    "Alterado",
]
DIRTY_TEXTS += [
    'a,"b"',
    '"',
    "\\",
    '\\"',
    " x ",
    "one\r\ntwo",
    "one\rtwo",
    "end\n",
    " ",
    "#1",
    "😀",
    "Ａ",
    "007",
]
DIRTY_NUMBERS = [
    "0",
    "-0",
    "-0.9",
    "4.9",
    "5.",
    ".5",
    "+3",
    "1e0",
    "1E2",
    "2,5",
    "NaN",
    "Infinity",
    "1d",
    "1e999",
]
DIRTY_NUMBERS += [
    "\t2\n",
    "\x0b2",
    "٣",
    ".",
    "0x1",
    "2147483647.5",
    "2147483648",
    "999999999999999",
    "1e15",
]
DIRTY_NUMBERS += ["1e-999", "740", "1e200"]
DIRTY_DATES = [
    "29-02-2020",
    "29-02-2021",
    "1.1.69",
    "31/12/68",
    "1 2/2015",
    "00-01-2015",
    "1-13-2015",
]
DIRTY_DATES += [
    "10-10-1582",
    "31-12-9998",
    "2015-01-02",
    "1--2-2015",
    "1-2-015",
    "\n3-4-2015\r",
]
DIRTY_DATES += ["01-01-0999", "1-1-1000", "45000.9", "100000", "0.5"]
DIRTY_TIMESTAMPS = [
    "2015-02-29 10:00:00",
    "2015-01-01 24:00:00",
    "2015-01-01 23:59:60",
    " 2015-03-29 02:30:00\n",
]
DIRTY_TIMESTAMPS += [
    "2015-01-01T10:00:00",
    "0999-01-01 00:00:00",
    "1000-01-01 00:00:00",
    "2011-05-16 00:00:00",
    "2015-01-01",
]
DIRTY_NOTES = [
    "ATXN2",
    "ATXN2 @",
    "ATAXN2INTERMEDIO",
    "ATXN2 22/22 INTERMEDI",
    "ATXN2 99999999999/22 INTERMEDIO",
]
DIRTY_NOTES += [
    "ATXN2 99999999999/30",
    "ATXN2@ATXN2 27 /1",
    "AR_ 1AR",
    "TARDBP",
    "FUS\nALTERAT",
]
DIRTY_NOTES += ["AR", "éAR", "FUS x\nPOSITIU", "UNCA13A @"]
DIRTY_HEADERS = [
    None,
    "",
    "NHC",
    " nhc",
    "3",
    "%#",
    "Ångström",
    "éX",
    "Łódź",
    "Kelvin",
    "ﬁn",
    "nhc_2",
    "aB",
    "_",
]

_PROTECTED_COLUMNS = {
    "row_id",
    "id",
    "hoja",
    "file_name",
    "record_id",
    "target_table",
    "target_key",
    "target_column",
}


def _get_dirty_values(column: str) -> list:
    if column.startswith(("fecha", "data_")):
        return DIRTY_DATES + DIRTY_TEXTS[:3]
    if column == "created_datetime":
        return DIRTY_TIMESTAMPS + DIRTY_TEXTS[:3]
    return (
        DIRTY_NOTES
        if column == "estudio_genetico_otro"
        else DIRTY_TEXTS + DIRTY_NUMBERS
    )


def write_dirty_snapshot(base_dir: Path, output_dir: Path, seed: int = 0) -> str:
    """Copy the tables in ``base_dir``, corrupting many cells and moving a third of visits and samples to hot keys."""
    rng = random.Random(seed)
    tables = {
        name: pq.read_table(base_dir / f"{name}.parquet").to_pylist()
        for name in SOURCE_TABLES
    }
    for name in [name for name in tables if name != "code_lists"]:
        protected_columns = _PROTECTED_COLUMNS | (
            {"pid"} if name in ("pacientes", "datos_clinicos") else set()
        )
        for field in SOURCE_TABLES[name]:
            data_type = field.dataType.simpleString()
            dirty_values = {
                "string": _get_dirty_values(field.name),
                "date": [None, date(2015, 1, 1)],
                "double": [float("nan"), 6.0],
            }
            if field.name not in protected_columns and data_type in dirty_values:
                for row in rng.sample(tables[name], len(tables[name]) // 12):
                    row[field.name] = rng.choice(dirty_values[data_type])
    _add_hot_keys(tables, rng)
    _add_dirty_rows(tables, rng)
    for rows in tables.values():
        rng.shuffle(rows)
    return write_snapshot(output_dir, **tables)


def _add_hot_keys(tables: dict[str, list[dict]], rng: random.Random) -> None:
    def update_random_rows(name: str, one_in_n: int, **values) -> None:
        for row in rng.sample(tables[name], len(tables[name]) // one_in_n):
            row.update(values)

    for name in ("fun_res", "datos_antro", "biobank_log"):
        tables[name] += [
            row | {"row_id": row["row_id"] * 10**12 - copy_no}
            for copy_no in (1, 2)
            for row in tables[name]
        ]
    for row in tables["fun_res"]:
        row["id"] += str(row["row_id"]) if row["row_id"] > 10**9 else ""
    tables["pacientes"].append({"pid": "hot", "nhc": "77", "exitus": "No"})
    tables["datos_clinicos"].append({"pid": "hot", "fecha_diagnostico_ela": "4-5-2015"})
    tables["study_ids"].append({"record_id": "1-1", "nhc": "77", "pid": "hot"})
    for name in ("esc_val_ela", "fun_res", "datos_antro"):
        update_random_rows(name, 3, pid="hot")
    update_random_rows("esc_val_ela", 6, pid="hot", fecha_visita_esc_val_ela="5-5-2015")
    update_random_rows(
        "datos_antro", 200, pid="hot", fecha_visita_datos_antro="5-5-2015"
    )
    update_random_rows(
        "biobank_log", 3, file_name="hot", nhc_dni="77", codi_biobanc="B", muestra="M"
    )
    update_random_rows("pacientes", 3, cip="shared card")
    update_random_rows("cohort_book", 8, nhc=None, cohort_id=None, fecha=None)


def _add_dirty_rows(tables: dict[str, list[dict]], rng: random.Random) -> None:
    tables["consents"] += (
        rng.sample(tables["consents"], 6)
        + [{"nhc": "77.0", "fecha_ci": date(2020, 1, 1)}] * 2
    )
    for dirty_id in (
        "",
        " 4100-1",
        "4100-2\n",
        "04100-007",
        "1-2-3",
        "9" * 19 + "-1",
        "9" * 18 + "-1",
        "-5",
        'a,"b',
    ):
        tables["study_ids"].append(
            rng.choice(tables["study_ids"][:40]) | {"record_id": dirty_id}
        )
    for table, key in (
        ("pacientes", "pid"),
        ("datos_clinicos", "pid"),
        ("fun_res", "id"),
        ("Pacientes", "pid"),
    ):
        target_keys = [row[key] for row in tables[table.lower()][:12]] + ["nobody"]
        for _ in range(120):
            column = rng.choice([*SOURCE_TABLES[table.lower()].names, "NHC"])
            correction = {
                "target_table": table,
                "target_key": rng.choice(target_keys),
                "target_column": column,
            }
            value = rng.choice(
                [*_get_dirty_values(column), "2015-01-02", "2015-01-02\n"]
            )
            tables["corrections"].append(
                correction
                | {"row_id": 1000 + len(tables["corrections"]), "new_value": value}
            )
    for file_no in range(12):
        header = [] if file_no == 0 else rng.choices(DIRTY_HEADERS, k=9)
        rows = {1: ["NHC"], 2: header, 3: ["5"] * 9, 4: [], 5: [None, " 6 "]}
        for row_no in [row_no for row_no in rows if (file_no, row_no) != (1, 2)]:
            row = {
                "file_name": f"odd {file_no}",
                "row_no": row_no,
                "cells": rows[row_no],
            }
            tables["biobank_list"].append(
                row | {"row_id": -len(tables["biobank_list"])}
            )
