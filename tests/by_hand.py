"""Helpers for tests with hand-written input and expected rows. All patient data is synthetic."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from formloom.plans.biobank import LIST_COLUMN_TYPES
from tests.support import collect_sorted

_VISIT_TABLES = {
    "scale": "esc_val_ela",
    "respiratory": "fun_res",
    "nutrition": "datos_antro",
}


def day(number: int | None) -> date | None:
    return None if number is None else date(2015, 1, 1) + timedelta(number)


def format_day(number: int | None) -> str | None:
    """Format ``day(number)`` as DD-MM-YYYY, as in manually entered data."""
    return None if number is None else f"{day(number):%d-%m-%Y}"


def make_visit(kind: str, pid: object, number: int | None, **cells: object) -> dict:
    row = {
        "pid": pid,
        f"fecha_visita_{_VISIT_TABLES[kind]}": format_day(number),
        **cells,
    }
    return {
        column: None if value is None else str(value) for column, value in row.items()
    }


def ledger(count: int) -> list[dict]:
    """Build ledger records whose patient ID and hospital number equal the record number, sortable by record ID."""
    return [
        {"record_id": f"1-{i:02d}", "pid": str(i), "nhc": str(i)} for i in range(count)
    ]


def assign_patient_ids(*rows: dict) -> list[dict]:
    return [{"pid": str(i)} | row for i, row in enumerate(rows)]


def codes(**code_lists: dict[str, int | None]) -> list[dict]:
    return [
        {"list_name": name, "label_text": label, "code_value": code}
        for name, labels in code_lists.items()
        for label, code in labels.items()
    ]


def make_sample_list(*rows: list[str | None]) -> list[dict]:
    """Build a sample list from rows of hospital number, collection, receipt and storage dates, material and code."""
    return [
        {"file_name": "f", "row_no": row_no, "cells": cells}
        for row_no, cells in enumerate([list(LIST_COLUMN_TYPES), *rows], 2)
    ]


def make_tube(
    donor_id: object, number: int | None, code: str = "T", material: str | None = None
) -> dict:
    """Build a tube row in its own log file, so merged cells are not forward-filled into it."""
    cells = {
        "nhc_dni": donor_id and str(donor_id),
        "data_obtencio": format_day(number),
        "tipus_de_mostra": material,
    }
    return {"file_name": repr(cells), "estat_mostra": "OK", "codi_mostra": code} | cells


def select_rows(df: DataFrame, columns: str) -> list[tuple]:
    return collect_sorted(df.select(*columns.split()))


def select_rows_by_record(df: DataFrame, columns: str) -> list[tuple]:
    """Collect the space-separated ``columns``, ordered by ``record_id``."""
    return [row[1:] for row in select_rows(df, f"record_id {columns}")]
