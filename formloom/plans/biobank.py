"""Typed tables from the biobank's sample lists and laboratory logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, datediff, isnotnull, isnull, rint

from formloom.functions.cells import (
    DATE,
    SHEET_DATE,
    TEXT,
    TIME_OF_DAY,
    WHOLE_NUMBER,
    parse_cells,
)
from formloom.functions.logic import total
from formloom.functions.selectors import across, named
from formloom.operators.groups import with_group_min
from formloom.operators.ordered import forward_fill
from formloom.operators.rows import drop_incomplete_rows
from formloom.operators.sheets import select_columns_by_header

LIST_HEADER_ROW = 2
LIST_COLUMN_TYPES = {
    "nhc": WHOLE_NUMBER,
    "fecha_muestra": DATE,
    "fecha_donacion_recepcion": DATE,
    "fecha_de_entrada": DATE,
    "tipo_muestra": TEXT,
    "codigo_muestra": TEXT,
}

# Rename misleading log headers: volumes are in microlitres, and a tube's storage location spans three columns.
LOG_RENAMES = {
    "volum_ml": "volum_ul",
    "ubicacio_14": "ubicacio_1",
    "x15": "ubicacio_2",
    "x16": "ubicacio_3",
}
# Log columns in which one merged cell spans all the tubes of a draw.
MERGED_COLUMNS = (
    "codi_origen",
    "nhc_dni",
    "data_obtencio",
    "codi_biobanc",
    "muestra",
    "data_entrada_bb",
    "hora_entrada",
    "estat_mostra",
    "hora_inici_processament",
    "tipus_de_mostra",
    "hora_congelacio",
    "conservacio",
    "data_sortida",
    "ubicacio_14",
)
NEVER_ARRIVED = "NO ARRIBA"
DAYS_PER_HALF_YEAR = 182.625


def parse_list_rows(biobank_list: DataFrame) -> DataFrame:
    """Parse the data rows of all sample lists, resolving columns from each file's own header."""
    cells = select_columns_by_header(
        biobank_list, list(LIST_COLUMN_TYPES), LIST_HEADER_ROW
    )
    return parse_cells(cells, LIST_COLUMN_TYPES).select(
        "row_id", "file_name", *LIST_COLUMN_TYPES
    )


def listed_samples(biobank_list: DataFrame) -> DataFrame:
    """Return the rows from ``parse_list_rows`` that have a patient number (``nhc``)."""
    return drop_incomplete_rows(parse_list_rows(biobank_list), "nhc")


def fill_merged_cells(
    biobank_log: DataFrame, by: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Trim the log's cells and forward-fill each merged cell into the rows it spans."""
    trimmed = across(biobank_log, ~named("row_id", *by), TEXT)
    return forward_fill(
        trimmed,
        [name for name in MERGED_COLUMNS if name in trimmed.columns],
        ["row_id"],
        by,
    )


def get_coded_tubes(biobank_log: DataFrame) -> DataFrame:
    """Return the rows from ``fill_merged_cells`` that have a tube code. Other rows only supply merged cell values."""
    return fill_merged_cells(biobank_log).filter(isnotnull("codi_mostra"))


def _filter_arrived(tubes: DataFrame) -> DataFrame:
    return tubes.filter(col("estat_mostra") != NEVER_ARRIVED)


def filled_log(tubes: DataFrame) -> DataFrame:
    """Return the arrived tubes from ``get_coded_tubes``, still as strings, with notes forward-filled per container."""
    with_notes = forward_fill(
        tubes, ["observacions"], ["row_id"], by=["file_name", "codi_biobanc", "muestra"]
    )
    columns = (
        "row_id",
        "file_name",
        *MERGED_COLUMNS,
        "x15",
        "x16",
        "codi_mostra",
        "volum_ml",
        "observacions",
    )
    return _filter_arrived(with_notes).select(*columns).withColumnsRenamed(LOG_RENAMES)


def logged_samples(biobank_log: DataFrame) -> DataFrame:
    """Return the donor, draw date, sample type and code of each tube that arrived.

    Produces the same rows as ``typed_log``, without the cost of filling notes and indexing draws.
    """
    columns = (
        "row_id",
        "file_name",
        "nhc_dni",
        "data_obtencio",
        "tipus_de_mostra",
        "codi_mostra",
    )
    tubes = _filter_arrived(
        get_coded_tubes(biobank_log.select(*columns, "estat_mostra"))
    )
    return parse_cells(
        tubes.select(*columns), {"nhc_dni": WHOLE_NUMBER, "data_obtencio": SHEET_DATE}
    )


def count_unparseable_log_dates() -> Column:
    """Return an aggregate over ``filled_log`` that counts non-null draw and arrival dates that fail to parse."""
    return total(
        count_if(isnotnull(name) & isnull(SHEET_DATE(name)))
        for name in ("data_obtencio", "data_entrada_bb")
    )


def typed_log(filled_df: DataFrame) -> DataFrame:
    """Parse ``filled_log``, adding arrival and freezing timestamps and half-years since the donor's first draw."""
    typed_df = parse_cells(
        filled_df,
        {
            "nhc_dni": WHOLE_NUMBER,
            "data_obtencio": SHEET_DATE,
            "data_entrada_bb": SHEET_DATE,
        },
    )
    arrival_day = col("data_entrada_bb").cast("timestamp_ntz")
    half_years = datediff("data_obtencio", "first_draw") / DAYS_PER_HALF_YEAR
    return with_group_min(
        typed_df, "data_obtencio", "first_draw", ["nhc_dni"], spread_by=["row_id"]
    ).select(
        *(
            "row_id",
            "file_name",
            "codi_origen",
            "nhc_dni",
            "data_obtencio",
            "codi_biobanc",
            "muestra",
        ),
        (arrival_day + TIME_OF_DAY("hora_entrada")).alias("data_entrada_bb"),
        (arrival_day + TIME_OF_DAY("hora_congelacio")).alias("data_congelacio"),
        *(
            "estat_mostra",
            "hora_inici_processament",
            "tipus_de_mostra",
            "conservacio",
            "data_sortida",
        ),
        *(
            "ubicacio_1",
            "ubicacio_2",
            "ubicacio_3",
            "codi_mostra",
            "volum_ul",
            "observacions",
        ),
        rint(half_years).cast("int").alias("index_mostra"),
    )
