"""Build tables from raw sheet rows: ``row_id``, ``file_name``, ``row_no`` and an array of ``cells``.

Each file has its own header row, so column names and order can differ between files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode,
    expr,
    lit,
    nullif,
    posexplode,
    struct,
)

from formloom.functions.headers import clean_names
from formloom.operators.joins import lookup_join


def extract_header_cells(sheet_rows: DataFrame, header_row: int) -> DataFrame:
    """Return one row per header cell: ``file_name``, 1-based ``column_no``, ``raw_header`` and ``clean_name``."""
    headers = sheet_rows.filter(col("row_no") == header_row).select(
        "file_name",
        "cells",
        posexplode(clean_names("cells")).alias("index", "clean_name"),
    )
    return headers.selectExpr(
        "file_name",
        "index + 1 AS column_no",
        "cells[index] AS raw_header",
        "clean_name",
    )


def resolve_column_positions(
    sheet_rows: DataFrame,
    columns: Sequence[str],
    header_row: int,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return ``header_id``, the cleaned ``names`` and the positions (``places``) of ``columns`` per file with a header.

    A column resolves to the leftmost header matching its name, falling back to its alias. Positions are 1-based, and
    null for columns missing from the file. If a file has several header rows, the lowest ``row_id`` is used.
    """

    def find_position(column: str) -> Column:
        candidate_names = filter(None, [column, (aliases or {}).get(column)])
        return coalesce(
            *(nullif(array_position("names", name), lit(0)) for name in candidate_names)
        ).cast("int")

    first_header = F.min(struct("row_id", "cells")).alias("header")
    headers = (
        sheet_rows.filter(col("row_no") == header_row)
        .groupBy("file_name")
        .agg(first_header)
    )
    with_names = headers.select(
        "*", explode(array(clean_names("header.cells"))).alias("names")
    )
    positions = array(*map(find_position, columns)).alias("places")
    return with_names.select(
        "file_name", col("header.row_id").alias("header_id"), "names", positions
    )


def cells_at_positions(columns: Sequence[str]) -> dict[str, Column]:
    """Map each column to its cell in rows joined to ``resolve_column_positions``; null if the row is too short."""
    return {
        name: expr(f"try_element_at(cells, places[{i}])")
        for i, name in enumerate(columns)
    }


def select_columns_by_header(
    sheet_rows: DataFrame, columns: Sequence[str], header_row: int
) -> DataFrame:
    """Return the rows below the header with ``cells`` replaced by ``columns`` as strings. Missing columns are null."""
    positions = resolve_column_positions(sheet_rows, columns, header_row).select(
        "file_name", "places"
    )
    data_rows = lookup_join(
        sheet_rows.filter(col("row_no") > header_row),
        positions,
        ["file_name"],
        spread_by=["row_no"],
    )
    return data_rows.withColumns(cells_at_positions(columns)).drop("cells", "places")
