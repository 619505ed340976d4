"""Ingest workbooks and CSV files into snapshot tables.

Headers are validated per sheet, because a missing column would be loaded as nulls, and a null opt-out flag is treated
as consent. A sheet with a missing header is rejected entirely: it is logged and its rows are quarantined under
``<table>.parquet/_quarantine/sheets``. In strict mode, the run fails instead.

The same applies to a workbook that is unreadable or missing an expected sheet. Its readable rows are quarantined
under ``_quarantine/workbooks``, and ``_audit`` records the outcome for every sheet of every workbook.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_extract,
    transform,
    try_to_date,
    when,
)

from formloom.errors import SourceSchemaError
from formloom.forms.files import QUARANTINE
from formloom.functions.cells import INTEGER, NUMBER, SHEET_DATE, parse_cells
from formloom.jobs.account import summarize_outputs
from formloom.operators.joins import lookup_join
from formloom.operators.ordered import number_rows
from formloom.operators.rows import union_by_name
from formloom.operators.sheets import cells_at_positions, resolve_column_positions
from formloom.plans import cohort
from formloom.plans.biobank import LIST_COLUMN_TYPES, LIST_HEADER_ROW, parse_list_rows
from formloom.session import run_concurrently
from formloom.settings import RunSettings
from formloom.sources.deliveries import FIRST_SHEET, Delivery
from formloom.sources.schemas import RULE_TABLES, WORKBOOK_TABLES
from formloom.sources.snapshot import Snapshot
from formloom.sources.workbooks import WORKBOOK_GLOB
from formloom.storage import Folder, materialize, materialize_with_metric

SHEET_TABLES = WORKBOOK_TABLES | RULE_TABLES

_METADATA_COLUMNS = ("row_id", "file_name", "hoja")
_QUARANTINED_SHEETS_DIR = f"{QUARANTINE}/sheets"
_QUARANTINED_WORKBOOKS_DIR = f"{QUARANTINE}/workbooks"
_AUDIT_DIR = "_audit/sheets"
_MAX_REPORTED_SHEETS = 10


@dataclass(frozen=True)
class Layout:
    """Describes where a table's data is located in its source files.

    ``sheets`` are names or zero-based indexes; a ``csv`` file is a single sheet named after the file. ``aliases`` map a
    column to a normalised fallback header, used when no header matches its name; an empty alias makes it optional.
    Each sheet is loaded under the name ``<file>#<sheet>``. For a log that spans several files, ``name_pattern``
    can extract a shared name from the path; the files are then concatenated in path order.

    Each workbook, or folder of CSV sheets, must contain all ``sheets``, unless ``split`` lets them span several.
    """

    sheets: Sequence[str | int] = (FIRST_SHEET,)
    banner_rows: int = 0
    aliases: Mapping[str, str] = field(default_factory=dict)
    csv: bool = False
    workbook_names: str = WORKBOOK_GLOB
    name_pattern: str | None = None
    split: bool = False


DEFAULT_LAYOUTS = dict.fromkeys(SHEET_TABLES, Layout()) | {
    "cohort_book": Layout(sheets=tuple(cohort.SHEET_COLUMNS)),
    "biobank_list": Layout(banner_rows=1),
    "biobank_log": Layout(banner_rows=2),
}


def land_files(
    path: str,
    table: str,
    snapshot: Folder,
    layout: Layout | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Publish the files under ``path`` as the snapshot's ``table`` and return the landed and quarantined row counts.

    The ledger, corrections and code lists always use strict mode, because a partial load is worse than no load.
    """
    layout = layout or DEFAULT_LAYOUTS[table]
    settings = settings or RunSettings()
    settings = replace(settings, strict=settings.strict or table in RULE_TABLES)
    delivery = _read_delivery(snapshot.spark, path, layout)
    audit_df = materialize(delivery.audit(split=layout.split), "audit")
    _report_audit_errors(audit_df, path, layout, settings)
    accepted_sheets_df = materialize(
        audit_df.filter("accepted").select("file_name", "accepted"), "accepted-sheets"
    )
    flagged_df = lookup_join(
        delivery.rows, accepted_sheets_df, ["file_name"], spread_by=["row_no"]
    )
    accepted_df = flagged_df.filter("accepted").selectExpr(
        "file_name", "sheet AS hoja", "row_no", "cells"
    )
    accepted_df = number_rows(accepted_df, "row_id", ["file_name", "row_no"])
    if table == "biobank_list":
        shifted_df = accepted_df.withColumn(
            "row_no", col("row_no") + LIST_HEADER_ROW - 1 - layout.banner_rows
        )
        parsed_dfs = _parse_sample_lists(
            shifted_df.filter("row_no > 0"), layout.aliases, settings
        )
    else:
        parsed_dfs = _map_to_table_columns(accepted_df, table, layout, settings)
    _publish_table(
        *parsed_dfs,
        table,
        snapshot,
        {
            _AUDIT_DIR: audit_df,
            _QUARANTINED_WORKBOOKS_DIR: flagged_df.filter("accepted IS NULL").drop(
                "accepted"
            ),
        },
    )
    landed_df = Snapshot(snapshot.spark, snapshot.path).read(table)
    return summarize_outputs(
        {
            table: landed_df.select(),
            "quarantine": read_quarantined_sheets(snapshot, table).select(),
        }
    )


def land_sample_lists(
    raw_df: DataFrame,
    snapshot: Folder,
    aliases: Mapping[str, str],
    settings: RunSettings | None = None,
) -> None:
    """Publish raw sample lists as ``biobank_list``, replacing aliased headers with their canonical names."""
    _publish_table(
        *_parse_sample_lists(raw_df, aliases, settings), "biobank_list", snapshot, {}
    )


def read_sheet_audit(snapshot: Folder, table: str) -> DataFrame:
    """Return the ``Delivery.audit`` of the table's last ingestion, with ``missing_headers`` and ``landed`` per sheet."""
    rejected_sheets_df = (
        read_quarantined_sheets(snapshot, table)
        .select("file_name", "missing_headers")
        .distinct()
    )
    return (
        _read_sidecar(snapshot, table, _AUDIT_DIR)
        .join(rejected_sheets_df, "file_name", "left")
        .selectExpr(
            "book",
            "sheet_name",
            "outcome",
            "row_count",
            "accepted AND missing_headers IS NULL AS landed",
            "missing_headers",
            "error",
        )
    )


def get_sample_list_outcomes(snapshot: Folder) -> DataFrame:
    """Return each sample row's outcome: ``quarantined``, ``no_nhc``, or ``landed`` along with its parsed fields."""
    parsed_df = parse_list_rows(
        Snapshot(snapshot.spark, snapshot.path).read("biobank_list")
    )
    has_nhc = isnotnull("nhc")
    fields = {name: when(has_nhc, col(name)) for name in LIST_COLUMN_TYPES}
    landed_df = parsed_df.withColumns(
        fields | {"outcome": when(has_nhc, "landed").otherwise("no_nhc")}
    )
    quarantined_df = read_quarantined_sheets(snapshot, "biobank_list").filter(
        col("row_no") > LIST_HEADER_ROW
    )
    combined_df = union_by_name(
        [landed_df, quarantined_df.withColumn("outcome", lit("quarantined"))]
    )
    return combined_df.select(
        "row_id", "file_name", "outcome", "missing_headers", *LIST_COLUMN_TYPES
    )


def read_quarantined_sheets(snapshot: Folder, table: str) -> DataFrame:
    """Return the raw rows of the sheets rejected by the table's last ingestion, with their ``missing_headers``."""
    return _read_sidecar(snapshot, table, _QUARANTINED_SHEETS_DIR)


def read_quarantined_workbooks(snapshot: Folder, table: str) -> DataFrame:
    """Return the raw rows of the expected sheets in workbooks rejected by the table's last ingestion."""
    return _read_sidecar(snapshot, table, _QUARANTINED_WORKBOOKS_DIR)


def _read_sidecar(snapshot: Folder, table: str, name: str) -> DataFrame:
    return snapshot.spark.read.parquet((snapshot / f"{table}.parquet" / name).path)


def _read_delivery(spark: SparkSession, path: str, layout: Layout) -> Delivery:
    if layout.csv:
        return Delivery.of_csv(spark, path, layout.sheets, layout.banner_rows + 1)
    return Delivery.of_workbooks(
        spark, path, layout.sheets, layout.banner_rows + 1, layout.workbook_names
    )


def _report_audit_errors(
    audit_df: DataFrame, path: str, layout: Layout, settings: RunSettings
) -> None:
    expected_names = [sheet for sheet in layout.sheets if isinstance(sheet, str)]
    is_error = col("outcome").isin("missing", "unreadable")
    matched_name = when(
        ~is_error & col("sheet_name").isin(expected_names), col("sheet_name")
    )
    entry_count, error_count, found_names = audit_df.agg(
        count("*"), count_if(is_error), collect_set(matched_name)
    ).first()
    if error_count:
        examples = (
            audit_df.filter(is_error)
            .orderBy("book", "sheet_name")
            .take(_MAX_REPORTED_SHEETS)
        )
        details = "; ".join(
            f"{row.book} ({row.error or f'no sheet {row.sheet_name}'})"
            for row in examples
        )
        settings.check(
            error_count, f"sheets are missing or files unreadable, such as {details}"
        )
    missing_sheets = (
        [name for name in expected_names if name not in found_names]
        if entry_count
        else list(map(str, layout.sheets))
    )
    settings.check(
        len(missing_sheets),
        f"sheets are in no file under {path}: {', '.join(missing_sheets)}",
    )


def _parse_sample_lists(
    df: DataFrame, aliases: Mapping[str, str], settings: RunSettings | None
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, and all rows as annotated by ``_validate_headers``."""
    fields = list(LIST_COLUMN_TYPES)
    annotated_df = _validate_headers(
        df, dict.fromkeys(fields, lit(True)), LIST_HEADER_ROW, aliases, settings
    )

    def to_canonical_name(name: Column, index: Column) -> Column:
        return coalesce(
            *(
                when(col("places")[i] == index + 1, field_name)
                for i, field_name in enumerate(fields)
            ),
            name,
        )

    canonical_names = transform("names", to_canonical_name)
    is_header = col("row_id") == col("header_id")
    valid_df = annotated_df.filter(
        isnull("missing_headers") & (is_header | (col("row_no") != LIST_HEADER_ROW))
    )
    cells = when(
        is_header & (canonical_names != col("names")), canonical_names
    ).otherwise(col("cells"))
    return valid_df.withColumn("cells", cells), annotated_df


def _map_to_table_columns(
    df: DataFrame, table: str, layout: Layout, settings: RunSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows mapped to the table's schema, and all rows as annotated by ``_validate_headers``."""
    column_types = {
        column.name: column.dataType.simpleString() for column in SHEET_TABLES[table]
    }
    required_columns = {
        name: _is_required_column(table, name)
        for name in column_types
        if name not in _METADATA_COLUMNS
    }
    annotated_df = _validate_headers(
        df, required_columns, layout.banner_rows + 1, layout.aliases, settings
    )
    data_rows_df = annotated_df.filter(
        isnull("missing_headers") & (col("row_no") > layout.banner_rows + 1)
    )
    parsers_by_type = {"date": _parse_date_cell, "double": NUMBER, "int": INTEGER}
    column_parsers = {
        name: parsers_by_type[dtype]
        for name, dtype in column_types.items()
        if dtype in parsers_by_type
    }
    valid_df = parse_cells(
        data_rows_df.withColumns(cells_at_positions(list(required_columns))),
        column_parsers,
    )
    if layout.name_pattern:
        shared_name = nullif(
            regexp_extract("file_name", layout.name_pattern, 1), lit("")
        )
        valid_df = valid_df.withColumn("file_name", coalesce(shared_name, "file_name"))
    return valid_df, annotated_df


def _is_required_column(table: str, column: str) -> Column:
    """Return whether a sheet requires ``column``. Each sheet of the cohort workbook requires only its own columns."""
    sheet_columns = cohort.SHEET_COLUMNS if table == "cohort_book" else {}
    return ~col("hoja").isin(
        [
            name
            for name, selector in sheet_columns.items()
            if column not in selector.pick(SHEET_TABLES[table])
        ]
    )


def _parse_date_cell(column: str) -> Column:
    return coalesce(SHEET_DATE(column), try_to_date(column, "yyyy-MM-dd"))


def _validate_headers(
    df: DataFrame,
    required_columns: Mapping[str, Column],
    header_row: int,
    aliases: Mapping[str, str],
    settings: RunSettings | None,
) -> DataFrame:
    """Add each sheet's ``resolve_column_positions`` result and ``missing_headers`` to ``df``; report invalid sheets."""
    if unknown_columns := aliases.keys() - required_columns.keys():
        raise SourceSchemaError(
            f"aliases for columns that the table lacks: {', '.join(sorted(unknown_columns))}"
        )
    missing_header_exprs = (
        when(is_required & isnull(col("places")[i]), name)
        for i, (name, is_required) in enumerate(required_columns.items())
        if aliases.get(name) != ""
    )
    sheets_df = df.drop("row_id", "row_no", "cells").distinct()
    layouts_df = sheets_df.join(
        resolve_column_positions(df, list(required_columns), header_row, aliases),
        "file_name",
        "left",
    )
    layouts_df = layouts_df.withColumn(
        "missing_headers", nullif(concat_ws(",", *missing_header_exprs), lit(""))
    ).drop("hoja")
    layouts_df, invalid_count = materialize_with_metric(
        layouts_df, "layouts", count("missing_headers")
    )
    if invalid_count:
        examples = (
            layouts_df.filter(isnotnull("missing_headers"))
            .orderBy("file_name")
            .take(_MAX_REPORTED_SHEETS)
        )
        details = "; ".join(
            f"{sheet.file_name} ({sheet.missing_headers})" for sheet in examples
        )
        (settings or RunSettings()).check(
            invalid_count, f"sheets lack headers, such as {details}"
        )
    return lookup_join(df, layouts_df, ["file_name"], spread_by=["row_id"])


def _publish_table(
    valid_df: DataFrame,
    annotated_df: DataFrame,
    table: str,
    snapshot: Folder,
    extra_sidecars: dict[str, DataFrame],
) -> None:
    rejected_df = annotated_df.filter(isnotnull("missing_headers"))
    sidecars = {
        _QUARANTINED_SHEETS_DIR: rejected_df.select(
            "row_id", "file_name", "missing_headers", "row_no", "cells"
        ),
        **extra_sidecars,
    }
    with snapshot.publish(f"{table}.parquet") as staging:
        valid_df.select(*SHEET_TABLES[table].names).write.parquet(staging.path)
        write_tasks = {
            name: partial(df.write.parquet, (staging / name).path)
            for name, df in sidecars.items()
        }
        run_concurrently(snapshot.spark, write_tasks)
