"""Read folders of ``.xlsx`` workbooks as sheet rows.

Spark distributes the files across tasks. A workbook is a zip archive and is not splittable, but the format
limits a sheet to about a million rows, and each sheet is streamed row by row.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterator
from datetime import datetime, timedelta
from functools import reduce
from itertools import islice
from typing import IO
from urllib.parse import unquote
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, isnotnull, isnull, lit
from pyspark.sql.pandas.types import from_arrow_schema

from formloom.operators.rows import union_by_name
from formloom.storage import list_file_paths, materialize_with_metric

# Names starting with a tilde are lock files for open workbooks. The unsupported binary formats are matched
# so that those files are explicitly rejected rather than silently skipped.
WORKBOOK_GLOB = "[!~]*.[xX][lL]{[sS],[sS][xXmMbB]}"

_EXCEL_EPOCH = datetime(1899, 12, 30)
_EPOCH_1904_OFFSET_DAYS = (datetime(1904, 1, 1) - _EXCEL_EPOCH).days
# Built-in Open XML number formats that include a calendar date (time-only formats are excluded).
_DATE_FORMAT_IDS = {14, 15, 16, 17, 22}
# Non-placeholder parts of a number format code: quoted or escaped text, colours and locales, and AM/PM.
_FORMAT_LITERAL = re.compile(r'"[^"]*"|[\\_*].|\[(?![hs]+\])[^]]*\]|am/pm')
_ESCAPED_CHARACTER = re.compile("_x(00[0-9A-Fa-f]{2})_")
_ROW_FIELDS = {
    "file_name": pa.string(),
    "sheet": pa.string(),
    "row_no": pa.int64(),
    "cells": pa.list_(pa.string()),
}
_SCHEMA = pa.schema(
    _ROW_FIELDS
    | {"sheet_no": pa.int32(), "row_count": pa.int64(), "error": pa.string()}
)
# Exceptions raised when decoding a truncated, corrupt, encrypted or unsupported file.
_FORMAT_ERRORS = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError)
_CORRUPT_FILE_ERRORS = (
    *_FORMAT_ERRORS,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    OverflowError,
    RuntimeError,
)
_MAX_COLUMNS = 16_384
_PARSE_CHUNK_BYTES = 16 << 10


def read_workbooks(
    spark: SparkSession,
    path: str,
    sheets: Collection[str | int] | None = None,
    pattern: str = WORKBOOK_GLOB,
) -> DataFrame:
    """Read the workbooks under ``path`` as ``file_name``, ``sheet``, ``row_no`` and ``cells``.

    ``sheets`` selects sheets by name or 0-based index, and the rest are not decoded; by default all are read.
    A row is included if it stores any value, even an empty string. Rows with only formatting are skipped.

    Cells hold the raw stored text, so a formula yields its cached result and a merged cell appears only in its top
    row. Dates are returned as serial day numbers since 1899-12-30, including ISO dates (strict Open XML) and dates in
    the 1904 date system (older Macs), which are detected by their cell format. Empty cells and error values are
    null. An unreadable file raises an error.
    """
    return _decode_workbooks(
        _read_binary_files(spark, path, pattern), sheets, header_row=None
    ).select(*_ROW_FIELDS)


def inspect_workbooks(
    spark: SparkSession,
    path: str,
    sheets: Collection[str | int],
    header_row: int,
    pattern: str = WORKBOOK_GLOB,
) -> DataFrame:
    """Materialize the ``read_workbooks`` rows plus summary rows (null ``row_no``) collected in the same pass.

    Every sheet, selected or not, gets a summary row with its ``sheet_no`` and ``row_count`` below ``header_row``. A
    file that cannot be fully read gets one with the ``error``; any rows already emitted for it must be discarded.
    """
    files = _read_binary_files(spark, path, pattern)
    is_file_summary = isnull("sheet")
    decoded, n_files_read = materialize_with_metric(
        _decode_workbooks(files, sheets, header_row),
        "workbooks",
        count_if(is_file_summary),
    )
    result = decoded.where(~is_file_summary | isnotnull("error"))
    # Spark lists zero-byte files, such as failed uploads, but never assigns them to a task.
    if len(listed_paths := list_file_paths(files)) == n_files_read:
        return result
    listed_files = spark.createDataFrame(pa.table({"file_name": listed_paths}))
    empty_files = listed_files.join(decoded.where(is_file_summary), "file_name", "anti")
    return union_by_name(
        [result, empty_files.withColumn("error", lit("the file is empty"))]
    )


def _read_binary_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(path)
    )


def _decode_workbooks(
    files: DataFrame, sheets: Collection[str | int] | None, header_row: int | None
) -> DataFrame:
    """Decode workbooks. With ``header_row``, add sheet and file summary rows and report errors instead of raising."""
    inspect_mode = header_row is not None

    # The helpers are nested so that they are serialized with the task and executors don't need this package installed.
    def extract_text(item: ElementTree.Element) -> str:
        if (
            len(item) == 1
            and not len(only_child := item[0])
            and only_child.tag.endswith("}t")
        ):
            text = only_child.text or ""
        else:
            runs = (
                node
                for child in item
                if not child.tag.endswith("}rPh")
                for node in child.iter()
            )
            text = "".join(run.text or "" for run in runs if run.tag.endswith("}t"))
        return (
            _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
            if "_x" in text
            else text
        )

    def to_serial_date(iso_value: str) -> str:
        timestamp = (
            iso_value
            if iso_value[4:5] == "-"
            else f"{_EXCEL_EPOCH.date()}T{iso_value.removeprefix('T')}"
        )
        elapsed = datetime.fromisoformat(timestamp).replace(tzinfo=None) - _EXCEL_EPOCH
        return str(elapsed / timedelta(days=1)).removesuffix(".0")

    def is_date_format(format_id: str, format_codes: dict[str, str]) -> bool:
        if format_id not in format_codes:
            return int(format_id) in _DATE_FORMAT_IDS
        letters = set(_FORMAT_LITERAL.sub("", format_codes[format_id].lower()))
        # In a format with hours or seconds, "m" means minutes rather than months.
        return bool(letters & {"d", "y"}) or (
            "m" in letters and not letters & {"h", "s"}
        )

    def find_date1904_styles(
        workbook: ElementTree.Element, styles_part: IO[bytes] | None, file_name: str
    ) -> set[str]:
        if not any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        ):
            return set()
        if styles_part is None:
            raise ValueError(
                f"{file_name} counts days from 1904, but has no formats that tell its dates from numbers"
            )
        styles = ElementTree.parse(styles_part)
        format_codes = {
            fmt.attrib["numFmtId"]: fmt.attrib["formatCode"]
            for fmt in styles.iterfind("{*}numFmts/{*}numFmt")
        }
        format_ids = (
            style.get("numFmtId", "0") for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return {
            str(index)
            for index, format_id in enumerate(format_ids)
            if is_date_format(format_id, format_codes)
        }

    class ColumnNumberCache(dict):
        def __missing__(self, letters: str) -> int:
            column_no = reduce(
                lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters, 0
            )
            if column_no > _MAX_COLUMNS:
                raise ValueError(f"no sheet has a column {letters}")
            return self.setdefault(letters, column_no)

    column_numbers = ColumnNumberCache()

    def parse_cells(
        row: ElementTree.Element, shared_strings: list[str], date1904_styles: set[str]
    ) -> list[str | None]:
        cells: list[str | None] = []
        namespace = row.tag.removesuffix("row")
        value_tag = f"{namespace}v"
        inline_string_tag = f"{namespace}is"
        for cell in row.findall(f"{namespace}c"):
            if cell_ref := cell.get("r"):
                cells += [None] * (
                    column_numbers[cell_ref.rstrip("0123456789")] - 1 - len(cells)
                )
            if not len(cell) or (cell_type := cell.get("t")) == "e":
                value = None
            elif cell_type == "inlineStr":
                value = ""
                for item in cell.findall(inline_string_tag):
                    value += extract_text(item)
            elif value := cell.findtext(value_tag):
                if cell_type == "s":
                    value = shared_strings[int(value)]
                elif cell_type == "d":
                    value = to_serial_date(value)
                elif cell_type in (None, "n") and cell.get("s", "0") in date1904_styles:
                    value = str(float(value) + _EPOCH_1904_OFFSET_DAYS).removesuffix(
                        ".0"
                    )
            cells.append(value or None)
        return cells

    def drain_completed(
        parent: ElementTree.Element, tag: str, is_open: bool
    ) -> Iterator[ElementTree.Element]:
        """Yield and remove fully parsed ``tag`` elements. The last child of an open element may be incomplete."""
        completed = slice(-1 if is_open else None)
        for child in parent[completed]:
            if child.tag.endswith(tag):
                yield child
            else:
                yield from drain_completed(child, tag, is_open=False)
        del parent[completed]
        if len(parent) and not parent[0].tag.endswith(tag):
            yield from drain_completed(parent[0], tag, is_open=True)

    def iter_elements(part: IO[bytes], tag: str) -> Iterator[ElementTree.Element]:
        """Stream ``tag`` elements, pruning the tree. Unlike ``iterparse``, this runs no Python for their children."""
        builder = ElementTree.TreeBuilder()
        root = builder.start("part", {})
        parser = ElementTree.XMLParser(target=builder)
        try:
            while xml_chunk := part.read(_PARSE_CHUNK_BYTES):
                parser.feed(xml_chunk)
                yield from drain_completed(root, tag, is_open=True)
            parser.close()
        except ElementTree.ParseError:
            yield from drain_completed(root, tag, is_open=True)
            raise
        yield from drain_completed(root, tag, is_open=False)

    def iter_populated_rows(
        sheet_part: IO[bytes],
    ) -> Iterator[tuple[int, ElementTree.Element]]:
        row_no = 0
        for row in iter_elements(sheet_part, "}row"):
            row_no = int(row.get("r", row_no + 1))
            if any(map(len, row)):
                yield row_no, row

    class OpenXmlPackage(zipfile.ZipFile):
        """A workbook archive. Part names and casing vary by writer, so parts are resolved through relationships."""

        def __init__(self, content: bytes) -> None:
            super().__init__(io.BytesIO(content))
            self._stored = {self._normal(name): name for name in self.namelist()}

        def part(self, name: str, required: bool = True) -> IO[bytes] | None:
            entry_name = self._stored.get(self._normal(name))
            return self.open(entry_name or name) if entry_name or required else None

        def links(self, source: str) -> dict[str, str]:
            """Return the relationship targets of ``source``, keyed by both ID and ``/<last segment of the type>``."""
            folder, name = posixpath.split(source)
            rels_part = self.part(f"{folder}/_rels/{name}.rels", required=False)
            return {
                key: posixpath.join(folder, rel.attrib["Target"])
                for rel in (ElementTree.parse(rels_part).getroot() if rels_part else ())
                for key in (
                    rel.get("Id"),
                    "/" + posixpath.basename(rel.get("Type", "")),
                )
            }

        @staticmethod
        def _normal(name: str) -> str:
            return (
                posixpath.normpath(unquote(name).replace("\\", "/")).lstrip("/").lower()
            )

    def read_rows(file_name: str, content: bytes) -> Iterator[tuple]:
        with OpenXmlPackage(content) as package:
            workbook_path = package.links("/").get("/officeDocument", "xl/workbook.xml")
            workbook = ElementTree.parse(package.part(workbook_path)).getroot()
            part_paths = package.links(workbook_path)
            strings_part, styles_part = (
                package.part(
                    part_paths.get(f"/{part_type}", f"xl/{part_type}.xml"),
                    required=False,
                )
                for part_type in ("sharedStrings", "styles")
            )
            shared_strings = (
                [extract_text(item) for item in iter_elements(strings_part, "}si")]
                if strings_part
                else []
            )
            date1904_styles = find_date1904_styles(workbook, styles_part, file_name)
            if not (sheet_elements := workbook.findall("{*}sheets/{*}sheet")):
                raise ValueError(f"{file_name} has no sheets")
            for sheet_no, sheet in enumerate(sheet_elements):
                name, row_count = sheet.attrib["name"], 0
                is_selected = sheets is None or sheet_no in sheets or name in sheets
                if not is_selected and not inspect_mode:
                    continue
                [rel_id] = (
                    value
                    for key, value in sheet.items()
                    if key.endswith("relationships}id")
                )
                for row_no, row in iter_populated_rows(
                    package.part(part_paths[rel_id])
                ):
                    row_count += inspect_mode and row_no > header_row
                    if is_selected:
                        yield file_name, name, row_no, parse_cells(
                            row, shared_strings, date1904_styles
                        ), sheet_no, None, None
                if inspect_mode:
                    yield file_name, name, None, None, sheet_no, row_count, None

    def read_rows_with_status(file_name: str, content: bytes) -> Iterator[tuple]:
        error = None
        try:
            yield from read_rows(file_name, content)
        except _CORRUPT_FILE_ERRORS as exc:
            error = f"{type(exc).__name__}: {exc}"
        yield file_name, None, None, None, None, None, error

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read_file = read_rows_with_status if inspect_mode else read_rows
        workbooks = (
            workbook
            for batch in batches
            for workbook in zip(batch["path"], batch["content"])
        )
        rows = (
            row
            for name, content in workbooks
            for row in read_file(name.as_py(), content.as_py())
        )
        while chunk := list(islice(rows, 10_000)):
            yield pa.record_batch(list(zip(*chunk)), schema=_SCHEMA)

    # Spark packs the largest files into one task. Decoding costs far more than a shuffle, so repartition to avoid skew.
    spark = files.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return (
        files.select("path", "content")
        .repartition(num_partitions, "path")
        .mapInArrow(decode, from_arrow_schema(_SCHEMA))
    )
