"""Reading and validating deliveries: folders of workbooks that should each contain certain sheets.

Each workbook is validated independently. Checking across workbooks would let a sheet from another site mask a
misspelled sheet in this one, which would then be silently skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat,
    concat_ws,
    count_if,
    lit,
    regexp_replace,
    replace,
    size,
    substring_index,
    url_decode,
    when,
)

from formloom.operators.joins import lookup_join
from formloom.operators.rows import union_by_name
from formloom.sources.sheets import inspect_csv_sheets
from formloom.sources.workbooks import WORKBOOK_GLOB, inspect_workbooks
from formloom.storage import materialize

FIRST_SHEET = 0


@dataclass(frozen=True)
class Delivery:
    """The rows and sheet inventory of a delivery. ``expected`` lists sheets by name or zero-based index.

    ``rows`` has ``book``, ``sheet``, ``row_no`` and ``cells`` for the expected sheets. ``inventory`` has ``book``,
    ``sheet``, ``sheet_no`` and ``row_count`` for every sheet, and ``book`` and ``error`` for every unreadable file.
    In both, ``file_name`` identifies a sheet as ``<file>#<sheet>``.
    """

    expected: Sequence[str | int]
    rows: DataFrame
    inventory: DataFrame

    @classmethod
    def of_workbooks(
        cls,
        spark: SparkSession,
        path: str,
        expected: Sequence[str | int],
        header_row: int = 1,
        pattern: str = WORKBOOK_GLOB,
    ) -> Delivery:
        inspected_df = inspect_workbooks(spark, path, expected, header_row, pattern)
        labeled_df = inspected_df.withColumns(
            {"book": col("file_name"), "file_name": _sheet_path()}
        )
        rows = labeled_df.filter("row_no IS NOT NULL").select(
            "book", "file_name", "sheet", "row_no", "cells"
        )
        return cls(
            expected,
            rows,
            materialize(
                labeled_df.filter("row_no IS NULL").drop("row_no", "cells"), "inventory"
            ),
        )

    @classmethod
    def of_csv(
        cls,
        spark: SparkSession,
        path: str,
        expected: Sequence[str | int],
        header_row: int = 1,
    ) -> Delivery:
        """Read each CSV file as a sheet named after the file.

        When sheets are expected by name, each folder that contains files is treated as one workbook. A workbook is
        unreadable if ``inspect_csv_sheets`` rejects any of its files.
        """
        book = (
            col("file_name")
            if FIRST_SHEET in expected
            else regexp_replace("file_name", r"/[^/]*\z", "")
        )
        valid_df, invalid_df = (
            df.withColumn("sheet", _file_stem())
            for df in inspect_csv_sheets(spark, path)
        )
        labeled_df = valid_df.withColumns(
            {"book": book, "file_name": _sheet_path(), "sheet_no": lit(FIRST_SHEET)}
        )
        rows = materialize(labeled_df, "sheet-rows")
        sheets = rows.groupBy("book", "file_name", "sheet", "sheet_no").agg(
            count_if(col("row_no") > header_row).alias("row_count")
        )
        errors = invalid_df.select(
            book.alias("book"), concat_ws(": ", "sheet", "error").alias("error")
        )
        inventory = materialize(union_by_name([sheets, errors]), "inventory")
        return cls(
            expected,
            rows.filter(_matches_any_sheet(expected)).drop("sheet_no"),
            inventory,
        )

    def audit(self, *, split: bool = False) -> DataFrame:
        """Return one row per ``book`` and expected or present ``sheet_name``, plus one per unreadable workbook.

        ``outcome`` is ``found``, ``missing``, ``unexpected`` or ``unreadable``; unreadable rows include the ``error``.
        ``row_count`` counts the rows below the header. A found sheet is ``accepted`` if its workbook has no missing
        sheets. If the sheets are ``split`` across workbooks, they count as missing only when a workbook has none of them.
        """
        labels = (
            sheet if isinstance(sheet, str) else f"sheet {sheet + 1}"
            for sheet in self.expected
        )
        missing_labels = (
            when(~bool_or(_matches_any_sheet([sheet])), label)
            for sheet, label in zip(self.expected, labels)
        )
        books = self.inventory.groupBy("book").agg(
            F.max("error").alias("error"),
            array_compact(array(*missing_labels)).alias("absent"),
        )
        books = books.withColumn(
            "complete", size("absent") < (len(self.expected) if split else 1)
        )
        readable_books = books.filter("error IS NULL")
        is_expected = _matches_any_sheet(self.expected)
        sheets = lookup_join(
            self.inventory.drop("error"),
            readable_books,
            ["book"],
            "inner",
            spread_by=["sheet"],
        )
        outcomes = [
            sheets.select(
                "book",
                col("sheet").alias("sheet_name"),
                when(is_expected, "found").otherwise("unexpected").alias("outcome"),
                "row_count",
                (is_expected & col("complete")).alias("accepted"),
                "file_name",
            ),
            readable_books.filter("NOT complete").selectExpr(
                "book", "explode(absent) AS sheet_name", "'missing' AS outcome"
            ),
            books.filter("error IS NOT NULL").selectExpr(
                "book", "'unreadable' AS outcome", "error"
            ),
        ]
        return union_by_name(outcomes).fillna({"accepted": False})


def _file_stem() -> Column:
    basename = url_decode(
        replace(substring_index("file_name", "/", -1), lit("+"), lit("%2B"))
    )
    return regexp_replace(basename, r"\.[^.]*\z", "")


def _sheet_path() -> Column:
    return concat("file_name", lit("#"), "sheet")


def _matches_any_sheet(sheets: Sequence[str | int]) -> Column:
    return reduce(
        or_,
        (
            col("sheet" if isinstance(sheet, str) else "sheet_no").eqNullSafe(sheet)
            for sheet in sheets
        ),
    )
