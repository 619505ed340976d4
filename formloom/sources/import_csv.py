"""Reading and writing the CSV dialect that the study's data capture system imports.

Files are UTF-8 and comma-separated, each with a header. Nulls and empty strings are written as empty fields,
dates and timestamps as ``yyyy-MM-dd``, and whole numbers without a decimal point. Quotes are escaped by
doubling. Backslashes and leading or trailing whitespace are preserved as is.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    octet_length,
    replace,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from formloom.functions.cells import quoted
from formloom.functions.logic import as_column, total
from formloom.functions.selectors import of_type
from formloom.storage import Folder

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FIELDS_PER_CHUNK = 16


def _format_date(column: str) -> Column:
    return expr(f"string(date({quoted(column)}))")


def _format_number(column: str) -> Column:
    value = quoted(column)
    return expr(
        f"CASE WHEN {value} != rint({value}) THEN string({value})"
        f" WHEN abs({value}) < 1e18 THEN string(bigint({value}))"
        f" WHEN NOT isnan({value}) AND {value} IS NOT NULL THEN format_string('%.0f', {value}) END"
    )


def _format_boolean(column: str) -> Column:
    return expr(f"upper(string({quoted(column)}))")


_FORMATTERS = (
    (of_type(DateType, TimestampType, TimestampNTZType), _format_date),
    (of_type(DoubleType, FloatType), _format_number),
    (of_type(BooleanType), _format_boolean),
)


def _format_columns(df: DataFrame) -> dict[str, Column]:
    return {
        name: formatter(name)
        for selector, formatter in _FORMATTERS
        for name in selector(df)
    }


def format_import_line(df: DataFrame) -> Column:
    """Format each row of ``df`` as a CSV line with no terminator, for callers that need its size before writing."""
    return concat_ws(",", *_build_line_chunks(df))


def import_line_bytes(df: DataFrame) -> Column:
    """Return the size in bytes of the ``format_import_line`` output, including the line terminator.

    Use both in the same ``select``. Subexpression elimination then evaluates each shared chunk once, in its own
    generated method. A single method for a wide row would be too large for the JVM to compile.
    """
    return total(octet_length(chunk) + 1 for chunk in _build_line_chunks(df))


def _build_line_chunks(df: DataFrame) -> list[Column]:
    formatted = _format_columns(df)

    def format_field(name: str, dtype: str) -> Column:
        cell = col(quoted(name))
        if dtype != "string":
            return formatted.get(name, cell.cast("string"))
        quoted_cell = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(cell.rlike('[",\r\n]'), quoted_cell).otherwise(cell)

    fields = [format_field(name, dtype) for name, dtype in df.dtypes]
    chunks = (
        fields[i : i + _FIELDS_PER_CHUNK]
        for i in range(0, len(fields), _FIELDS_PER_CHUNK)
    )
    return [array_join(array(*chunk), ",", "") for chunk in chunks]


def format_header_line(columns: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(columns)
    return buffer.getvalue().removesuffix("\r\n")


def write_import_csv(
    df: DataFrame,
    folder: Folder,
    order_by: Sequence[Column | str] = (),
    num_partitions: int | None = None,
) -> None:
    """Write ``df`` to a new folder. Read in file name order, the rows are sorted by ``order_by`` with nulls last.

    Sorted output is split into ``num_partitions`` range partitions if given; otherwise Spark chooses the number.
    """
    # Project computed sort keys into columns first, or Spark would re-evaluate them on every comparison.
    sort_keys = {f"_key_{i}": as_column(key) for i, key in enumerate(order_by)}
    sort_order = [asc_nulls_last(key) for key in sort_keys]
    if sort_keys and num_partitions:
        sorted_df = (
            df.withColumns(sort_keys)
            .repartitionByRange(num_partitions, *sort_order)
            .sortWithinPartitions(*sort_order)
            .drop(*sort_keys)
        )
    else:
        sorted_df = (
            df.withColumns(sort_keys).orderBy(*sort_order).drop(*sort_keys)
            if sort_keys
            else df
        )
    formatted_df = sorted_df.withColumns(_format_columns(df))
    formatted_df.write.options(**_DIALECT, nullValue="", emptyValue="").csv(folder.path)


def read_import_csv(folder: Folder, columns: Sequence[str]) -> DataFrame:
    """Read every field as a string, and empty fields as null. A mismatched header or malformed row is an error."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    reader = folder.spark.read.options(
        **_DIALECT, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    return reader.schema(schema).csv(folder.path)
