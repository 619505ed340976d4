"""Schema inference that gives each string column the narrowest type that fits all its values.

Spark's built-in inference would read the hospital number ``0042`` as 42, treats ``NaN`` and ``1d`` as numbers, and
can't split files with multiline cells. Here each cell is classified independently and a single aggregation collects
the few distinct cell types per column, so the result doesn't depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, isnotnull, posexplode, when

from formloom.functions.cells import NUMBER, TIMESTAMP, quoted

# Boolean literals used by CSV exports.
_TRUE = ("T", "TRUE", "True", "true")
_FALSE = ("F", "FALSE", "False", "false")

# Column types, narrowest first, with the cell types each accepts. Any other combination falls back to string.
_COMPATIBLE_TYPES = {
    "boolean": {"boolean"},
    "bigint": {"bigint"},
    "double": {"bigint", "double"},
    "date": {"date"},
    "timestamp": {"date", "timestamp"},
}


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer ``boolean``, ``bigint``, ``double``, ``date``, ``timestamp`` or ``string`` for each trimmed string column.

    Nulls fit any type, so an all-null column is boolean. A bigint has up to 18 digits. A leading zero before
    another digit marks a code, not a number. Dates are ``yyyy-MM-dd``, and are read as midnight in timestamp columns.
    """
    cells = df.select(
        posexplode(array(*map(quoted, df.columns))).alias("place", "cell")
    )
    observed_types: list[set[str]] = [set() for _ in df.columns]
    for index, cell_type in (
        cells.filter("cell IS NOT NULL")
        .select("place", _infer_cell_type("cell"))
        .distinct()
        .collect()
    ):
        observed_types[index].add(cell_type)
    column_types = (
        next(
            (
                dtype
                for dtype, allowed in _COMPATIBLE_TYPES.items()
                if observed <= allowed
            ),
            "string",
        )
        for observed in observed_types
    )
    return dict(zip(df.columns, column_types))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns of ``df`` to the types returned by ``infer_types``. Timestamps have no time zone."""
    sql_types = {
        name: "timestamp_ntz" if dtype == "timestamp" else dtype
        for name, dtype in types.items()
    }
    return df.select(
        *(col(quoted(name)).cast(sql_types[name]).alias(name) for name in df.columns)
    )


def _infer_cell_type(column: str) -> Column:
    cell = col(column)
    is_valid_date = isnotnull(cell.try_cast("date"))
    return (
        when(cell.rlike(r"\A[+-]?(0|[1-9][0-9]{0,17})\z"), "bigint")
        .when(cell.isin(*_TRUE, *_FALSE), "boolean")
        .when(cell.rlike(r"\A[+-]?0[0-9]"), "string")
        .when(isnotnull(NUMBER(column)), "double")
        .when(
            cell.rlike(r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z") & is_valid_date, "date"
        )
        .when(isnotnull(TIMESTAMP(column)), "timestamp")
        .otherwise("string")
    )
