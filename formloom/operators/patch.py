"""Cell-level updates to a keyed table from a long-format table of fixes.

The fixes have the columns ``row_id``, ``target_key``, ``target_column`` and ``new_value``. If several
fixes target one cell, the highest ``row_id`` takes precedence. Fixes are aggregated to one row per key
before the join, so neither their volume nor a frequently corrected cell can skew it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from formloom.functions.cells import quoted
from formloom.operators.sizes import with_join_hint


def fix_id_column(column: str) -> str:
    """Return the name of the ``resolve_fixes`` column that holds the ``row_id`` of the fix to ``column``."""
    return f"_id_{column}"


def _fix_value_column(column: str) -> str:
    return f"_value_{column}"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def resolve_fixes(fixes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per key with the id and value of the latest fix to each column, if any."""
    latest_fixes = (
        f"max(struct(row_id, new_value)) FILTER (WHERE target_column = {_sql_string_literal(name)})"
        for name in columns
    )
    per_key = fixes.groupBy("target_key").agg(
        *(expr(f"{fix_sql} AS _{i}") for i, fix_sql in enumerate(latest_fixes))
    )
    return per_key.selectExpr(
        f"target_key AS {quoted(key)}",
        *(
            f"_{i}.row_id AS {quoted(fix_id_column(name))}"
            for i, name in enumerate(columns)
        ),
        *(
            f"_{i}.new_value AS {quoted(_fix_value_column(name))}"
            for i, name in enumerate(columns)
        ),
    )


def patched_cell_sql(column: str) -> str:
    """Return SQL for the patched ``column`` in rows joined to ``resolve_fixes``. A null fix value clears the cell."""
    return f"IF({quoted(fix_id_column(column))} IS NULL, {quoted(column)}, {quoted(_fix_value_column(column))}) AS {quoted(column)}"


def patch_cells(
    df: DataFrame, fixes: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Apply ``fixes`` to ``columns`` of ``df``. Fixes to other columns or unknown keys are ignored."""
    with_fixes = df.join(
        with_join_hint(resolve_fixes(fixes, key, columns)), key, "left"
    )
    return with_fixes.selectExpr(
        *(
            patched_cell_sql(name) if name in columns else quoted(name)
            for name in df.columns
        )
    )


def column_value_by_name(name_column: str, columns: Sequence[str]) -> Column:
    """Return, for each row, the value of whichever of ``columns`` is named in ``name_column``."""
    branches = " ".join(
        f"WHEN {_sql_string_literal(column)} THEN {quoted(column)}"
        for column in columns
    )
    return expr(f"CASE {quoted(name_column)} {branches} END")
