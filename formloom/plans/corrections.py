"""Apply and audit manual corrections to the clinic database, which are stored in a table and patch the raw text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    max_by,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType

from formloom.operators.joins import lookup_join
from formloom.operators.patch import column_value_by_name, patch_cells
from formloom.operators.rows import union_with_label
from formloom.operators.sizes import with_join_hint
from formloom.sources.schemas import CLINIC_TABLES

# Maps each correctable table to the key column that identifies a correction's target row.
TARGET_KEYS = {"pacientes": "pid", "datos_clinicos": "pid", "fun_res": "id"}

CELL_KEY = ("target_table", "target_key", "target_column")


def correctable_columns(table: str) -> list[str]:
    """Return the table's string columns, excluding its key."""
    string_columns = (
        field.name for field in CLINIC_TABLES[table] if field.dataType == StringType()
    )
    return [name for name in string_columns if name != TARGET_KEYS[table]]


def get_table_fixes(table: str, corrections_df: DataFrame) -> DataFrame:
    """Return one table's corrections, converting ``yyyy-MM-dd`` dates to the database's ``dd-MM-yyyy`` format."""
    value = col("new_value")
    day_first = regexp_replace(
        value, r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$3-$2-$1"
    )
    normalized_value = when(
        col("target_column").startswith("fecha_"), day_first
    ).otherwise(value)
    return corrections_df.filter(col("target_table") == table).withColumn(
        "new_value", normalized_value
    )


def corrected(table: str, raw_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Apply all valid corrections to the raw ``table``. No rows are added or removed."""
    return patch_cells(
        raw_df,
        get_table_fixes(table, corrections_df),
        TARGET_KEYS[table],
        correctable_columns(table),
    )


def _with_cell_value(
    cells_df: DataFrame, table: str, table_df: DataFrame, output_column: str
) -> DataFrame:
    """Add each cell's value in ``table_df`` as ``output_column``, dropping cells with an unmatched key."""
    keyed_df = table_df.withColumnRenamed(TARGET_KEYS[table], "target_key")
    value = column_value_by_name("target_column", correctable_columns(table))
    return (
        with_join_hint(cells_df)
        .join(keyed_df, "target_key")
        .select(*cells_df.columns, value.alias(output_column))
    )


def build_correction_audit(
    corrections_df: DataFrame,
    raw_tables: Mapping[str, DataFrame],
    corrected_tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per cell targeted by valid corrections, with the latest correction id and the old and new values.

    The new value is read from ``corrected_tables`` if provided.
    """

    def audit_table(table: str) -> DataFrame:
        latest_df = (
            get_table_fixes(table, corrections_df)
            .filter(col("target_column").isin(correctable_columns(table)))
            .groupBy("target_key", "target_column")
            .agg(
                F.max("row_id").alias("correction_id"),
                max_by("new_value", "row_id").alias("stored_value"),
            )
        )
        cells_df = _with_cell_value(latest_df, table, raw_tables[table], "old_value")
        return (
            _with_cell_value(
                cells_df.drop("stored_value"),
                table,
                corrected_tables[table],
                "stored_value",
            )
            if corrected_tables
            else cells_df
        )

    audit_df = union_with_label(
        {table: audit_table(table) for table in TARGET_KEYS}, "target_table"
    )
    return audit_df.select(*CELL_KEY, "correction_id", "old_value", "stored_value")


def _rejection_reason(key_exists: Column) -> Column:
    """Return the reason a correction is rejected, or null if it targets a valid cell."""
    table = col("target_table")
    column = col("target_column")
    column_exists = coalesce(
        *(
            when(table == name, column.isin(correctable_columns(name)))
            for name in TARGET_KEYS
        )
    )
    return (
        when(isnull(column_exists), "unknown_table")
        .when(~column_exists, "bad_column")
        .when(~key_exists, "unknown_key")
    )


def audit(corrections_df: DataFrame, raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add each correction's ``outcome`` and, unless rejected, ``winner_id``: the latest correction to the same cell."""
    outcome = (
        _rejection_reason(key_exists=isnotnull("correction_id"))
        .when(col("correction_id") != col("row_id"), "superseded")
        .when(equal_null("old_value", "stored_value"), "unchanged")
        .otherwise("applied")
    )
    joined_df = lookup_join(
        corrections_df,
        build_correction_audit(corrections_df, raw_tables),
        CELL_KEY,
        spread_by=["row_id"],
    )
    return joined_df.select(
        *corrections_df.columns,
        outcome.alias("outcome"),
        col("correction_id").alias("winner_id"),
    )


def find_rejected_corrections(
    corrections_df: DataFrame, raw_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return corrections with no valid target cell, with the reason as ``outcome``. Reads only the raw tables' keys."""
    join_keys = ["target_table", "target_key"]
    keys_by_table = {
        table: df.selectExpr(f"{TARGET_KEYS[table]} AS target_key")
        for table, df in raw_tables.items()
    }
    target_keys_df = with_join_hint(corrections_df.select(*join_keys).distinct())
    matched_keys_df = (
        union_with_label(keys_by_table, "target_table")
        .join(target_keys_df, join_keys)
        .withColumn("found", lit(True))
    )
    joined_df = lookup_join(
        corrections_df, matched_keys_df, join_keys, spread_by=["row_id"]
    )
    outcome = _rejection_reason(key_exists=isnotnull("found"))
    return joined_df.select(*corrections_df.columns, outcome.alias("outcome")).filter(
        isnotnull("outcome")
    )
