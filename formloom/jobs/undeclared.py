"""Ingest a CSV source that has no declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    count,
    expr,
    get,
    lit,
    sort_array,
    transform,
)

from formloom.errors import SourceSchemaError
from formloom.functions.cells import TEXT, quoted
from formloom.functions.logic import nullify_tokens
from formloom.operators.joins import lookup_join
from formloom.sources.inference import infer_types, cast_columns
from formloom.sources.sheets import read_csv_sheets
from formloom.storage import Folder, materialize, scratch_scope

NULL_TOKENS = ("NA",)


def land_with_inferred_schema(
    path: str,
    table_name: str,
    snapshot: Folder,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Publish all rows of the CSV files under ``path`` as ``table_name``, cast to the types from ``infer_types``.

    Returns the column profile of the written table (see ``profile_columns``).
    """
    with scratch_scope(), snapshot.publish(f"{table_name}.parquet") as staging:
        raw_df = read_csv_with_header(snapshot.spark, path, null_tokens)
        cast_columns(raw_df, infer_types(raw_df)).write.parquet(staging.path)
    return profile_columns(
        snapshot.spark.read.parquet((snapshot / f"{table_name}.parquet").path)
    )


def read_csv_with_header(
    spark: SparkSession, path: str, null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Read CSV files with header rows as trimmed strings, converting empty values and ``null_tokens`` to null.

    All files must have the same columns, in any order; the result uses the first file's order. No cell is dropped:
    unnamed columns are named by position (``x3``), and duplicate names get the position as a suffix (``name_3``).
    """
    rows = read_csv_sheets(spark, path)
    headers = materialize(
        rows.filter("row_no = 1").select("file_name", _column_names().alias("names")),
        "headers",
    )
    if (first_header := headers.orderBy("file_name").first()) is None:
        raise SourceSchemaError(f"no file under {path} has a header")
    expected_names = lit(first_header.names)
    if (
        mismatch := headers.filter(sort_array("names") != sort_array(expected_names))
        .orderBy("file_name")
        .first()
    ):
        differing_cols = ", ".join(
            sorted(set(first_header.names) ^ set(mismatch.names))
        )
        raise SourceSchemaError(
            f"{mismatch.file_name} and {first_header.file_name} differ in the columns {differing_cols}"
        )

    positions = transform(
        expected_names, lambda name: array_position("names", name).cast("int")
    ).alias("places")
    layouts = materialize(headers.select("file_name", positions), "layouts")
    joined = lookup_join(
        rows.filter("row_no > 1"), layouts, ["file_name"], spread_by=["row_no"]
    )
    aligned = joined.selectExpr(
        *(
            f"element_at(cells, places[{i}]) AS _{i}"
            for i in range(len(first_header.names))
        )
    )
    return aligned.select(
        *(nullify_tokens(TEXT(col_name), *null_tokens) for col_name in aligned.columns)
    ).toDF(*first_header.names)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each ``column_name`` with its ``inferred_type``, ``null_count`` and non-null ``distinct_count``."""
    # Adding zero normalizes -0.0 to 0.0, so they count as one value.
    string_exprs = (
        f"string({quoted(name)}{' + 0D' if dtype == 'double' else ''})"
        for name, dtype in df.dtypes
    )
    unpivoted = df.selectExpr(
        f"posexplode(array({', '.join(string_exprs)})) AS (place, value)"
    )
    zero_counts = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id)", "NULL", "0L"
    )
    by_column = (
        unpivoted.groupBy("place", "value").count().union(zero_counts).groupBy("place")
    )
    stats = by_column.agg(
        expr("sum(IF(value IS NULL, count, 0)) AS nulls"),
        count("value").alias("values"),
    )
    names = df.columns
    dtypes = [dtype.removesuffix("_ntz") for _, dtype in df.dtypes]
    profile = stats.select(
        get(lit(names), "place"), get(lit(dtypes), "place"), "nulls", "values"
    )
    return profile.toDF("column_name", "inferred_type", "null_count", "distinct_count")


def _column_names() -> Column:
    names_sql = f"transform(cells, (cell, i) -> coalesce({TEXT.readable('cell')}, concat('x', string(i + 1))))"
    first_position_sql = (
        f"array_position(transform({names_sql}, other -> lower(other)), lower(name))"
    )
    return expr(
        f"transform({names_sql}, (name, i) -> IF({first_position_sql} <= i, concat(name, '_', string(i + 1)), name))"
    )
