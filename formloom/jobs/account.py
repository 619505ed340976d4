"""Summary metrics for the outputs a job writes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, get, lit

from formloom.functions.cells import quoted
from formloom.operators.rows import union_by_name, union_with_label

# Empty strings and NaN are written to an import file as blanks, just like null.
_IS_FILLED = {"string": "{} != ''", "double": "nanvl({}, NULL) IS NOT NULL"}
_FIELDS_PER_MASK = 32


def summarize_outputs(outputs: Mapping[str, DataFrame], *aggregates: str) -> DataFrame:
    """Return ``output_name``, ``row_count`` and the SQL ``aggregates`` for each output, including empty ones.

    All outputs must have the same columns. The aggregates also see one all-null placeholder row per
    output, which can be identified by its null ``written`` column.
    """
    combined_df = union_with_label(outputs, "output_name").withColumn(
        "written", lit(True)
    )
    placeholder_df = combined_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(outputs))).alias("output_name")
    )
    return (
        union_by_name([combined_df, placeholder_df])
        .groupBy("output_name")
        .agg(*map(expr, ("count(written) AS row_count", *aggregates)))
    )


def field_fill(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the number of rows and records with a non-blank value, for each output and column."""
    return union_with_label(
        {name: _compute_fill_rates(df) for name, df in outputs.items()}, "output_name"
    )


def _compute_fill_rates(df: DataFrame) -> DataFrame:
    """Count rows and records by their bitmask of filled fields, then explode only the distinct masks per column."""
    predicates = [
        _IS_FILLED.get(dtype, "{} IS NOT NULL").format(quoted(name))
        for name, dtype in df.dtypes
    ]
    bits = [
        f"IF({predicate}, {1 << position % _FIELDS_PER_MASK}L, 0L)"
        for position, predicate in enumerate(predicates)
    ]
    masks = {
        f"mask_{i}": " | ".join(bits[i : i + _FIELDS_PER_MASK])
        for i in range(0, len(bits), _FIELDS_PER_MASK)
    }
    # Repeat each mask so subexpression elimination gives it its own method. A single method would be too large to compile.
    masks_df = df.selectExpr(
        "record_id", *(f"({mask}) | ({mask}) AS {name}" for name, mask in masks.items())
    )
    grouped_df = masks_df.groupingSets(
        [["record_id"], list(masks)], "record_id", *masks
    ).agg(
        expr("count(*) * grouping(record_id) AS rows"),
        expr("1L - grouping(record_id) AS records"),
        *(expr(f"bit_or({name}) AS any_{name}") for name in masks),
    )
    mask_columns = [f"any_{name}" for name in masks]
    mask_counts_df = grouped_df.groupBy(*mask_columns).agg(
        F.sum("rows").alias("rows"), F.sum("records").alias("records")
    )
    zero_row_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        *["0L"] * len(mask_counts_df.columns)
    )
    exploded_df = mask_counts_df.union(zero_row_df).selectExpr(
        "*", f"explode(sequence(0, {len(bits) - 1})) AS place"
    )
    filled_bit = f"getbit(array({', '.join(mask_columns)})[int(place DIV {_FIELDS_PER_MASK})], place % {_FIELDS_PER_MASK})"
    label_columns = [
        get(lit(df.columns), "place").alias("column_name"),
        expr("place + 1 AS column_no"),
    ]
    totals_df = exploded_df.groupBy("place").agg(
        expr("sum(rows) AS row_count"),
        expr(f"sum(rows * {filled_bit}) AS filled_count"),
        expr(f"sum(records * {filled_bit}) AS filled_records"),
    )
    return totals_df.select(*label_columns, *totals_df.columns[1:])
