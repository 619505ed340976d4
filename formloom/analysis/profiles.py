"""Approximate profiling of the visit tables, using sketches whose size is independent of the data volume."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    trunc,
    xxhash64,
)

from formloom.operators.rows import union_by_name

# 2^15 registers give a standard error of about 0.6%.
HLL_REGISTER_BITS = 15
PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def estimate_active_patients(dated_visits: DataFrame) -> DataFrame:
    """Count visits and estimate distinct patients per month, per year and overall (``all``).

    HyperLogLog sketches are built once per month and merged for the longer periods.
    """
    monthly_sketches = dated_visits.groupBy(
        trunc("fecha_visita", "month").alias("month")
    ).agg(
        count("*").alias("visit_rows"),
        hll_sketch_agg(xxhash64("pid"), HLL_REGISTER_BITS).alias("patients"),
    )
    periods_sql = "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')) AS period_name"
    default_total_row = dated_visits.sparkSession.sql(
        "SELECT 'all' AS period_name, 0L AS visit_rows"
    )
    return (
        union_by_name(
            [
                monthly_sketches.selectExpr(periods_sql, "visit_rows", "patients"),
                default_total_row,
            ]
        )
        .groupBy("period_name")
        .agg(
            F.sum("visit_rows").alias("visit_rows"),
            hll_sketch_estimate(hll_union_agg("patients", True)).alias(
                "patient_estimate"
            ),
        )
    )


def compute_quantiles(tables: Iterable[DataFrame]) -> DataFrame:
    """Compute the count, min, max and approximate ``PERCENTILES`` of each numeric column, skipping all-null columns."""

    def unpivot(table: DataFrame) -> DataFrame:
        structs_sql = ", ".join(
            f"struct('{name}' AS measure_name, double({name}) AS value)"
            for name in table.columns
        )
        return table.selectExpr(f"inline(array({structs_sql}))")

    summary = (
        union_by_name(map(unpivot, tables))
        .filter(isnotnull("value"))
        .groupBy("measure_name")
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            percentile_approx(
                "value", list(PERCENTILES.values()), PERCENTILE_ACCURACY
            ).alias("found"),
            F.max("value").alias("max_value"),
        )
    )
    percentile_exprs = (f"found[{i}] AS {name}" for i, name in enumerate(PERCENTILES))
    return summary.selectExpr(
        "measure_name", "value_count", "min_value", *percentile_exprs, "max_value"
    )
