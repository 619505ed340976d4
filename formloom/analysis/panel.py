"""Resampling of irregular visits into a regular quarterly panel."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    avg,
    ceil,
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    isnotnull,
    last,
    lead,
    sequence,
    struct,
    when,
)

from formloom.operators.rows import drop_incomplete_rows, union_by_name

DAYS_PER_QUARTER = 91
MAX_GAP_DAYS = 365

# Visit type -> measure column included in the panel.
MEASURES = {"scale": "total", "respiratory": "fvc_sentado", "nutrition": "peso"}


def build_quarterly_panel(
    visit_tables: Mapping[str, DataFrame], histories: DataFrame
) -> DataFrame:
    """Resample each patient's measures to quarters from diagnosis, between their first and last measurement dates.

    Values are linearly interpolated between the nearest daily averages, unless those are over ``MAX_GAP_DAYS`` apart.
    Visits are averaged per day first, so even a heavily skewed patient has at most one row per calendar day.
    """
    measurements = union_by_name(
        drop_incomplete_rows(
            visit_tables[visit_type].select("pid", "fecha_visita", measure),
            "pid",
            "fecha_visita",
            measure,
        )
        for visit_type, measure in MEASURES.items()
    )
    daily_averages = measurements.groupBy("pid", "fecha_visita").agg(
        *(avg(name).alias(name) for name in MEASURES.values())
    )
    diagnosis_dates = drop_incomplete_rows(
        histories.selectExpr("pid", "fecha_diagnostico_ela AS start"), "start"
    )
    patient_days = daily_averages.join(diagnosis_dates, "pid").withColumn(
        "day", datediff("fecha_visita", "start")
    )

    # Explode each measurement day into the quarters up to the next one, carrying the points to interpolate between.
    asc_window, desc_window = (
        Window.partitionBy("pid").orderBy(order) for order in (asc("day"), desc("day"))
    )
    neighbour_cols = {"until": coalesce(lead("day").over(asc_window) - 1, "day")}
    for name in MEASURES.values():
        last_point = last(
            when(isnotnull(name), struct("day", col(name).alias("value"))),
            ignorenulls=True,
        )
        neighbour_cols[f"{name}_before"] = last_point.over(
            asc_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        neighbour_cols[f"{name}_after"] = last_point.over(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    first_quarter = ceil(col("day") / DAYS_PER_QUARTER)
    last_quarter = floor(col("until") / DAYS_PER_QUARTER)
    quarters = explode(
        when(
            first_quarter <= last_quarter,
            sequence(first_quarter.cast("int"), last_quarter.cast("int")),
        )
    )
    panel = patient_days.withColumns(neighbour_cols).withColumn("quarter_no", quarters)

    day = col("quarter_no") * DAYS_PER_QUARTER
    interpolated_cols = (
        _interpolate(name, day).alias(name) for name in MEASURES.values()
    )
    return panel.select(
        "pid",
        "quarter_no",
        date_add("start", day).alias("panel_date"),
        *interpolated_cols,
    )


def _interpolate(measure: str, day: Column) -> Column:
    before = col(f"{measure}_before")
    after = col(f"{measure}_after")
    gap_days = after["day"] - before["day"]
    interpolated = before["value"] + (after["value"] - before["value"]) * (
        (day - before["day"]) / gap_days
    )
    return when(before["day"] == day, before["value"]).when(
        gap_days <= MAX_GAP_DAYS, interpolated
    )
