"""Disease progression: timelines, rates of decline, stage transitions and survival."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    floor,
    isnotnull,
    isnull,
    lag,
    max_by,
    product,
    regr_slope,
    unix_date,
)

from formloom.operators.ordered import scan_in_order
from formloom.operators.rows import (
    drop_incomplete_rows,
    filter_without_pushdown,
    union_with_label,
)
from formloom.storage import materialize

DAYS_PER_MONTH = 30.4375

# Visit type -> (source measure column, timeline column).
_TIMELINE_MEASURES = {
    "scale": ("total", "last_total"),
    "respiratory": ("fvc_sentado", "last_fvc"),
    "nutrition": ("peso", "last_weight"),
}


def build_timeline(visit_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Number each patient's dated visits in order, forward-filling score, vital capacity and weight."""
    visits_by_source = {
        source: visit_tables[source].selectExpr(
            "row_id", "pid", "fecha_visita", f"{measure} AS {fill_col}"
        )
        for source, (measure, fill_col) in _TIMELINE_MEASURES.items()
    }
    fill_cols = [name for _, name in _TIMELINE_MEASURES.values()]
    dated_visits = materialize(
        drop_incomplete_rows(
            union_with_label(visits_by_source, "source_name"), "pid", "fecha_visita"
        ),
        "dated-visits",
    )
    order_cols = ["fecha_visita", "source_name", "row_id"]
    timeline = scan_in_order(
        dated_visits, order_cols, by=["pid"], number_into="step_no", fill=fill_cols
    )
    return timeline.select(
        "source_name", "row_id", "pid", "fecha_visita", "step_no", *fill_cols
    )


def compute_progression_slopes(scale_visits: DataFrame) -> DataFrame:
    """Compute the least-squares monthly slope of the total score for each patient scored on two or more days."""
    return (
        drop_incomplete_rows(scale_visits, "pid", "fecha_visita", "total")
        .groupBy("pid")
        .agg(
            count("*").alias("point_count"),
            F.min("fecha_visita").alias("first_visit"),
            F.max("fecha_visita").alias("last_visit"),
            avg("total").alias("mean_total"),
            (regr_slope("total", unix_date("fecha_visita")) * DAYS_PER_MONTH).alias(
                "monthly_slope"
            ),
        )
        .filter("first_visit < last_visit")
    )


def count_stage_transitions(scale_visits: DataFrame) -> DataFrame:
    """Count transitions between each pair of clinical stages across consecutive visit days."""
    daily_stages = (
        drop_incomplete_rows(scale_visits, "pid", "fecha_visita", "kings")
        .groupBy("pid", "fecha_visita")
        .agg(max_by("kings", "row_id").alias("to_stage"))
    )
    # One row per patient per day bounds the window partition size, even for a heavily skewed patient.
    patient_window = Window.partitionBy("pid").orderBy("fecha_visita")
    transitions = daily_stages.withColumns(
        {
            "from_stage": lag("to_stage").over(patient_window),
            "days": datediff("fecha_visita", lag("fecha_visita").over(patient_window)),
        }
    ).filter(isnotnull("from_stage"))
    per_patient = transitions.groupBy("from_stage", "to_stage", "pid").agg(
        count("*").alias("moves"), F.sum("days").alias("days")
    )
    counts = per_patient.groupBy("from_stage", "to_stage").agg(
        F.sum("moves").alias("transition_count"),
        count("*").alias("patient_count"),
        (F.sum("days") / F.sum("moves")).alias("mean_days"),
    )
    from_stage_total = F.sum("transition_count").over(Window.partitionBy("from_stage"))
    return counts.withColumn(
        "transition_share", col("transition_count") / from_stage_total
    )


def add_survival_time(
    patients: DataFrame, histories: DataFrame, last_visits: DataFrame
) -> DataFrame:
    """Add ``days`` from onset to death, or to the last visit for patients with no date of death."""
    days = datediff(
        coalesce("fecha_exitus", "fecha_ultima_visita"), "fecha_inicio_clinica"
    )
    survival_times = (
        patients.join(histories, "pid")
        .join(last_visits, "pid", "left")
        .withColumn("days", days)
    )
    return filter_without_pushdown(survival_times, col("days") >= 0)


def estimate_survival(
    patients: DataFrame, coded_histories: DataFrame, last_visits: DataFrame
) -> DataFrame:
    """Estimate Kaplan-Meier survival by month since onset for each initial diagnosis.

    A patient without a date of death is censored at the last visit. The window functions run over monthly
    aggregates rather than patient-level rows.
    """
    monthly_counts = (
        add_survival_time(patients, coded_histories, last_visits)
        .groupBy(
            "initial_code",
            floor(col("days") / DAYS_PER_MONTH).cast("int").alias("month_no"),
        )
        .agg(
            count("fecha_exitus").alias("deaths"),
            count_if(isnull("fecha_exitus")).alias("censored"),
        )
    )
    diagnosis_window = Window.partitionBy("initial_code")
    at_risk = F.sum(col("deaths") + col("censored")).over(
        diagnosis_window.orderBy(desc("month_no"))
    )
    return monthly_counts.select(
        "initial_code", "month_no", at_risk.alias("at_risk"), "deaths", "censored"
    ).withColumn(
        "survival",
        product(1 - col("deaths") / col("at_risk")).over(
            diagnosis_window.orderBy("month_no")
        ),
    )
