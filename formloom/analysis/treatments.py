"""Change in functional score before and after the start of a treatment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, min_by

from formloom.analysis.progression import DAYS_PER_MONTH
from formloom.operators.asof import asof_join
from formloom.operators.rows import (
    drop_incomplete_rows,
    filter_without_pushdown,
    union_with_label,
)
from formloom.session import run_concurrently
from formloom.storage import materialize

MAX_DAYS = 180


def get_treatment_starts(
    histories: DataFrame, respiratory_visits: DataFrame, nutrition_visits: DataFrame
) -> DataFrame:
    """Return ``pid``, ``treatment`` and ``start_date``, which is null if no date is recorded.

    Ventilation and tube feeding start at the first visit where they are flagged.
    """

    def select_flagged_rows(df: DataFrame, flag_col: str, date_col: str) -> DataFrame:
        return filter_without_pushdown(
            df.filter("pid IS NOT NULL").select(
                "pid", flag_col, col(date_col).alias("day")
            ),
            col(flag_col),
        )

    sources = {
        "riluzole": select_flagged_rows(histories, "riluzol", "fecha_inicio_riluzol"),
        "ventilation": select_flagged_rows(
            respiratory_visits, "portador_vmni", "fecha_visita"
        ),
        "tube": select_flagged_rows(nutrition_visits, "portador_peg", "fecha_visita"),
    }
    return (
        union_with_label(sources, "treatment")
        .groupBy("pid", "treatment")
        .agg(F.min("day").alias("start_date"))
    )


def add_pre_post_scores(
    treatment_starts: DataFrame,
    scale_visits: DataFrame,
    max_days: int = MAX_DAYS,
    *,
    undated_match: bool = True,
) -> DataFrame:
    """Add the latest score on or before each treatment start, the earliest after it, and their monthly change.

    Each score must be within ``max_days`` of the start, and same-day entries are deduplicated to the lowest ``row_id``.
    With ``undated_match``, a null start date matches the patient's first undated entry as its pre-treatment score.
    """
    totals = drop_incomplete_rows(
        scale_visits.select("pid", "row_id", "fecha_visita", "total"), "pid", "total"
    )
    daily_totals = totals.groupBy("pid", "fecha_visita").agg(
        F.min("row_id").alias("row_id"), min_by("total", "row_id").alias("total")
    )
    materialize_jobs = {
        "starts": lambda: materialize(treatment_starts, "starts"),
        "scores": lambda: materialize(daily_totals, "daily-totals"),
    }
    treatment_starts, scores = run_concurrently(
        treatment_starts.sparkSession, materialize_jobs
    ).values()

    def join_nearest_score(df: DataFrame, prefix: str, **options: object) -> DataFrame:
        prefixed_scores = scores.selectExpr(
            "pid",
            f"row_id AS {prefix}_row_id",
            f"fecha_visita AS {prefix}_date",
            f"total AS {prefix}_total",
        )
        id_cols = {"left_id": "treatment", "right_id": f"{prefix}_row_id"}
        return asof_join(
            df,
            prefixed_scores,
            ["pid"],
            "start_date",
            f"{prefix}_date",
            **id_cols,
            tolerance=max_days,
            **options,
        )

    pre_scores = join_nearest_score(
        treatment_starts, "before", null_times="match" if undated_match else "never"
    )
    pre_post_scores = join_nearest_score(
        materialize(pre_scores, "scores-before"),
        "after",
        direction="forward",
        inclusive=False,
    )
    months_elapsed = datediff("after_date", "before_date") / DAYS_PER_MONTH
    return pre_post_scores.withColumn(
        "monthly_change", (col("after_total") - col("before_total")) / months_elapsed
    )
