"""Registry statistics by calendar year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when, year

from formloom.operators.rows import filter_without_pushdown

DAYS_PER_YEAR = 365.25


def get_follow_up_periods(
    patients: DataFrame, coded_histories: DataFrame, visits: DataFrame, run_date: date
) -> DataFrame:
    """Return each patient's ``initial_code``, follow-up period (``first_day`` to ``last_day``) and ``died`` flag.

    Follow-up runs from diagnosis to the date of death or, if there is none, to the last visit after diagnosis. Dates
    after ``run_date`` are data entry errors and are treated as null. Patients with no diagnosis date, or whose death
    precedes it, are excluded.
    """

    def null_if_future(date_col: str) -> Column:
        return when(col(date_col) <= run_date, col(date_col))

    last_visits = visits.groupBy("pid").agg(
        F.max(null_if_future("fecha_visita")).alias("last_visit")
    )
    diagnoses = coded_histories.select(
        "pid",
        "initial_code",
        null_if_future("fecha_diagnostico_ela").alias("first_day"),
    )
    deaths = patients.select("pid", null_if_future("fecha_exitus").alias("death"))
    follow_up_periods = (
        deaths.join(diagnoses, "pid")
        .join(last_visits, "pid", "left")
        .selectExpr(
            "initial_code",
            "first_day",
            "coalesce(death, greatest(first_day, last_visit)) AS last_day",
            "death IS NOT NULL AS died",
        )
    )
    return filter_without_pushdown(
        follow_up_periods, col("first_day") <= col("last_day")
    )


def compute_yearly_census(follow_up_periods: DataFrame) -> DataFrame:
    """Compute case, death and censoring counts, person-years and deaths per 100 person-years by diagnosis and year.

    Patients with the same start and end years are pre-aggregated before being exploded into one row per year.
    """
    cohorts = follow_up_periods.groupBy(
        "initial_code", year("first_day").alias("first"), year("last_day").alias("last")
    ).agg(
        count("*").alias("patients"),
        count_if("died").alias("dead"),
        expr("sum(dayofyear(first_day) - 1) AS days_before_start"),
        expr("sum(dayofyear(last_day)) AS days_until_end"),
    )
    cohort_years = cohorts.selectExpr(
        "*", "explode(sequence(first, last)) AS calendar_year"
    )
    days_until_end_sql = "IF(calendar_year = last, days_until_end, patients * dayofyear(make_date(calendar_year, 12, 31)))"
    person_days = expr(
        f"{days_until_end_sql} - IF(calendar_year = first, days_before_start, 0)"
    )
    census = cohort_years.groupBy("initial_code", "calendar_year").agg(
        expr("sum(IF(calendar_year = first, patients, 0)) AS new_cases"),
        expr("sum(IF(calendar_year = last, dead, 0)) AS deaths"),
        expr("sum(IF(calendar_year = last, patients - dead, 0)) AS censored"),
        expr("sum(IF(calendar_year < last, patients, 0)) AS followed_at_end"),
        (F.sum(person_days) / DAYS_PER_YEAR).alias("person_years"),
    )
    return census.withColumn("death_rate", 100 * col("deaths") / col("person_years"))
