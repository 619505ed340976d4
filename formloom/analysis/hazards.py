"""Cox regression with Breslow's method for ties.

The partial likelihood only needs sums per day of follow-up. Each Newton step is therefore a single aggregation, and
the result collected to the driver is bounded by the number of distinct days.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, datediff, exp, expr

from formloom.functions.logic import recode, to_checkbox, total
from formloom.operators.rows import filter_without_pushdown
from formloom.plans import phenotypes
from formloom.storage import materialize

DAYS_PER_DECADE = 3652.5

_MAX_ITERATIONS = 40
_TOLERANCE = 1e-7


class _Likelihood(NamedTuple):
    logarithm: float
    gradient: np.ndarray
    information: np.ndarray


def compute_hazard_ratios(survival_times: DataFrame) -> DataFrame:
    """Estimate adjusted hazard ratios of death for age at onset, sex, bulbar onset and an altered C9orf72 gene."""
    covariates = {
        "age_decades": datediff("fecha_inicio_clinica", "fecha_nacimiento")
        / DAYS_PER_DECADE,
        "male": recode("sexo", {"Hombre": 1, "Mujer": 0}),
        "bulbar": phenotypes.onset_checkbox_columns()["als_symp_bulbar___3"],
        "c9_altered": to_checkbox(col("resultado_estudio_c9") == "Alterado"),
    }
    model_input = survival_times.withColumns(covariates).selectExpr(
        "days", "fecha_exitus IS NOT NULL AS died", *covariates
    )
    return fit_cox_regression(
        filter_without_pushdown(
            model_input, expr("age_decades >= 0 AND male IS NOT NULL")
        ),
        list(covariates),
    )


def fit_cox_regression(patients: DataFrame, covariates: Sequence[str]) -> DataFrame:
    """Fit a Cox model on ``days`` and ``died`` and return one row per covariate.

    Estimates are null if the fit does not converge.
    """
    patients = materialize(patients, "at-risk")
    n_patients, n_deaths, *means = patients.agg(
        count("*"), count_if("died"), *map(avg, covariates)
    ).first()
    centred = patients.withColumns(
        {name: col(name) - (mean or 0.0) for name, mean in zip(covariates, means)}
    )
    estimates = _maximise_likelihood(centred, covariates) if n_deaths else None
    coefficients, std_errors = (
        estimates or [pa.nulls(len(covariates), pa.float64())] * 2
    )
    table = pa.table(
        {"covariate": covariates, "coefficient": coefficients, "std_error": std_errors}
    )
    return patients.sparkSession.createDataFrame(table).selectExpr(
        "covariate",
        "coefficient",
        "exp(coefficient) AS hazard_ratio",
        "std_error",
        f"{n_patients}L AS patient_count",
        f"{n_deaths}L AS death_count",
    )


def _maximise_likelihood(
    patients: DataFrame, covariates: Sequence[str]
) -> tuple[np.ndarray, np.ndarray] | None:
    """Estimate coefficients and standard errors by Newton's method, halving any step that lowers the likelihood."""
    coefficients = np.zeros(len(covariates))
    step = np.zeros(len(covariates))
    best_loglik = -np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = _compute_likelihood(patients, covariates, coefficients + step)
        if not np.isfinite(
            candidate.information
        ).all() or candidate.logarithm < best_loglik - 1e-12 * abs(best_loglik):
            step /= 2
            continue
        if np.linalg.matrix_rank(candidate.information, rtol=1e-10) < len(covariates):
            return None
        coefficients = coefficients + step
        best_loglik = candidate.logarithm
        covariance = np.linalg.inv(candidate.information)
        step = covariance @ candidate.gradient
        if np.abs(step).max() < _TOLERANCE:
            return coefficients + step, np.sqrt(np.diag(covariance))
    return None


def _compute_likelihood(
    patients: DataFrame, covariates: Sequence[str], coefficients: np.ndarray
) -> _Likelihood:
    linear_predictor = total(
        col(name) * coefficient
        for name, coefficient in zip(covariates, coefficients.tolist())
    )
    terms = ["1", *covariates]
    by_day = patients.withColumn("risk", exp(linear_predictor)).groupBy("days")
    daily_sums = by_day.agg(
        expr(f"array({', '.join(f'sum(IF(died, {a}, 0D))' for a in terms)}) AS dying"),
        expr(
            f"array({', '.join(f'sum(risk * {min(a, b)} * {max(a, b)})' for a in terms for b in terms)}) AS ending"
        ),
    )
    daily_sums = daily_sums.toArrow().sort_by([("days", "descending")])
    event_sums, exit_sums = (
        daily_sums[name].combine_chunks().flatten().to_numpy()
        for name in ("dying", "ending")
    )
    event_sums = event_sums.reshape(len(daily_sums), -1)
    risk_set_sums = exit_sums.reshape(len(daily_sums), len(terms), -1).cumsum(axis=0)
    risk_set_sums = risk_set_sums[event_sums[:, 0] > 0]
    event_sums = event_sums[event_sums[:, 0] > 0]

    deaths = event_sums[:, 0]
    observed = event_sums[:, 1:].sum(axis=0)
    with np.errstate(all="ignore"):
        moments = risk_set_sums / risk_set_sums[:, :1, :1]
        means = moments[:, 0, 1:]
        return _Likelihood(
            observed @ coefficients - deaths @ np.log(risk_set_sums[:, 0, 0]),
            observed - deaths @ means,
            np.tensordot(
                deaths, moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :], 1
            ),
        )
