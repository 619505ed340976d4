"""Test approximate aggregates against exact results and evaluate the models, including on held-out data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from formloom import Registry
from formloom.analysis import queries
from formloom.analysis.profiles import PERCENTILES
from formloom.plans.clinic import RESPIRATORY_MEASURES, SCALE_DOMAINS, SCALE_ITEMS
from tests.support import query_duckdb, sort_rows, collect_sorted, write_snapshot


@pytest.fixture(scope="module")
def source_dir(data_dir):
    return str(data_dir / "sf0.01")


def test_approx_active_patients_is_within_five_percent(spark, source_dir, messy_dir):
    for input_dir in source_dir, messy_dir:
        pids_by_period = defaultdict(list)
        for pid, visit_date in query_duckdb(
            input_dir, "SELECT pid, fecha_visita FROM {all_visits}"
        ):
            for period in (
                (f"{visit_date:%Y-%m}", f"{visit_date:%Y}", "all")
                if pid is not None and visit_date
                else ()
            ):
                pids_by_period[period].append(pid)
        estimates = collect_sorted(queries.approx_active_patients(spark, input_dir))
        assert [row[:2] for row in estimates] == sort_rows(
            (period, len(pids)) for period, pids in pids_by_period.items()
        )
        for period, _, estimate in estimates:
            assert estimate == pytest.approx(
                len(set(pids_by_period[period])), rel=0.05, abs=2
            )


def test_approx_quantiles_are_within_rank_error(spark, source_dir, messy_dir):
    measures = {
        "scale": ["total"],
        "respiratory": list(RESPIRATORY_MEASURES),
        "nutrition": ["peso", "estatura"],
    }
    for input_dir in source_dir, messy_dir:
        actual = {
            row.measure_name: row
            for row in queries.approx_measure_quantiles(spark, input_dir).collect()
        }
        assert len(actual) == 16
        for visit_type, names in measures.items():
            visits = query_duckdb(
                input_dir,
                f"SELECT {', '.join(names)} FROM {{clean_{visit_type}_visits}}",
            )
            for name, column in zip(names, zip(*visits)):
                values, row = (
                    sorted(value for value in column if value is not None),
                    actual[name],
                )
                assert (row.value_count, row.min_value, row.max_value) == (
                    len(values),
                    values[0],
                    values[-1],
                )
                for percentile, fraction in PERCENTILES.items():
                    assert row[percentile] in values
                    assert (
                        bisect_left(values, row[percentile])
                        <= (fraction + 0.005) * len(values) + 1
                    )
                    assert (
                        bisect_right(values, row[percentile])
                        >= (fraction - 0.005) * len(values) - 1
                    )


def area_under_curve(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_risk_model_beats_total_score_auc_on_test_split(spark, source_dir):
    test_pdf = (
        queries.predict_two_year_death(spark, source_dir)
        .where("split_name = 'test'")
        .toPandas()
    )
    assert (
        area_under_curve(test_pdf.died, test_pdf.risk)
        > area_under_curve(test_pdf.died, -test_pdf.index_total) + 0.05
    )


def test_risk_model_scores_patients_with_sufficient_follow_up(spark, messy_dir):
    actual = collect_sorted(queries.predict_two_year_death(spark, messy_dir))
    assert all(0 <= row[-1] <= 1 for row in actual)
    assert [row[:-1] for row in actual] == query_duckdb(
        messy_dir,
        """SELECT pid, fecha_visita, total, if(fecha_exitus - fecha_visita <= 730, 1, 0),
                  if(year(fecha_visita) < 2020, 'train', 'test')
           FROM (SELECT DISTINCT ON (pid) * FROM {clean_scale_visits} WHERE total IS NOT NULL
                 ORDER BY fecha_visita, row_id)
           JOIN {clean_patients} USING (pid)
           WHERE fecha_visita <= least(DATE '2024-02-21', fecha_exitus)""",
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_supine_fvc_imputation_matches_linear_baseline_on_test_split(
    spark, data_dir, scale
):
    assert_matches_linear_baseline(spark, str(data_dir / scale))


def assert_matches_linear_baseline(spark, input_dir):
    estimates_df = queries.impute_vital_capacity(spark, input_dir)
    visits_pdf = estimates_df.join(
        Registry(spark, input_dir).respiratory_visits, "id"
    ).toPandas()
    train_pdf = visits_pdf[visits_pdf.split_name == "train"]
    test_pdf = visits_pdf[visits_pdf.split_name == "test"]
    baseline = np.polyval(
        np.polyfit(train_pdf.fvc_sentado, train_pdf.observed, 1), test_pdf.fvc_sentado
    )
    assert np.linalg.norm(
        test_pdf.predicted - test_pdf.observed
    ) <= 1.01 * np.linalg.norm(baseline - test_pdf.observed)


def test_supine_fvc_imputation_handles_missing_features(spark, messy_dir):
    actual = collect_sorted(queries.impute_vital_capacity(spark, messy_dir))
    assert np.isfinite([row[-1] for row in actual]).all()
    assert [row[:-1] for row in actual] == query_duckdb(
        messy_dir,
        """SELECT id, if(fvc_estirado BETWEEN 10 AND 200, fvc_estirado, NULL) AS observed,
                  if(observed IS NULL, 'impute', if(year(fecha_visita) < 2022, 'train', 'test'))
           FROM {clean_respiratory_visits} WHERE fecha_visita IS NOT NULL AND fvc_sentado BETWEEN 10 AND 200""",
    )


def test_onset_clusters_have_lower_inertia_than_total_score_quartiles(
    spark, source_dir
):
    profiles_df = queries.cluster_onset_profiles(spark, source_dir)
    first_complete_visit_sql = f"""SELECT DISTINCT ON (pid) pid, {", ".join(SCALE_DOMAINS)} FROM {{clean_scale_visits}}
        WHERE {" + ".join(SCALE_DOMAINS)} IS NOT NULL AND pid IS NOT NULL AND fecha_visita IS NOT NULL
        ORDER BY fecha_visita, row_id"""
    assert collect_sorted(profiles_df.select("pid", *SCALE_DOMAINS)) == query_duckdb(
        source_dir, first_complete_visit_sql
    )

    patients_pdf = profiles_df.toPandas()
    points = patients_pdf[list(SCALE_DOMAINS)].to_numpy(float)
    clusters = patients_pdf.cluster_no.to_numpy()
    distances = np.linalg.norm(
        points[:, None] - [points[clusters == k].mean(0) for k in range(4)], axis=2
    )
    assert patients_pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(points)), clusters]
    )
    assert (distances.argmin(1) == clusters).mean() >= 0.95
    quartiles = np.array_split(points[points.sum(1).argsort()], 4)
    assert (patients_pdf.distance**2).sum() <= sum(
        ((group - group.mean(0)) ** 2).sum() for group in quartiles
    )


def test_estimates_handle_empty_input(spark, empty_dir):
    assert collect_sorted(queries.approx_active_patients(spark, empty_dir)) == [
        ("all", 0, 0)
    ]
    assert collect_sorted(queries.approx_measure_quantiles(spark, empty_dir)) == []
    for model in (
        queries.predict_two_year_death,
        queries.impute_vital_capacity,
        queries.cluster_onset_profiles,
    ):
        assert collect_sorted(model(spark, empty_dir)) == []


def test_models_handle_insufficient_training_data(spark, tmp_path):
    def make_fvc_rows(*visits):
        columns = ("fecha_visita_fun_res", "fvc_sentado", "fvc_estirado")
        return [dict(zip(columns, visit), id=str(i)) for i, visit in enumerate(visits)]

    base_row = {"fecha_visita_esc_val_ela": "1-1-2015"} | dict.fromkeys(
        SCALE_ITEMS, "4"
    )
    identical_dir = write_snapshot(
        tmp_path / "alike",
        pacientes=[{"pid": "a"}, {"pid": "b", "fecha_exitus": "1-1-2016"}],
        esc_val_ela=[base_row | {"pid": "a"}, base_row | {"pid": "b"}],
        fun_res=make_fvc_rows(
            ("1-1-2015", "80", "60"), ("1-1-2015", "80", "70"), ("1-1-2015", "50", None)
        ),
    )
    assert [
        row[-1]
        for row in collect_sorted(queries.predict_two_year_death(spark, identical_dir))
    ] == pytest.approx([0.5, 0.5])
    assert [
        row[-1]
        for row in collect_sorted(queries.impute_vital_capacity(spark, identical_dir))
    ] == pytest.approx([65] * 3)
    assert [
        row[-2:]
        for row in collect_sorted(queries.cluster_onset_profiles(spark, identical_dir))
    ] == [(0, 0)] * 2

    distinct_dir = write_snapshot(
        tmp_path / "apart",
        esc_val_ela=[base_row | {"pid": "a"}, base_row | {"pid": "b", "cama": "0"}],
    )
    assert sort_rows(
        row[-2:]
        for row in collect_sorted(queries.cluster_onset_profiles(spark, distinct_dir))
    ) == [(0, 0), (1, 0)]

    no_training_dir = write_snapshot(
        tmp_path / "untrained", fun_res=make_fvc_rows(("1-1-2024", "80", "60"))
    )
    assert collect_sorted(queries.impute_vital_capacity(spark, no_training_dir)) == [
        ("0", 60, "test", None)
    ]


def test_hazard_ratios_maximise_partial_likelihood(spark, source_dir):
    actual = {
        row[0]: row[1:]
        for row in collect_sorted(queries.survival_hazard_ratios(spark, source_dir))
    }
    fitted_coefs, hazard_ratios, std_errors, patient_counts, death_counts = (
        np.transpose(
            [actual[name] for name in ("age_decades", "male", "bulbar", "c9_altered")]
        )
    )
    cohort = query_duckdb(
        source_dir,
        """SELECT coalesce(fecha_exitus, fecha_ultima_visita) - fecha_inicio_clinica AS lasted,
                  fecha_exitus IS NOT NULL, (fecha_inicio_clinica - fecha_nacimiento) / 3652.5 AS age,
                  sexo = 'Hombre', als_symp_bulbar___3, resultado_estudio_c9 IS NOT DISTINCT FROM 'Alterado'
           FROM {clean_patients} JOIN {clean_clinical_history} USING (pid) JOIN {phenotype_codes} USING (pid)
           LEFT JOIN {last_follow_up} USING (pid)
           WHERE lasted >= 0 AND age >= 0 AND sexo IN ('Hombre', 'Mujer')""",
    )
    cohort = np.array(cohort, float)
    durations = cohort[:, 0]
    died = cohort[:, 1] == 1
    covariates = cohort[:, 2:]

    def log_likelihood(coefs):
        scores = covariates @ coefs
        return (
            scores[died] - np.log((durations >= durations[died, None]) @ np.exp(scores))
        ).sum()

    def gradient(func, x):
        return np.array(
            [(func(x + step) - func(x - step)) / 2e-3 for step in 1e-3 * np.eye(4)]
        )

    covariance = np.linalg.inv(
        -gradient(lambda x: gradient(log_likelihood, x), fitted_coefs)
    )
    assert covariance @ gradient(log_likelihood, fitted_coefs) == pytest.approx(
        0, abs=1e-5
    )
    assert std_errors == pytest.approx(
        np.sqrt(np.diag(covariance)), rel=1e-4
    ) and hazard_ratios == pytest.approx(np.exp(fitted_coefs))
    assert (set(patient_counts), set(death_counts)) == ({len(cohort)}, {died.sum()})


def test_hazard_ratios_are_null_without_unique_maximum(spark, empty_dir, tmp_path):
    patient = {
        "pid": "a",
        "sexo": "Hombre",
        "fecha_nacimiento": "1-1-1950",
        "fecha_exitus": "1-1-2020",
    }
    single_patient_dir = write_snapshot(
        tmp_path,
        pacientes=[patient],
        datos_clinicos=[{"pid": "a", "fecha_inicio_clinica": "1-1-2018"}],
    )
    for input_dir, count in (empty_dir, 0), (single_patient_dir, 1):
        actual = collect_sorted(
            queries.survival_hazard_ratios(spark, input_dir).drop("covariate")
        )
        assert actual == [(None, None, None, count, count)] * 4
