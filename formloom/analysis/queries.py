"""Entry points that run each analysis on a snapshot directory."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from formloom.analysis import (
    census,
    hazards,
    models,
    panel,
    profiles,
    progression,
    samples,
    treatments,
)
from formloom.plans import clinic, phenotypes
from formloom.plans.registry import Registry
from formloom.settings import RunSettings


def patient_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number each patient's dated visits in order, forward-filling score, vital capacity and weight."""
    return progression.build_timeline(Registry(spark, source_dir).visit_tables)


def progression_slopes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each patient's rate of functional decline, in scale points per month."""
    return progression.compute_progression_slopes(
        Registry(spark, source_dir).scale_visits
    )


def stage_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count transitions between clinical stages across consecutive visit days."""
    return progression.count_stage_transitions(Registry(spark, source_dir).scale_visits)


def survival_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival from symptom onset for each initial diagnosis."""
    registry = Registry(spark, source_dir)
    coded_histories = phenotypes.with_phenotype_codes(
        registry.histories, registry.code_lists, final=False
    )
    return progression.estimate_survival(
        registry.patients,
        coded_histories,
        clinic.get_last_visit_dates(registry.dated_visits),
    )


def survival_hazard_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate hazard ratios of death for age at onset, sex, bulbar onset and C9orf72 using Cox regression."""
    registry = Registry(spark, source_dir)
    last_visits = clinic.get_last_visit_dates(registry.dated_visits)
    return hazards.compute_hazard_ratios(
        progression.add_survival_time(
            registry.patients, registry.histories, last_visits
        )
    )


def quarterly_measure_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interpolate each patient's score, vital capacity and weight at every quarter from diagnosis."""
    registry = Registry(spark, source_dir)
    return panel.build_quarterly_panel(registry.visit_tables, registry.histories)


def scores_around_treatment(
    spark: SparkSession,
    source_dir: str,
    max_days: int = treatments.MAX_DAYS,
    undated_match: bool = True,
) -> DataFrame:
    """Compare each patient's functional score before and after starting riluzole, ventilation and tube feeding."""
    tables = Registry(spark, source_dir).several(
        "scale_visits", "histories", "respiratory_visits", "nutrition_visits"
    )
    treatment_starts = treatments.get_treatment_starts(*tables[1:])
    return treatments.add_pre_post_scores(
        treatment_starts, tables[0], max_days, undated_match=undated_match
    )


def yearly_registry_census(
    spark: SparkSession, source_dir: str, settings: RunSettings | None = None
) -> DataFrame:
    """Compute new cases, deaths, patients in follow-up, person-years and death rate by year and initial diagnosis."""
    registry = Registry(spark, source_dir, settings)
    coded_histories = phenotypes.with_phenotype_codes(
        registry.histories, registry.code_lists, final=False
    )
    follow_up_periods = census.get_follow_up_periods(
        registry.patients,
        coded_histories,
        registry.dated_visits,
        registry.settings.run_date,
    )
    return census.compute_yearly_census(follow_up_periods)


def scale_visit_near_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each sample draw to the donor's functional score nearest in time, for biomarker studies."""
    return samples.match_draws_to_scores(Registry(spark, source_dir))


def sample_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the study's samples, donors and samples with sharing consent by sample type and diagnosis."""
    return Registry(spark, source_dir).while_allocating(samples.inventory)


def approx_active_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct patients seen per month, per year and overall."""
    return profiles.estimate_active_patients(Registry(spark, source_dir).dated_visits)


def approx_measure_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate quantiles of each cleaned measure, for reviewing valid ranges and spotting unit errors."""
    registry = Registry(spark, source_dir)
    return profiles.compute_quantiles(
        [
            registry.scale_visits.select("total"),
            registry.respiratory_visits.select(*clinic.RESPIRATORY_MEASURES),
            registry.nutrition_visits.select("peso", "estatura"),
        ]
    )


def predict_two_year_death(
    spark: SparkSession,
    source_dir: str,
    settings: RunSettings | None = None,
    test_from: date = date(2020, 1, 1),
) -> DataFrame:
    """Predict the risk of death within two years of the first scale visit, training on visits before ``test_from``."""
    registry = Registry(spark, source_dir, settings)
    last_index_date = registry.settings.run_date - timedelta(
        models.DEATH_HORIZON_DAYS + 1
    )
    return models.predict_two_year_risk(
        registry.patients,
        registry.histories,
        registry.scale_visits,
        last_index_date,
        test_from,
    )


def impute_vital_capacity(
    spark: SparkSession, source_dir: str, test_from: date = date(2022, 1, 1)
) -> DataFrame:
    """Impute supine vital capacity, which is often missing, with a model trained on visits before ``test_from``."""
    return models.predict_supine_capacity(
        Registry(spark, source_dir).respiratory_visits, test_from
    )


def cluster_onset_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster patients into four profiles by the domain subtotals of their first complete scale visit."""
    return models.onset_profiles(Registry(spark, source_dir).scale_visits)
