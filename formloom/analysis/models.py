"""Spark ML models. Predictive models use a temporal split: earlier years for training, later years for testing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    exp,
    isnotnull,
    isnull,
    lit,
    log,
    months_between,
    sqrt,
    struct,
    when,
)

from formloom.functions.logic import to_checkbox, total
from formloom.operators.rows import drop_incomplete_rows, filter_without_pushdown
from formloom.plans import phenotypes
from formloom.plans.clinic import SCALE_DOMAINS
from formloom.storage import materialize

DEATH_HORIZON_DAYS = 730
VALID_CAPACITY_RANGE = (10, 200)
PROFILE_COUNT = 4


def _get_first_complete_visits(
    scale_visits: DataFrame, required_cols: Sequence[str]
) -> DataFrame:
    """Return each patient's earliest dated visit with no nulls in ``required_cols``."""
    earliest = F.min(struct("fecha_visita", "row_id", *required_cols)).alias("first")
    complete_visits = drop_incomplete_rows(
        scale_visits, "pid", "fecha_visita", *required_cols
    )
    return complete_visits.groupBy("pid").agg(earliest).select("pid", "first.*")


def _build_feature_array(*values: Column) -> Column:
    return array(*values).cast("array<double>").alias("features")


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("features")))


def _linear_predictor(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Build the linear predictor as a column expression, so scoring needs no ML vectors or model serialization."""
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return total(terms) + model.intercept


def _impute_invalid(value: Column, low: float, high: float, typical: float) -> Column:
    """Replace null or out-of-range values with ``typical``, so data entry errors can't distort a model."""
    return when(value.between(low, high), value).otherwise(typical)


def predict_two_year_risk(
    patients: DataFrame,
    histories: DataFrame,
    scale_visits: DataFrame,
    last_index_date: date,
    test_from: date,
) -> DataFrame:
    """Predict the risk of death within two years of the first scored visit using logistic regression.

    Features are limited to what is known at that visit: total score, rate of decline, time since onset, age, sex
    and site of onset. Patients first scored after ``last_index_date`` are excluded for insufficient follow-up.
    """
    index_date = col("fecha_visita")
    days_to_death = datediff("fecha_exitus", index_date)
    months_since_onset = _impute_invalid(
        months_between(index_date, "fecha_inicio_clinica"), 0.5, 240, typical=12
    )
    features = _build_feature_array(
        col("total"),
        log((49 - col("total")) / months_since_onset),
        log(months_since_onset),
        _impute_invalid(
            months_between(index_date, "fecha_nacimiento") / 12, 15, 105, typical=65
        ),
        to_checkbox(col("sexo") == "Mujer"),
        phenotypes.onset_checkbox_columns()["als_symp_bulbar___3"],
    )
    index_visits = (
        _get_first_complete_visits(scale_visits, ["total"])
        .join(patients, "pid")
        .join(histories, "pid", "left")
    )
    cohort = filter_without_pushdown(
        index_visits,
        (index_date <= last_index_date) & coalesce(days_to_death >= 0, lit(True)),
    ).select(
        "pid",
        index_date.alias("index_date"),
        col("total").alias("index_total"),
        to_checkbox(days_to_death <= DEATH_HORIZON_DAYS).alias("died"),
        when(index_date < test_from, "train").otherwise("test").alias("split_name"),
        features,
    )
    cohort = materialize(cohort, "risk-cohort")
    train = cohort.filter("split_name = 'train'")
    death_rate = train.agg(avg("died")).first()[0]
    if death_rate in (None, 0, 1):
        return cohort.withColumn(
            "risk", lit(0.5 if death_rate is None else death_rate)
        ).drop("features")
    model = LogisticRegression(
        labelCol="died", regParam=0.01, maxIter=50, tol=1e-4
    ).fit(_vectorize_features(train))
    return cohort.withColumn("risk", 1 / (1 + exp(-_linear_predictor(model)))).drop(
        "features"
    )


def predict_supine_capacity(
    respiratory_visits: DataFrame, test_from: date
) -> DataFrame:
    """Predict supine vital capacity by linear regression for every dated visit with a valid seated capacity.

    Seated capacity is the only feature. Respiratory pressures are mostly missing, and on later visits
    they reduce the error by a fraction of a percent at best.
    """
    seated = col("fvc_sentado")
    supine = col("fvc_estirado")
    observed = when(supine.between(*VALID_CAPACITY_RANGE), supine)
    split = (
        when(isnull(observed), "impute")
        .when(col("fecha_visita") < test_from, "train")
        .otherwise("test")
    )
    visits = filter_without_pushdown(
        respiratory_visits,
        isnotnull("fecha_visita") & seated.between(*VALID_CAPACITY_RANGE),
    )
    labelled = visits.select(
        "id",
        observed.alias("observed"),
        split.alias("split_name"),
        _build_feature_array(seated),
    )
    visits = materialize(labelled, "capacities")
    train = visits.filter("split_name = 'train'")
    min_label, max_label = train.agg(F.min("observed"), F.max("observed")).first()
    if min_label == max_label:
        return visits.withColumn("predicted", lit(min_label).cast("double")).drop(
            "features"
        )
    model = LinearRegression(labelCol="observed", regParam=0.01, solver="normal").fit(
        _vectorize_features(train)
    )
    return visits.withColumn("predicted", _linear_predictor(model)).drop("features")


def onset_profiles(scale_visits: DataFrame) -> DataFrame:
    """Cluster patients with k-means on the four domain subtotals of their first complete visit.

    Subtotals range from 0 to 12, so there are at most 13^4 distinct points regardless of the number of patients.
    The model is fitted on those points, weighted by patient count, and they are small enough to broadcast.
    """
    domains = list(SCALE_DOMAINS)
    patients = materialize(
        _get_first_complete_visits(scale_visits, domains).select("pid", *domains),
        "onset-points",
    )
    points = patients.groupBy(*domains).agg(
        count("*").alias("patients"), _build_feature_array(*map(col, domains))
    )
    points = materialize(points, "distinct-points")
    n_clusters = min(PROFILE_COUNT, points.count())
    if n_clusters < 2:
        return patients.selectExpr("*", "0 AS cluster_no", "0D AS distance")

    points = _vectorize_features(points)
    kmeans = KMeans(
        k=n_clusters,
        weightCol="patients",
        predictionCol="cluster_no",
        seed=1,
        maxIter=100,
        tol=1e-2,
    )
    cluster_window = Window.partitionBy("cluster_no")
    centroid_offsets = (
        col(name)
        - F.sum(col(name) * col("patients")).over(cluster_window)
        / F.sum("patients").over(cluster_window)
        for name in domains
    )
    distance = sqrt(total(offset**2 for offset in centroid_offsets))
    assignments = (
        kmeans.fit(points)
        .transform(points)
        .select(*domains, "cluster_no", distance.alias("distance"))
    )
    return patients.join(broadcast(assignments), domains).select(
        "pid", *assignments.columns
    )
