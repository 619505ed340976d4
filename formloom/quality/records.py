"""Data quality checks that flag patients and study records for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from formloom.forms import baseline
from formloom.functions.aggregates import any_true, any_value_present
from formloom.functions.logic import any_not_null
from formloom.functions.record_ids import extract_site
from formloom.operators.joins import with_lookups
from formloom.operators.rows import (
    drop_incomplete_rows,
    filter_without_pushdown,
    union_by_name,
)
from formloom.plans import phenotypes
from formloom.plans.clinic import SCALE_ITEMS
from formloom.plans.cohort import OPT_OUT_COLUMNS
from formloom.plans.registry import Registry

# Each rule names two date columns and is violated if the first is earlier than the second.
DATE_RULES = {
    "onset_before_birth": ("fecha_inicio_clinica", "fecha_nacimiento"),
    "diagnosis_before_onset": ("fecha_diagnostico_ela", "fecha_inicio_clinica"),
    "death_before_diagnosis": ("fecha_exitus", "fecha_diagnostico_ela"),
    "visit_before_onset": ("first_visit", "fecha_inicio_clinica"),
    "death_before_visit": ("fecha_exitus", "last_visit"),
}
OVERDUE_DAYS = 183


def find_date_violations(registry: Registry) -> DataFrame:
    """Return one row per patient and violated rule in ``DATE_RULES``."""
    visit_range = registry.dated_visits.groupBy("pid").agg(
        F.min("fecha_visita").alias("first_visit"),
        F.max("fecha_visita").alias("last_visit"),
    )
    dates = registry.patients.join(registry.histories, "pid", "left").join(
        visit_range, "pid", "left"
    )
    stack_args = ", ".join(
        f"'{name}', {date_col}, {limit_col}"
        for name, (date_col, limit_col) in DATE_RULES.items()
    )
    return (
        dates.selectExpr(
            "pid",
            f"stack({len(DATE_RULES)}, {stack_args}) AS (rule_name, date_found, date_limit)",
        )
        .withColumn("days_off", datediff("date_limit", "date_found"))
        .filter("days_off > 0")
    )


def find_same_day_entries(scale_visits: DataFrame) -> DataFrame:
    """Return the days on which a patient has multiple scale entries. ``variant_count`` is 1 for resubmissions."""
    variants = (
        drop_incomplete_rows(scale_visits, "pid", "fecha_visita")
        .groupBy("pid", "fecha_visita", *SCALE_ITEMS, "kings", "total")
        .agg(
            count("*").alias("entries"),
            F.min("row_id").alias("first"),
            F.max("row_id").alias("last"),
        )
    )
    daily_stats = variants.groupBy("pid", "fecha_visita").agg(
        F.sum("entries").alias("entry_count"),
        count("*").alias("variant_count"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        F.min("first").alias("first_row_id"),
        F.max("last").alias("last_row_id"),
    )
    return daily_stats.filter("entry_count > 1")


def find_ambiguous_consents(consents: DataFrame) -> DataFrame:
    """Return the people whose consent forms are ambiguous, with one boolean column per issue."""
    is_signed = isnotnull("fecha_ci")
    choices = when(is_signed, struct(*OPT_OUT_COLUMNS(consents)))
    checks = {
        "choices_differ": F.min(choices) != F.max(choices),
        "withdrawn_before_signing": bool_or(col("fecha_retirada_ci") < col("fecha_ci")),
        "withdrawn_on_some_forms": bool_or(is_signed & isnull("fecha_retirada_ci"))
        & any_value_present("fecha_retirada_ci"),
        "never_signed": ~bool_or(is_signed),
    }
    flags = (
        coalesce(condition, lit(False)).alias(name)
        for name, condition in checks.items()
    )
    person_flags = (
        drop_incomplete_rows(consents, "nhc")
        .groupBy("nhc")
        .agg(count("*").alias("form_count"), *flags)
    )
    return person_flags.filter(greatest(*checks))


def completeness(registry: Registry) -> DataFrame:
    """Count the released records that have a row needing verification, per site and baseline section.

    The sources are reduced to one row per key first, which avoids join fan-out across sections.
    """
    coded_histories = phenotypes.with_phenotype_codes(
        registry.histories, registry.code_lists, final=False
    )
    nhc_flags = union_by_name(
        [
            registry.patients.selectExpr("nhc", "exitus <=> false AS alive"),
            registry.roster.selectExpr(
                "nhc", "visita_inclusion IS NOT NULL AS in_cohort"
            ),
        ]
    )
    lookups = {
        "nhc": [
            nhc_flags.groupBy("nhc").agg(
                bool_and("alive").alias("alive"),
                any_true("in_cohort").alias("in_cohort"),
            )
        ],
        "pid": [
            registry.patients.select(
                "pid", "situacion_laboral_actual_otra", "exitus", "fecha_exitus"
            ),
            coded_histories.select(
                "pid",
                "historia_familiar_motoneurona",
                "fecha_inicio_clinica",
                "initial_code",
            ),
        ],
    }
    released = registry.records.join(registry.withheld, "record_id", "anti")
    records = with_lookups(released, lookups, spread_by=["record_id"])

    complete_flags = {
        "status": coalesce("alive", lit(False)),
        "demographics": coalesce(~baseline.demographics_need_review(), lit(True)),
        "diagnosis": coalesce(baseline.is_diagnosis_final(), lit(False)),
    }
    return (
        records.withColumns({"site_id": extract_site(), **complete_flags})
        .unpivot("site_id", list(complete_flags), "section_name", "complete")
        .groupBy("section_name", "site_id")
        .agg(
            expr("count(*) AS record_count"),
            expr("count_if(NOT complete) AS unverified_count"),
            expr("count_if(complete) AS complete_count"),
        )
    )


def overdue(registry: Registry) -> DataFrame:
    """Return the records of living patients still in follow-up with no visit for ``OVERDUE_DAYS``, or none at all."""
    run_date = lit(registry.settings.run_date)
    deceased = filter_without_pushdown(
        registry.patients, col("exitus") | isnotnull("fecha_exitus")
    )
    dropouts = registry.consents.filter(
        any_not_null(["fecha_perdida_seguimiento", "fecha_retirada_ci"])
    )
    inactive = (
        union_by_name([deceased.select("nhc"), dropouts.select("nhc")])
        .distinct()
        .withColumn("ended", lit(True))
    )
    past_visits = filter_without_pushdown(
        registry.dated_visits, col("fecha_visita") <= run_date
    )
    last_visits = past_visits.groupBy("pid").agg(
        F.max("fecha_visita").alias("last_visit")
    )
    return (
        with_lookups(
            registry.records,
            {"nhc": [inactive], "pid": [last_visits]},
            spread_by=["record_id"],
        )
        .filter(isnull("ended"))
        .select(
            "record_id",
            "pid",
            "last_visit",
            datediff(run_date, "last_visit").alias("days_since"),
        )
        .filter(isnull("last_visit") | (col("days_since") >= OVERDUE_DAYS))
    )
