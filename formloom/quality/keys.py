"""Join key integrity checks across sources. Each source is aggregated per key before any join."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, isnotnull

from formloom.functions.cells import TEXT
from formloom.operators.components import link_by_shared_keys
from formloom.operators.joins import find_cardinality_violations, with_lookups
from formloom.operators.rows import union_by_name, union_with_label
from formloom.plans.registry import Registry


def _union_keys(sources: Mapping[str, DataFrame], key: str) -> DataFrame:
    return union_with_label(
        {name: df.select(key) for name, df in sources.items()}, "source_name"
    )


def _count_rows_per_key(sources: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count rows per key, with one column per source (null if absent). Acts as a full outer join in one shuffle."""
    counts = (
        expr(f"sum(1) FILTER (WHERE source_name = '{name}') AS {name}")
        for name in sources
    )
    return _union_keys(sources, key).groupBy(key).agg(*counts)


def _logged_donor_keys(registry: Registry) -> DataFrame:
    return registry.logged_samples.selectExpr("nhc_dni AS nhc")


def compute_source_coverage(registry: Registry) -> DataFrame:
    """Return every hospital number found in any source, with its row count per source."""
    sources = {
        "patient_rows": registry.patients,
        "consent_rows": registry.consents,
        "cohort_rows": registry.cohort_rows,
        "list_rows": registry.listed_samples,
        "log_rows": _logged_donor_keys(registry),
        "ledger_rows": registry.ledger,
    }
    return _count_rows_per_key(sources, "nhc").filter(isnotnull("nhc"))


def cardinality_violations(registry: Registry) -> DataFrame:
    """Per source, the keys that several study records have. The export quarantines these rows."""
    sources_by_key = {
        "pid": registry.visit_tables,
        "nhc": {
            "cohort": registry.cohort_rows,
            "sample_list": registry.listed_samples,
            "sample_log": _logged_donor_keys(registry),
        },
    }
    return union_by_name(
        find_cardinality_violations(
            registry.records, _union_keys(sources, key), [key], per=["source_name"]
        ).selectExpr(
            "source_name",
            f"string({key}) AS key_text",
            "owner_count AS record_count",
            "row_count AS source_rows",
        )
        for key, sources in sources_by_key.items()
    )


def fan_out(registry: Registry) -> DataFrame:
    """Return the records that fan out to multiple baseline rows, with their match count per source."""
    sources_by_key = {
        "nhc": {
            "consent_rows": registry.consents,
            "patient_rows": registry.patients,
            "roster_rows": registry.roster,
            "screen_rows": registry.cognitive_screens,
        },
        "pid": {
            "weight_ties": registry.weight_at_diagnosis.filter(
                isnotnull("nutrition_row_id")
            ),
            "tube_ties": registry.first_tube_visits,
        },
    }
    lookups = {
        key: [_count_rows_per_key(sources, key)]
        for key, sources in sources_by_key.items()
    }
    records = with_lookups(registry.records, lookups, spread_by=["record_id"])
    count_columns = [name for sources in sources_by_key.values() for name in sources]
    return (
        records.select("record_id", *count_columns)
        .filter(greatest(*count_columns) > 1)
        .fillna(0)
    )


def find_orphan_patients(registry: Registry) -> DataFrame:
    """Return the unregistered patients in each clinic table. Rows with a null ``pid`` count as one such patient."""
    histories = registry.histories.withColumnRenamed(
        "fecha_visita_datos_clinicos", "fecha_visita"
    )
    sources = {"clinical": histories, **registry.visit_tables}
    patient_stats = (
        union_with_label(
            {name: df.select("pid", "fecha_visita") for name, df in sources.items()},
            "source_name",
        )
        .groupBy("source_name", "pid")
        .agg(
            count("*").alias("row_count"),
            F.min("fecha_visita").alias("first_visit"),
            F.max("fecha_visita").alias("last_visit"),
        )
    )
    return patient_stats.join(registry.raw("pacientes"), "pid", "anti").select(
        *patient_stats.columns
    )


def find_duplicate_sample_codes(registry: Registry) -> DataFrame:
    """Return sample codes duplicated across the lists and logs. The samples form would export one tube per row."""
    samples = union_by_name(
        [
            registry.listed_samples.selectExpr("codigo_muestra AS biobank_code", "nhc"),
            registry.logged_samples.selectExpr(
                "codi_mostra AS biobank_code", "nhc_dni AS nhc"
            ),
        ]
    )
    code_counts = samples.groupBy("biobank_code").agg(
        expr("count(*) AS row_count"),
        expr("coalesce(min(nhc) != max(nhc), false) AS donors_differ"),
    )
    return code_counts.filter("biobank_code IS NOT NULL AND row_count > 1")


def resolve_patient_identities(patients: DataFrame) -> DataFrame:
    """Map each registration to a person, linking transitively on shared hospital numbers or health cards."""
    identifiers = patients.select("pid", "nhc", TEXT("cip").alias("cip"))
    return link_by_shared_keys(identifiers, "pid", ["nhc", "cip"]).toDF(
        "pid", "person_pid", "registration_count"
    )
