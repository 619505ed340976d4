"""Merge duplicate patient registrations into one record per person."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from formloom.functions.cells import TEXT, parse_cells
from formloom.operators.joins import lookup_join
from formloom.operators.rows import union_with_label
from formloom.plans.registry import Registry
from formloom.quality.keys import resolve_patient_identities
from formloom.session import run_concurrently
from formloom.storage import Folder

MERGED_FIELDS = ("nhc", "cip", "sexo", "fecha_nacimiento", "exitus", "fecha_exitus")


def merge_patients(registry: Registry, output: Folder) -> DataFrame:
    """Publish the ``merged`` folder and return its ``patients`` table, which has one row per person.

    The folder also contains ``person_of_pid``, which maps each registration to a person, and the ``scale``,
    ``respiratory`` and ``nutrition`` tables. These hold each visit once with its ``person_pid``, which is null if the
    visit's patient is unknown.
    """

    def write_and_reload(folder: Folder, df: DataFrame) -> DataFrame:
        df.write.parquet(folder.path)
        return registry.spark.read.schema(df.schema).parquet(folder.path)

    def remap_visits(visits: DataFrame, folder: Folder) -> DataFrame:
        remapped = lookup_join(visits, pid_mapping, ["pid"], spread_by=["row_id"])
        return write_and_reload(folder, remapped.select(*visits.columns, "person_pid"))

    with output.publish("merged") as staging:
        patients = registry.keep("patients").patients
        pid_mapping = write_and_reload(
            staging / "person_of_pid",
            resolve_patient_identities(patients).select("pid", "person_pid"),
        )
        tasks = {
            kind: partial(remap_visits, visits, staging / kind)
            for kind, visits in registry.visit_tables.items()
        }
        merged = _with_visit_counts(
            merge_registrations(patients.join(pid_mapping, "pid")),
            run_concurrently(registry.spark, tasks),
        )
        write_and_reload(staging / "patients", merged)
        registry.verify_sources()
    return registry.spark.read.schema(merged.schema).parquet(
        (output / "merged" / "patients").path
    )


def merge_registrations(registrations: DataFrame) -> DataFrame:
    """Return one row per ``person_pid`` with ``registration_count``, the ``MERGED_FIELDS`` and ``conflict_columns``.

    Each field takes its first non-null value, ordered by registration time (nulls last) and then by ``pid``.
    The exception is ``exitus``, which is true if any registration records a death. Fields with more than one distinct
    value are listed in ``conflict_columns``.
    """

    def merge_field(field: str) -> Column:
        if field == "exitus":
            return bool_or(field)
        sort_key = struct(
            isnull("created_datetime").alias("undated"),
            "created_datetime",
            "pid",
            field,
        )
        return F.min(when(isnotnull(field), sort_key))[field]

    conflicts = concat_ws(
        ",", *(when(F.min(field) != F.max(field), field) for field in MERGED_FIELDS)
    )
    return (
        parse_cells(registrations, {"cip": TEXT, "sexo": TEXT})
        .groupBy("person_pid")
        .agg(
            count("*").alias("registration_count"),
            *(merge_field(field).alias(field) for field in MERGED_FIELDS),
            nullif(conflicts, lit("")).alias("conflict_columns"),
        )
    )


def _with_visit_counts(
    people: DataFrame, visit_tables: Mapping[str, DataFrame]
) -> DataFrame:
    all_visits = union_with_label(
        {kind: df.select("person_pid") for kind, df in visit_tables.items()}, "kind"
    )
    counts = all_visits.groupBy("person_pid").agg(
        *(count_if(col("kind") == kind).alias(kind) for kind in visit_tables)
    )
    joined = people.join(counts, "person_pid", "left")
    return joined.select(
        *people.columns,
        *(coalesce(kind, lit(0)).alias(f"{kind}_rows") for kind in visit_tables),
    )
