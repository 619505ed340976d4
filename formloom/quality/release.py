"""Pre-release checks for data that an export omits, and for data that it includes but should not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from formloom.forms.laboratory import build_coded_samples
from formloom.forms.visits import VISIT_RULES
from formloom.functions.cells import TEXT
from formloom.operators.joins import lookup_join, with_lookups
from formloom.operators.rows import (
    drop_incomplete_rows,
    filter_without_pushdown,
    union_by_name,
    union_with_label,
)
from formloom.plans import genetics
from formloom.plans.registry import Registry


def visit_accounting(registry: Registry) -> DataFrame:
    """Reconcile source row counts for each clinic visit form. The four outcomes sum to ``source_rows``.

    A row is ``unfit`` if it lacks data the form requires. Otherwise it is ``unclaimed``, ``exported`` or
    ``disputed`` when its patient matches zero, one or multiple records, respectively. Each table is scanned
    once for all its forms and aggregated per patient before the join to the records.
    """

    def count_per_patient(visit_type: str, visits: DataFrame) -> DataFrame:
        form_counts = (
            struct(
                lit(name).alias("form_name"),
                count("*").alias("rows"),
                count_if(rule.due()).alias("due"),
            )
            for name, rule in VISIT_RULES.items()
            if rule.kind == visit_type
        )
        return (
            visits.groupBy("pid")
            .agg(array(*form_counts).alias("forms"))
            .select("pid", inline("forms"))
        )

    visit_counts = union_by_name(
        count_per_patient(visit_type, visits)
        for visit_type, visits in registry.visit_tables.items()
    )
    record_counts = registry.records.groupBy("pid").agg(count("*").alias("claims"))
    return (
        visit_counts.join(record_counts, "pid", "left")
        .groupBy("form_name")
        .agg(
            expr("sum(rows) AS source_rows"),
            expr("sum(rows - due) AS unfit_rows"),
            expr("sum(IF(claims IS NULL, due, 0)) AS unclaimed_rows"),
            expr("sum(IF(claims > 1, due, 0)) AS disputed_rows"),
            expr("sum(IF(claims = 1, due, 0)) AS exported_rows"),
        )
    )


def find_stale_links(ledger: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the ledger records that don't match the registrations, each with the first applicable ``finding``.

    Records are immutable, so one created before its patient was registered stays ``unlinked`` and gets no
    visits. The other findings are ``unknown_patient`` (``pid`` isn't registered), ``other_number`` (hospital
    number mismatch) and ``other_card`` (health card mismatch).
    ``suggested_pid`` is the earliest registration with the record's hospital number, if there is one.
    """
    registrations = patients.select(
        "pid",
        lit(True).alias("registered"),
        col("nhc").alias("own_nhc"),
        TEXT("cip").alias("own_cip"),
    )
    earliest_registrations = patients.groupBy("nhc").agg(
        expr(
            "min(struct(created_datetime IS NULL, created_datetime, pid)).pid AS suggested_pid"
        )
    )
    finding = (
        when(isnull("pid"), "unlinked")
        .when(isnull("registered"), "unknown_patient")
        .when(col("nhc") != col("own_nhc"), "other_number")
        .when(col("cip") != col("own_cip"), "other_card")
    )
    return (
        with_lookups(
            ledger,
            {"pid": [registrations], "nhc": [earliest_registrations]},
            spread_by=["record_id"],
        )
        .select("record_id", "nhc", "pid", finding.alias("finding"), "suggested_pid")
        .filter(isnotnull("finding"))
    )


def get_rows_after_withdrawal(registry: Registry) -> DataFrame:
    """Count the rows dated after a consent withdrawal, per person and source.

    The latest withdrawal applies, unless a consent form was signed after it. The export doesn't exclude
    these rows automatically. Rows are aggregated per day before any join.
    """
    withdrawals = (
        registry.consents.groupBy("nhc")
        .agg(
            F.max("fecha_retirada_ci").alias("withdrawn_on"),
            F.max("fecha_ci").alias("signed_on"),
        )
        .filter("withdrawn_on >= coalesce(signed_on, withdrawn_on)")
        .drop("signed_on")
    )

    def count_per_day(sources: dict[str, DataFrame], key: str) -> DataFrame:
        dated_df = drop_incomplete_rows(
            union_with_label(sources, "source_name"), key, "day"
        )
        return dated_df.groupBy("source_name", key, "day").count()

    visits = {
        visit_type: df.selectExpr("pid", "fecha_visita AS day")
        for visit_type, df in registry.visit_tables.items()
    }
    sheets = {
        "cohort": registry.cohort_rows.selectExpr("nhc", "fecha AS day"),
        "sample": build_coded_samples(registry).selectExpr("nhc", "collected AS day"),
    }
    registrations = lookup_join(
        registry.patients.select("pid", "nhc"),
        withdrawals,
        ["nhc"],
        "inner",
        spread_by=["pid"],
    )
    daily_counts = union_by_name(
        [
            count_per_day(visits, "pid").join(registrations, "pid"),
            count_per_day(sheets, "nhc").join(withdrawals, "nhc"),
        ]
    )
    return (
        daily_counts.filter("day > withdrawn_on")
        .groupBy("nhc", "source_name", "withdrawn_on")
        .agg(
            F.sum("count").alias("row_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def get_unparsed_genetic_notes(histories_with_genes: DataFrame) -> DataFrame:
    """Return the genetic notes with no parsed result, flagging those that mention a known gene.

    These notes contribute nothing to the genetic variations form, regardless of their content.
    """
    mentions_gene = greatest(
        *(f"estudio_genetico_{gene}" for gene in genetics.GENE_PATTERNS)
    )
    is_unparsed = isnotnull(TEXT(genetics.NOTES_COLUMN)) & isnull(
        coalesce(*genetics.RESULT_COLUMNS)
    )
    return filter_without_pushdown(histories_with_genes, is_unparsed).select(
        "pid",
        col(genetics.NOTES_COLUMN).alias("note_text"),
        mentions_gene.alias("names_known_gene"),
        col(genetics.NOTES_COLUMN)
        .rlike(f"(?i){'|'.join(genetics.VARIANT_WORDS)}")
        .alias("mentions_variant"),
    )
