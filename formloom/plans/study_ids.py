"""Determine study eligibility and maintain the ledger that assigns each eligible patient a permanent record id."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, when

from formloom.functions.aggregates import any_true
from formloom.functions.cells import TEXT, WHOLE_NUMBER, parse_cells
from formloom.functions.record_ids import extract_record_number, record_id, extract_site
from formloom.operators.fan_out import multiway_join
from formloom.operators.ordered import number_rows
from formloom.operators.rows import drop_incomplete_rows, union_by_name
from formloom.plans.phenotypes import AT_DIAGNOSIS, OTHER
from formloom.session import run_concurrently
from formloom.settings import RunSettings

RECORD_COLUMNS = ("record_id", "nhc", "cip", "pid")

# Keywords in a free-text phenotype that indicate a disease outside the study's scope.
OTHER_DISEASES = (
    "AME",
    "ATAXIA",
    "ATROFIA MUSCULAR ESPINAL",
    "FEWDON",
    "KENNEDY",
    "MG",
    "NO ELA",
    "PARAPARESIA",
    "POSTPOLIO",
)


@dataclass(frozen=True)
class Allocation:
    """The ledger after id allocation. Records numbered above ``last_number_before`` are new."""

    records: DataFrame
    last_number_before: int


def ledger(study_ids_df: DataFrame) -> DataFrame:
    return parse_cells(study_ids_df, {"nhc": WHOLE_NUMBER, "cip": TEXT, "pid": TEXT})


def merge_ledgers(
    stored_df: DataFrame, snapshot_df: DataFrame, settings: RunSettings
) -> DataFrame:
    """Append the snapshot records missing from the stored ledger, such as those allocated by other sites.

    Otherwise those patients would get a second id and their record numbers would be reused. An id that maps
    to different patients in the two ledgers fails a check; the stored record takes precedence.
    """
    matched_df = snapshot_df.join(
        stored_df.selectExpr("record_id", "nhc AS stored_nhc"), "record_id"
    )
    conflict_count = matched_df.filter("nhc != stored_nhc").count()
    settings.check(
        conflict_count,
        "record ids name one person in the stored ledger and another in the snapshot",
    )
    return stored_df.unionByName(
        snapshot_df.join(stored_df.select("record_id"), "record_id", "anti")
    )


def with_ledger_position(records: DataFrame) -> DataFrame:
    """Add ``site_id``, ``record_number`` and ``ledger_position``, the row number ordered by those two columns."""
    parsed_df = records.withColumns(
        {"site_id": extract_site(), "record_number": extract_record_number()}
    )
    return number_rows(
        parsed_df, "ledger_position", ["site_id", "record_number", "record_id"]
    )


def check_ledger(records: DataFrame, settings: RunSettings) -> int:
    """Check for malformed ids and return the highest record number across all sites, or 0 if there is none."""
    malformed_id = when(isnull(extract_record_number()), col("record_id"))
    last_number, malformed_count, example = records.agg(
        F.max(extract_record_number()), count(malformed_id), F.min(malformed_id)
    ).first()
    settings.check(
        malformed_count, f"record ids in the ledger are malformed, such as {example!r}"
    )
    return last_number or 0


def _collect_eligibility_evidence(
    patients_df: DataFrame, histories_df: DataFrame, consents_df: DataFrame
) -> list[DataFrame]:
    """Return the hospital number and eligibility fields of each registration and each consent form."""
    free_text_column = f"{AT_DIAGNOSIS}_otro"
    in_scope = (col(AT_DIAGNOSIS) != OTHER) | ~col(free_text_column).rlike(
        "|".join(OTHER_DISEASES)
    )
    registrations_df = patients_df.join(
        histories_df.select("pid", in_scope.alias("in_scope")), "pid", "left"
    ).selectExpr(
        "nhc",
        "(exitus OR fecha_exitus IS NOT NULL) AND in_scope AS deceased",
        "struct(created_datetime IS NULL AS undated, created_datetime, pid, cip) AS registration",
    )
    return [
        registrations_df,
        consents_df.selectExpr("nhc", "fecha_ci IS NOT NULL AS consented"),
    ]


def _aggregate_eligibility(
    evidence_dfs: Sequence[DataFrame], *extra_aggregates: str
) -> DataFrame:
    """Return one row per eligible ``nhc``. A union and one aggregation avoid join fan-out on duplicate keys."""
    flags = (any_true(flag).alias(flag) for flag in ("consented", "deceased"))
    aggregated_df = (
        drop_incomplete_rows(union_by_name(evidence_dfs), "nhc")
        .groupBy("nhc")
        .agg(*flags, *map(expr, extra_aggregates))
    )
    return aggregated_df.filter("consented OR deceased")


def find_eligible_patients(
    patients_df: DataFrame, histories_df: DataFrame, consents_df: DataFrame
) -> DataFrame:
    """Return the hospital numbers of patients who ``consented`` or died of the study's disease (``deceased``)."""
    return _aggregate_eligibility(
        _collect_eligibility_evidence(patients_df, histories_df, consents_df)
    )


def with_new_ids(numbered_df: DataFrame, last_number: int, site: int) -> DataFrame:
    """Add ``record_number`` and ``record_id`` by offsetting the 1-based ``place`` column by ``last_number``."""
    record_number = col("place") + last_number
    return numbered_df.withColumns(
        {"record_number": record_number, "record_id": record_id(site, record_number)}
    )


def allocate(
    records: DataFrame,
    patients_df: DataFrame,
    histories_df: DataFrame,
    consents_df: DataFrame,
    settings: RunSettings,
) -> Allocation:
    """Assign a new id to each eligible hospital number missing from the ledger ``records``, in registration order."""
    evidence_dfs = [
        *_collect_eligibility_evidence(patients_df, histories_df, consents_df),
        records.selectExpr("nhc", "true AS listed"),
    ]
    new_patients_df = (
        _aggregate_eligibility(
            evidence_dfs, "count(listed) AS listings", "min(registration) AS first"
        )
        .filter("listings = 0")
        .select("nhc", "first.cip", "first.pid", "first.created_datetime")
    )
    tasks = {
        "last_number": partial(check_ledger, records, settings),
        "queue": partial(
            number_rows, new_patients_df, "place", ["created_datetime", "nhc"]
        ),
    }
    last_number, numbered_df = run_concurrently(records.sparkSession, tasks).values()
    new_records_df = with_new_ids(numbered_df, last_number, settings.site)
    return Allocation(
        records.select(*RECORD_COLUMNS).unionByName(
            new_records_df.select(*RECORD_COLUMNS)
        ),
        last_number,
    )


def claims(records: DataFrame, key: str) -> DataFrame:
    """Return the minimum id (``record_id``), maximum id (``last_claimant``) and record count (``claims``) per ``key``."""
    return records.groupBy(key).agg(
        expr("min(record_id) AS record_id"),
        expr("max(record_id) AS last_claimant"),
        expr("count(*) AS claims"),
    )


def enrolments(
    records: DataFrame, consents_df: DataFrame, patients_df: DataFrame
) -> DataFrame:
    """Left join records to consent forms and registrations on hospital number, producing one row per combination."""
    consent_forms_df = consents_df.select(
        "nhc",
        "fecha_ci",
        "email",
        "subestudio",
        "fecha_perdida_seguimiento",
        "fecha_retirada_ci",
    )
    registrations_df = patients_df.select(
        "nhc", "fecha_nacimiento", "exitus", "fecha_exitus"
    )
    return multiway_join(
        [records.select("record_id", "nhc", "cip"), consent_forms_df, registrations_df],
        ["nhc"],
        "left",
    )
