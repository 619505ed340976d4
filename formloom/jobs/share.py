"""Build a de-identified extract to share with other research groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, when

from formloom.analysis.progression import build_timeline
from formloom.forms.fields import UNKNOWN
from formloom.functions.record_ids import natural_sort_keys
from formloom.functions.selectors import starts_with
from formloom.operators.codes import label_lookup_key, with_codes
from formloom.operators.joins import lookup_join, one_to_many_join
from formloom.operators.rows import drop_incomplete_rows
from formloom.plans import cohort
from formloom.plans.registry import Registry
from formloom.sources.import_csv import write_import_csv
from formloom.storage import Folder, materialize

MIN_GROUP_SIZE = 5
QUASI_IDENTIFIERS = ("sex", "birth_decade", "province")


def write_research_extract(
    registry: Registry, output: Folder, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Publish the shareable records' timelines to the CSV folder ``<run date>-<mode>-research`` and return the rows.

    Dates are converted to days since diagnosis. The province is suppressed if fewer than ``min_group_size`` records
    share the same quasi-identifiers. If a group is still too small after that, all its quasi-identifiers are suppressed.
    """
    timelines = registry.while_allocating(
        lambda reg: materialize(build_timeline(reg.visit_tables), "timelines")
    )
    shareable = materialize(_get_shareable_records(registry, timelines), "released")
    for suppressed_cols in ["province"], QUASI_IDENTIFIERS:
        shareable = materialize(
            _suppress_small_groups(shareable, suppressed_cols, min_group_size),
            "released",
        )
    extract = one_to_many_join(
        shareable, timelines, ["pid"], spread_by=["step_no"]
    ).select(
        "record_id",
        "step_no",
        "source_name",
        datediff("fecha_visita", "fecha_diagnostico_ela").alias("study_day"),
        *QUASI_IDENTIFIERS,
        *starts_with("last_")(timelines),
    )
    extract = materialize(extract, "research-extract")
    registry.verify_sources()
    with output.publish(f"{registry.settings.run_name}-research") as staging:
        write_import_csv(extract, staging, [*natural_sort_keys(), "step_no"])
    return extract


def _get_shareable_records(registry: Registry, timelines: DataFrame) -> DataFrame:
    """Return non-withheld records with sharing consent that map one-to-one to a diagnosed patient with visits."""
    records_by_pid = registry.records.groupBy("pid").agg(
        expr("min(record_id) AS record_id"),
        expr("min(nhc) AS nhc"),
        expr("count(*) AS claims"),
    )
    demographics = with_codes(
        registry.patients,
        registry.code_lists,
        {"sex": label_lookup_key("sex", "sexo")},
        spread_by=["pid"],
    )
    demographics = demographics.selectExpr(
        "pid",
        f"coalesce(sex, {UNKNOWN}) AS sex",
        "int(year(fecha_nacimiento) DIV 10 * 10) AS birth_decade",
        "nullif(provincia_nacimiento, '') AS province",
    )
    diagnosed = drop_incomplete_rows(
        registry.histories.select("pid", "fecha_diagnostico_ela"),
        "fecha_diagnostico_ela",
    )
    pids_with_visits = timelines.filter("step_no = 1").select("pid")
    consented_nhcs = (
        cohort.get_sharing_consent(registry.consents).filter("may_share").select("nhc")
    )
    consented_records = lookup_join(
        records_by_pid.filter("claims = 1"),
        consented_nhcs,
        ["nhc"],
        "semi",
        spread_by=["pid"],
    )
    eligible = (
        consented_records.join(demographics, "pid")
        .join(diagnosed, "pid")
        .join(pids_with_visits, "pid")
    )
    return eligible.join(registry.withheld, "record_id", "anti").drop("nhc", "claims")


def _suppress_small_groups(
    records: DataFrame, suppressed_cols: Sequence[str], min_group_size: int
) -> DataFrame:
    group_sizes = records.groupBy(*QUASI_IDENTIFIERS).count()
    joined = lookup_join(
        records,
        group_sizes,
        QUASI_IDENTIFIERS,
        spread_by=["record_id"],
        nulls_match=True,
    )
    meets_min_size = col("count") >= min_group_size
    return joined.withColumns(
        {name: when(meets_min_size, col(name)) for name in suppressed_cols}
    ).drop("count")
