"""Erase patients who have withdrawn consent from a stored clean layer."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from formloom.forms.files import QUARANTINE
from formloom.functions.cells import TEXT, WHOLE_NUMBER
from formloom.jobs.account import summarize_outputs
from formloom.jobs.clean_layer import LAYER_COLUMNS, CleanLayer
from formloom.operators.joins import lookup_join
from formloom.operators.rows import union_with_label
from formloom.quality.keys import resolve_patient_identities
from formloom.session import run_concurrently
from formloom.storage import EARLIER, STAGING, Folder, materialize

_PENDING_DIR = "_erasure"
_COUNTS_FILE = "erased_rows.json"
_REJECTED_CORRECTIONS_DIR = f"clinic/{QUARANTINE}/corrections"
# Maps each raw visit table to its clean table and the key column that corrections use to identify a row.
_VISIT_KEYS = {
    "esc_val_ela": ("scale", "row_id"),
    "fun_res": ("respiratory", "id"),
    "datos_antro": ("nutrition", "row_id"),
}


def erase_withdrawn(layer: CleanLayer, run_date: date) -> DataFrame:
    """Rewrite every table without the withdrawn patients and return the erased and remaining row counts per table.

    The keys to erase can't be derived from a partially erased layer, so all thirteen tables and their counts are staged
    before any is committed. If a run fails after staging, the next run completes the commit and reports its counts.
    Rejected corrections are retained, except those that reference an erased patient or visit.

    As with any load, the replaced tables are moved to the layer's ``_earlier`` folder. The erasure is complete only
    once the files returned by ``list_files_to_purge`` have been deleted.
    """
    spark = layer.folder.spark
    erased_counts = _commit_pending_erasure(layer)
    tables = layer.read()
    erased_keys = _get_keys_to_erase(tables["patients"], tables["consents"], run_date)

    def rewrite_table(group: str, name: str, staging: Folder) -> int:
        df = tables[name]
        key = _get_key_column(group, name)
        observation = Observation()
        retained_df = lookup_join(
            df, erased_keys[group].toDF(key), [key], "anti", spread_by=df.columns
        ).select(*df.columns)
        retained_df.observe(observation, F.count("*").alias("rows")).write.parquet(
            (staging / group / name).path
        )
        return df.count() - observation.get["rows"]

    table_refs = [
        (group, name) for group, names in LAYER_COLUMNS.items() for name in names
    ]
    with layer.folder.publish(_PENDING_DIR) as staging:
        counts = run_concurrently(
            spark,
            {
                name: partial(rewrite_table, group, name, staging)
                for group, name in table_refs
            },
        )
        (staging / _COUNTS_FILE).write_text(json.dumps(counts))
        if (rejected_dir := layer.folder / _REJECTED_CORRECTIONS_DIR).exists():
            _filter_rejected_corrections(
                spark.read.parquet(rejected_dir.path), tables, erased_keys
            ).write.parquet((staging / _REJECTED_CORRECTIONS_DIR).path)
    erased_counts.update(_commit_pending_erasure(layer))

    rewritten_tables = layer.read()
    patient_keys = {
        name: rewritten_tables[name].selectExpr(
            f"string({_get_key_column(group, name)}) AS person"
        )
        for group, name in table_refs
    }
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {count}L" for name, count in erased_counts.items()
    )
    return summarize_outputs(
        patient_keys, "count(DISTINCT person) AS patient_count"
    ).selectExpr(
        "output_name",
        f"CASE output_name {when_clauses} END AS erased_count",
        "row_count",
        "patient_count",
    )


def list_files_to_purge(layer: CleanLayer) -> Iterator[str]:
    """List the Parquet files of replaced and abandoned tables, which may still contain erased patients.

    The operator must delete them: this library never deletes data written by an earlier run.
    """
    stale_files = (
        file for name in (EARLIER, STAGING) for file in (layer.folder / name).files()
    )
    return (file for file in stale_files if file.endswith(".parquet"))


def _get_key_column(group: str, name: str) -> str:
    return "pid" if group == "clinic" else "nhc_dni" if name == "biobank_log" else "nhc"


def _get_keys_to_erase(
    patients_df: DataFrame, consents_df: DataFrame, run_date: date
) -> dict[str, DataFrame]:
    """Return, per table group, the keys of patients whose latest withdrawal is not superseded by a later consent."""
    withdrawn_on, signed_on = (
        F.max(when(col(name) <= run_date, col(name)))
        for name in ("fecha_retirada_ci", "fecha_ci")
    )
    is_withdrawn = (withdrawn_on >= coalesce(signed_on, withdrawn_on)).alias("stands")
    withdrawn_df = materialize(
        consents_df.groupBy("nhc").agg(is_withdrawn).filter("stands").select("nhc"),
        "withdrawn",
    )

    identities_df = materialize(
        patients_df.join(resolve_patient_identities(patients_df), "pid").select(
            "pid", "nhc", "person_pid"
        ),
        "people",
    )
    person_ids_df = (
        lookup_join(identities_df, withdrawn_df, ["nhc"], "semi", spread_by=["pid"])
        .select("person_pid")
        .distinct()
    )
    registrations_df = materialize(
        lookup_join(
            identities_df, person_ids_df, ["person_pid"], "semi", spread_by=["pid"]
        ),
        "erased",
    )
    nhc_df = materialize(
        withdrawn_df.union(registrations_df.select("nhc")).distinct(), "erased-numbers"
    )
    return {"clinic": registrations_df.select("pid"), "workbooks": nhc_df}


def _filter_rejected_corrections(
    rejected_df: DataFrame,
    tables: Mapping[str, DataFrame],
    erased_keys: Mapping[str, DataFrame],
) -> DataFrame:
    """Drop rejected corrections that match any erased key, since they often specify the wrong table or key type."""

    def get_erased_visit_keys(name: str, key: str) -> DataFrame:
        visits_df = lookup_join(
            tables[name].select("pid", key),
            erased_keys["clinic"],
            ["pid"],
            "semi",
            spread_by=[key],
        )
        return visits_df.selectExpr(f"string({key}) AS _key")

    visit_keys_df = union_with_label(
        {
            table: get_erased_visit_keys(*name_and_key)
            for table, name_and_key in _VISIT_KEYS.items()
        },
        "target_table",
    )
    numeric_key = when(
        ~col("target_table").isin(*_VISIT_KEYS), WHOLE_NUMBER("target_key")
    )
    retained_df = rejected_df.withColumns(
        {"_key": TEXT("target_key"), "_number": numeric_key}
    )
    for keys_df in (
        erased_keys["clinic"].toDF("_key"),
        erased_keys["workbooks"].toDF("_number"),
        visit_keys_df,
    ):
        retained_df = lookup_join(
            retained_df, keys_df, keys_df.columns, "anti", spread_by=["row_id"]
        )
    return retained_df.select(*rejected_df.columns)


def _commit_pending_erasure(layer: CleanLayer) -> Counter[str]:
    """Commit a staged erasure and return its erased row counts per table, or an empty counter if none is pending."""
    pending_dir = layer.folder / _PENDING_DIR
    pending_groups = [
        group for group in LAYER_COLUMNS if (pending_dir / group).exists()
    ]
    for group in pending_groups:
        layer.folder.move_in(pending_dir / group, group)
    return Counter(
        json.loads((pending_dir / _COUNTS_FILE).read_text()) if pending_groups else {}
    )
