"""Read the clean layer written by the clinic and workbook load jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from formloom.errors import SourceSchemaError
from formloom.operators.rows import union_by_name
from formloom.plans import biobank, clinic, cohort, genetics
from formloom.plans.registry import Registry
from formloom.session import run_concurrently
from formloom.settings import RunSettings
from formloom.sources.schemas import SOURCE_TABLES
from formloom.storage import Folder


def _visit_columns(table: str) -> list[str]:
    return [name.removesuffix(f"_{table}") for name in SOURCE_TABLES[table].names]


def _sheet_columns(*sheets: str) -> list[str]:
    columns_per_sheet = (
        cohort.SHEET_COLUMNS[sheet].pick(SOURCE_TABLES["cohort_book"])
        for sheet in sheets
    )
    return ["row_id", *sorted(set().union(*columns_per_sheet))]


# Columns required by downstream jobs, keyed by table group and table name.
LAYER_COLUMNS = {
    "clinic": {
        "patients": SOURCE_TABLES["pacientes"].names,
        "clinical": [*SOURCE_TABLES["datos_clinicos"].names, *genetics.GENE_COLUMNS],
        "scale": [
            "row_id",
            "pid",
            "fecha_visita",
            *clinic.SCALE_ITEMS,
            "kings",
            "total",
            "mitos",
        ],
        "respiratory": _visit_columns("fun_res"),
        "nutrition": _visit_columns("datos_antro"),
        "visits": ["pid", "fecha_visita"],
        "follow_up": ["pid", "fecha_ultima_visita"],
    },
    "workbooks": {
        "consents": SOURCE_TABLES["consents"].names,
        "cohort_roster": _sheet_columns(cohort.ROSTER),
        "cognitive_screens": _sheet_columns(cohort.COGNITIVE_SCREEN),
        "cohort_questionnaires": [
            "hoja",
            *_sheet_columns(cohort.BEHAVIOUR, cohort.QUALITY_OF_LIFE),
        ],
        "biobank_list": ["row_id", *biobank.LIST_COLUMN_TYPES],
        "biobank_log": [
            "row_id",
            "nhc_dni",
            "data_obtencio",
            "tipus_de_mostra",
            "codi_mostra",
        ],
    },
}


@dataclass(frozen=True)
class CleanLayer:
    """The folder of clean tables published by ``load_clinic`` and ``load_workbooks``."""

    folder: Folder

    def read(self) -> dict[str, DataFrame]:
        """Return all thirteen tables by name. Raise ``SourceSchemaError`` if a table or required column is missing."""
        read_tasks = {
            name: partial(self._open, group, name)
            for group, tables in LAYER_COLUMNS.items()
            for name in tables
        }
        return run_concurrently(self.folder.spark, read_tasks)

    def registry(self, rules_dir: str, settings: RunSettings | None = None) -> Registry:
        """Build a registry from the stored tables. ``rules_dir`` only needs ``study_ids`` and ``code_lists``."""
        tables = self.read()
        screens_df = tables["cognitive_screens"]
        questionnaires_df = tables["cohort_questionnaires"]
        sheet_dfs = [
            tables["cohort_roster"].withColumn("hoja", lit(cohort.ROSTER)),
            screens_df.withColumn("hoja", lit(cohort.COGNITIVE_SCREEN)),
            questionnaires_df,
        ]
        return Registry(
            self.folder.spark,
            rules_dir,
            settings,
            patients=tables["patients"],
            histories=tables["clinical"].drop(*genetics.GENE_COLUMNS),
            histories_with_genes=tables["clinical"],
            scale_visits=tables["scale"],
            respiratory_visits=tables["respiratory"],
            nutrition_visits=tables["nutrition"],
            consents=tables["consents"],
            cohort_rows=union_by_name(sheet_dfs).select(
                "row_id", "hoja", *cohort.SESSION_KEY
            ),
            roster=tables["cohort_roster"],
            cognitive_screens=screens_df,
            questionnaires=questionnaires_df,
            listed_samples=tables["biobank_list"],
            logged_samples=tables["biobank_log"],
            typed_log=tables["biobank_log"],
        )

    def _open(self, group: str, name: str) -> DataFrame:
        try:
            df = self.folder.spark.read.parquet((self.folder / group / name).path)
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            raise SourceSchemaError(
                f"the clean layer in {self.folder.path} has no table {name}"
            ) from None
        if missing := [
            column for column in LAYER_COLUMNS[group][name] if column not in df.columns
        ]:
            raise SourceSchemaError(
                f"the clean table {name} lacks {', '.join(missing)}"
            )
        return df
