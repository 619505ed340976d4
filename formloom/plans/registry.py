"""Registry of a snapshot's named datasets, and the entry point for all forms, reports and jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from threading import Lock
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from formloom.operators.joins import sized_up
from formloom.plans import (
    biobank,
    clinic,
    cohort,
    corrections,
    course,
    genetics,
    study_ids,
)
from formloom.session import run_concurrently
from formloom.settings import RunSettings
from formloom.sources.schemas import SOURCE_TABLES
from formloom.sources.snapshot import Snapshot
from formloom.storage import materialize, materialize_with_metric

log = logging.getLogger("formloom")

T = TypeVar("T")


class dataset:
    """Thread-safe cached property that builds its DataFrame once, on first access."""

    def __init__(self, build: Callable[[Registry], DataFrame]) -> None:
        self._build, self.__doc__ = build, build.__doc__

    def __get__(self, registry: Registry | None, owner: type) -> Any:
        if registry is None:
            return self
        return registry._once(self._build.__name__, partial(self._build, registry))


class Registry:
    """Lazily build the clean and derived tables of the snapshot in ``source_dir``.

    Only the datasets a job requests are planned, and Spark prunes unused columns. Any dataset can be
    supplied through ``overrides`` instead, such as a persisted clean table or an externally stored ledger.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        settings: RunSettings | None = None,
        **overrides: DataFrame,
    ) -> None:
        self.spark = spark
        self.snapshot = Snapshot(spark, source_dir)
        self.settings = settings or RunSettings()
        self._given = overrides
        self._datasets = dict(overrides)
        self._kept: set[str] = set()
        self._locks: dict[str, Lock] = {}
        self._require_datasets(*overrides)

    def with_datasets(self, **overrides: DataFrame) -> Registry:
        """Return a new registry for the same snapshot with these overrides, which downstream datasets also use."""
        return Registry(
            self.spark, self.snapshot.folder, self.settings, **self._given | overrides
        )

    def keep(self, *names: str) -> Registry:
        """Eagerly materialize these datasets in parallel, for jobs that read them repeatedly.

        Datasets built later use the materialized copies. Datasets that are already built are unaffected.
        """
        self.keep_when_built(*names).several(*names)
        return self

    def keep_when_built(self, *names: str) -> Registry:
        """Mark these datasets to be materialized on first access. This is the lazy version of ``keep``."""
        self._require_datasets(*names)
        self._kept.update(names)
        return self

    def several(self, *names: str) -> list[DataFrame]:
        """Build the named datasets concurrently and return them."""
        return list(
            run_concurrently(
                self.spark, {name: partial(getattr, self, name) for name in names}
            ).values()
        )

    def while_allocating(self, build: Callable[[Registry], T]) -> T:
        """Return ``build(self)``, concurrently allocating the study ``records`` it will need."""
        return run_concurrently(
            self.spark, {"records": lambda: self.records, "built": lambda: build(self)}
        )["built"]

    def _once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name not in self._datasets:
                self._datasets[name] = (
                    materialize(build(), name) if name in self._kept else build()
                )
            return self._datasets[name]

    def _require_datasets(self, *names: str) -> None:
        unknown_names = [
            name
            for name in names
            if not isinstance(getattr(Registry, name, None), dataset)
        ]
        if unknown_names:
            raise ValueError(f"no such dataset: {', '.join(unknown_names)}")

    def raw(self, table: str) -> DataFrame:
        """Return a raw source table, memoized so that its files are listed only once."""
        return self._once(f"raw {table}", partial(self.snapshot.read, table))

    def verify_sources(self) -> None:
        """Validate the columns of the source tables read so far. Jobs call this before publishing any output."""
        self.snapshot.verify(
            [table for table in SOURCE_TABLES if f"raw {table}" in self._datasets]
        )

    def corrected(self, table: str) -> DataFrame:
        return corrections.corrected(table, self.raw(table), self.raw("corrections"))

    @property
    def correction_targets(self) -> dict[str, DataFrame]:
        """The raw tables that corrections can target."""
        return {table: self.raw(table) for table in corrections.TARGET_KEYS}

    @property
    def visit_tables(self) -> dict[str, DataFrame]:
        visit_types = ("scale", "respiratory", "nutrition")
        return dict(
            zip(
                visit_types,
                self.several(*(f"{visit_type}_visits" for visit_type in visit_types)),
            )
        )

    @dataset
    def code_lists(self) -> DataFrame:
        return self.raw("code_lists")

    @dataset
    def withheld(self) -> DataFrame:
        """The ``record_id`` of each record that is excluded from some forms."""
        return self.code_lists.filter("list_name = 'withheld'").selectExpr(
            "label_text AS record_id"
        )

    @dataset
    def patients(self) -> DataFrame:
        return clinic.patients(self.corrected("pacientes"))

    @dataset
    def histories(self) -> DataFrame:
        return clinic.histories(self.corrected("datos_clinicos"))

    @dataset
    def histories_with_genes(self) -> DataFrame:
        return genetics.with_gene_results(self.histories)

    @dataset
    def scale_visits(self) -> DataFrame:
        return clinic.scale_visits(self.raw("esc_val_ela"))

    @dataset
    def respiratory_visits(self) -> DataFrame:
        return clinic.respiratory_visits(self.corrected("fun_res"))

    @dataset
    def nutrition_visits(self) -> DataFrame:
        return clinic.nutrition_visits(self.raw("datos_antro"))

    @dataset
    def dated_visits(self) -> DataFrame:
        """The patient id and date of visits of all types where both are non-null, including duplicates."""
        return clinic.dated_visits(self.visit_tables.values())

    @dataset
    def milestones(self) -> DataFrame:
        return course.milestones(self.scale_visits)

    @dataset
    def respiratory_summary(self) -> DataFrame:
        return course.respiratory_summary(self.respiratory_visits)

    @dataset
    def nutrition_summary(self) -> DataFrame:
        return course.nutrition_summary(self.nutrition_visits)

    @dataset
    def weight_at_diagnosis(self) -> DataFrame:
        return course.weight_at_diagnosis(self.histories, self.nutrition_visits)

    @dataset
    def first_tube_visits(self) -> DataFrame:
        return course.first_tube_visits(self.nutrition_visits)

    @dataset
    def consents(self) -> DataFrame:
        return cohort.consents(self.raw("consents"))

    @dataset
    def cohort_rows(self) -> DataFrame:
        """The sheet name, person ids and date of every row in the cohort workbook."""
        return cohort.select_sheet_rows(self.raw("cohort_book")).select(
            "row_id", "hoja", *cohort.SESSION_KEY
        )

    @dataset
    def roster(self) -> DataFrame:
        return cohort.roster(self.raw("cohort_book"))

    @dataset
    def cognitive_screens(self) -> DataFrame:
        return cohort.cognitive_screens(self.raw("cohort_book"))

    @dataset
    def questionnaires(self) -> DataFrame:
        return cohort.questionnaires(self.raw("cohort_book"))

    @dataset
    def listed_samples(self) -> DataFrame:
        return biobank.listed_samples(self.raw("biobank_list"))

    @dataset
    def logged_samples(self) -> DataFrame:
        return biobank.logged_samples(self.raw("biobank_log"))

    @dataset
    def filled_log(self) -> DataFrame:
        return biobank.filled_log(
            materialize(biobank.get_coded_tubes(self.raw("biobank_log")), "tubes")
        )

    @dataset
    def typed_log(self) -> DataFrame:
        """The full cleaned laboratory log. Building it logs a warning with the count of any unparseable dates."""
        filled_df, unparseable_count = materialize_with_metric(
            self.filled_log, "filled-log", biobank.count_unparseable_log_dates()
        )
        if unparseable_count:
            log.warning(
                "%d dates in the laboratory logs could not be read", unparseable_count
            )
        return biobank.typed_log(filled_df)

    @dataset
    def ledger(self) -> DataFrame:
        """The study records allocated before this run."""
        return study_ids.ledger(self.raw("study_ids"))

    @dataset
    def records(self) -> DataFrame:
        """All study records: the existing ledger plus those allocated in this run."""
        return self.allocate().records

    @dataset
    def enrolments(self) -> DataFrame:
        return study_ids.enrolments(self.records, self.consents, self.patients)

    def claims(self, key: str) -> DataFrame:
        """Aggregate the records by ``pid`` or ``nhc``, memoized for all forms that join on that key."""
        return self._once(
            f"claims by {key}", lambda: sized_up(study_ids.claims(self.records, key))
        )

    def allocate(self) -> study_ids.Allocation:
        return study_ids.allocate(
            *self.several("ledger", "patients", "histories", "consents"), self.settings
        )
