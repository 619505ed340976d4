"""Persist the study id ledger across runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from formloom.forms.files import write_sorted_import_file
from formloom.plans import study_ids
from formloom.plans.registry import Registry
from formloom.sources.import_csv import read_import_csv
from formloom.storage import Folder

_PREFIX = "ledger-"


@dataclass(frozen=True)
class LedgerStore:
    """Versioned CSV storage for the ledger, with one version per run.

    Versions are immutable and published only once complete, so a run that fails midway leaves
    the latest version intact.
    """

    folder: Folder

    def last_run(self) -> int:
        """Return the latest version number, or 0 if there is none."""
        versions = (
            name.removeprefix(_PREFIX)
            for name in self.folder.children()
            if name.startswith(_PREFIX)
        )
        return max(map(int, versions), default=0)

    def read(self, version: int) -> DataFrame:
        stored_df = read_import_csv(
            self.folder / f"{_PREFIX}{version:06d}", study_ids.RECORD_COLUMNS
        )
        # Ids are never null, so a blank CSV field must have been an empty string.
        return study_ids.ledger(stored_df.fillna({"record_id": ""}))

    def store(self, records_df: DataFrame, version: int) -> None:
        """Write a new version. Fail if another run already wrote it, as both may have allocated the same ids."""
        with self.folder.publish(f"{_PREFIX}{version:06d}", replace=False) as staging:
            write_sorted_import_file(records_df, staging)

    def latest_for(self, registry: Registry) -> tuple[Registry, int]:
        """Return ``registry`` with the latest version, if any, merged into its ledger, and the next version number."""
        latest_version = self.last_run()
        if not latest_version:
            return registry, 1
        registry.snapshot.verify(["study_ids"])
        merged_df = study_ids.merge_ledgers(
            self.read(latest_version), registry.ledger, registry.settings
        )
        return registry.with_datasets(ledger=merged_df), latest_version + 1

    def extend(self, registry: Registry) -> study_ids.Allocation:
        """Allocate ids on top of the latest version and the snapshot's ledger, and store the result."""
        registry, next_version = self.latest_for(registry)
        allocation = registry.allocate()
        registry.verify_sources()
        self.store(allocation.records, next_version)
        return allocation
