"""Incrementally export the rows of a repeating form that changed since it was last stored."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from formloom.forms.files import write_sorted_import_file
from formloom.jobs.export import OUTPUTS
from formloom.jobs.ledger import LedgerStore
from formloom.plans.registry import Registry
from formloom.sources.tables import KeyedTable
from formloom.storage import Folder, materialize

FORM_KEY = ("record_id", "repeat_instance")


def diff_forms(
    old_df: DataFrame, new_df: DataFrame, compare_columns: Sequence[str]
) -> DataFrame:
    """Full outer join two versions of a form, adding ``change_kind`` and the previous values as the struct ``old``.

    ``change_kind`` is ``inserted``, ``updated``, ``unchanged``, or ``vanished`` for a row missing from ``new_df``.
    """
    previous_df = old_df.select(*FORM_KEY, struct(*compare_columns).alias("old"))
    change_kind = (
        when(isnull("old"), "inserted")
        .when(isnull("_new"), "vanished")
        .when(col("old") == col("_new"), "unchanged")
        .otherwise("updated")
    )
    joined_df = new_df.withColumn("_new", struct(*compare_columns)).join(
        previous_df, list(FORM_KEY), "full"
    )
    return joined_df.select(*new_df.columns, change_kind.alias("change_kind"), "old")


@dataclass(frozen=True)
class StoredForm:
    """The state of a repeating form in the data capture system, and the import files that produced it."""

    folder: Folder
    system_prefix: str = ""

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.folder / "table", FORM_KEY)

    def merge(self, form_df: DataFrame) -> DataFrame:
        """Upsert ``form_df``, write inserted and updated rows to ``delta-<n>``, and return the ``diff_forms`` result.

        The run date field is excluded from change detection. Vanished rows stay in the table because an
        import cannot delete; they are included in the result so they can be removed manually.
        """
        last_batch_id = self.table.last_batch_id()
        batch_id = 0 if last_batch_id is None else last_batch_id + 1
        existing_df = (
            form_df.filter(lit(False)) if last_batch_id is None else self.table.read()
        )
        compare_columns = [
            name
            for name in form_df.columns
            if name not in FORM_KEY and not name.endswith("_update")
        ]
        diff_df = materialize(
            diff_forms(existing_df, form_df, compare_columns), "form-changes"
        )
        changed_df = diff_df.filter("change_kind IN ('inserted', 'updated')").select(
            *form_df.columns
        )
        # Write the file before the upsert: if the job fails in between, the next run detects the same changes.
        with self.folder.publish(f"delta-{batch_id:06d}") as staging:
            write_sorted_import_file(changed_df, staging, self.system_prefix)
        self.table.upsert(changed_df, batch_id)
        return diff_df


def export_changes(
    registry: Registry, name: str, output: Folder, ledger: LedgerStore
) -> DataFrame:
    """Merge the repeating form ``name`` into its ``StoredForm``, including only records that already have an id."""
    ledger_registry, _ = ledger.latest_for(registry)
    allocated_registry = ledger_registry.with_datasets(records=ledger_registry.ledger)
    form = OUTPUTS[name](allocated_registry)
    # Validate the sources first, or a missing column would be exported as an update that blanks it in every row.
    ledger_registry.verify_sources()
    allocated_registry.verify_sources()
    return StoredForm(output / name, registry.settings.system_prefix).merge(form.rows)
