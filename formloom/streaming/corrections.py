"""Apply a stream of manual corrections to a stored clinic table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from formloom.functions.logic import any_not_null
from formloom.operators.patch import fix_id_column, patched_cell_sql, resolve_fixes
from formloom.operators.sizes import with_join_hint
from formloom.plans.corrections import (
    TARGET_KEYS,
    correctable_columns,
    get_table_fixes,
    find_rejected_corrections,
)
from formloom.session import run_concurrently
from formloom.sources.tables import AppendTable, KeyedTable
from formloom.storage import Folder
from formloom.streaming.runtime import start_foreach_batch


@dataclass(frozen=True)
class CorrectedTable:
    """A stored copy of the raw clinic table ``name``, with corrections applied.

    Each row tracks the ID of the last correction applied to each cell, so an out-of-order correction
    never overwrites a newer one and duplicate corrections have no effect.
    """

    folder: Folder
    name: str

    @cached_property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.folder / self.name, [TARGET_KEYS[self.name]])

    @property
    def quarantine(self) -> AppendTable:
        """Corrections to this table that match no cell, with the rejection reason in ``outcome``."""
        return AppendTable(self.folder / "quarantine")

    def read(self) -> DataFrame:
        return self._table.read().drop("set_by")

    def start(
        self,
        corrections: DataFrame,
        raw_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query that applies ``corrections``. ``raw_df`` is loaded only on the first start."""
        self._table.load(
            raw_df.withColumn("set_by", expr("CAST(NULL AS MAP<STRING, BIGINT>)"))
        )
        return start_foreach_batch(
            get_table_fixes(self.name, corrections),
            self._take,
            self.folder,
            trigger_interval,
        )

    def _take(self, fixes: DataFrame, batch_id: int) -> None:
        current_df = self._table.read()
        writes = {
            "table": partial(
                self._table.upsert, self._changed_rows(current_df, fixes), batch_id
            ),
            "quarantine": partial(
                self.quarantine.append,
                find_rejected_corrections(fixes, {self.name: current_df}),
                batch_id,
            ),
        }
        run_concurrently(self.folder.spark, writes)

    def _changed_rows(self, current_df: DataFrame, fixes: DataFrame) -> DataFrame:
        key = TARGET_KEYS[self.name]
        columns = correctable_columns(self.name)
        fix_id_cols = {name: fix_id_column(name) for name in columns}
        newer_fix_ids = {
            id_col: expr(f"IF({id_col} <= set_by['{name}'], NULL, {id_col})")
            for name, id_col in fix_id_cols.items()
        }
        set_by_entries = ", ".join(
            f"'{name}', coalesce({id_col}, set_by['{name}'])"
            for name, id_col in fix_id_cols.items()
        )
        patch_exprs = {name: patched_cell_sql(name) for name in columns} | {
            "set_by": f"map({set_by_entries}) AS set_by"
        }
        matched_df = current_df.join(
            with_join_hint(resolve_fixes(fixes, key, columns)), key
        ).withColumns(newer_fix_ids)
        return matched_df.filter(any_not_null(newer_fix_ids)).selectExpr(
            *(patch_exprs.get(name, name) for name in current_df.columns)
        )
