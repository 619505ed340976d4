"""Incrementally written tables, stored as plain Parquet folders.

Each batch is committed atomically under its batch ID and is then immutable, so replaying it after a
restart is idempotent and readers see only complete batches. Each table has a single writer.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from formloom.errors import RegistryError
from formloom.storage import Folder

INITIAL_LOAD = -1
"""The batch ID of a table's initial load; streaming batch IDs start at 0."""

_BATCH_DIR_PREFIX = "batch_id="
# An empty batch may have no Parquet file to infer the schema from.
_SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. Each batch is partitioned by the ``partition_by`` columns."""

    folder: Folder
    partition_by: Sequence[str] = ()

    def batch_ids(self) -> list[int]:
        return sorted(
            int(name.removeprefix(_BATCH_DIR_PREFIX))
            for name in self.folder.children()
            if name.startswith(_BATCH_DIR_PREFIX)
        )

    def has(self, batch_id: int) -> bool:
        return (self.folder / f"{_BATCH_DIR_PREFIX}{batch_id}").exists()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping it if ``batch_id`` is already committed."""
        if not self.has(batch_id):
            with self.folder.publish(
                f"{_BATCH_DIR_PREFIX}{batch_id}", replace=False
            ) as staging:
                df.write.parquet(staging.path, partitionBy=list(self.partition_by))
                (staging / _SCHEMA_FILE).write_text(df.schema.json())

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with ``batch_id`` as the last column."""
        if not batch_ids:
            raise RegistryError(f"nothing has been stored in {self.folder.path} yet")
        batch_dirs = [
            self.folder / f"{_BATCH_DIR_PREFIX}{batch_id}" for batch_id in batch_ids
        ]
        schema = StructType.fromJson(
            json.loads((batch_dirs[-1] / _SCHEMA_FILE).read_text())
        ).add("batch_id", "long")
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(batch_dir.path for batch_dir in batch_dirs)).select(
            *schema.names
        )

    def read(self) -> DataFrame:
        return self.read_batches(self.batch_ids()).drop("batch_id")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per non-null key.

    An upsert writes only the changed rows, so its cost scales with the batch rather than the table. Reads merge
    pending changes into the latest base copy; after ``max_pending`` batches they are compacted into a new base copy.
    A writer retains the last two base copies it created, keeping the older one for in-flight readers.
    Base copies from previous runs must be cleaned up manually.
    """

    folder: Folder
    keys: Sequence[str]
    max_pending: int = 32
    _own_copies: list[Folder] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    @property
    def changes(self) -> AppendTable:
        """The change log of all upserted batches, for incremental consumers."""
        return AppendTable(self.folder / "changes")

    @property
    def _copies(self) -> AppendTable:
        return AppendTable(self.folder / "copies")

    def last_batch_id(self) -> int | None:
        return max(self._copies.batch_ids() + self.changes.batch_ids(), default=None)

    def load(self, df: DataFrame) -> None:
        """Write the initial load. Does nothing if the table already has a batch."""
        if self.last_batch_id() is None:
            self._copies.append(df, INITIAL_LOAD)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows of ``df``, which must be unique by key."""
        self.changes.append(df, batch_id)
        _, pending_ids = self._layers()
        if len(pending_ids) >= self.max_pending:
            self._copies.append(self.read(), pending_ids[-1])
            self._own_copies.append(
                self._copies.folder / f"{_BATCH_DIR_PREFIX}{pending_ids[-1]}"
            )
            if len(self._own_copies) > 2:
                self._own_copies.pop(0).discard()

    def read(self) -> DataFrame:
        base_id, pending_ids = self._layers()
        if base_id is None:
            return self._latest_changes(pending_ids)
        base_df = self._copies.read_batches([base_id]).drop("batch_id")
        if not pending_ids:
            return base_df
        changes_df = self._latest_changes(pending_ids)
        return (
            base_df.join(changes_df, list(self.keys), "anti")
            .unionByName(changes_df)
            .select(*base_df.columns)
        )

    def _layers(self) -> tuple[int | None, list[int]]:
        """Return the batch ID of the latest base copy and the IDs of the change batches after it."""
        base_id = max(self._copies.batch_ids(), default=None)
        return base_id, [
            batch_id
            for batch_id in self.changes.batch_ids()
            if base_id is None or batch_id > base_id
        ]

    def _latest_changes(self, batch_ids: Sequence[int]) -> DataFrame:
        changes_df = self.changes.read_batches(batch_ids)
        columns = changes_df.columns[:-1]
        if len(batch_ids) == 1:
            return changes_df.select(*columns)
        values = struct(*(name for name in columns if name not in self.keys))
        latest_df = changes_df.groupBy(*self.keys).agg(
            max_by(values, "batch_id").alias("_row")
        )
        return latest_df.select(*self.keys, "_row.*").select(*columns)
