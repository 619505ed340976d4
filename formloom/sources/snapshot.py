"""Read and validate a snapshot: a folder holding one day's landed tables as ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from formloom.errors import SourceSchemaError
from formloom.session import run_concurrently
from formloom.sources.schemas import SOURCE_TABLES


@dataclass(frozen=True)
class Snapshot:
    spark: SparkSession
    folder: str

    def path_of(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a landed table with its declared schema, ignoring any extra columns in the files."""
        return self._open(self.spark.read.schema(SOURCE_TABLES[table]), table)

    def verify(self, tables: Iterable[str]) -> None:
        """Raise ``SourceSchemaError`` if any declared column is missing or has the wrong type.

        Without this check, Spark would read a missing column as nulls and jobs would silently export blanks.
        """
        by_table = run_concurrently(
            self.spark, {table: partial(self._problems, table) for table in tables}
        )
        mismatches = [
            mismatch
            for table_mismatches in by_table.values()
            for mismatch in table_mismatches
        ]
        if mismatches:
            raise SourceSchemaError("; ".join(mismatches))

    def _open(self, reader: DataFrameReader, table: str) -> DataFrame:
        try:
            return reader.parquet(self.path_of(table))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise SourceSchemaError(
                f"{table} has not been landed in {self.folder}"
            ) from None

    def _problems(self, table: str) -> list[str]:
        actual_types = {
            name.lower(): dtype
            for name, dtype in self._open(self.spark.read, table).dtypes
        }
        expected_types = {
            field.name: field.dataType.simpleString() for field in SOURCE_TABLES[table]
        }
        return [
            f"{table}.{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in expected_types.items()
            if actual_types.get(name) != dtype
        ]
