"""Shared test helpers."""

from __future__ import annotations

import contextlib
import csv
import io
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import ContextVar
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from formloom import sql_twins
from formloom.sources.schemas import SOURCE_TABLES

# With auto-broadcast disabled no table counts as small, so operators partition and salt as they would on a cluster.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


@contextlib.contextmanager
def spark_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def source_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build a source table from ``rows``. Omitted columns are null, and ``row_id`` defaults to a sequence from 1."""
    schema = to_arrow_schema(SOURCE_TABLES[name])
    rows = list(rows)
    assert all(column in schema.names for row in rows for column in row)
    return pa.Table.from_pylist(
        [{"row_id": i} | row for i, row in enumerate(rows, 1)], schema
    )


def write_snapshot(folder: Path, **tables: Iterable[dict]) -> str:
    """Write a snapshot with the given rows, leaving all other tables empty, and return its path."""
    assert set(tables) <= set(SOURCE_TABLES)
    folder.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_TABLES:
        pq.write_table(
            source_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(source_dir: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(source_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    """Read a folder's CSV files in file name order using Python's ``csv`` module."""
    texts = (file.read_bytes().decode() for file in sorted(folder.glob("*.csv")))
    return [
        row for text in texts for row in csv.DictReader(io.StringIO(text, newline=""))
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return tuple(
            (cell is None, round(cell, 6) if isinstance(cell, float) else cell)
            for cell in row
        )

    return sorted(map(tuple, rows), key=sort_key)


def _cells_equal(got, expected) -> bool:
    if isinstance(got, float) and isinstance(expected, float):
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-9)
    return got == expected


def assert_same_rows(got: Iterable[tuple], expected: Iterable[tuple]) -> None:
    got = sort_rows(got)
    expected = sort_rows(expected)
    for got_row, expected_row in zip(got, expected):
        assert got_row == expected_row or all(
            map(_cells_equal, got_row, expected_row)
        ), f"{got_row} != {expected_row}"
    assert len(got) == len(expected), f"{len(got)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame,
    name: str,
    source_dir: Path | str,
    extra_sql_dirs: Iterable[Path] = (),
) -> None:
    """Assert that ``df`` has the same columns, types and rows as the reference SQL query ``name``."""
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(sql_twins.build_statement(name, extra_sql_dirs))
        types = [
            _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
            for duckdb_type in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types)), set(df.dtypes) ^ set(
            zip(expected.columns, types)
        )
        assert_same_rows(collect_sorted(df), expected.fetchall())


def query_duckdb(source_dir: Path | str, sql: str) -> list[tuple]:
    """Run a DuckDB query and return its sorted rows. Each ``{name}`` expands to that reference SQL query."""
    with connect_duckdb(source_dir) as connection:
        expanded_sql = re.sub(
            r"\{(\w+)\}", lambda match: f"({sql_twins.build_statement(match[1])})", sql
        )
        return sort_rows(connection.sql(expanded_sql).fetchall())


def get_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the ``explain`` output as a string. Capturing stdout is unreliable because threads and pytest share it."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )
    assert plan
    return plan


_captured_plans: ContextVar[tuple[list[str], str] | None] = ContextVar(
    "plans_written", default=None
)


def _with_plan_capture(write: Callable[..., None]) -> Callable[..., None]:
    def wrapper(writer: DataFrameWriter, *args, **kwargs) -> None:
        if active_capture := _captured_plans.get():
            plans, mode = active_capture
            plans.append(get_plan(writer._df, mode))
        write(writer, *args, **kwargs)

    return wrapper


DataFrameWriter.parquet, DataFrameWriter.csv = map(
    _with_plan_capture, (DataFrameWriter.parquet, DataFrameWriter.csv)
)
DataFrameWriter.text = _with_plan_capture(DataFrameWriter.text)


@contextlib.contextmanager
def written_plans(mode: str = "simple") -> Iterator[list[str]]:
    """Capture the plan of every write in the block, including intermediate tables but not other threads' blocks."""
    plans: list[str] = []
    token = _captured_plans.set((plans, mode))
    try:
        yield plans
    finally:
        _captured_plans.reset(token)


def create_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


@contextlib.contextmanager
def started_together(
    request, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` for every selected test that uses the requesting fixture and yield the futures by test name.

    Queries on small tables spend most of their time in Spark's planner, so running them concurrently is much faster.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    with ThreadPoolExecutor(5) as pool:
        yield {
            test.name: pool.submit(check, **test.callspec.params)
            for test in tests
            if request.fixturename in test.fixturenames
        }
        pool.shutdown(cancel_futures=True)
