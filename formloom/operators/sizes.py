"""Table size estimates for choosing between equivalent query plans.

A table counts as small only if both its source files and their decoded rows are small: tens of millions
of repeated rows can compress to a few hundred kilobytes. The decoded size is measured only for files that
pass the file size check, and is then cached.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from formloom.functions.cells import quoted

# Maximum decoded size of a small table, as a multiple of the file size limit.
MAX_EXPANSION = 16

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_SIZE_UNITS = ("", "k", "m", "g", "t", "p")
_CELL_BYTES = 8
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
_MAX_CACHE_ENTRIES = 1024

_stats_cache: dict[tuple, int] = {}
_stats_cache_lock = Lock()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether all that ``df`` reads is small by ``spark.sql.autoBroadcastJoinThreshold``."""
    return _fits_size_limit(
        df, _get_conf_bytes(df.sparkSession, _BROADCAST_THRESHOLD_KEY)
    )


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the sources of ``df`` are small enough for Spark to both broadcast them and read them unsplit."""
    conf_keys = (_BROADCAST_THRESHOLD_KEY, _MAX_PARTITION_BYTES_KEY, _OPEN_COST_KEY)
    return _fits_size_limit(
        df, min(_get_conf_bytes(df.sparkSession, conf_key) for conf_key in conf_keys)
    )


def fits_one_split(df: DataFrame) -> bool:
    """Return whether the source files of ``df`` fit within ``spark.sql.files.maxPartitionBytes``."""
    return _file_bytes(df) <= _get_conf_bytes(df.sparkSession, _MAX_PARTITION_BYTES_KEY)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small, or a sort-merge hint if Spark would wrongly estimate it as small.

    Spark estimates from the compressed file size and the fraction of columns read. The key column of a wide table
    can take thirty times that estimate in memory on the driver and on every executor.
    """
    if fits_broadcast(df):
        return broadcast(df)
    estimated_bytes = min(
        _file_bytes(df), _source_size_bytes(df._jdf.queryExecution().optimizedPlan())
    )
    return (
        df.hint("merge")
        if estimated_bytes <= _get_conf_bytes(df.sparkSession, _BROADCAST_THRESHOLD_KEY)
        else df
    )


def is_plain_file_scan(df: DataFrame, *, any_columns: bool = False) -> bool:
    """Return whether ``df`` is an unfiltered file scan. Unless ``any_columns``, it may only select and rename columns."""
    plan = df._jdf.queryExecution().optimizedPlan()
    if plan.nodeName() == "Project":
        if not any_columns and not all(
            map(_is_column_reference, _seq_to_list(plan.projectList()))
        ):
            return False
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation" and len(df._jdf.inputFiles()) > 0


def row_count(df: DataFrame) -> int:
    """Return ``df.count()``, caching the result for plain file scans."""
    return (
        _get_cached_stat(df, "rows", df.count) if is_plain_file_scan(df) else df.count()
    )


def cache_row_count(df: DataFrame, num_rows: int) -> None:
    """Cache the row count recorded when a table was written, so ``row_count`` can skip the scan."""
    _get_cached_stat(df, "rows", lambda: num_rows)


def _fits_size_limit(df: DataFrame, max_bytes: int) -> bool:
    if _file_bytes(df) > max_bytes:
        return False
    return (
        sum(_decoded_bytes(df.sparkSession, source) for source in _leaf_relations(df))
        <= MAX_EXPANSION * max_bytes
    )


def _get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    """Return a Spark size setting such as ``10MB`` or ``-1`` in bytes."""
    number, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", spark.conf.get(conf_key).strip().lower()
    ).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit)


def _file_bytes(df: DataFrame) -> int:
    """Return the total source size of ``df`` from the file listing. A source of unknown size counts as very large."""
    return sum(map(_source_size_bytes, _leaf_relations(df)))


def _decoded_bytes(spark: SparkSession, source) -> int:
    """Estimate the in-memory size of a source. The scan stops once it has too many rows to qualify as small."""
    if source.nodeName() in ("LocalRelation", "Range", "OneRowRelation"):
        return _source_size_bytes(source)
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    df = DataFrame(dataset_class.ofRows(spark._jsparkSession, source), spark)
    fixed_bytes = _CELL_BYTES * len(df.columns)
    variable_columns = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    )
    row_size_sql = " + ".join(
        [
            f"{fixed_bytes}L",
            *(
                f"coalesce(octet_length(string({quoted(name)})), 0)"
                for name in variable_columns
            ),
        ]
    )
    row_limit = min(
        MAX_EXPANSION * _get_conf_bytes(spark, _BROADCAST_THRESHOLD_KEY) // fixed_bytes
        + 1,
        2**31 - 1,
    )

    def compute_size() -> int:
        return (
            df.coalesce(1)
            .limit(row_limit)
            .selectExpr(f"coalesce(sum({row_size_sql}), 0)")
            .collect()[0][0]
        )

    return _get_cached_stat(
        df, f"bytes of {row_limit} rows of {fixed_bytes}", compute_size
    )


def _get_cached_stat(df: DataFrame, stat_name: str, compute: Callable[[], int]) -> int:
    files = df._jdf.inputFiles()
    if not len(files):
        return compute()
    cache_key = (
        stat_name,
        files[0],
        files[len(files) - 1],
        len(files),
        _file_bytes(df),
    )
    if (value := _stats_cache.get(cache_key)) is None:
        value = compute()
        with _stats_cache_lock:
            _stats_cache[cache_key] = value
            if len(_stats_cache) > _MAX_CACHE_ENTRIES:
                del _stats_cache[next(iter(_stats_cache))]
    return value


def _leaf_relations(df: DataFrame) -> list:
    return _seq_to_list(df._jdf.queryExecution().analyzed().collectLeaves())


def _source_size_bytes(source) -> int:
    return int(str(source.stats().sizeInBytes()))


def _is_column_reference(expression) -> bool:
    unaliased = expression.child() if expression.nodeName() == "Alias" else expression
    return unaliased.nodeName() == "AttributeReference"


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]
