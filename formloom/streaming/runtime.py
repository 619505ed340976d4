"""Helpers for streaming from landing files and writing streams to stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from formloom.sources.schemas import SOURCE_TABLES
from formloom.sources.tables import KeyedTable
from formloom.storage import Folder, scratch_scope


def read_landing_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` using the declared schema of the source table ``table_name``."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return (
        spark.readStream.schema(SOURCE_TABLES[table_name])
        .options(**rate_limit_options)
        .parquet(path)
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: Folder,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    ``process_batch`` must be idempotent, because the last batch may be replayed after a restart.
    The query runs every ``trigger_interval``, such as ``5 minutes``. Without an interval, it processes
    all available data and then stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", (folder / "checkpoint").path
    )
    return (
        writer.foreachBatch(scratch_scope()(process_batch)).trigger(**trigger).start()
    )


def start_upserts(
    aggregate_df: DataFrame,
    table: KeyedTable,
    folder: Folder,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregate by upserting the groups updated in each micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.changes.has(batch_id):
            # Spark only commits a batch's state when its rows are consumed, so consume them even if already written.
            batch_df.write.format("noop").mode("append").save()
        table.upsert(batch_df, batch_id)

    return start_foreach_batch(aggregate_df, upsert_batch, folder, trigger_interval)
