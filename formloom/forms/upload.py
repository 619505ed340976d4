"""Write outputs as named, size-limited CSV files for upload, never splitting a record across files.

Filling files one at a time would be sequential. Instead, a running total gives each record its byte offset within its
output, and records are bucketed into files by start offset, using a fixed bucket width (the stride). A record that
would exceed the size limit gets its own file. When the stride equals the limit, this happens at nearly every boundary,
but the file count never exceeds ``1 + 2 * bytes / limit``. A slightly smaller stride usually halves that, so each
output uses the candidate stride that produces the fewest files.

Each file holds consecutive records, so lines are assigned to files by joining to a small lookup table of record number
ranges. As long as that table is small enough to broadcast, the lines are shuffled only once, for the write.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    desc,
    expr,
    lit,
    when,
)

from formloom.forms.files import build_file_header
from formloom.functions.record_ids import extract_record_number, extract_site
from formloom.operators.joins import lookup_join
from formloom.operators.ordered import number_rows, running_total
from formloom.operators.rows import union_by_name, union_with_label
from formloom.session import run_concurrently
from formloom.sources.import_csv import (
    format_header_line,
    format_import_line,
    import_line_bytes,
)
from formloom.storage import Folder, materialize

MAX_FILE_BYTES = 500_000

_STRIDE_PERCENTS = (100, 99, 97, 90, 75, 50)
_NUMBERS_PER_RANGE = 1024
_RECORD_KEY = ("output_name", "record_id")
_RECORD_ORDER = ("site", "number", "record_id")


def write_upload_files(
    outputs: Mapping[str, DataFrame],
    folder: Folder,
    max_bytes: int = MAX_FILE_BYTES,
    system_prefix: str = "",
) -> DataFrame:
    """Write each output to the new ``folder`` as ``<name>.csv``, or split into ``<name>-1.csv`` etc. if too large.

    Every file has a header, which doesn't count towards ``max_bytes``; an empty output produces a header-only file.
    Only single-record files can exceed the limit. Returns the record-to-file assignments from ``assign_files``.
    """
    materialize_tasks = {
        name: partial(_materialize_lines, df) for name, df in outputs.items()
    }
    lines_by_output = run_concurrently(folder.spark, materialize_tasks)
    record_sizes_df = (
        union_with_label(lines_by_output, "output_name")
        .groupBy(*_RECORD_KEY)
        .agg(count("*").alias("row_count"), F.sum("line_bytes").alias("byte_count"))
    )
    assignments_df = assign_files(record_sizes_df, max_bytes)
    staging_folder = folder / "_parts"

    def write_output(name: str) -> None:
        header = format_header_line(build_file_header(outputs[name], system_prefix))
        _write_parts(
            lines_by_output[name],
            assignments_df.filter(col("output_name") == name),
            header,
            staging_folder / name,
        )
        if not folder.gather(
            staging_folder / name, lambda partition: _file_name(name, partition)
        ):
            (folder / f"{name}.csv").write_text(header + "\n")

    run_concurrently(
        folder.spark, {name: partial(write_output, name) for name in outputs}
    )
    staging_folder.discard()
    return assignments_df


def assign_files(record_sizes_df: DataFrame, max_bytes: int) -> DataFrame:
    """Add a 1-based ``file_no`` and a ``file_name`` to rows of ``output_name``, ``record_id`` and ``byte_count``."""
    if max_bytes < 1:
        raise ValueError("a file must be allowed at least one byte")
    keyed_df = materialize(
        record_sizes_df.withColumns(
            {"site": extract_site(), "number": extract_record_number()}
        ),
        "record-sizes",
    )
    cumulative_df = running_total(
        keyed_df, "end", "byte_count", _RECORD_ORDER, ["output_name"]
    )
    offsets_df = materialize(
        cumulative_df.withColumn("start", col("end") - col("byte_count")),
        "record-spans",
    )

    def exceeds_limit_sql(stride: object) -> str:
        return f"end > start DIV {stride} * {stride} + {max_bytes}"

    strides = sorted(
        {max(max_bytes * percent // 100, 1) for percent in _STRIDE_PERCENTS},
        reverse=True,
    )
    split_count_exprs = (
        expr(
            f"count_if(start DIV {s} != end DIV {s}) + count_if({exceeds_limit_sql(s)})"
        )
        for s in strides
    )
    output_stats = (
        offsets_df.groupBy("output_name")
        .agg(F.max("end"), array(*split_count_exprs))
        .collect()
    )
    best_stride = _lookup_by_output(
        {name: strides[counts.index(min(counts))] for name, _, counts in output_stats},
        "bigint",
    )
    is_split = _lookup_by_output(
        {name: total_bytes > max_bytes for name, total_bytes, _ in output_stats},
        "boolean",
    )

    part = expr(f"2 * (start DIV stride) + int({exceeds_limit_sql('stride')})")
    bucketed_df = offsets_df.withColumn("stride", best_stride).withColumn("part", part)
    files_df = materialize(
        bucketed_df.select("output_name", "part").distinct(), "file-parts"
    )
    numbered_df = bucketed_df.join(
        number_rows(files_df, "file_no", ["part"], ["output_name"]),
        ["output_name", "part"],
    )
    file_name = concat(
        concat_ws("-", "output_name", when(is_split, col("file_no").cast("string"))),
        lit(".csv"),
    )
    assignments_df = numbered_df.select(
        *record_sizes_df.columns,
        col("file_no").cast("int"),
        file_name.alias("file_name"),
    )
    return materialize(assignments_df, "record-files")


def _materialize_lines(rows: DataFrame) -> DataFrame:
    instance = (
        col("repeat_instance") if "repeat_instance" in rows.columns else lit(None)
    )
    sort_cols = [
        extract_site().alias("site"),
        extract_record_number().alias("number"),
        "record_id",
        instance.cast("int").alias("instance"),
    ]
    line_cols = [
        format_import_line(rows).alias("line"),
        import_line_bytes(rows).alias("line_bytes"),
    ]
    return materialize(rows.select(*sort_cols, *line_cols), "lines")


def _add_number_ranges(df: DataFrame) -> DataFrame:
    """Bucket record numbers per site, adding the bucket key (``stretch``) and the offset within it (``step``).

    An id that can't be rebuilt from its site and number (malformed or zero-padded) gets its own bucket.
    """
    bucket_key_sql = (
        f"IF(record_id = concat(site, '-', number), concat(site, '-', number DIV {_NUMBERS_PER_RANGE}),"
        " concat_ws(':', 'id', record_id))"
    )
    offset_sql = f"int(coalesce(number % {_NUMBERS_PER_RANGE}, 0))"
    return df.withColumns({"stretch": expr(bucket_key_sql), "step": expr(offset_sql)})


def _lookup_by_output(values: Mapping[str, object], sql_type: str) -> Column:
    lookup_map = create_map(*map(lit, chain.from_iterable(values.items()))).cast(
        f"MAP<STRING, {sql_type}>"
    )
    return lookup_map[col("output_name")]


def _write_parts(
    lines_df: DataFrame, assignments_df: DataFrame, header: str, staging_folder: Folder
) -> None:
    """Write one output partitioned by ``part``, which is the file number, or 0 if the output isn't split."""
    part = expr("IF(file_name = concat(output_name, '.csv'), 0, file_no)")
    records_df = _add_number_ranges(
        assignments_df.withColumns(
            {"site": extract_site(), "number": extract_record_number(), "part": part}
        )
    )
    ranges_df = records_df.groupBy("stretch", "part").agg(
        F.min("step").alias("first"), F.max("step").alias("last")
    )
    ranges_df = materialize(ranges_df, "file-ranges")
    candidates_df = lookup_join(
        _add_number_ranges(lines_df),
        ranges_df,
        ["stretch"],
        "inner",
        spread_by=["line"],
    )
    assigned_lines_df = candidates_df.filter("step >= first AND step <= last").select(
        "part", *_RECORD_ORDER, "instance", "line"
    )
    headers_df = (
        ranges_df.select("part")
        .distinct()
        .withColumns({"is_header": lit(True), "line": lit(header)})
    )
    sort_cols = [
        "part",
        desc("is_header"),
        *map(asc_nulls_last, [*_RECORD_ORDER, "instance", "line"]),
    ]
    sorted_df = (
        union_by_name([assigned_lines_df, headers_df])
        .repartition("part")
        .sortWithinPartitions(*sort_cols)
        .select("part", "line")
    )
    sorted_df.write.options(maxRecordsPerFile=0, compression="none").partitionBy(
        "part"
    ).text(staging_folder.path)


def _file_name(output_name: str, partition: str) -> str:
    part = int(partition.removeprefix("part="))
    return f"{output_name}-{part}.csv" if part else f"{output_name}.csv"
