"""Read CSV sheet exports that have banner rows above the header, preserving row order.

Spark's CSV reader cannot skip banner rows or report a row's position in its file, and in multiline mode
it reads each file in a single task. This module instead reads files as lines, in splits of bounded size.
A line starts a record if and only if an even number of quotes precedes it in the file. Each split is therefore
counted independently for both parities, and a table with one row per split resolves which parity applies.
This holds only for quotes that enclose cells, so every line is checked for stray quotes before lines are merged.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count_if,
    expr,
    from_csv,
    isnotnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    struct,
    when,
)

from formloom.errors import SourceSchemaError
from formloom.functions.cells import TEXT, quoted
from formloom.functions.logic import nullify_tokens
from formloom.operators.joins import lookup_join
from formloom.operators.rows import union_by_name
from formloom.storage import materialize

_LINES_PER_SPLIT = 65_536
_QUOTED_CELL = r'(?<![^,])(?:"[^"]*+")++(?=,|\r?\z)'


def read_banner_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    *,
    skip: int = 0,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Read the data rows of all files under ``path``, skipping ``skip`` banner rows and the header in each.

    Returns ``file_name``, ``row_no`` (1-based per file), and the declared ``columns`` mapped by position.
    Values are trimmed strings; empty values and ``null_tokens`` become null.
    """
    data_rows = read_csv_sheets(spark, path, len(columns)).filter(
        col("row_no") > skip + 1
    )
    cell_exprs = (f"cells[{i}] AS {quoted(name)}" for i, name in enumerate(columns))
    named_df = data_rows.selectExpr(
        "file_name", f"row_no - {skip + 1} AS row_no", *cell_exprs
    )
    return named_df.withColumns(
        {name: nullify_tokens(TEXT(name), *null_tokens) for name in columns}
    )


def read_csv_sheets(
    spark: SparkSession,
    path: str,
    num_columns: int | None = None,
    *,
    max_row_bytes: int | None = None,
) -> DataFrame:
    """Read every row of the UTF-8 files under ``path`` as ``file_name``, ``row_no`` and a ``cells`` array.

    The array has ``num_columns`` elements, defaulting to the widest row so that no cell is lost. Quoting must follow
    RFC 4180, as spreadsheet exports do. A stray or unclosed quote raises an error that names the file and line.
    Validation is purely syntactic, so a cell may be of any length. Two stray quotes that happen to open and close a
    cell look like one long cell; to detect those too, set ``max_row_bytes`` to limit the size of multiline rows.
    """
    lines = materialize(_add_quote_parity(_read_text_files(spark, path)), "lines")
    numbered_lines = _assign_record_numbers(lines, _compute_split_offsets(lines))
    if (
        first_error := _find_quoting_errors(numbered_lines, max_row_bytes)
        .orderBy("file_path", "line")
        .first()
    ):
        raise SourceSchemaError(
            f"{first_error.fault} in {first_error.file_path}, line {first_error.line}"
        )
    return _parse_records(_assemble_records(numbered_lines), num_columns)


def inspect_csv_sheets(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return ``read_csv_sheets`` rows for valid files, and the ``file_name`` and first ``error`` of each invalid file.

    A file is invalid if it has malformed quoting, is empty, or is not UTF-8, in which case its accented labels and
    answers would fail to match.
    """
    files = _read_text_files(spark, path)
    lines = materialize(_add_quote_parity(files), "lines")
    numbered_lines = _assign_record_numbers(
        lines, splits := _compute_split_offsets(lines)
    )
    non_utf8 = numbered_lines.filter("NOT is_valid_utf8(piece.text)").withColumn(
        "fault", lit("not UTF-8")
    )
    line_errors = union_by_name(
        [
            _find_quoting_errors(numbered_lines),
            non_utf8.select("file_path", "line", "fault"),
        ]
    )
    first_errors = line_errors.groupBy("file_path").agg(
        F.min(struct("line", "fault")).alias("first")
    )
    malformed = first_errors.selectExpr(
        "file_path", "concat(first.fault, ', line ', string(first.line)) AS error"
    )

    uris = pa.array(
        [uri.replace(":///", ":/", 1) for uri in files.inputFiles()], pa.string()
    )
    empty_files = spark.createDataFrame(pa.table({"file_path": uris})).join(
        splits, "file_path", "anti"
    )
    errors = materialize(
        malformed.union(empty_files.withColumn("error", lit("the file is empty"))),
        "faulty-files",
    )
    valid_lines = lookup_join(
        numbered_lines, errors, ["file_path"], "anti", spread_by=["line"]
    )
    return _parse_records(_assemble_records(valid_lines)), errors.toDF(
        "file_name", "error"
    )


def _parse_records(records: DataFrame, num_columns: int | None = None) -> DataFrame:
    schema = ", ".join(
        f"_{i} STRING" for i in range(num_columns or _count_max_columns(records))
    )
    fields = from_csv(regexp_replace("text", r"\r\z", ""), schema, {"escape": '"'})
    parsed = records.withColumn("fields", fields)
    return parsed.selectExpr(
        "file_path AS file_name", "record_no AS row_no", "array(fields.*) AS cells"
    )


def _count_max_columns(records: DataFrame) -> int:
    separators = regexp_replace("text", '"[^"]*+"|[^",]++', "")
    return (records.agg(F.max(length(separators))).first()[0] or 0) + 1


def _assign_record_numbers(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Assign each line (``piece``) its ``record_no`` within the file; ``whole`` flags single-line records."""
    return lookup_join(
        lines, splits, ["file_path", "split"], spread_by=["line_no"]
    ).selectExpr(
        "file_path",
        "lines_before + line_no AS line",
        "odd_before != starts_in_quotes AS continues",
        "odd",
        "rows_before + IF(starts_in_quotes, line_no - even_lines, even_lines) AS record_no",
        "odd_before = starts_in_quotes AND NOT odd AS whole",
        "struct(split, line_no, text) AS piece",
    )


def _assemble_records(numbered_lines: DataFrame) -> DataFrame:
    """Merge lines into records, returning ``file_path``, ``record_no`` and the full ``text`` of each."""
    multiline_records = (
        numbered_lines.filter("NOT whole")
        .groupBy("file_path", "record_no")
        .agg(expr(r"array_join(sort_array(collect_list(piece)).text, '\n') AS text"))
    )
    return (
        numbered_lines.filter("whole")
        .select("file_path", "record_no", "piece.text")
        .unionByName(multiline_records)
    )


def _find_quoting_errors(
    numbered_lines: DataFrame, max_row_bytes: int | None = None
) -> DataFrame:
    """Return ``file_path``, ``line`` and ``fault``. Record boundaries are unreliable from a file's first error on."""
    opening, closing = (
        when(expr(in_quotes), '"') for in_quotes in ("continues", "continues != odd")
    )
    unquoted_text = regexp_replace(
        concat_ws("", opening, "piece.text", closing), _QUOTED_CELL, ""
    )
    quoted_lines = numbered_lines.filter(
        col("continues") | col("piece.text").contains('"')
    )
    candidates = quoted_lines.withColumn("stray", unquoted_text.contains('"')).filter(
        "stray OR NOT whole"
    )
    checked_records = candidates.groupBy("file_path", "record_no").agg(
        expr("coalesce(min(IF(stray, line, NULL)), min(line)) AS line"),
        when(bool_or("stray"), "stray quote")
        .when(count_if("odd") % 2 == 1, "unclosed quote")
        .when(
            F.sum(octet_length("piece.text") + 1) > max_row_bytes,
            f"quoted cell beyond {max_row_bytes} bytes",
        )
        .alias("fault"),
    )
    return checked_records.filter(isnotnull("fault")).drop("record_no")


def _read_text_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True)


def _add_quote_parity(files: DataFrame) -> DataFrame:
    """Add the quote parity of each line and of the lines preceding it in its split.

    ``even_lines`` is a running count, per split, of lines preceded by an even number of quotes.
    """
    running_window = "OVER (PARTITION BY file_path, split ORDER BY read_order ROWS UNBOUNDED PRECEDING)"
    return (
        files.selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "monotonically_increasing_id() AS read_order",
            "value AS text",
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 AS odd""",
        )
        .withColumn(
            "split",
            expr(
                f"struct(file_block_start, read_order DIV {_LINES_PER_SPLIT} AS part)"
            ),
        )
        .selectExpr(
            "*",
            f"bigint(row_number() {running_window}) AS line_no",
            f"(count_if(odd) {running_window} % 2 = 1) != odd AS odd_before",
        )
        .withColumn("even_lines", expr(f"count_if(NOT odd_before) {running_window}"))
        .drop("file_block_start", "read_order")
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's line and record offsets, and whether it starts inside a quoted cell."""
    prior_window = "OVER (PARTITION BY file_path ORDER BY split ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    splits = lines.groupBy("file_path", "split").agg(
        expr("count_if(odd) % 2 = 1 AS odd"),
        expr("count(*) AS lines"),
        expr("max(even_lines) AS even_lines"),
    )
    offsets = splits.withColumn(
        "starts_in_quotes", expr(f"count_if(odd) {prior_window} % 2 = 1")
    ).selectExpr(
        "file_path",
        "split",
        "starts_in_quotes",
        f"coalesce(sum(IF(starts_in_quotes, lines - even_lines, even_lines)) {prior_window}, 0) AS rows_before",
        f"coalesce(sum(lines) {prior_window}, 0) AS lines_before",
    )
    return materialize(offsets, "splits")
