"""Command-line interface. Run ``python -m formloom --help``, or pass the same arguments to ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from formloom.analysis import queries as analysis_queries
from formloom.analysis.treatments import MAX_DAYS
from formloom.errors import RegistryError
from formloom.forms import queries as form_queries
from formloom.forms.upload import MAX_FILE_BYTES
from formloom.jobs import queries as job_queries
from formloom.jobs.clean_layer import CleanLayer
from formloom.jobs.delta import export_changes
from formloom.jobs.erase import erase_withdrawn, list_files_to_purge
from formloom.jobs.export import OUTPUTS, export_clean_layer
from formloom.jobs.extract import (
    KEY_RANGES,
    extract_clinic,
    extract_sound_uploads,
    refresh_clinic,
)
from formloom.jobs.land import (
    SHEET_TABLES,
    DEFAULT_LAYOUTS,
    land_files,
    read_sheet_audit,
)
from formloom.jobs.ledger import LedgerStore
from formloom.jobs.undeclared import NULL_TOKENS, land_with_inferred_schema
from formloom.plans import queries as table_queries
from formloom.plans.corrections import TARGET_KEYS
from formloom.plans.registry import Registry
from formloom.quality import queries as quality_queries
from formloom.session import build_session
from formloom.settings import RunSettings
from formloom.sources.database import JdbcDatabase, SqliteDatabase, SqliteUploads
from formloom.sources.import_csv import write_import_csv
from formloom.sources.snapshot import Snapshot
from formloom.storage import Folder, materialize_with_metric
from formloom.streaming.corrections import CorrectedTable
from formloom.streaming.intake import ScaleIntake
from formloom.streaming.runtime import read_landing_stream
from formloom.streaming.study_ids import StreamingLedger
from formloom.streaming.summaries import FollowUp, MonthlyEntries, VentilationState

_JOBS = {
    "load-clinic": job_queries.clinic_database_load,
    "load-workbooks": job_queries.workbook_sources_load,
    "correct": job_queries.apply_corrections,
    "allocate": job_queries.allocate_study_ids,
    "merge-patients": job_queries.merge_duplicate_patients,
    "share": job_queries.shared_research_extract,
}
_STREAMS = ("intake", "follow-up", "ventilation", "monthly", "corrections", "study-ids")


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public table, form, report and analysis queries, keyed by name."""
    return {
        name: func
        for module in (table_queries, form_queries, quality_queries, analysis_queries)
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:30}{_get_doc_summary(query)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        result_df = args.run(build_session(f"formloom {args.command}"), args)
    except RegistryError as error:
        print(f"formloom: stopped: {error}", file=sys.stderr)
        return 1
    if result_df is not None:
        _show_result(result_df, getattr(args, "rows", None))
    return 0


def _show_result(result_df: DataFrame, max_rows: int | None) -> None:
    """Print up to ``max_rows`` rows (all if None), and the total row count if any rows are omitted."""
    materialized_df, row_count = materialize_with_metric(
        result_df, "result", count("*")
    )
    materialized_df.show(row_count if max_rows is None else max_rows, truncate=False)
    if max_rows is not None and row_count > max_rows:
        print(
            f"{max_rows} of {row_count} rows shown; use --rows for more, or --csv FOLDER for all"
        )


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _build_settings(args: argparse.Namespace) -> RunSettings:
    return RunSettings(
        **{setting.name: getattr(args, setting.name) for setting in fields(RunSettings)}
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return job_queries.registry_export_run(
        spark, args.sources, args.output, _build_settings(args), args.ledger
    )


def _package(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = (_build_settings(args), args.ledger, args.max_bytes)
    grouped_by_file = job_queries.package_upload_files(
        spark, args.sources, args.output, *options
    ).groupBy("file_name")
    return grouped_by_file.agg(
        *map(
            expr,
            (
                "count(*) AS records",
                "sum(row_count) AS rows",
                "sum(byte_count) AS bytes",
            ),
        )
    )


def _export_clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the thirteen import files from a persisted clean layer and report field completeness."""
    layer = CleanLayer(Folder(spark, args.layer))
    ledger = args.ledger and LedgerStore(Folder(spark, args.ledger))
    return export_clean_layer(
        layer, args.sources, Folder(spark, args.output), _build_settings(args), ledger
    )


def _erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Erase patients who withdrew consent from a persisted clean layer, across all their registrations."""
    layer = CleanLayer(Folder(spark, args.layer))
    summary_df = erase_withdrawn(layer, args.run_date)
    print(
        "The replaced tables still hold these people. To complete the erasure, destroy these files:"
    )
    for path in list_files_to_purge(layer):
        print(path)
    return summary_df


def _job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _JOBS[args.command](spark, args.sources, args.output, _build_settings(args))


def _delta(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export only the rows of a repeating form that changed since its last incremental export."""
    registry = Registry(spark, args.sources, _build_settings(args))
    ledger = LedgerStore(Folder(spark, args.ledger))
    return (
        export_changes(registry, args.form, Folder(spark, args.output), ledger)
        .groupBy("change_kind")
        .count()
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract the five clinic database tables into a dated snapshot."""
    if args.sqlite:
        database = SqliteDatabase(args.sqlite, split=args.split)
    else:
        database = args.jdbc or SqliteUploads(args.sqlite_uploads, split=args.split)
    return extract_clinic(database, Folder(spark, args.snapshots), args.day)


def _extract_uploads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract the sites' valid SQLite uploads into a dated snapshot and show why the others were rejected."""
    uploads = SqliteUploads(args.uploads, split=args.split)
    audit_df = extract_sound_uploads(uploads, Folder(spark, args.snapshots), args.day)
    return audit_df.orderBy("accepted", "upload", "source_table")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create a new dated snapshot of the clinic database and record row changes since the previous one."""
    database = args.jdbc or SqliteDatabase([args.sqlite])
    previous_snapshot = Snapshot(spark, args.previous)
    diff_df = refresh_clinic(
        database,
        previous_snapshot,
        Folder(spark, args.snapshots),
        args.day,
        args.ranges,
    )
    return (
        diff_df.groupBy("source_table", "change_kind")
        .count()
        .orderBy("source_table", "change_kind")
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the status of every workbook sheet from a table's most recent ingestion."""
    return read_sheet_audit(Folder(spark, args.snapshot), args.table).orderBy(
        "landed", "book", "sheet_name"
    )


def _land_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest CSV files with no declared schema, inferring the narrowest type that fits all values in each column."""
    return land_with_inferred_schema(
        args.files, args.table, Folder(spark, args.output), args.null or NULL_TOKENS
    )


def _land(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest workbooks or CSV files into a snapshot table."""
    overrides = {
        "sheets": args.sheet,
        "banner_rows": args.banner_rows,
        "name_pattern": args.name_pattern,
    }
    layout = replace(
        DEFAULT_LAYOUTS[args.table],
        aliases=dict(pair.split("=", 1) for pair in args.header),
        csv=args.csv,
        split=args.split,
        **{option: value for option, value in overrides.items() if value is not None},
    )
    return land_files(
        args.files,
        args.table,
        Folder(spark, args.snapshot),
        layout,
        RunSettings(strict=args.strict),
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Show a table, form, report or analysis, or write it as CSV."""
    query = get_named_queries()[args.name]
    cli_options = {
        "settings": _build_settings(args),
        "max_days": args.max_days,
        "undated_match": args.undated_match,
    }
    query_kwargs = {
        name: value
        for name, value in cli_options.items()
        if name in inspect.signature(query).parameters
    }
    result_df = query(spark, args.sources, **query_kwargs)
    return (
        write_import_csv(result_df, Folder(spark, args.csv)) if args.csv else result_df
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in <inbox>/<table>."""
    registry = Registry(spark, args.sources)
    state_folder = Folder(spark, args.state)

    def read_stream(table: str) -> DataFrame:
        return read_landing_stream(
            spark, f"{args.inbox}/{table}", table, args.files_per_batch
        )

    visit_tables = ("esc_val_ela", "fun_res", "datos_antro")
    launchers: dict[str, Callable[[], StreamingQuery]] = {
        "intake": lambda: ScaleIntake(state_folder).start(
            read_stream("esc_val_ela"), registry.raw("pacientes"), args.every
        ),
        "follow-up": lambda: FollowUp(state_folder).start(
            {table: read_stream(table) for table in visit_tables}, args.every
        ),
        "ventilation": lambda: VentilationState(state_folder).start(
            read_stream("esc_val_ela"), args.every
        ),
        "monthly": lambda: MonthlyEntries(state_folder).start(
            read_stream("esc_val_ela"), args.every
        ),
        "corrections": lambda: CorrectedTable(state_folder, args.table).start(
            read_stream("corrections"), registry.raw(args.table), args.every
        ),
        "study-ids": lambda: StreamingLedger(state_folder, args.site).start(
            read_stream("consents"), registry.ledger, args.every
        ),
    }
    static_tables = {
        "intake": ["pacientes"],
        "corrections": [args.table],
        "study-ids": ["study_ids"],
    }
    registry.snapshot.verify(static_tables.get(args.job, []))
    launchers[args.job]().awaitTermination()


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--site", type=int, default=RunSettings.site, help="prefix of new study ids"
    )
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    parser.add_argument("--mode", choices=("prod", "test"), default=RunSettings.mode)
    parser.add_argument(
        "--strict",
        action="store_true",
        help="stop at a failed check instead of reporting it",
    )
    parser.add_argument("--biobank-name", default=RunSettings.biobank_name)
    parser.add_argument("--biobank-link", default=RunSettings.biobank_link)
    parser.add_argument(
        "--system-prefix",
        default="",
        help="put before the event, instrument and instance headers",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="formloom",
        description="From a registry's raw sources to its import forms.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, doc_source: Callable | None = None
    ) -> argparse.ArgumentParser:
        summary = _get_doc_summary(doc_source or handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    def add_job_command(
        name: str, handler: Callable, doc_source: Callable | None = None
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, doc_source)
        subparser.add_argument("sources", help="snapshot folder")
        subparser.add_argument("output", help="folder to write to")
        _add_settings_arguments(subparser)
        return subparser

    export = add_job_command("export", _export, job_queries.registry_export_run)
    export.add_argument(
        "--ledger", help="folder that carries the study ids from run to run"
    )
    package = add_job_command("package", _package, job_queries.package_upload_files)
    package.add_argument(
        "--ledger", help="folder that carries the study ids from run to run"
    )
    package.add_argument(
        "--max-bytes",
        type=_positive,
        default=MAX_FILE_BYTES,
        help="of a file; default: %(default)s",
    )
    export_clean = add_job_command("export-clean", _export_clean)
    export_clean.add_argument(
        "--layer",
        required=True,
        help="the output folder of load-clinic and load-workbooks",
    )
    export_clean.add_argument(
        "--ledger", help="folder that carries the study ids from run to run"
    )
    delta = add_job_command("delta", _delta)
    delta.add_argument(
        "--form",
        required=True,
        choices=sorted(OUTPUTS.keys() - {"baseline", "patient_ids"}),
    )
    delta.add_argument(
        "--ledger",
        required=True,
        help="as kept by export or allocate; no new ids are given here",
    )
    for name, job_func in _JOBS.items():
        add_job_command(name, _job, job_func)

    erase = add_command("erase", _erase)
    erase.add_argument(
        "layer", help="the output folder of load-clinic and load-workbooks"
    )
    erase.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )

    extract = add_command("extract", _extract)
    extract.add_argument("snapshots", help="folder in which the dated snapshot is made")
    extract.add_argument(
        "--day", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    database_group = extract.add_mutually_exclusive_group(required=True)
    database_group.add_argument(
        "--sqlite",
        nargs="+",
        metavar="FILE",
        help="on a mount that all executors share",
    )
    database_group.add_argument(
        "--sqlite-uploads", metavar="FOLDER", help="many files in any store"
    )
    database_group.add_argument("--jdbc", type=JdbcDatabase, metavar="URL")
    extract.add_argument(
        "--split",
        action="store_true",
        help="a SQLite file may hold only some of the tables",
    )

    extract_uploads = add_command("extract-uploads", _extract_uploads)
    extract_uploads.add_argument("uploads", help="folder of the sites' SQLite files")
    extract_uploads.add_argument(
        "snapshots", help="folder in which the dated snapshot is made"
    )
    extract_uploads.add_argument(
        "--day", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    extract_uploads.add_argument(
        "--split", action="store_true", help="a file may hold only some of the tables"
    )

    refresh = add_command("refresh", _refresh)
    refresh.add_argument("previous", help="the last snapshot's folder")
    refresh.add_argument("snapshots", help="folder in which the dated snapshot is made")
    refresh.add_argument(
        "--day", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    refresh.add_argument(
        "--ranges",
        type=_positive,
        default=KEY_RANGES,
        help="of each table; default: %(default)s",
    )
    database_group = refresh.add_mutually_exclusive_group(required=True)
    database_group.add_argument(
        "--sqlite",
        metavar="FILE",
        help="on a mount that all executors share, or in another store",
    )
    database_group.add_argument("--jdbc", type=JdbcDatabase, metavar="URL")

    land = add_command("land", _land)
    land.add_argument("table", choices=SHEET_TABLES)
    land.add_argument("files", help="an .xlsx file, or a folder of them")
    land.add_argument("snapshot", help="snapshot folder")
    land.add_argument("--csv", action="store_true", help="the files are CSV")
    land.add_argument(
        "--header",
        action="append",
        default=[],
        metavar="COLUMN=HEADER",
        help="where the two differ",
    )
    land.add_argument(
        "--sheet",
        action="append",
        help="a sheet to take; default: the first, or the cohort's four",
    )
    land.add_argument(
        "--banner-rows",
        type=int,
        metavar="N",
        help="rows above the header; default: as usual",
    )
    land.add_argument(
        "--name-pattern",
        metavar="REGEX",
        help="its group names a log that spans several files",
    )
    land.add_argument(
        "--split",
        action="store_true",
        help="a workbook may hold only some of the sheets",
    )
    land.add_argument(
        "--strict",
        action="store_true",
        help="stop at a missing sheet or header, or an unreadable file",
    )

    audit = add_command("audit", _audit)
    audit.add_argument("table", choices=SHEET_TABLES)
    audit.add_argument("snapshot", help="snapshot folder")

    land_csv = add_command("land-csv", _land_csv)
    land_csv.add_argument("table", help="the name to store it under")
    land_csv.add_argument("files", help="a CSV file with a header, or a folder of them")
    land_csv.add_argument("output", help="folder to write to")
    land_csv.add_argument(
        "--null",
        action="append",
        metavar="TEXT",
        help="stands for a missing value; default: NA",
    )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("sources", help="snapshot folder")
    query.add_argument(
        "--rows",
        type=int,
        default=100,
        metavar="N",
        help="how many to show; default: 100",
    )
    query.add_argument(
        "--csv", metavar="FOLDER", help="a new folder for the whole result"
    )
    query.add_argument(
        "--max-days",
        type=_positive,
        default=MAX_DAYS,
        help="from a treatment's start to a score",
    )
    query.add_argument(
        "--no-undated",
        dest="undated_match",
        action="store_false",
        help="undated starts get no score",
    )
    _add_settings_arguments(query)

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "sources", help="snapshot folder with the tables that don't stream"
    )
    stream.add_argument("inbox")
    stream.add_argument(
        "state", help="the job's own folder, for its checkpoint and tables"
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; default: catch up and stop",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="default: all that have arrived",
    )
    stream.add_argument(
        "--table", choices=TARGET_KEYS, default="fun_res", help="the table to correct"
    )
    stream.add_argument(
        "--site", type=int, default=RunSettings.site, help="prefix of new study ids"
    )

    subparsers.add_parser("list", help="List the names that the query command takes.")
    return parser
