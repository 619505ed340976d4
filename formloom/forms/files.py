"""Write forms as import files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from formloom.forms.repeating import Form
from formloom.functions.record_ids import natural_sort_keys
from formloom.operators import sizes
from formloom.session import run_concurrently
from formloom.sources.import_csv import write_import_csv
from formloom.storage import Folder

QUARANTINE = "_quarantine"

# Metadata columns that the data capture system uses to route a row, as opposed to study fields.
_SYSTEM_COLUMNS = ("event_name", "repeat_instrument", "repeat_instance")
_ROWS_PER_WRITER = 20_000


def build_file_header(df: DataFrame, system_prefix: str) -> list[str]:
    return [
        system_prefix + name if name in _SYSTEM_COLUMNS else name for name in df.columns
    ]


def write_sorted_import_file(
    df: DataFrame, folder: Folder, system_prefix: str = ""
) -> None:
    """Write an import file in natural sort order of record id, then by instance for repeating forms.

    A materialized non-repeating form uses its stored row order as the tiebreaker, so that a skewed
    record can be split across several write tasks.
    """
    secondary_sort_keys, num_partitions = [], None
    if "repeat_instance" in df.columns:
        secondary_sort_keys = [f"{system_prefix}repeat_instance"]
    elif sizes.is_plain_file_scan(df, any_columns=True):
        secondary_sort_keys = [monotonically_increasing_id()]
        # Set the partition count explicitly: a record's rows are similar, and AQE would coalesce by compressed size.
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_partitions = min(
            sizes.row_count(df) // _ROWS_PER_WRITER + 1, shuffle_partitions
        )
    write_import_csv(
        df.toDF(*build_file_header(df, system_prefix)),
        folder,
        [*natural_sort_keys(), *secondary_sort_keys],
        num_partitions,
    )


def write_form(form: Form, run_folder: Folder, name: str, system_prefix: str) -> None:
    """Write the form to ``<name>`` as CSV and any ambiguous entries to ``_quarantine/<name>`` as Parquet."""
    write_tasks = {
        "form": lambda: write_sorted_import_file(
            form.rows, run_folder / name, system_prefix
        ),
        "quarantine": lambda: quarantine_ambiguous_entries(form, run_folder, name),
    }
    run_concurrently(run_folder.spark, write_tasks)


def quarantine_ambiguous_entries(form: Form, run_folder: Folder, name: str) -> None:
    if form.disputed is not None:
        form.disputed.write.parquet((run_folder / QUARANTINE / name).path)
