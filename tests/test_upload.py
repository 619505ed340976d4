"""Tests for splitting outputs into named, size-limited upload files. All records are synthetic."""

import csv
import io
import random
import re
from collections import Counter
from datetime import date
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from formloom.forms.files import write_sorted_import_file
from formloom.forms.upload import assign_files, write_upload_files
from tests.messy import DIRTY_TEXTS
from tests.support import (
    NO_BROADCAST_CONF,
    connect_duckdb,
    read_csv_rows,
    collect_sorted,
    spark_conf,
    written_plans,
)

MAX_BYTES = 1000


def parse_csv(content):
    return list(csv.DictReader(io.StringIO(content.decode(), newline="")))


def test_assign_files_bounds_file_size_and_count_across_record_sizes(
    spark, as_if_large
):
    rng = random.Random(1)
    sizes_by_output = {
        "small": [rng.randrange(1, 10) for _ in range(6000)],
        "mixed": [int(rng.lognormvariate(5, 1.5)) + 1 for _ in range(500)],
        "just_over_half": [501] * 100,
        "alternating": [1, 1000] * 50,
        "exactly_full": [400, 600],
        "just_too_large": [400, 601],
        "one_giant": [5000],
    }
    rows = [
        (name, f"7-{number}", size)
        for name, sizes in sizes_by_output.items()
        for number, size in enumerate(sizes)
    ]
    rng.shuffle(rows)
    records_df = spark.createDataFrame(
        rows, "output_name STRING, record_id STRING, byte_count LONG"
    )
    file_by_record = {
        row[:2]: row[3:] for row in collect_sorted(assign_files(records_df, MAX_BYTES))
    }

    for name, sizes in sizes_by_output.items():
        groups = groupby(
            enumerate(sizes), lambda record: file_by_record[name, f"7-{record[0]}"]
        )
        files = [(file, [size for _, size in group]) for file, group in groups]
        numbered_files = [
            (number, f"{name}-{number}.csv") for number in range(1, len(files) + 1)
        ]
        assert [file for file, _ in files] == (
            numbered_files if sum(sizes) > MAX_BYTES else [(1, f"{name}.csv")]
        )
        assert all(
            sum(record_sizes) <= MAX_BYTES or len(record_sizes) == 1
            for _, record_sizes in files
        )
        assert (
            len(files) <= 1 + (1.02 if name == "small" else 2) * sum(sizes) / MAX_BYTES
        )


def test_upload_files_match_unsplit_export(spark, folder, tmp_path):
    rng = random.Random(2)
    ids = ["98-10", "730-9", "730-10", "0730-11", "4100-1", "A", 'odd,"id"']
    rows = [
        (
            record_id,
            instance,
            rng.choice(DIRTY_TEXTS),
            rng.choice([70.0, 7.4, None]),
            rng.choice([date(2020, 1, 2), None]),
        )
        for record_id, count in zip(ids, [3, 9, 120, 1, 20, 15, 2])
        for instance in range(1, count + 1)
    ]
    schema = (
        "record_id STRING, repeat_instance INT, note STRING, amount DOUBLE, day DATE"
    )
    form_df = spark.createDataFrame(rng.sample(rows, len(rows)), schema)
    outputs = {
        "visits": form_df,
        "few": form_df.filter("record_id = 'A'"),
        "none": form_df.limit(0),
    }
    manifest = (
        write_upload_files(outputs, folder / "upload", MAX_BYTES, system_prefix="x_")
        .toArrow()
        .to_pylist()
    )
    write_sorted_import_file(form_df, folder / "plain", "x_")

    header = b"record_id,x_repeat_instance,note,amount,day\n"
    files = {
        file.name: file.read_bytes() for file in (tmp_path / "upload").glob("[!.]*")
    }
    assert files.pop("none.csv") == header and files.keys() == {
        row["file_name"] for row in manifest
    }
    for name, content in files.items():
        file_entries = [row for row in manifest if row["file_name"] == name]
        assert content.startswith(header) and len(content) - len(header) == sum(
            row["byte_count"] for row in file_entries
        )
        row_counts = Counter(row["record_id"] for row in parse_csv(content))
        assert row_counts == {
            row["record_id"]: row["row_count"] for row in file_entries
        }
    concatenated_rows = [
        row
        for number in range(1, len(files))
        for row in parse_csv(files[f"visits-{number}.csv"])
    ]
    assert len(files) > 3 and concatenated_rows == read_csv_rows(tmp_path / "plain")


def test_empty_output_writes_header_only(spark, folder, tmp_path):
    empty_df = spark.createDataFrame([], "record_id STRING, nhc BIGINT")
    assert (
        collect_sorted(write_upload_files({"ids": empty_df}, folder / "upload")) == []
    )
    assert [file.read_text() for file in (tmp_path / "upload").glob("[!.]*")] == [
        "record_id,nhc\n"
    ]


def test_lines_are_shuffled_once_when_records_exceed_broadcast_threshold(spark, folder):
    form_df = spark.range(60_000).selectExpr(
        "concat('7-', id DIV 2) AS record_id", "int(id % 2 + 1) AS repeat_instance"
    )
    with spark_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}
    ), written_plans("formatted") as plans:
        write_upload_files({"visits": form_df}, folder / "upload", 100_000)
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", "".join(plans))
    assert sum("line#" in columns for columns in exchange_inputs) == 1


@pytest.mark.parametrize("conf", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"])
def test_ids_with_duplicate_or_missing_numbers_are_written_to_separate_files(
    spark, folder, tmp_path, conf
):
    ids = [
        "7-0",
        "07-1",
        "7-01",
        "7-1",
        "7-1023",
        "7-1024",
        "7-1025",
        "8-1",
        "",
        "7-",
        "id",
        None,
    ]
    form_df = spark.createDataFrame(
        [(record_id, i) for i, record_id in enumerate(ids)],
        "record_id STRING, place INT",
    )
    with spark_conf(spark, conf):
        write_upload_files({"ids": form_df}, folder / "upload", 1)
    files = {
        file.name: file.read_text() for file in (tmp_path / "upload").glob("[!.]*")
    }
    assert files == {
        f"ids-{i + 1}.csv": f"record_id,place\n{record_id or ''},{i}\n"
        for i, record_id in enumerate(ids)
    }
