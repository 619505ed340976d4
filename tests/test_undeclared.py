"""Tests for ingesting CSV files with schema inference. All files are synthetic."""

import csv
from datetime import date, datetime

import pytest

from formloom import cli
from formloom.errors import SourceSchemaError
from formloom.jobs.undeclared import land_with_inferred_schema, read_csv_with_header
from formloom.sources.inference import infer_types, cast_columns
from tests.support import collect_sorted, spark_conf

# Each case holds two raw values, the narrowest type that fits both, and the two values after casting.
TYPE_INFERENCE_CASES = [
    (None, None, "boolean", None, None),
    ("T", "false", "boolean", True, False),
    ("0", "1", "bigint", 0, 1),
    ("-0", "+999999999999999999", "bigint", 0, 10**18 - 1),
    ("1", "1000000000000000000", "double", 1.0, 1e18),
    ("0.5", "-.5e1", "double", 0.5, -5.0),
    ("2020-02-29", "1000-01-01", "date", date(2020, 2, 29), date(1000, 1, 1)),
    (
        "2020-03-29",
        "2020-03-29 02:30:00",
        "timestamp",
        datetime(2020, 3, 29),
        datetime(2020, 3, 29, 2, 30),
    ),
    *(
        ("1", cell, "string", "1", cell)
        for cell in "007 -01.5 1e999 NaN 1d 2,5 T 2020-01-01 ٣".split()
    ),
    *(("T", cell, "string", "T", cell) for cell in ("t", "yes")),
    *(
        ("2020-01-01", cell, "string", "2020-01-01", cell)
        for cell in (
            "2021-02-29",
            "0999-01-01",
            "2020-1-1",
            "2020-01-01T10:00:00",
            "2020-01-01 24:00:00",
        )
    ),
]


def write_csv(path, rows):
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows(rows)
    return str(path.parent)


def test_infers_narrowest_type_per_column(spark):
    first_row, second_row, expected_types, *expected_rows = zip(*TYPE_INFERENCE_CASES)
    schema = ", ".join(f"`c.{i}` STRING" for i in range(len(TYPE_INFERENCE_CASES)))
    raw_df = spark.createDataFrame([first_row, second_row], schema)
    types = infer_types(raw_df)
    assert tuple(types.values()) == expected_types and set(
        collect_sorted(cast_columns(raw_df, types))
    ) == set(expected_rows)


@pytest.mark.parametrize("split_bytes", ["4k", "128m"])
def test_value_in_last_file_widens_column_type_regardless_of_partitioning(
    spark, folder, tmp_path, split_bytes
):
    write_csv(
        tmp_path / "in" / "a.csv",
        [["id", "dose", "nhc"], *([i, i % 3, i + 1] for i in range(3000))],
    )
    write_csv(tmp_path / "in" / "b.csv", [["nhc", "id", "dose"]])
    input_dir = write_csv(
        tmp_path / "in" / "c.csv",
        [["dose", " nhc", "id"], [" -0.0 ", "0042", "NA"], ["", "", ""]],
    )
    with spark_conf(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        profile_df = land_with_inferred_schema(input_dir, "doses", folder)
    assert collect_sorted(profile_df) == [
        ("dose", "double", 1, 3),
        ("id", "bigint", 2, 3000),
        ("nhc", "string", 1, 3001),
    ]
    expected = [
        *((i, i % 3, str(i + 1)) for i in range(3000)),
        (None, 0, "0042"),
        (None, None, None),
    ]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/doses.parquet")) == expected


def test_keeps_columns_with_blank_duplicate_or_missing_headers(spark, tmp_path):
    df = read_csv_with_header(
        spark,
        write_csv(tmp_path / "in" / "a.csv", [["a.b", "", "A.B"], [1, 2, 3, 4], [5]]),
    )
    assert df.columns == ["a.b", "x2", "A.B_3", "x4"] and collect_sorted(df) == [
        tuple("1234"),
        ("5", None, None, None),
    ]


def test_missing_or_mismatched_headers_fail_without_writing_output(
    folder, tmp_path, capsys
):
    with pytest.raises(SourceSchemaError, match="has a header"):
        land_with_inferred_schema(
            write_csv(tmp_path / "in" / "empty.csv", []), "ids", folder
        )
    write_csv(tmp_path / "in" / "a.csv", [["id", "nhc"]])
    assert (
        cli.main(
            [
                "land-csv",
                "ids",
                write_csv(tmp_path / "in" / "b.csv", [["id", "cip"]]),
                folder.path,
            ]
        )
        == 1
    )
    assert (
        "differ in the columns cip, nhc" in capsys.readouterr().err
        and not (tmp_path / "ids.parquet").exists()
    )
