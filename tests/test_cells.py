"""Tests for the lenient cell parsers, using fixed examples and fuzzed input checked against a Python reference."""

import math
import random
import re
from datetime import date, datetime, timedelta

import pytest

from formloom.functions import cells
from tests.messy import DIRTY_DATES, DIRTY_NUMBERS, DIRTY_TEXTS, DIRTY_TIMESTAMPS
from tests.support import collect_sorted, spark_conf


def read(spark, parser, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i INT, `a.cell` STRING")
    return [
        value
        for _, value in collect_sorted(df.select("i", parser("a.cell").alias("value")))
    ]


@pytest.mark.parametrize(
    "kind, examples",
    [
        (
            cells.TEXT,
            {" a b\t\r\n": "a b", "": None, " \n": None, " ": " ", None: None},
        ),
        (cells.NUMBER, {" 5 ": 5, "5.": 5, ".5": 0.5, "-1e2": -100}),
        (cells.NUMBER, {"2,5": None, "NaN": None, "1e999": None, "1d": None}),
        (
            cells.WHOLE_NUMBER,
            {
                "3.7": 3,
                "-3.7": -3,
                "0010425792": 10425792,
                "80010239653.0": 80010239653,
                "1e15": None,
            },
        ),
        (
            cells.INTEGER,
            {
                "2147483647.9": 2**31 - 1,
                "2147483648": None,
                "-2147483648.9": -(2**31),
                "-": None,
            },
        ),
        (
            cells.integer_between(0, 4),
            {"0": 0, "-0.9": 0, "4.9": 4, "5": None, "-1": None, "NS/NC": None},
        ),
        (
            cells.number_between(7, 8, or_times=100),
            {"7": 7, "740": 7.4, "800": 8, "74": None, "7400": None},
        ),
        (cells.YES_NO, {"Sí": True, "No": False, "Si": None, "Sí ": None, "no": None}),
        (cells.IS_BLANK, {None: True, " ": True, "X": False, "Sí": False}),
        (
            cells.DATE,
            {
                "5/3/1990": date(1990, 3, 5),
                "1.1.68": date(2068, 1, 1),
                "1 1 69": date(1969, 1, 1),
            },
        ),
        (
            cells.DATE,
            {
                "2019-06-12": None,
                "31-04-2020": None,
                "45000": None,
                "1-1-999": None,
                "": None,
            },
        ),
        (
            cells.SHEET_DATE,
            {
                "45000.9": date(2023, 3, 15),
                "15-3-2023": date(2023, 3, 15),
                "0.9": None,
                "1e5": None,
            },
        ),
        (
            cells.TIMESTAMP,
            {
                "2020-02-29 23:59:59\n": datetime(2020, 2, 29, 23, 59, 59),
                "2020-02-29": None,
            },
        ),
        (
            cells.TIME_OF_DAY,
            {
                "0": timedelta(0),
                "0.4513888888888889": timedelta(minutes=650),
                "1": None,
                "-0.1": None,
            },
        ),
    ],
)
def test_parses_examples(spark, kind, examples):
    assert read(spark, kind, examples) == list(examples.values())


def python_number(text):
    try:
        value = float(text) if set(text) <= set("0123456789+-.eE") else math.nan
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def python_date(text):
    parts = re.split("[-/. ]", text)
    if len(parts) != 3 or not all(part.isascii() and part.isdigit() for part in parts):
        return None
    try:
        parsed_date = datetime.strptime(
            "-".join(parts), "%d-%m-%y" if len(parts[2]) == 2 else "%d-%m-%Y"
        ).date()
    except ValueError:
        return None
    return parsed_date if parsed_date.year >= 1000 else None


def generate_cells(count):
    """Yield fuzzed cells: plausible values with up to two characters inserted, deleted or replaced."""
    rng = random.Random(1)
    seeds = [
        text
        for text in DIRTY_TEXTS + DIRTY_NUMBERS + DIRTY_DATES * 3 + DIRTY_TIMESTAMPS
        if text
    ]
    for _ in range(count):
        text = list(rng.choice(seeds))
        for _ in range(rng.randint(0, 2)):
            index = rng.randint(0, len(text))
            text[index : index + rng.randint(0, 1)] = rng.choice(
                ["", *"0123456789.-+e/ \n"]
            )
        yield "".join(text)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "kind, brute_force", [(cells.NUMBER, python_number), (cells.DATE, python_date)]
)
def test_matches_reference_implementation(spark, kind, brute_force, ansi):
    texts = list(generate_cells(5000))
    with spark_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        assert read(spark, kind, texts) == [
            brute_force(text.strip(" \t\r\n")) for text in texts
        ]


def test_preserves_timestamp_in_session_time_zone_dst_gap(spark):
    with spark_conf(spark, {"spark.sql.session.timeZone": "Europe/Madrid"}):
        assert read(spark, cells.TIMESTAMP, ["2015-03-29 02:30:00"]) == [
            datetime(2015, 3, 29, 2, 30)
        ]


def test_unchecked_parser_skips_range_validation(spark):
    assert read(spark, cells.integer_between(0, 4).unchecked, ["7", "x"]) == [7, None]
