"""Tests for null-aware logic, aggregates, column selectors, header normalisation and record ID parsing."""

import sys
import unicodedata

import pytest
from pyspark.sql.functions import col, lit, year
from pyspark.sql.types import DateType

from formloom.functions import aggregates, logic, record_ids
from formloom.functions.headers import clean_names, snake_case
from formloom.functions.selectors import (
    across,
    ends_with,
    matches,
    named,
    of_type,
    span,
    starts_with,
)
from tests.support import collect_sorted


def apply(spark, sql_type, values, expression):
    df = spark.createDataFrame(list(enumerate(values)), f"i INT, x {sql_type}")
    return [
        value for _, value in collect_sorted(df.select("i", expression.alias("value")))
    ]


def test_boolean_helpers_handle_null_conditions(spark):
    values = [True, False, None]
    assert apply(spark, "BOOLEAN", values, logic.encode_boolean("x")) == [1, 0, None]
    assert apply(spark, "BOOLEAN", values, logic.encode_boolean("x", unknown=98)) == [
        1,
        0,
        98,
    ]
    assert apply(spark, "BOOLEAN", values, logic.to_checkbox("x")) == [1, 0, 0]
    assert apply(spark, "BOOLEAN", values, logic.count_true([col("x"), lit(True)])) == [
        2,
        1,
        None,
    ]


def test_label_helpers_handle_null_and_unmatched_values(spark):
    labels = ["A", "N/A", None]
    assert apply(spark, "STRING", labels, ~logic.null_safe_isin("x", ["A"])) == [
        False,
        True,
        True,
    ]
    assert apply(spark, "STRING", labels, logic.nullify_tokens("x", "N/A")) == [
        "A",
        None,
        None,
    ]
    assert apply(spark, "STRING", labels, logic.nullify_tokens("x")) == labels
    assert apply(spark, "STRING", labels, logic.recode("x", {"A": 1})) == [
        1,
        None,
        None,
    ]
    assert apply(spark, "STRING", labels, logic.recode("x", {"A": 1}, default=99)) == [
        1,
        99,
        99,
    ]


def test_bucketize_upper_bounds_are_exclusive(spark):
    assert apply(
        spark, "DOUBLE", [5.9, 6.0, 10.0, None], logic.bucketize("x", {10: 1, 6: 0}, 8)
    ) == [0, 1, 8, None]


def test_first_time_if_still_true_requires_latest_known_state_to_be_true(spark):
    states = {
        "relapsed": [2, 0, 1, 0],
        "recovered": [0, 2],
        "then unknown": [0, None],
        "unknown": [None],
    }
    rows = [
        (pid, day, day, state)
        for pid, history in states.items()
        for day, state in enumerate(history)
    ]
    rows += [
        ("same day", 1, 1, 0),
        ("same day", 1, 2, 3),
        ("undated", 1, 1, 0),
        ("undated", None, 2, 3),
    ]
    is_invasive = col("state") == 0
    summary_df = (
        spark.createDataFrame(rows, "pid STRING, day INT, row_id INT, state INT")
        .groupBy("pid")
        .agg(
            aggregates.any_true(is_invasive),
            aggregates.first_time_true(is_invasive, "day"),
            aggregates.first_time_if_still_true(is_invasive, "day", "row_id"),
        )
    )
    assert collect_sorted(summary_df) == [
        ("recovered", True, 0, None),
        ("relapsed", True, 1, 1),
        ("same day", True, 1, None),
        ("then unknown", True, 0, 0),
        ("undated", True, 1, 1),
        ("unknown", False, None, None),
    ]


def test_selectors_support_set_operations(spark):
    df = spark.createDataFrame(
        [], "id INT, Data_in STRING, data_out STRING, seen DATE, total INT"
    )
    assert (starts_with("data_") & ~named("data_out"))(df) == ["Data_in"]
    assert (named("total") | span("id", "Data_in"))(df) == ["id", "Data_in", "total"]
    assert (ends_with("_OUT") | matches("^t.t") | of_type(DateType))(df) == [
        "data_out",
        "seen",
        "total",
    ]
    assert across(df, of_type(DateType), year).dtypes[3] == ("seen", "int")
    with pytest.raises(KeyError):
        named("absent")(df)


@pytest.mark.parametrize(
    "headers, names",
    [
        (
            [" NHC ", "Fecha donación/recepción", "CodigoMuestra"],
            ["nhc", "fecha_donacion_recepcion", "codigo_muestra"],
        ),
        (
            ["Ubicación", None, "", "Ubicación "],
            ["ubicacion_1", "x2", "x3", "ubicacion_4"],
        ),
        (["Tipo", "tipo", "TIPO", "tipo_2"], ["tipo", "tipo_2", "tipo_3", "tipo_2"]),
        (
            ["% restante", "# caja", "2a caja"],
            ["percent_restante", "number_caja", "x2a_caja"],
        ),
        (["¿?", "Łódź"], ["x", "odz"]),
        (["2", ""], ["x2", "x2_2"]),
        ([], []),
    ],
)
def test_clean_names_converts_headers_to_column_names(spark, headers, names):
    assert apply(spark, "ARRAY<STRING>", [headers], clean_names("x")) == [names]


def test_snake_case_treats_composed_and_decomposed_unicode_equally(spark):
    composed = [
        char
        for char in map(chr, range(sys.maxunicode))
        if unicodedata.decomposition(char)[:1] not in "<"
    ]
    headers = [f"a{char}B" for char in composed]
    decomposed = [unicodedata.normalize("NFD", header) for header in headers]
    assert apply(spark, "STRING", headers, snake_case("x")) == apply(
        spark, "STRING", decomposed, snake_case("x")
    )


def test_record_id_parsing_returns_null_for_malformed_ids(spark):
    ids = ["730-10", "007-01", "730-10\n", " 730-10", "1-2-3", "9" * 19 + "-1", ""]
    assert (
        apply(spark, "STRING", ids, record_ids.extract_site("x"))
        == [730, 7] + [None] * 5
    )
    assert (
        apply(spark, "STRING", ids, record_ids.extract_record_number("x"))
        == [10, 1] + [None] * 5
    )
