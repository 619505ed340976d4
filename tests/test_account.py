"""Tests for the field completeness report. All records are synthetic."""

import random
import re

from formloom.jobs.account import field_fill
from tests.support import sort_rows, get_plan, collect_sorted


def test_profiles_wide_form_without_shuffling_one_counter_per_field(spark):
    rng = random.Random(3)
    columns = ["record_id", *(f"field_{i}" for i in range(130))]
    ids = ["7-1", "7-2", "7-3", "", None]
    cell_values = [None, None, "", "", " ", "x"]
    rows = [(rng.choice(ids), *rng.choices(cell_values, k=130)) for _ in range(12)] * 2
    form_df = spark.createDataFrame(
        rows, ", ".join(f"{name} STRING" for name in columns)
    )
    report_df = field_fill(
        {"wide": form_df, "empty": form_df.select("record_id").limit(0)}
    )

    filled_ids_per_column = [
        [row[0] for row in rows if row[index]] for index in range(len(columns))
    ]
    expected = [
        ("wide", columns[i], i + 1, len(rows), len(filled_ids), len(set(filled_ids)))
        for i, filled_ids in enumerate(filled_ids_per_column)
    ]
    shuffle_widths = re.findall(
        r"\) Exchange\nInput \[(\d+)\]", get_plan(report_df, "formatted")
    )
    assert 0 < max(map(int, shuffle_widths)) < 20
    assert collect_sorted(report_df) == sort_rows(
        [*expected, ("empty", "record_id", 1, 0, 0, 0)]
    )
