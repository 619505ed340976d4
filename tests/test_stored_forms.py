"""Tests for the intermediate data a form materializes on disk before export. All records are synthetic."""

import re
from datetime import date

from formloom import Registry
from formloom.forms import baseline, visits
from formloom.jobs.account import field_fill
from formloom.sources.import_csv import format_import_line, import_line_bytes
from tests.support import get_plan, collect_sorted, spark_conf, write_snapshot

RECORDS = [
    {"record_id": f"7-{i}", "nhc": str(i), "pid": pid}
    for i, pid in enumerate(["own", "shared", "shared"])
]


def read_stored_rows(form):
    return form.rows.sparkSession.read.parquet(*form.rows.inputFiles())


def test_repeating_form_omits_constant_columns_and_stores_keys_only_for_disputed_entries(
    spark, tmp_path
):
    entries = [
        {"pid": pid, "fecha_visita_esc_val_ela": "1-2-2020", "kings": "3"}
        for pid in ("own", "shared")
    ]
    registry = Registry(
        spark, write_snapshot(tmp_path, study_ids=RECORDS, esc_val_ela=entries)
    )
    form = visits.kings_stage(registry)

    expected_values = (
        "visits_arm_1",
        "kings_scale",
        1,
        date(2020, 2, 1),
        3,
        registry.settings.run_date,
        2,
    )
    assert collect_sorted(form.rows) == [("7-0", *expected_values)]
    assert collect_sorted(form.disputed) == [
        ("shared", 2, 2, "7-2", "7-1", *expected_values)
    ]
    assert not {"event_name", "repeat_instrument", "kings_update"} & set(
        read_stored_rows(form).columns
    )
    assert collect_sorted(read_stored_rows(form).select("pid")) == [
        ("shared",),
        (None,),
    ]


def test_baseline_omits_constant_columns_and_populates_them_only_for_present_sections(
    spark, tmp_path
):
    consents = [{"nhc": "1", "fecha_ci": date(2020, 1, 2)}]
    form = baseline.baseline(
        Registry(
            spark, write_snapshot(tmp_path, study_ids=RECORDS[:2], consents=consents)
        )
    )

    constant_cols = ("event_name", "ci_version", "adopted", "ethnicity")
    expected = [
        ("7-0", "basic_arm_1", None, 98, None),
        ("7-1", "basic_arm_1", 6, 98, None),
    ]
    assert collect_sorted(form.rows.select("record_id", *constant_cols)) == expected
    assert not set(constant_cols) & set(read_stored_rows(form).columns)


def test_wide_baseline_formatting_and_profiling_stay_within_jit_method_size_limit(
    spark, tmp_path
):
    baseline_df = baseline.baseline(
        Registry(spark, write_snapshot(tmp_path, study_ids=RECORDS))
    ).rows
    with spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in baseline_df.select(
            format_import_line(baseline_df), import_line_bytes(baseline_df)
        ), field_fill({"baseline": baseline_df}):
            assert (
                0
                < max(
                    map(
                        int,
                        re.findall(r"maxMethodCodeSize:(\d+)", get_plan(df, "codegen")),
                    )
                )
                <= 8000
            )
