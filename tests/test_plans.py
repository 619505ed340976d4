"""Tests for the physical plan properties that determine how the queries scale."""

import re

import pytest

from formloom import Registry
from formloom.forms import visits
from formloom.forms.files import write_form
from formloom.plans import queries
from formloom.quality.queries import link_patient_identities
from formloom.streaming import intake
from tests.support import NO_BROADCAST_CONF, get_plan, spark_conf, written_plans


@pytest.fixture(scope="module")
def source_dir(data_dir):
    return str(data_dir / "sf0.01")


def test_unused_columns_are_pruned(spark, source_dir):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_plan(queries.last_follow_up(spark, source_dir), "formatted"),
    )
    assert "pid:string,fecha_visita_esc_val_ela:string" in schemas
    assert "id:string,pid:string,fecha_visita_fun_res:string" in schemas


def test_sheet_filter_is_pushed_down(spark, source_dir):
    assert "EqualTo(hoja,ECAS)" in get_plan(
        queries.clean_cognitive_screens(spark, source_dir), "formatted"
    )


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (queries.clean_scale_visits, 0),
        (queries.normalize_sheet_headers, 0),
        (queries.disease_milestones, 1),
    ],
)
def test_shuffle_count(spark, source_dir, query, shuffles):
    assert get_plan(query(spark, source_dir)).count("Exchange") == shuffles


def test_filter_on_parsed_column_does_not_repeat_parsing(spark, source_dir):
    filters = [
        line
        for line in get_plan(queries.visit_calendar(spark, source_dir)).splitlines()
        if "Filter " in line
    ]
    assert not any("regexp_replace" in line for line in filters)


def test_milestones_plan_has_no_sort(spark, source_dir):
    assert "Sort" not in get_plan(queries.disease_milestones(spark, source_dir))


def test_visits_are_sorted_by_date_once(spark, source_dir, as_if_large):
    with written_plans() as plans:
        plans.append(get_plan(queries.sort_visits_stable(spark, source_dir)))
    assert len(re.findall(r"Sort \[.*fecha_visita", "".join(plans))) == 1


def test_identity_linking_only_materializes_joins_or_aggregations(
    spark, messy_dir, as_if_large
):
    with written_plans() as plans:
        link_patient_identities(spark, messy_dir)
    assert plans and all(re.search("Aggregate|Join", plan) for plan in plans)


def test_scale_form_shuffles_visits_only_for_scan_and_write(
    spark, messy_dir, folder, as_if_large
):
    registry = Registry(spark, messy_dir).keep("records")
    with written_plans(mode="formatted") as plans:
        write_form(visits.functional_scale(registry), folder, "scale", "")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", "".join(plans))
    assert (
        sum(
            bool(re.search("salivacion|salivation", columns))
            for columns in exchange_inputs
        )
        == 2
    )


def test_intake_filters_patients_with_broadcast_semi_join_before_shuffle(
    spark, source_dir
):
    patients_df = spark.range(10**7).selectExpr("string(id) AS pid")
    with written_plans() as plans:
        plans.append(
            get_plan(
                intake._validate_entries(
                    Registry(spark, source_dir).raw("esc_val_ela"), patients_df
                )
            )
        )
    [plan] = (plan for plan in plans if "Range" in plan)
    patient_scan_stage = plan[: plan.index("Range")].rpartition("Exchange")[2]
    assert re.search("BroadcastHashJoin .*LeftSemi", patient_scan_stage)


def test_growing_tables_are_not_broadcast_above_threshold(spark, source_dir):
    with spark_conf(spark, NO_BROADCAST_CONF):
        for query in (
            queries.clean_patients,
            queries.phenotype_codes,
            queries.clean_biobank_list,
        ):
            assert "Broadcast" not in get_plan(query(spark, source_dir))


@pytest.mark.parametrize(
    "query",
    [
        queries.clean_scale_visits,
        queries.clean_respiratory_visits,
        queries.clean_nutrition_visits,
        queries.clean_clinical_history,
        queries.clean_cognitive_screens,
    ],
)
def test_cleaning_query_codegen_stays_within_jit_method_size_limit(
    spark, source_dir, query
):
    with spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_plan(query(spark, source_dir), "codegen")
        )
    assert 0 < max(map(int, method_sizes)) <= 8000
