"""Parse the consent sheet and the cohort workbook into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, nanvl, when

from formloom.functions.cells import IS_BLANK, NUMBER, TEXT, WHOLE_NUMBER, parse_cells
from formloom.functions.logic import nullify_tokens
from formloom.functions.selectors import across, named, span
from formloom.operators.fan_out import fan_out_join
from formloom.operators.ordered import number_rows

# Sheet names in the cohort workbook.
ROSTER = "Pacientes"
COGNITIVE_SCREEN = "ECAS"
BEHAVIOUR = "ALS-FTD-Q"
QUALITY_OF_LIFE = "EQ-5D-5L"

OPT_OUT_COLUMNS = span("comparte_con_grupos", "consiente_contacto") | named(
    "interesado_ensayos"
)
SCREEN_SCORE_COLUMNS = span("nombrar", "total_ec")
QUALITY_OF_LIFE_COLUMNS = span("movilidad", "eva")
ROSTER_NULL_TOKEN = "N/A"

_PERSON_ID_COLUMNS = named("nhc", "cohort_id")
SHEET_COLUMNS = {
    ROSTER: _PERSON_ID_COLUMNS | named("visita_inclusion"),
    COGNITIVE_SCREEN: _PERSON_ID_COLUMNS | span("fecha", "resultado_ec"),
    BEHAVIOUR: _PERSON_ID_COLUMNS | named("fecha", "total"),
    QUALITY_OF_LIFE: _PERSON_ID_COLUMNS | named("fecha") | QUALITY_OF_LIFE_COLUMNS,
}

SESSION_KEY = ("nhc", "cohort_id", "fecha")


def consents(raw_df: DataFrame) -> DataFrame:
    """Parse the consent forms. The checkboxes are opt-outs, so blank means consent and any value means refusal."""
    return parse_cells(
        across(raw_df, OPT_OUT_COLUMNS, IS_BLANK),
        {"nhc": WHOLE_NUMBER, "email": TEXT, "subestudio": TEXT},
    )


def get_sharing_consent(consents_df: DataFrame) -> DataFrame:
    """Return ``may_share`` per ``nhc``: true if a signed form allows sharing with other groups and none is withdrawn."""
    return consents_df.groupBy("nhc").agg(
        expr(
            "bool_or(fecha_ci IS NOT NULL AND comparte_con_grupos) AND count(fecha_retirada_ci) = 0 AS may_share"
        )
    )


def select_sheet_rows(workbook_df: DataFrame, *sheets: str) -> DataFrame:
    """Return the rows of the given sheets (all sheets by default), with the person id columns parsed."""
    rows_df = workbook_df.filter(col("hoja").isin(*sheets)) if sheets else workbook_df
    return parse_cells(rows_df, {"nhc": WHOLE_NUMBER, "cohort_id": TEXT})


def roster(workbook_df: DataFrame) -> DataFrame:
    roster_df = select_sheet_rows(workbook_df, ROSTER).select(
        "row_id", "nhc", "cohort_id", "visita_inclusion"
    )
    return across(
        roster_df,
        named("cohort_id", "visita_inclusion"),
        lambda name: nullify_tokens(TEXT(name), ROSTER_NULL_TOKEN),
    )


def cognitive_screens(workbook_df: DataFrame) -> DataFrame:
    screen_columns = named("row_id") | SHEET_COLUMNS[COGNITIVE_SCREEN]
    parsers = {
        **dict.fromkeys(("version_ecas", "idioma", "modo", "resultado_ec"), TEXT),
        **dict.fromkeys(SCREEN_SCORE_COLUMNS(workbook_df), NUMBER),
        "escolaridad": lambda name: nanvl(name, lit(None)),
    }
    return parse_cells(
        select_sheet_rows(workbook_df, COGNITIVE_SCREEN).select(
            *screen_columns(workbook_df)
        ),
        parsers,
    )


def questionnaires(workbook_df: DataFrame) -> DataFrame:
    """Return the behaviour and quality-of-life rows, with values in the other sheet's columns set to null."""
    is_behaviour = col("hoja") == BEHAVIOUR
    return select_sheet_rows(workbook_df, BEHAVIOUR, QUALITY_OF_LIFE).select(
        "row_id",
        "hoja",
        *SESSION_KEY,
        when(is_behaviour, NUMBER("total")).alias("total"),
        *(
            when(~is_behaviour, col(name)).alias(name)
            for name in QUALITY_OF_LIFE_COLUMNS(workbook_df)
        ),
    )


def with_sheet_position(questionnaires_df: DataFrame) -> DataFrame:
    """Add ``sheet_position``, the row number within each sheet ordered by cohort id and date."""
    numbered_df = number_rows(
        questionnaires_df,
        "sheet_position",
        ["cohort_id", "fecha", "row_id"],
        by=["hoja"],
    )
    return numbered_df.select(
        "row_id", "hoja", "sheet_position", *questionnaires_df.columns[2:]
    )


def join_behaviour_questionnaires(
    screens_df: DataFrame, questionnaires_df: DataFrame, how: str
) -> DataFrame:
    """Join screens to behaviour questionnaires on the session key, using null-safe equality."""
    behaviour_df = questionnaires_df.filter(col("hoja") == BEHAVIOUR).selectExpr(
        *SESSION_KEY, "row_id AS behaviour_row_id", "total AS behaviour_total"
    )
    renamed_screens_df = screens_df.withColumnsRenamed(
        {"row_id": "screen_row_id", "total": "screen_total"}
    )
    return fan_out_join(
        renamed_screens_df, behaviour_df, SESSION_KEY, how, nulls_match=True
    )
