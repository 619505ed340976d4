"""Typed tables from the clinic database. Cleaning sets invalid values to null and never drops rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from formloom.functions.cells import (
    DATE,
    INTEGER,
    NUMBER,
    TIMESTAMP,
    WHOLE_NUMBER,
    YES_NO,
    integer_between,
    number_between,
    parse_cells,
)
from formloom.functions.logic import count_true, total, nullify_tokens
from formloom.operators.rows import drop_incomplete_rows, union_by_name

DONT_KNOW = "NS/NC"

# The items of the functional scale (ALSFRS-R), each scored from 0 (lost) to 4 (normal), and its four domains.
SCALE_ITEMS = (
    "lenguaje",
    "salivacion",
    "deglucion",
    "escritura",
    "cortar_sin_peg",
    "cortar_con_peg",
    "vestido",
    "cama",
    "caminar",
    "subir_escaleras",
    "disnea",
    "ortopnea",
    "insuficiencia_respiratoria",
)
SCALE_DOMAINS = {
    "total_bulbar": ("lenguaje", "salivacion", "deglucion"),
    "total_motor_fino": ("escritura", "cortar", "vestido"),
    "total_motor_grosero": ("cama", "caminar", "subir_escaleras"),
    "total_respiratorio": ("disnea", "ortopnea", "insuficiencia_respiratoria"),
}

# The MiToS stage is the number of functions in which independence is lost.
FUNCTION_LOSS_CONDITIONS = {
    "movement": "caminar <= 1 OR vestido <= 1",
    "swallowing": "deglucion <= 1",
    "communicating": "lenguaje <= 1 AND escritura <= 1",
    "breathing": "disnea <= 1 OR insuficiencia_respiratoria <= 2",
}

# Parsers for each typed column. Out-of-range values are treated as data entry errors.
PATIENT_COLUMN_TYPES = {
    "nhc": WHOLE_NUMBER,
    "fecha_nacimiento": DATE,
    "exitus": YES_NO,
    "fecha_exitus": DATE,
    "created_datetime": TIMESTAMP,
}
HISTORY_COLUMN_TYPES = {
    "fecha_visita_datos_clinicos": DATE,
    "fecha_inicio_clinica": DATE,
    "fecha_diagnostico_ela": DATE,
    "riluzol": YES_NO,
    "fecha_inicio_riluzol": DATE,
    "historia_familiar_motoneurona": YES_NO,
    "historia_familiar_demencia": YES_NO,
    "estudio_genetico_c9": YES_NO,
    "estudio_genetico_sod1": YES_NO,
}
HISTORY_ANSWER_COLUMNS = ("fumador", "resultado_estudio_c9", "resultado_estudio_sod1")
SCALE_COLUMN_TYPES = {
    "fecha_visita_esc_val_ela": DATE,
    **dict.fromkeys((*SCALE_ITEMS, "kings"), integer_between(0, 4)),
    "total": integer_between(0, 48),
    "created_datetime": TIMESTAMP,
}
RESPIRATORY_MEASURES = {
    "fvc_sentado": INTEGER,
    "fvc_sentado_absoluto": INTEGER,
    "fvc_estirado": INTEGER,
    "fvc_estirado_absoluto": INTEGER,
    "pim": INTEGER,
    "pem": INTEGER,
    "pns": INTEGER,
    "ph_sangre_arterial": number_between(7, 8, or_times=100),
    "pao2": number_between(60, 250),
    "paco2": number_between(10, 100),
    "hco3": number_between(10, 45),
    "sao2_media": NUMBER,
    "ct90": NUMBER,
}
RESPIRATORY_COLUMN_TYPES = {
    "fecha_visita_fun_res": DATE,
    **RESPIRATORY_MEASURES,
    "portador_vmni": YES_NO,
    "fecha_indicacion_vmni": DATE,
}
NUTRITION_COLUMN_TYPES = {
    "fecha_visita_datos_antro": DATE,
    "peso": NUMBER,
    "estatura": NUMBER,
    "imc_actual": NUMBER,
    "peso_premorbido": NUMBER,
    "fecha_peso_premorbido": DATE,
    "fecha_indicacion_peg": DATE,
    "portador_peg": YES_NO,
    "fecha_colocacion_peg": DATE,
    "suplementacion_nutricional_oral": YES_NO,
    "suplementacion_nutricional_entera": YES_NO,
}


def patients(pacientes: DataFrame) -> DataFrame:
    return parse_cells(pacientes, PATIENT_COLUMN_TYPES)


def histories(datos_clinicos: DataFrame) -> DataFrame:
    """Parse clinical histories, converting "don't know" answers to null."""
    answer_parsers = dict.fromkeys(
        HISTORY_ANSWER_COLUMNS, lambda column: nullify_tokens(column, DONT_KNOW)
    )
    return parse_cells(datos_clinicos, HISTORY_COLUMN_TYPES | answer_parsers)


def _resolve_cutting_score() -> Column:
    """Merge the two cutting items into one score, or null if they conflict.

    Only one should be filled in. A 0 alongside a positive score is the form's default value and is ignored.
    """
    lower = least("cortar_sin_peg", "cortar_con_peg")
    higher = greatest("cortar_sin_peg", "cortar_con_peg")
    return when(lower.isin(lit(0), higher), higher)


def scale_visits(esc_val_ela: DataFrame) -> DataFrame:
    """Validate ALSFRS-R entries and add domain subtotals, total and MiToS stage. The reported total is only a fallback."""
    return (
        parse_cells(esc_val_ela, SCALE_COLUMN_TYPES)
        .withColumnsRenamed(
            {"fecha_visita_esc_val_ela": "fecha_visita", "total": "_reported"}
        )
        .withColumn("cortar", _resolve_cutting_score())
        .withColumns({domain: total(items) for domain, items in SCALE_DOMAINS.items()})
        .withColumns(
            {
                "total": coalesce(total(SCALE_DOMAINS), "_reported"),
                "mitos": count_true(map(expr, FUNCTION_LOSS_CONDITIONS.values())),
            }
        )
        .drop("_reported", "created_datetime")
    )


def respiratory_visits(fun_res: DataFrame) -> DataFrame:
    return parse_cells(fun_res, RESPIRATORY_COLUMN_TYPES).withColumnRenamed(
        "fecha_visita_fun_res", "fecha_visita"
    )


def nutrition_visits(datos_antro: DataFrame) -> DataFrame:
    """Parse nutrition visits, normalizing heights to centimetres and recomputing BMI where possible."""
    height = col("estatura")
    bmi = try_divide("peso", F.pow(height / 100, 2))
    recomputed_bmi = when(F.abs(bmi) < float("inf"), bround(bmi, 1))
    return (
        parse_cells(datos_antro, NUTRITION_COLUMN_TYPES)
        .withColumnRenamed("fecha_visita_datos_antro", "fecha_visita")
        .withColumn("estatura", height * when(height.between(1, 2), 100).otherwise(1))
        .withColumn("imc_actual", coalesce(recomputed_bmi, "imc_actual"))
    )


def dated_visits(visit_tables: Iterable[DataFrame]) -> DataFrame:
    """Return ``pid`` and ``fecha_visita`` for every visit where both are non-null, keeping duplicates."""
    return union_by_name(
        drop_incomplete_rows(
            visits.select("pid", "fecha_visita"), "pid", "fecha_visita"
        )
        for visits in visit_tables
    )


def get_last_visit_dates(visits: DataFrame) -> DataFrame:
    """Return each patient's latest visit date from ``dated_visits``."""
    return visits.groupBy("pid").agg(F.max("fecha_visita").alias("fecha_ultima_visita"))
