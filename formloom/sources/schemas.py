"""Explicit schemas for the landing tables. Columns land as strings unless they are already typed in the source."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TYPES: dict[str, DataType] = {
    "": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "texts": ArrayType(StringType()),
}


def _table(column_specs: str) -> StructType:
    """Build a schema from whitespace-separated column specs of the form ``name`` (string) or ``name:type``."""
    fields = (spec.partition(":") for spec in column_specs.split())
    return StructType(
        [StructField(name, _TYPES[type_name]) for name, _, type_name in fields]
    )


CLINIC_TABLES = {
    "pacientes": _table(
        """pid nhc cip sexo fecha_nacimiento provincia_nacimiento codigo_postal estudios
        situacion_laboral_actual situacion_laboral_actual_otra exitus fecha_exitus created_datetime"""
    ),
    "datos_clinicos": _table(
        """pid fecha_visita_datos_clinicos fecha_inicio_clinica fecha_diagnostico_ela riluzol fecha_inicio_riluzol
        historia_familiar_motoneurona historia_familiar_demencia fumador
        estudio_genetico_c9 resultado_estudio_c9 estudio_genetico_sod1 resultado_estudio_sod1 estudio_genetico_otro
        fenotipo_al_diagnostico fenotipo_al_diagnostico_otro fenotipo_al_exitus fenotipo_al_exitus_otro"""
    ),
    "esc_val_ela": _table(
        """row_id:bigint pid fecha_visita_esc_val_ela lenguaje salivacion deglucion escritura cortar_sin_peg
        cortar_con_peg vestido cama caminar subir_escaleras disnea ortopnea insuficiencia_respiratoria
        kings total created_datetime"""
    ),
    "fun_res": _table(
        """id row_id:bigint pid fecha_visita_fun_res fvc_sentado fvc_sentado_absoluto fvc_estirado
        fvc_estirado_absoluto pim pem pns ph_sangre_arterial pao2 paco2 hco3 sao2_media ct90
        portador_vmni fecha_indicacion_vmni"""
    ),
    "datos_antro": _table(
        """row_id:bigint pid fecha_visita_datos_antro peso estatura imc_actual peso_premorbido fecha_peso_premorbido
        fecha_indicacion_peg portador_peg fecha_colocacion_peg
        suplementacion_nutricional_oral suplementacion_nutricional_entera"""
    ),
}

WORKBOOK_TABLES = {
    "consents": _table(
        """nhc fecha_ci:date comparte_con_grupos comparte_con_registros consiente_relacionados consiente_contacto
        email interesado_ensayos subestudio fecha_perdida_seguimiento:date fecha_retirada_ci:date"""
    ),
    "cohort_book": _table(
        """row_id:bigint hoja nhc cohort_id visita_inclusion fecha:date version_ecas idioma modo escolaridad:double
        nombrar comprension recuerdo deletreo fluidez_p secuencia alternancia fluidez_t puntos cubos numeros frases
        social retencion reconocimiento lenguaje fluidez ejecutiva memoria visuoespacial ela_e ela_ne total
        conducta_total psicosis total_ec resultado_ec
        movilidad:int autocuidado:int actividades:int dolor_malestar:int ansiedad_depresion:int eva:int"""
    ),
    "biobank_list": _table("row_id:bigint file_name row_no:bigint cells:texts"),
    "biobank_log": _table(
        """row_id:bigint file_name codi_origen nhc_dni data_obtencio codi_biobanc muestra data_entrada_bb hora_entrada
        estat_mostra hora_inici_processament tipus_de_mostra hora_congelacio conservacio codi_mostra volum_ml
        ubicacio_14 x15 x16 data_sortida observacions"""
    ),
}

RULE_TABLES = {
    "study_ids": _table("record_id nhc cip pid"),
    "corrections": _table(
        "row_id:bigint target_table target_key target_column new_value"
    ),
    "code_lists": _table("list_name label_text code_value:int"),
}

SOURCE_TABLES = CLINIC_TABLES | WORKBOOK_TABLES | RULE_TABLES
