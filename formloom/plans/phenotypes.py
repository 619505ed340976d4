"""Map phenotypes to diagnosis codes and derive the site of onset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, upper, when

from formloom.functions.logic import encode_boolean, null_safe_isin
from formloom.operators.codes import label_lookup_key, with_codes

# The study's diagnosis codes, and the label used when the phenotype is entered as free text.
ALS = 1
UPPER_MOTOR_NEURON = 2
LOWER_MOTOR_NEURON = 3
FACIAL_ONSET = 4
OTHER = "Otro"

AT_DIAGNOSIS = "fenotipo_al_diagnostico"
AT_DEATH = "fenotipo_al_exitus"

# Maps each site-of-onset checkbox to the phenotypes that set it.
ONSET_CHECKBOXES = {
    "als_symp_bulbar___3": ("ELA Bulbar", "Parálisis bulbar progresiva"),
    "als_symp_spinal___6": ("Flail arm",),
    "als_symp_spinal___7": ("Flail leg",),
    "als_symp_spinal___8": (
        "ELA Espinal",
        "Monomiélica",
        "Hemipléjica (Mills)",
        "Pseudopolineurítica",
    ),
    "als_symp_resp___3": ("ELA Respiratoria",),
    "als_symp_other_old___1": (OTHER,),
}
# When the phenotype is null, these checkboxes are exported as unchecked and the others as blank.
_NON_NULLABLE_CHECKBOXES = ("als_symp_bulbar___3", "als_symp_spinal___8")


def phenotype_label(column: str) -> Column:
    """Build the code lookup key from a phenotype's label, or from its uppercased free text if the label is ``OTHER``."""
    free_text_key = label_lookup_key("phenotype_other", upper(f"{column}_otro"))
    return when(col(column) == OTHER, free_text_key).otherwise(
        label_lookup_key("phenotype", column)
    )


def with_phenotype_codes(
    histories_df: DataFrame, code_lists_df: DataFrame, *, final: bool = True
) -> DataFrame:
    """Add ``initial_code`` (phenotype at diagnosis) and, if ``final`` is true, ``final_code`` (phenotype at death)."""
    lookup_keys = {"initial_code": phenotype_label(AT_DIAGNOSIS)}
    if final:
        lookup_keys["final_code"] = phenotype_label(AT_DEATH)
    return with_codes(histories_df, code_lists_df, lookup_keys, spread_by=["pid"])


def onset_checkbox_columns() -> dict[str, Column]:
    label = col(AT_DIAGNOSIS)
    return {
        checkbox: encode_boolean(
            null_safe_isin(label, labels)
            if checkbox in _NON_NULLABLE_CHECKBOXES
            else label.isin(*labels)
        )
        for checkbox, labels in ONSET_CHECKBOXES.items()
    }
