"""Repeating forms for genetic tests and biobank samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from formloom.forms.fields import (
    COMPLETE,
    OTHER,
    SAMPLES_EVENT,
    UNKNOWN,
    UNVERIFIED,
    passthrough_fields,
)
from formloom.forms.repeating import (
    Form,
    Instrument,
    build_form_from_entries,
    build_form_from_history,
)
from formloom.functions.logic import encode_boolean, recode
from formloom.operators.codes import label_lookup_key, with_codes
from formloom.operators.rows import union_with_label
from formloom.plans.genetics import ALTERED
from formloom.plans.registry import Registry
from formloom.storage import materialize

# Form codes for test techniques, variant types, an expansion of unmeasured length and a pathogenic effect.
EXPANSION_PCR, SANGER_PANEL = 6, 1
POINT_VARIANT, REPEAT_VARIANT = 1, 2
UNCOUNTED_EXPANSION = 999
PATHOGENIC = 4

# Genes whose variants the study collects. Their order determines the instance numbering.
HGNC_IDS = {
    "c9": "HGNC:28337",
    "atxn2": "HGNC:10555",
    "sod1": "HGNC:11179",
    "tardbp": "HGNC:11571",
    "fus": "HGNC:4010",
    "unc13a": "HGNC:23150",
}
# Genes tested by each technique, mapped to their checkbox fields.
GENE_FIELDS_BY_TECHNIQUE = {
    EXPANSION_PCR: {
        "ar": "analy_gene_triplepcr___ar",
        "atxn2": "analy_gene_triplepcr___atxn2",
        "c9": "analy_gene_triplepcr___c9orf72",
    },
    SANGER_PANEL: {
        "sod1": "analy_gene_sanger___sod1",
        "tardbp": "analy_gene_sanger___tardbp",
        "fus": "analy_gene_sanger___fus",
        "unc13a": "analy_gene_sanger___unc13a",
    },
}


def genetic_study(registry: Registry) -> Form:
    """Build one row per patient and technique used, populating that technique's gene checkboxes."""
    flag_columns = [
        f"estudio_genetico_{gene}"
        for genes in GENE_FIELDS_BY_TECHNIQUE.values()
        for gene in genes
    ]

    def build_technique_entry(technique: int) -> Column:
        is_used = greatest(
            *(
                f"estudio_genetico_{gene}"
                for gene in GENE_FIELDS_BY_TECHNIQUE[technique]
            )
        )
        return when(is_used, struct(lit(technique).alias("technique"), *flag_columns))

    fields = {
        **passthrough_fields(analy_seq="technique"),
        **{
            checkbox: when(
                col("technique") == technique,
                encode_boolean(f"estudio_genetico_{gene}"),
            )
            for technique, genes in GENE_FIELDS_BY_TECHNIQUE.items()
            for gene, checkbox in genes.items()
        },
        "genetstudy_update": registry.settings.run_date,
        "genetic_study_complete": COMPLETE,
    }
    instrument = Instrument(SAMPLES_EVENT, "genetic_study")
    return build_form_from_history(
        registry,
        instrument,
        registry.histories_with_genes,
        [*map(build_technique_entry, GENE_FIELDS_BY_TECHNIQUE)],
        fields,
    )


def genetic_variations(registry: Registry) -> Form:
    """Build one row per patient and altered gene.

    Point variants are marked unverified because the notes do not identify the specific variant.
    """

    def build_variant_entry(gene: str) -> Column:
        entry = struct(
            lit(gene).alias("gene"),
            "numero_repeticiones_atxn2_a1",
            "numero_repeticiones_atxn2_a2",
        )
        return when(col(f"resultado_estudio_{gene}") == ALTERED, entry)

    gene = col("gene")
    is_c9 = gene == "c9"
    is_atxn2 = gene == "atxn2"
    is_expansion = gene.isin(*GENE_FIELDS_BY_TECHNIQUE[EXPANSION_PCR])
    fields = {
        "gen_gene": recode(gene, HGNC_IDS),
        "gen_alle1_var_typ_2": encode_boolean(
            is_expansion, REPEAT_VARIANT, POINT_VARIANT
        ),
        "gen_alle1_cnv_n": when(is_c9, UNCOUNTED_EXPANSION).when(
            is_atxn2, col("numero_repeticiones_atxn2_a1")
        ),
        "gen_alle1_fx": when(is_c9, PATHOGENIC),
        "clin_criteria": encode_boolean(is_expansion, 1, UNKNOWN),
        "genetic_variations_complete": encode_boolean(
            is_expansion, COMPLETE, UNVERIFIED
        ),
        "gen_alle2_cnv_n": when(is_atxn2, col("numero_repeticiones_atxn2_a2")),
        "genetanaly_update": registry.settings.run_date,
    }
    instrument = Instrument(SAMPLES_EVENT, "genetic_variations")
    return build_form_from_history(
        registry,
        instrument,
        registry.histories_with_genes,
        [*map(build_variant_entry, HGNC_IDS)],
        fields,
    )


def build_coded_samples(registry: Registry) -> DataFrame:
    """Union the sample lists and logs into a common schema, keyed by ``source`` and ``row_id``."""
    listed_df = registry.listed_samples.select(
        "row_id",
        "nhc",
        coalesce("fecha_muestra", "fecha_donacion_recepcion", "fecha_de_entrada").alias(
            "collected"
        ),
        label_lookup_key("list_sample", "tipo_muestra").alias("material"),
        col("codigo_muestra").alias("code"),
    )
    logged_df = registry.logged_samples.select(
        "row_id",
        "nhc_dni",
        "data_obtencio",
        label_lookup_key("log_sample", "tipus_de_mostra"),
        "codi_mostra",
    )
    combined_df = union_with_label(
        {"list": listed_df, "log": logged_df.toDF(*listed_df.columns)}, "source"
    )
    coded_df = with_codes(
        combined_df,
        registry.code_lists,
        {"sample_type": col("material")},
        spread_by=["row_id"],
    )
    return coded_df.fillna({"sample_type": OTHER}).drop("material")


def samples(registry: Registry) -> Form:
    settings = registry.settings
    fields = {
        **passthrough_fields(
            sample_collection_date="collected",
            sample_type="sample_type",
            biobank_code="code",
        ),
        "sample_storage": 1,
        "biobank_name": settings.biobank_name,
        "biobank_link": settings.biobank_link,
        "spl_update": settings.run_date,
        "samples_complete": COMPLETE,
    }
    entries_df = materialize(build_coded_samples(registry), "coded-samples")
    order_by = ("collected", "sample_type", "code", "source", "row_id")
    return build_form_from_entries(
        registry,
        Instrument(SAMPLES_EVENT, "samples"),
        entries_df,
        "nhc",
        order_by,
        fields,
    )
