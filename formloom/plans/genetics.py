"""Extract gene tests and results from free-text notes such as ``ATXN2 22/31 @ FUS NORMAL``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnull, lit, nullif, regexp_extract

from formloom.functions.logic import encode_boolean

ALTERED, NORMAL = "Alterado", "Normal"

# Regex for each gene name in the notes. AR needs word boundaries, or it would also match TARDBP.
GENE_PATTERNS = {
    "atxn2": "ATA?XN2",
    "ar": r"KENNEDY|(?<!\w)AR(?!\w)",
    "tardbp": "TARDBP",
    "fus": "FUS",
    "unc13a": "UNCA?13A",
}
SEQUENCED_GENES = ("tardbp", "fus", "unc13a")

# Keywords for a variant, the keyword for an intermediate expansion, and the maximum normal repeat count.
VARIANT_WORDS = (
    "ALTERAT",
    "ALTERADO",
    "HOMOCIGOTO",
    "PATOGENIC",
    "POSITIU",
    "POSITIVO",
)
INTERMEDIATE_WORD = "INTERMEDI"
MAX_NORMAL_REPEATS = 26

NOTES_COLUMN = "estudio_genetico_otro"
_REPEAT_PAIR_PATTERN = "(?<![0-9])([0-9]++) *+/ *+([0-9]++)"
_REPEAT_COUNT_COLUMNS = ("numero_repeticiones_atxn2_a1", "numero_repeticiones_atxn2_a2")

RESULT_COLUMNS = tuple(
    f"resultado_estudio_{gene}" for gene in ("atxn2", *SEQUENCED_GENES)
)
GENE_COLUMNS = (
    *(f"estudio_genetico_{gene}" for gene in GENE_PATTERNS),
    *_REPEAT_COUNT_COLUMNS,
    *RESULT_COLUMNS,
)


def _extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    return nullif(regexp_extract(text, pattern, group), lit(""))


def _extract_gene_finding(gene: str, gap: str = " ") -> Column:
    """Extract the text that follows the gene name in the notes, up to the next ``@``."""
    return _extract_or_null(NOTES_COLUMN, f"{GENE_PATTERNS[gene]}{gap}([^@]+)")


def with_gene_results(histories_df: DataFrame) -> DataFrame:
    """Add ``GENE_COLUMNS``. A gene mentioned without a finding is marked as tested, with a null result."""
    tested_flags = {
        f"estudio_genetico_{gene}": col(NOTES_COLUMN).rlike(pattern)
        for gene, pattern in GENE_PATTERNS.items()
    }
    repeat_counts = {
        name: _extract_or_null("_atxn2", _REPEAT_PAIR_PATTERN, group).try_cast("int")
        for group, name in enumerate(_REPEAT_COUNT_COLUMNS, 1)
    }
    exceeds_max_repeats = greatest(*_REPEAT_COUNT_COLUMNS, lit(0)) > MAX_NORMAL_REPEATS
    is_count_missing = isnull(_REPEAT_COUNT_COLUMNS[0]) | isnull(
        _REPEAT_COUNT_COLUMNS[1]
    )
    altered_flags = {
        "atxn2": exceeds_max_repeats
        | (is_count_missing & col("_atxn2").contains(INTERMEDIATE_WORD))
    }
    altered_flags |= {
        gene: _extract_gene_finding(gene).rlike("|".join(VARIANT_WORDS))
        for gene in SEQUENCED_GENES
    }
    results = {
        f"resultado_estudio_{gene}": encode_boolean(is_altered, ALTERED, NORMAL)
        for gene, is_altered in altered_flags.items()
    }
    return (
        histories_df.withColumn("_atxn2", _extract_gene_finding("atxn2", gap=" *"))
        .withColumns(tested_flags | repeat_counts)
        .withColumns(results)
        .drop("_atxn2")
    )
