"""Data quality reports on individual cell values and labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    explode,
    inline,
    isnotnull,
    lit,
)

from formloom.functions.cells import INTEGER, TEXT, CellParser
from formloom.functions.logic import total
from formloom.operators.codes import label_lookup_key
from formloom.operators.rows import filter_without_pushdown, union_by_name
from formloom.plans import clinic, phenotypes
from formloom.plans.registry import Registry


def profile_distinct_values(
    dfs: Iterable[DataFrame], parsers: Mapping[str, CellParser]
) -> DataFrame:
    """Return each distinct non-null string across all columns, with its frequency and the output of each parser."""
    cells_df = union_by_name(
        df.select(explode(array(*df.columns)).alias("raw_text")) for df in dfs
    )
    counts_df = (
        cells_df.filter(isnotnull("raw_text"))
        .groupBy("raw_text")
        .agg(count("*").alias("cell_count"))
    )
    return counts_df.withColumns(
        {name: parser("raw_text") for name, parser in parsers.items()}
    )


def count_cells_by_validity(
    raw_df: DataFrame, parsers: Mapping[str, CellParser]
) -> DataFrame:
    """Count the missing, unparseable, out-of-range and valid cells in each column that has a parser.

    Each parsing stage accepts a subset of the previous one, so a single pass counts the cells that pass each stage.
    """

    def count_by_stage(column: str, parser: CellParser) -> Column:
        return array(
            *map(count, ("*", TEXT(column), parser.unchecked(column), parser(column)))
        )

    map_args = (
        item
        for column, parser in parsers.items()
        for item in (lit(column), count_by_stage(column, parser))
    )
    counts_df = raw_df.agg(create_map(*map_args).alias("counts")).selectExpr(
        "explode(counts) AS (source_column, n)"
    )
    return counts_df.selectExpr(
        "source_column",
        "n[0] - n[1] AS missing_count",
        "n[1] - n[2] AS unreadable_count",
        "n[2] - n[3] AS out_of_range_count",
        "n[3] AS valid_count",
    )


def find_mismatched_totals(raw_scale_df: DataFrame) -> DataFrame:
    """Return complete scale entries whose reported total differs from the item sum. The export uses the item sum."""
    visits_df = clinic.scale_visits(
        raw_scale_df.withColumn("reported_total", INTEGER("total"))
    )
    totals_df = visits_df.withColumn("item_total", total(clinic.SCALE_DOMAINS))
    mismatched_df = filter_without_pushdown(
        totals_df, col("reported_total") != col("item_total")
    )
    return mismatched_df.select(
        "row_id", "pid", "fecha_visita", "reported_total", "item_total"
    )


def find_unmapped_labels(registry: Registry) -> DataFrame:
    """Return the non-empty labels missing from their code list, with the cell count for each."""
    lookup_keys_by_table = (
        (
            registry.patients,
            label_lookup_key("sex", "sexo"),
            label_lookup_key("education", "estudios"),
            label_lookup_key("employment", "situacion_laboral_actual"),
        ),
        (
            registry.histories,
            label_lookup_key("smoking", "fumador"),
            phenotypes.phenotype_label(phenotypes.AT_DIAGNOSIS),
            phenotypes.phenotype_label(phenotypes.AT_DEATH),
        ),
        (registry.listed_samples, label_lookup_key("list_sample", "tipo_muestra")),
        (registry.logged_samples, label_lookup_key("log_sample", "tipus_de_mostra")),
    )
    labels_df = union_by_name(
        df.select(inline(array(*lookup_keys)))
        for df, *lookup_keys in lookup_keys_by_table
    )
    counts_df = (
        labels_df.filter("label_text != ''")
        .groupBy("list_name", "label_text")
        .agg(count("*").alias("cell_count"))
    )
    return counts_df.join(registry.code_lists, ["list_name", "label_text"], "anti")
