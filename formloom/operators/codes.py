"""Map labels to codes using a lookup table with columns ``list_name``, ``label_text`` and ``code_value``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, named_struct, struct

from formloom.functions.logic import as_column
from formloom.operators.joins import lookup_join


def label_lookup_key(list_name: str, label: Column | str) -> Column:
    """Build the struct join key for a label in the given code list. Use ``when`` to choose between keys per row."""
    return named_struct(
        lit("list_name"), lit(list_name), lit("label_text"), as_column(label)
    )


def with_codes(
    df: DataFrame,
    code_lists: DataFrame,
    labels: Mapping[str, Column],
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add a code column for each ``label_lookup_key`` in ``labels``. The code is null if the label is null or not found.

    Every lookup joins the same unfiltered table, so Spark sends it to the executors only once.
    """
    codes_df = code_lists.select(
        struct("list_name", "label_text").alias("_label"), "code_value"
    )
    for output_col, lookup_key in labels.items():
        lookup_df = codes_df.withColumnRenamed("code_value", output_col)
        df = lookup_join(
            df.withColumn("_label", lookup_key),
            lookup_df,
            ["_label"],
            spread_by=spread_by,
        ).drop("_label")
    return df
