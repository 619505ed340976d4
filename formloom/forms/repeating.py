"""Shared logic for repeating forms: number each record's entries and add the event and instrument columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from formloom.forms.fields import (
    Fields,
    select_fields,
    restore_constant_fields,
    get_non_constant_fields,
)
from formloom.functions.selectors import ends_with, matches
from formloom.operators.joins import lookup_join
from formloom.operators.ordered import scan_in_order
from formloom.operators.rows import union_by_name
from formloom.plans.registry import Registry
from formloom.storage import materialize, materialize_with_metric

_SOURCE_IDS = matches("^source$") | ends_with("row_id")


@dataclass(frozen=True)
class Form:
    """A form's output rows, plus any ``disputed`` entries whose key matches multiple records.

    Disputed entries include the join key, the source row id, the number of matching records (``claims``),
    and the first and last matching record ids.
    """

    rows: DataFrame
    disputed: DataFrame | None = None


@dataclass(frozen=True)
class Instrument:
    """The target event and instrument for a form's rows in the data capture system."""

    event: str
    name: str

    def fields(self, form_fields: Fields) -> Fields:
        repeat_instance = expr("int(repeat_instance)")
        return {
            "event_name": self.event,
            "repeat_instrument": self.name,
            "repeat_instance": repeat_instance,
            **form_fields,
        }


def build_form_from_entries(
    registry: Registry,
    instrument: Instrument,
    entries_df: DataFrame,
    join_key: str,
    order_by: Sequence[str],
    fields: Fields,
    condition: Column | None = None,
    facts: DataFrame | None = None,
) -> Form:
    """Build a form with one row per entry that meets ``condition`` and whose ``join_key`` matches exactly one record.

    Entries that match multiple records are quarantined and reported, or fail the run in strict mode,
    because exporting them under every match would double-count measurements. The remaining keys map
    one-to-one to records, so entries can be numbered per key. ``order_by`` must be unique.

    ``facts`` must also contain the key and ordering columns. Its other columns are forward-filled onto
    each entry from the latest preceding fact (an as-of join), in the same pass that numbers the entries.
    """
    row_filter = (
        isnotnull(join_key) if condition is None else isnotnull(join_key) & condition
    )
    fill_cols = []
    is_entry = None
    source_id_cols = _SOURCE_IDS(entries_df.select(*order_by))
    if facts is not None:
        fill_cols = facts.drop(join_key, *order_by).columns
        is_entry = isnull("_is_fact")
        entries_df = union_by_name(
            [entries_df, facts.withColumn("_is_fact", lit(True))]
        )
        row_filter = row_filter | ~is_entry
    matched_df = scan_in_order(
        entries_df,
        order_by,
        [join_key],
        number_into="repeat_instance",
        number_where=is_entry,
        fill=fill_cols,
        where=row_filter,
        inner_join=registry.claims(join_key),
    )

    fields = instrument.fields(fields)
    lineage_cols = (join_key, *source_id_cols, "claims", "last_claimant")
    # Only disputed entries need lineage, so null out these columns for all other rows before materializing.
    lineage_df = matched_df.withColumns(
        {name: when(col("claims") > 1, col(name)) for name in lineage_cols}
    )
    projected_df = select_fields(
        lineage_df, get_non_constant_fields(fields), keep=(*lineage_cols, "record_id")
    )
    materialized_df, disputed_count = materialize_with_metric(
        projected_df, instrument.name, count("claims")
    )
    registry.settings.check(
        disputed_count, f"entries of {instrument.name} belong to several study records"
    )
    valid_df = select_fields(
        materialized_df.filter(isnull("claims")), restore_constant_fields(fields)
    )
    if not disputed_count:
        return Form(valid_df)
    disputed_df = select_fields(
        materialized_df.filter(isnotnull("claims")),
        restore_constant_fields(fields),
        keep=(*lineage_cols, "record_id"),
    )
    return Form(valid_df, disputed_df.withColumnRenamed("record_id", "first_claimant"))


def build_form_from_history(
    registry: Registry,
    instrument: Instrument,
    histories_df: DataFrame,
    candidates: Sequence[Column],
    fields: Fields,
) -> Form:
    """Build a form with a few rows per record from each patient's clinical history, excluding withheld records.

    Each of the ``candidates`` is a struct column, or null if that entry does not apply. Non-null candidates
    are numbered in the given order within each history row, so no window function is needed.
    """
    exploded_df = histories_df.select(
        "pid", posexplode(array_compact(array(*candidates))).alias("place", "entry")
    )
    entries_df = exploded_df.selectExpr(
        "pid", "place + 1 AS repeat_instance", "entry.*"
    )
    exportable_df = registry.records.select("record_id", "pid").join(
        registry.withheld, "record_id", "anti"
    )
    joined_df = lookup_join(
        exportable_df, entries_df, ["pid"], "inner", spread_by=["record_id"]
    )
    fields = instrument.fields(fields)
    return Form(
        select_fields(
            materialize(
                select_fields(joined_df, get_non_constant_fields(fields)),
                instrument.name,
            ),
            restore_constant_fields(fields),
        )
    )
