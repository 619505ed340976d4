"""Parse, format and sort study record ids of the form ``<site>-<number>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, lit

from formloom.functions.cells import quoted

_RECORD_ID_PATTERN = r"\A[0-9]{1,18}-[0-9]{1,18}\z"


def _extract_id_part(column: str, part_index: int) -> Column:
    quoted_col = quoted(column)
    return expr(
        f"CASE WHEN {quoted_col} RLIKE r'{_RECORD_ID_PATTERN}' THEN bigint(substring_index({quoted_col}, '-', {part_index})) END"
    )


def extract_site(column: str = "record_id") -> Column:
    """Extract the site from a record id; null if the id is malformed."""
    return _extract_id_part(column, 1)


def extract_record_number(column: str = "record_id") -> Column:
    """Extract the sequence number from a record id; null if the id is malformed."""
    return _extract_id_part(column, -1)


def record_id(site: int, number: Column) -> Column:
    return concat(lit(f"{site}-"), number.cast("string"))


def natural_sort_keys(column: str = "record_id") -> list[Column]:
    """Return sort keys that order ``730-9`` before ``730-10``. With nulls-last ordering, malformed ids sort last."""
    return [extract_site(column), extract_record_number(column), col(column)]
