"""Column expressions shared by the operators, and helpers for pass-through columns."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    inline,
    lit,
    regexp_replace,
    shiftrightunsigned,
    split,
    struct,
    xxhash64,
)

_FRACTION_BITS = 53


def text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def split_words() -> Column:
    """Split the text into non-empty words on ASCII whitespace. A single-character delimiter avoids a regex split."""
    return array_remove(split(regexp_replace(text(), r"[\x09-\x0D]", " "), " "), "")


def seeded_fraction(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(
        xxhash64(lit(seed), *columns), 64 - _FRACTION_BITS
    ) / float(1 << _FRACTION_BITS)


def with_columns_evaluated_once(rows: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns without letting Spark inline their expressions into every downstream filter and lambda."""
    return rows.withColumns(exprs).select(*rows.columns, inline(array(struct(*exprs))))


def isolate_input_columns(
    *input_cols: str,
) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Decorate an operator to prevent name collisions with pass-through columns of its first DataFrame.

    Columns other than ``input_cols`` get temporary names, which are restored afterwards. A pass-through column is
    dropped if a result column has the same name, ignoring case.
    """

    def decorator(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
            temp_names = [
                name if name in input_cols else f"_carried_{i}"
                for i, name in enumerate(rows.columns)
            ]
            original_names = dict(zip(temp_names, rows.columns))
            result = operator(rows.toDF(*temp_names), *args, **kwargs)
            added_cols = {
                name.lower() for name in result.columns if name not in original_names
            }
            output_cols = [
                name
                for name in result.columns
                if original_names.get(name, "").lower() not in added_cols
            ]
            return result.select(*output_cols).toDF(
                *(original_names.get(name, name) for name in output_cols)
            )

        return wrapper

    return decorator


def select_case_sensitive(rows: DataFrame, *input_cols: str) -> DataFrame:
    """Select columns by exact name, even if other column names differ from them only in case."""
    return rows.toDF(
        *(name if name in input_cols else "_unused" for name in rows.columns)
    ).select(*input_cols)
