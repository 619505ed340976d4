"""As-of joins: match each row with the other table's closest row in time, without generating candidate pairs.

Both tables are unioned into one timeline per key, and the right side's values are forward-filled onto
the left side's rows. The cost is one sort, however many rows a key has on either side.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    bitwise_not,
    col,
    datediff,
    desc,
    expr,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    struct,
    timestamp_diff,
    try_subtract,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from formloom.functions.logic import all_not_null
from formloom.operators.fan_out import fan_out_join
from formloom.operators.joins import sized_up
from formloom.operators.ordered import forward_fill
from formloom.operators.rows import drop_incomplete_rows, union_by_name
from formloom.storage import materialize


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    left_id: str,
    right_id: str,
    direction: Literal["backward", "forward"] = "backward",
    ties: Literal["first", "all"] = "first",
    inclusive: bool = True,
    tolerance: int | timedelta | None = None,
    null_times: Literal["never", "match"] = "never",
) -> DataFrame:
    """Left-join each row to the right row with the same key that is closest in time.

    ``backward`` searches at or before ``left_time``, ``forward`` at or after it. When right rows tie on
    time, ``first`` picks the one with the lowest ``right_id``, an integer; ``all`` returns one output row
    for each. The ids distinguish rows with the same key and time, so that they can be split across tasks.
    Only the ``by`` columns may appear on both sides.

    If ``inclusive`` is false, right rows with exactly the same time are skipped. Rows further away than ``tolerance``
    don't match; an integer tolerance means days for dates, and timestamps need a ``timedelta``. Null keys never match.
    Neither do null times, unless ``null_times`` is ``match``, in which case a null time matches only another null time.
    """
    if (
        direction not in ("backward", "forward")
        or ties not in ("first", "all")
        or null_times not in ("never", "match")
    ):
        raise ValueError(
            f"unknown direction {direction!r}, tie rule {ties!r} or rule for null times {null_times!r}"
        )
    if left.schema[left_time].dataType != right.schema[right_time].dataType:
        raise TypeError(f"{left_time} and {right_time} must have one type")

    def to_sort_key(
        df: DataFrame, time_col: str, value_col: str | None = None
    ) -> Column:
        ticks = _to_ticks(df.schema[time_col].dataType, value_col or time_col)
        return ticks if direction == "backward" else bitwise_not(ticks)

    match_null_times = null_times == "match"
    right_columns = [name for name in right.columns if name not in by]
    right = right.withColumn(
        "_match", struct(*(right_columns if ties == "first" else [right_time]))
    )
    if ties == "all":
        right = sized_up(
            drop_incomplete_rows(
                right, *by, "_match" if match_null_times else right_time
            )
        )
    # At equal times, eligible right rows sort before the left rows, with the preferred right row last among them.
    left_sort_keys = {
        "_clock": to_sort_key(left, left_time),
        "_later": lit(inclusive),
        "_tie": xxhash64(left_id),
    }
    timeline = union_by_name(
        [
            left.withColumns(left_sort_keys),
            right.select(
                *by,
                to_sort_key(right, right_time).alias("_clock"),
                lit(not inclusive).alias("_later"),
                bitwise_not(right_id).alias("_tie"),
                "_match",
            ),
        ]
    )

    # Null times sort last, so a left row with a null time is filled from a null-time right row if its key has one.
    match_sort_key = to_sort_key(right, right_time, f"_match.{right_time}")
    is_valid_match = isnotnull("_clock")
    if tolerance is not None:
        is_valid_match = try_subtract("_clock", match_sort_key) <= _tolerance_to_ticks(
            left.schema[left_time].dataType, tolerance
        )
    if match_null_times:
        is_valid_match |= isnull("_clock") & isnull(match_sort_key)
    matched_df = (
        forward_fill(timeline, ["_match"], ["_clock", "_later", "_tie"], by)
        .filter(col("_later") == inclusive)
        .withColumn(
            "_match",
            when(all_not_null([*by, "_match"]) & is_valid_match, col("_match")),
        )
    )
    if ties == "first":
        return matched_df.select(*left.columns, "_match.*")
    # Wrapping the time in a struct makes the join null-safe, while unmatched rows (a null struct) still join nothing.
    closest_df = materialize(
        matched_df.select(*left.columns, "_match"), "closest-times"
    )
    return fan_out_join(closest_df, right, [*by, "_match"]).select(
        *left.columns, *right_columns
    )


def _tolerance_to_ticks(data_type: DataType, tolerance: int | timedelta) -> int:
    if isinstance(tolerance, timedelta) and not isinstance(data_type, IntegralType):
        tolerance //= (
            timedelta(days=1)
            if isinstance(data_type, DateType)
            else timedelta(microseconds=1)
        )
    elif isinstance(tolerance, timedelta) or not isinstance(
        data_type, (DateType, IntegralType)
    ):
        raise TypeError(
            f"a tolerance of {tolerance!r} doesn't suit times of type {data_type.simpleString()}"
        )
    if tolerance < 0:
        raise ValueError("a tolerance can't be negative")
    return tolerance


def _to_ticks(data_type: DataType, time_col: str) -> Column:
    """Convert a time column to a bigint, so that its sort order can be reversed."""
    if isinstance(data_type, DateType):
        return unix_date(time_col).cast("bigint")
    if isinstance(data_type, TimestampType):
        return unix_micros(time_col)
    if isinstance(data_type, TimestampNTZType):
        return timestamp_diff(
            "MICROSECOND", expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), col(time_col)
        )
    if isinstance(data_type, IntegralType):
        return col(time_col).cast("bigint")
    raise TypeError(
        f"{time_col} must be a date, a timestamp or an integer, not {data_type.simpleString()}"
    )


def nearest_day_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_day: str,
    right_day: str,
    *,
    max_days: int,
) -> DataFrame:
    """Left-join each row to the nearest right row with the same key within ``max_days``, preferring the earlier on a tie.

    Each side must already have at most one row per key and day. That bounds a key's rows by the number
    of days, however skewed the source is, so a plain window is enough.
    """
    right_columns = [name for name in right.columns if name not in by]
    candidates_df = right.filter(all_not_null([*by, right_day]))
    timeline = union_by_name(
        [
            left.withColumns({"_day": col(left_day), "_asks": lit(True)}),
            candidates_df.select(
                *by,
                col(right_day).alias("_day"),
                lit(False).alias("_asks"),
                struct(*right_columns).alias("_offer"),
            ),
        ]
    )

    def last_candidate(day_order: Column) -> Column:
        window = (
            Window.partitionBy(*by)
            .orderBy(day_order, "_asks")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return last("_offer", ignorenulls=True).over(window)

    days_before = datediff("_day", col("_before")[right_day])
    days_after = datediff(col("_after")[right_day], "_day")
    min_distance = least(days_before, days_after)
    match = when(
        min_distance <= max_days,
        when(days_before == min_distance, col("_before")).otherwise(col("_after")),
    )
    return (
        timeline.withColumns(
            {
                "_before": last_candidate(asc("_day")),
                "_after": last_candidate(desc("_day")),
            }
        )
        .filter("_asks")
        .withColumn("_match", match)
        .select(*left.columns, "_match.*")
    )
