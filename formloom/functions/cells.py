"""Lenient parsers for manually entered cells. Unparseable text becomes null instead of raising an error.

Call a parser with a column name to get the typed column, e.g. ``DATE("fecha_exitus")``.
Parsers are built as Spark SQL strings because a table needs dozens of them, and building each
expression tree from Python takes longer than evaluating it on a clinic-sized dataset. Every cast
is guarded by a pattern check, because Spark's casts accept values we reject (``NaN``, ``1d``) and
incur the cost of an exception for each invalid cell.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_NUMBER_PATTERN = rf"\A{_WHITESPACE_PATTERN}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{_WHITESPACE_PATTERN}\z"
_FULL_YEAR_PATTERN = "[1-9][0-9]{3}"
_DAY_FIRST_PATTERN = rf"\A{_WHITESPACE_PATTERN}([0-9][0-9]?)[-/. ]([0-9][0-9]?)[-/. ]({_FULL_YEAR_PATTERN}|[0-9][0-9]){_WHITESPACE_PATTERN}\z"
_TIMESTAMP_PATTERN = rf"\A{_WHITESPACE_PATTERN}{_FULL_YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9] [0-9][0-9]:[0-9][0-9]:[0-9][0-9]{_WHITESPACE_PATTERN}\z"

# Two-digit years below the pivot map to the 2000s. Spreadsheet serial dates count days from the epoch.
_TWO_DIGIT_YEAR_PIVOT = 69
_SHEET_EPOCH = "1899-12-30"
_SHEET_DAYS_LIMIT = 100_000

_MAX_WHOLE_NUMBER = 10**15 - 1


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class CellParser:
    """Parser for a text column. Both fields map a cell's SQL expression to the SQL for its parsed value.

    ``readable`` parses without plausibility checks; ``plausible``, if set, also nulls out implausible values.
    """

    readable: Callable[[str], str]
    plausible: Callable[[str], str] | None = None

    def __call__(self, column: str) -> Column:
        return expr((self.plausible or self.readable)(quoted(column)))

    def unchecked(self, column: str) -> Column:
        return expr(self.readable(quoted(column)))


def _parse_text(cell: str) -> str:
    return rf"nullif(btrim({cell}, ' \t\r\n'), '')"


def _parse_numeric(cell: str, sql_type: str = "DOUBLE") -> str:
    # Fast path: most scores are a single digit and can skip the regex.
    return (
        f"CASE WHEN octet_length({cell}) = 1 AND contains('0123456789', {cell}) THEN try_cast({cell} AS {sql_type})"
        f" WHEN {cell} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast(try_cast({cell} AS DOUBLE) AS {sql_type}) END"
    )


def _make_range_parser(
    min_value: float, max_value: float, sql_type: str, or_times: float | None = None
) -> Callable[[str], str]:
    def parse(cell: str) -> str:
        # Subexpression elimination evaluates the repeated value once, in its own generated method. BETWEEN
        # would inline it, making the generated method for a wide table too large for the JVM to compile.
        value = _parse_numeric(cell, sql_type)
        branches = (
            f"WHEN {value} >= {min_value} AND {value} <= {max_value} THEN {value}"
        )
        if or_times:
            branches += f" WHEN {value} >= {min_value * or_times} AND {value} <= {max_value * or_times} THEN {value} / {or_times}"
        return f"CASE {branches} END"

    return parse


def _parse_finite(cell: str) -> str:
    # Multiplying by zero turns infinity into NaN, which nanvl then replaces with null.
    return f"nanvl({_parse_numeric(cell)} * 0D + {_parse_numeric(cell)}, NULL)"


def _parse_date(cell: str) -> str:
    # One regex pass reorders dates to year-first and turns other text into "--". The first hyphen gives the year's length.
    year_first = f"regexp_replace({cell}, r'(?s){_DAY_FIRST_PATTERN}|.+', '$3-$2-$1')"
    inferred_century = f"IF({year_first} < '{_TWO_DIGIT_YEAR_PIVOT}', '20', '19')"
    century_prefix = f"CASE instr({year_first}, '-') WHEN 5 THEN '' WHEN 3 THEN {inferred_century} END"
    return f"try_cast(concat({century_prefix}, {year_first}) AS DATE)"


def _parse_sheet_date(cell: str) -> str:
    serial = _make_range_parser(1, _SHEET_DAYS_LIMIT - 1, "INT")(cell)
    return f"coalesce(date_add(DATE '{_SHEET_EPOCH}', {serial}), {_parse_date(cell)})"


def _parse_timestamp(cell: str) -> str:
    return f"CASE WHEN {cell} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({cell} AS TIMESTAMP_NTZ) END"


def _parse_time_of_day(cell: str) -> str:
    fraction = _parse_numeric(cell)
    seconds = f"CASE WHEN {fraction} >= 0 AND {fraction} < 1 THEN int(rint({fraction} * 86400)) END"
    return f"{seconds} * INTERVAL '1' SECOND"


TEXT = CellParser(_parse_text)
"""Text trimmed of spaces, tabs and line breaks; null if the result is empty."""

NUMBER = CellParser(_parse_finite)
"""A finite number with an optional exponent. The decimal separator must be a point, not a comma."""

WHOLE_NUMBER = CellParser(
    _make_range_parser(-_MAX_WHOLE_NUMBER, _MAX_WHOLE_NUMBER, "BIGINT")
)
"""A number truncated toward zero, limited to 15 digits so a double represents it exactly. Use for identifiers."""

INTEGER = CellParser(_make_range_parser(-(2**31), 2**31 - 1, "INT"))
"""A number truncated toward zero to a 32-bit integer. Use for scores and measurements."""

DATE = CellParser(_parse_date)
"""A date in day-month-year order, separated by hyphens, slashes, dots or spaces."""

SHEET_DATE = CellParser(_parse_sheet_date)
"""A spreadsheet serial date, falling back to a day-first date."""

TIMESTAMP = CellParser(_parse_timestamp)
"""A timestamp in exactly the format ``yyyy-MM-dd HH:mm:ss``, without a time zone."""

TIME_OF_DAY = CellParser(_parse_time_of_day)
"""A spreadsheet time (fraction of a day), parsed as an interval of whole seconds since midnight."""

YES_NO = CellParser(
    lambda cell: f"CASE {cell} WHEN 'Sí' THEN true WHEN 'No' THEN false END"
)
"""A boolean parsed from exactly ``Sí`` or ``No``."""

IS_BLANK = CellParser(lambda cell: f"{_parse_text(cell)} IS NULL")
"""Whether the cell is null, empty or whitespace-only; never null."""


def integer_between(min_value: int, max_value: int) -> CellParser:
    """Return an ``INTEGER`` parser that nulls out values outside the inclusive bounds."""
    return CellParser(INTEGER.readable, _make_range_parser(min_value, max_value, "INT"))


def number_between(
    min_value: float, max_value: float, *, or_times: float | None = None
) -> CellParser:
    """Return a ``NUMBER`` parser that nulls out values outside the inclusive bounds.

    If ``or_times`` is set, values too large by that factor (a missing decimal point) are scaled back into range.
    """
    return CellParser(
        NUMBER.readable, _make_range_parser(min_value, max_value, "DOUBLE", or_times)
    )


def parse_cells(
    df: DataFrame, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Replace each text column in ``parsers`` with its parsed value, preserving column order."""
    return df.withColumns(
        {column: parser(column) for column, parser in parsers.items()}
    )
