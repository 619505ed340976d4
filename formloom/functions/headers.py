"""Normalize a manually entered header row into column names, using expressions over an array of cells."""

from __future__ import annotations

import unicodedata
from functools import cache
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat_ws,
    lit,
    regexp_replace,
    size,
    transform,
    translate,
    when,
)

# (pattern, replacement) pairs, applied in order after accent folding.
_SNAKE_CASE_STEPS = (
    (r"\p{M}", ""),
    ("%", " percent "),
    ("#", " number "),
    ("(?<=[a-z])(?=[A-Z])", " "),
    ("[^A-Za-z0-9]+", "_"),
    (r"\A_|_\z", ""),
    (r"\A(?![A-Za-z])", "x"),
)

# No code point after the Mathematical Operators block decomposes canonically into ASCII.
_END_OF_ACCENTED_ASCII = 0x2300


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Return the characters that decompose into an ASCII base plus combining marks, and their ASCII bases."""
    base_chars = {
        char: unicodedata.normalize("NFD", char)[0]
        for char in map(chr, range(0x80, _END_OF_ACCENTED_ASCII))
    }
    ascii_mapping = {char: base for char, base in base_chars.items() if base.isascii()}
    return "".join(ascii_mapping), "".join(ascii_mapping.values())


def snake_case(header: Column) -> Column:
    """Convert a header to ASCII snake_case starting with a letter, e.g. ``2ª Señal`` becomes ``x2_senal``."""
    name = translate(header, *_build_accent_translation())
    for pattern, replacement in _SNAKE_CASE_STEPS:
        name = regexp_replace(name, pattern, replacement)
    return translate(name, ascii_uppercase, ascii_lowercase)


def _count_occurrences(values: Column, value: Column) -> Column:
    return size(F.filter(values, lambda x: x == value))


def _disambiguate_headers(cells: Column) -> Column:
    """Append the 1-based column position to blank and duplicate headers."""

    def disambiguate(cell: Column, index: Column) -> Column:
        is_unique = (cell != "") & (_count_occurrences(cells, cell) == 1)
        return when(is_unique, cell).otherwise(
            concat_ws(" ", cell, (index + 1).cast("string"))
        )

    return transform(cells, disambiguate)


def _suffix_duplicates(names: Column) -> Column:
    def add_suffix(name: Column, index: Column) -> Column:
        occurrence = _count_occurrences(F.slice(names, 1, index + 1), name)
        return concat_ws("_", name, when(occurrence > 1, occurrence.cast("string")))

    return transform(names, add_suffix)


def clean_names(cells: Column | str) -> Column:
    """Normalize a header row into column names. A blank 15th header becomes ``x15``; a second ``tipo``, ``tipo_2``."""
    steps = (
        lambda row: transform(row, lambda cell: btrim(cell, lit(" \t\r\n"))),
        _disambiguate_headers,
        lambda row: transform(row, snake_case),
        _suffix_duplicates,
    )
    # Transforming a single-element array evaluates each step once, however often the next step references it.
    wrapped_row = array(cells)
    for step in steps:
        wrapped_row = transform(wrapped_row, step)
    return wrapped_row[0]
