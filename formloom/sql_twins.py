"""Reference implementations of the queries in DuckDB SQL, used as an independent check on the Spark code.

Each statement is stored in a ``sql`` folder next to the query's code and is named after what it computes. A statement
can select from another by name, and can parse cells with macros such as ``@date(column)``.
``build_statement`` resolves both into a single query over the landed tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

_MACROS = {
    "text": "nullif(trim(?, ' ' || chr(9) || chr(10) || chr(13)), '')",
    "number": (
        "(CASE WHEN regexp_full_match(@text(?), '[+-]{0,1}([0-9]+[.]{0,1}[0-9]*|[.][0-9]+)([eE][+-]{0,1}[0-9]+){0,1}')"
        " AND isfinite(try_cast(@text(?) AS DOUBLE)) THEN try_cast(@text(?) AS DOUBLE) END)"
    ),
    "whole": "(CASE WHEN abs(@number(?)) < 1e15 THEN try_cast(trunc(try_cast(@text(?) AS DOUBLE)) AS BIGINT) END)",
    "integer": "try_cast(trunc(@number(?)) AS INTEGER)",
    "date": (
        "CAST(CASE WHEN regexp_full_match(@text(?), '([0-9]{1,2}[-/. ]){2}[1-9][0-9]{3}')"
        " THEN try_strptime(translate(@text(?), '/. ', '---'), '%d-%m-%Y')"
        " WHEN regexp_full_match(@text(?), '([0-9]{1,2}[-/. ]){2}[0-9]{2}')"
        " THEN try_strptime(translate(@text(?), '/. ', '---'), '%d-%m-%y') END AS DATE)"
    ),
    "sheet_date": (
        "(CASE WHEN @integer(?) BETWEEN 1 AND 99999 THEN DATE '1899-12-30' + @integer(?) ELSE @date(?) END)"
    ),
    "timestamp": (
        "(CASE WHEN regexp_full_match(@text(?), '[1-9][0-9]{3}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}')"
        " THEN try_strptime(@text(?), '%Y-%m-%d %H:%M:%S') END)"
    ),
    "yes_no": "(CASE ? WHEN 'Sí' THEN true WHEN 'No' THEN false END)",
}
_MACRO_CALL = re.compile(rf"@({'|'.join(_MACROS)})\(([\w.]+)\)")
_TABLE_REFERENCE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def _find_sql_files(extra_folders: Iterable[Path]) -> dict[str, Path]:
    folders = [*Path(__file__).parent.glob("*/sql"), *extra_folders]
    return {file.stem: file for folder in folders for file in folder.glob("*.sql")}


def build_statement(name: str, extra_folders: Iterable[Path] = ()) -> str:
    """Build the SQL for statement ``name``, expanding macros and including its dependencies as CTEs."""
    sql_files = _find_sql_files(extra_folders)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = sql_files[cte_name].read_text(encoding="utf-8")
        for dependency in _TABLE_REFERENCE.findall(body):
            if dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        while _MACRO_CALL.search(body):
            body = _MACRO_CALL.sub(
                lambda match: _MACROS[match[1]].replace("?", match[2]), body
            )
        ctes[cte_name] = body

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
