"""Reference SQL definitions of the queries, in DuckDB's dialect.

Most jobs have an adjacent ``sql`` folder that defines each expected result as one unoptimized statement.
The jobs never run these; tests compare their results with the jobs' output. A definition may select from
others by name, and may cast raw strings with the ``as_number``, ``as_whole_number`` and ``as_time`` macros.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

_IS_NUMBER = (
    r"regexp_full_match(@, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
)
_IS_TIME = (
    r"regexp_full_match(@, ' *[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?)? *') AND trim(@) NOT LIKE '0000%'"
)
_DOUBLE = "TRY_CAST(trim(@) AS DOUBLE)"
_CAST_MACROS = {
    "as_number": f"CASE WHEN {_IS_NUMBER} AND isfinite({_DOUBLE}) THEN {_DOUBLE} END",
    "as_whole_number": f"CASE WHEN {_IS_NUMBER} THEN TRY_CAST(round({_DOUBLE}) AS INTEGER) END",
    "as_time": f"CASE WHEN {_IS_TIME} THEN TRY_CAST(trim(@) AS TIMESTAMP) END",
}


def read_definitions(folder: Path = Path(__file__).parent) -> dict[str, str]:
    """Recursively read the SQL files under a folder, keyed by file stem."""
    return {file.stem: file.read_text() for file in sorted(folder.rglob("*.sql"))}


def definition(name: str, definitions: Mapping[str, str] | None = None) -> str:
    """Build a self-contained statement for a definition, with dependencies as CTEs and macros expanded."""
    sql_by_name = read_definitions() if definitions is None else definitions
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[cte_name]):
            if dependency in sql_by_name and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql_by_name[cte_name]})"

    add_cte(name)
    statement = "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
    macro_pattern = rf"\b({'|'.join(_CAST_MACROS)})\(([\w.]+)\)"
    return re.sub(
        macro_pattern,
        lambda match: _CAST_MACROS[match[1]].replace("@", match[2]),
        statement,
    )
