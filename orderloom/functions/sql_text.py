"""Build Spark SQL expressions as strings.

Every ``Column`` operator costs several Py4J round trips to the JVM. Expressions that are repeated for
each column of a table, such as parsers and checks, are therefore passed to Spark as strings in one call.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float) -> str:
    """Format a string or number as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"double('{value}')" if isinstance(value, float) else str(value)


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Convert an alias-to-expression mapping into arguments for ``selectExpr``."""
    return [f"{sql} AS {quoted(name)}" for name, sql in expressions.items()]


def inline_records(records: Iterable[Mapping[str, str]]) -> str:
    """Return SQL that generates one row per record. Each record maps column names to expressions."""
    structs = ", ".join(
        f"struct({', '.join(alias_expressions(record))})" for record in records
    )
    return f"inline(array({structs}))"


def aggregate(rows: DataFrame, key: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``key`` and compute the named SQL aggregate expressions in ``measures``."""
    return rows.groupBy(*key).agg(*map(expr, alias_expressions(measures)))
