"""Parse CSV records into string columns by position, tolerating missing or extra fields.

Quoted fields may contain commas, line breaks and doubled quotes. Whitespace is not trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_csv

from orderloom.functions.sql_text import alias_expressions, literal, quoted
from orderloom.sources.records import FIELD_PATTERN

# Strings that represent null in the source export.
NULL_TOKENS = ("", "NULL", "null", "None")

_CORRUPT_RECORD_COLUMN = "_ragged"
_CSV_OPTIONS = {
    "escape": '"',
    # Defaults to NUL, which makes the parser drop NUL characters next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Spark's CSV parser treats U+FFFF as the end of a record, so it is escaped during parsing.
_ESCAPES = (("\ufffe", "\ufffe-"), ("\uffff", "\ufffe+"))


def split_fields(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each record's ``text`` into ``columns`` and flag field count mismatches as ``is_ragged``.

    Short records are padded with nulls. Long records are truncated before parsing, because Spark's
    CSV parser limits the number of fields.
    """
    truncate_pattern = literal(rf"(?s)\A((?:{FIELD_PATTERN},){{{len(columns)}}}).+")
    text_expr = f"if(is_broken, NULL, regexp_replace(text, {truncate_pattern}, '$1'))"
    field_exprs = {name: f"_fields.{quoted(name)}" for name in columns}
    for char, escaped in _ESCAPES:
        text_expr = f"replace({text_expr}, '{char}', '{escaped}')"
    for char, escaped in reversed(_ESCAPES):
        field_exprs = {
            name: f"replace({expr}, '{escaped}', '{char}')"
            for name, expr in field_exprs.items()
        }

    schema = ", ".join(
        f"{quoted(name)} string" for name in (*columns, _CORRUPT_RECORD_COLUMN)
    )
    parsed = records.withColumn(
        "_fields", from_csv(F.expr(text_expr), schema, _CSV_OPTIONS)
    )
    flattened = parsed.selectExpr(
        *records.columns,
        *alias_expressions(field_exprs),
        f"_fields.{_CORRUPT_RECORD_COLUMN} IS NOT NULL AS is_ragged",
    )
    return normalize_nulls(flattened, columns)


def normalize_nulls(
    rows: DataFrame, columns: Sequence[str], null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Replace ``null_tokens`` with null in the given columns."""
    column_exprs = {name: quoted(name) for name in rows.columns}
    tokens_sql = ", ".join(map(literal, null_tokens))
    normalized_exprs = {
        name: f"if({column_exprs[name]} IN ({tokens_sql}), NULL, {column_exprs[name]})"
        for name in columns
    }
    return rows.selectExpr(*alias_expressions(column_exprs | normalized_exprs))
