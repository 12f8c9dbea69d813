"""Split CSV files into records in parallel, handling multiline and malformed records.

A record ends at the first line ending (LF or CRLF) outside quotes. Only a quote at the start of a field
opens a quoted field, and the next unescaped (undoubled) quote must directly precede a comma or line ending.
Otherwise the record is malformed: it consists of its first line only, and parsing resumes on the next line.

Spark's CSV source cannot do this. It reads a multiline file in a single task and loses everything after
an unclosed quote. Files are therefore read as lines, and only the numbers of the lines that affect
the quoting state are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from orderloom.functions.sql_text import aggregate, alias_expressions, literal
from orderloom.operators.joins import lookup_join
from orderloom.session import cached, materialize, materialize_with_metrics
from orderloom.sources.folders import literal_path
from orderloom.sources.landing import FILE_METADATA_COLUMNS, PART_KEY, with_part_key

# Spark cannot hold a string much larger than this.
MAX_RECORD_BYTES = 2**30

_OPEN_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:{_OPEN_FIELD_PATTERN}"|(?!")[^,]*+)'
_COMPLETE_RECORD_PATTERN = literal(rf"\A(?:{FIELD_PATTERN},)*+{FIELD_PATTERN}\r?\z")
_OPEN_RECORD_PATTERN = literal(rf"\A(?:{FIELD_PATTERN},)*+{_OPEN_FIELD_PATTERN}\z")

_BLOCK_KEY = ("_uri", "block")


@contextmanager
def read_records(spark: SparkSession, paths: Sequence[str]) -> Iterator[DataFrame]:
    """Yield a DataFrame of records (``text``, ``is_broken``, ``PART_KEY``), skipping headers and empty records.

    The files are read once. Their lines stay cached until the context exits, which also keeps the
    file splits, and therefore the line IDs, stable if an executor is lost.
    """
    with cached(_read_lines(spark, paths)) as lines_df:
        blocks_df, metrics = materialize_with_metrics(
            _compute_block_offsets(lines_df), may_span="some(may_span)"
        )
        numbered_df = lookup_join(
            lines_df, blocks_df, *_BLOCK_KEY, how="inner"
        ).withColumn("line", expr("id + shift"))
        records_df = (
            _merge_multiline_records(numbered_df)
            if metrics["may_span"]
            else numbered_df
        )
        text_expr = (
            r"if(endswith(text, '\r'), left(text, length(text) - 1), text) AS text"
        )
        yield records_df.filter(r"line > 1 AND text NOT IN ('', '\r')").selectExpr(
            text_expr, "as_first != 'ends' AS is_broken", *PART_KEY
        )


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines and classify each as ``ends``, ``open`` or ``breaks``, both as a record start and inside quotes."""

    def parse_state_expr(text_expr: str, no_quote_state: str) -> str:
        return f"""CASE WHEN NOT contains(value, '"') THEN '{no_quote_state}' WHEN {text_expr} RLIKE {_COMPLETE_RECORD_PATTERN} THEN 'ends'
            WHEN {text_expr} RLIKE {_OPEN_RECORD_PATTERN} THEN 'open' ELSE 'breaks' END"""

    return spark.read.text(list(map(literal_path, paths)), lineSep="\n").selectExpr(
        *alias_expressions(FILE_METADATA_COLUMNS),
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS id",
        "value AS text",
        *alias_expressions(
            {
                "as_first": parse_state_expr("value", "ends"),
                "in_quotes": parse_state_expr("""concat('"', value)""", "open"),
            }
        ),
    )


def _sync_point_expr(line_col: str) -> str:
    """Build SQL for a sync point: this line or the next if it starts a record whatever precedes it, else null."""
    return f"if('open' NOT IN (as_first, in_quotes), {line_col} + 1, if(in_quotes = 'breaks', {line_col}, NULL))"


def _compute_block_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each file split's offset from line ID to line number (``shift``) and the last sync point before it."""
    blocks_df = aggregate(
        lines_df,
        [*FILE_METADATA_COLUMNS, "block"],
        size="count(*)",
        last_id="max(id)",
        last_start=f"max({_sync_point_expr('id')})",
        may_span="some(as_first = 'open')",
    )
    file_window = "PARTITION BY _uri ORDER BY block"
    blocks_df = blocks_df.withColumn(
        "shift", expr(f"sum(size) OVER ({file_window}) - last_id")
    )
    return with_part_key(blocks_df).selectExpr(
        *_BLOCK_KEY,
        *PART_KEY,
        "shift",
        "may_span",
        f"first(last_id) OVER ({file_window}) AS file_no",
        f"max(last_start + shift) OVER ({file_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_start",
    )


def _spans(lines_df: DataFrame) -> DataFrame:
    """The ``first_line`` and ``last_line`` of every sound record of several lines.

    Fresh starts cut a file into short stretches that can be read on their own. In a stretch, a line
    that could end a record does so, unless the one before has just ended one: then it opens the next.
    """
    preceding_frame = "ORDER BY line ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    block_sync_point = f"max({_sync_point_expr('line')}) OVER (PARTITION BY file_no, block {preceding_frame})"
    boundaries_df = lines_df.filter(
        "as_first = 'open' OR in_quotes != 'open'"
    ).selectExpr(
        "file_no",
        "line",
        "in_quotes = 'ends' AS could_end",
        f"if(in_quotes = 'breaks', line, greatest({block_sync_point}, earlier_start)) AS stretch",
    )
    segment_window = "PARTITION BY file_no, stretch"
    last_open_position = (
        f"max(if(could_end, 1, place)) OVER ({segment_window} ORDER BY line)"
    )
    numbered_df = (
        boundaries_df.withColumn(
            "place", expr(f"row_number() OVER ({segment_window} ORDER BY line)")
        )
        .withColumn("ends", expr(f"(place - {last_open_position}) % 2 = 1"))
        .withColumn(
            "record", expr(f"count_if(ends) OVER ({segment_window} {preceding_frame})")
        )
    )
    span_exprs = {
        "first_line": "min(line)",
        "last_line": "max(line)",
        "is_sound": "some(ends)",
    }
    return aggregate(
        numbered_df, ["file_no", "stretch", "record"], **span_exprs
    ).filter("is_sound")


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge each multiline record into one row with its first line's number, passing other lines through."""
    join_keys = ("file_no", "line")
    span_lines_df = _spans(lines_df).selectExpr(
        "file_no", "first_line", "explode(sequence(first_line, last_line)) AS line"
    )
    span_lines_df = materialize(span_lines_df)
    record_keys = ("file_no", "first_line", *PART_KEY)
    within_size_limit = f"sum(octet_length(text)) OVER (PARTITION BY {', '.join(record_keys)}) <= {MAX_RECORD_BYTES}"
    error_message_expr = "format_string('The record from line %d of %s is too long to hold.', first_line, file_name)"
    multiline_df = lookup_join(lines_df, span_lines_df, *join_keys, how="inner")
    multiline_df = multiline_df.withColumn(
        "text",
        expr(f"if({within_size_limit}, text, raise_error({error_message_expr}))"),
    )
    merged_df = aggregate(
        multiline_df,
        record_keys,
        text=r"array_join(sort_array(collect_list(struct(line, text))).text, '\n')",
    )
    merged_df = merged_df.selectExpr(
        *PART_KEY, "first_line AS line", "text", "'ends' AS as_first"
    )
    return (
        lookup_join(lines_df, span_lines_df, *join_keys, how="left_anti")
        .select(*merged_df.columns)
        .unionByName(merged_df)
    )
