"""Render conversations as training text with round-trip validation, using built-in Spark functions.

The grammar is ``(opening role separator text closing)*``, where neither role nor text contains a
control token. Each turn is rendered, parsed and compared with its source, using the lowest
escape level that round-trips:

0. no escaping, which is enough for nearly all turns;
1. escape the first character of each control token as ``&<code point>;``;
2. escape every occurrence of those characters and of ``&``, which always round-trips.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from orderloom.functions.sql_text import aggregate, alias_expressions, literal
from orderloom.llm.tables import prepare_join_side
from orderloom.operators.joins import semi_join, anti_join

TURNS_PER_PART = 4096

_ESCAPE_LEVELS = (0, 1, 2)


@dataclass(frozen=True)
class ChatTemplate:
    """The three turn delimiters, plus ``reserved`` strings that the model would interpret as control tokens.

    The methods accept and return SQL expressions.
    """

    opening: str = "<|turn|>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if not all(re.match(r"[^&;0-9]", token) for token in self._in_roles):
            raise ValueError(
                "A control string cannot be empty, nor start with a character of the escapes."
            )
        if self.closing in self.opening + self.separator:
            raise ValueError("The closing marker cannot be part of the other two.")

    @property
    def _in_roles(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    @property
    def _in_texts(self) -> tuple[str, ...]:
        """Tokens to escape in turn text. A whitespace separator is excluded, as it only delimits the role."""
        return tuple(
            token
            for token in self._in_roles
            if token != self.separator or token.strip()
        )

    def head(self, role: str, escape_level: int) -> str:
        """Render the turn header: opening delimiter, escaped role and separator."""
        return f"concat({literal(self.opening)}, {_escape_control_tokens(role, self._in_roles, escape_level)}, {literal(self.separator)})"

    def body(self, text: str, escape_level: int) -> str:
        """Render the turn text at the given escape level."""
        return _escape_control_tokens(text, self._in_texts, escape_level)

    def unescaped(self, content: str) -> str:
        """Unescape a rendered role or text."""
        decoded = content
        for character in [*_first_chars(self._in_roles), "&"]:
            decoded = (
                f"replace({decoded}, {_char_entity(character)}, {literal(character)})"
            )
        return decoded

    def parse(self, formatted: str) -> str:
        """Parse rendered text into an array of (``role``, ``text``) structs, or null if it is malformed."""
        opening = literal(self.opening)
        separator = literal(self.separator)
        role = (
            f"substring_index(substr(chunk, {len(self.opening) + 1}), {separator}, 1)"
        )
        text = f"substr(chunk, {len(self.opening) + len(self.separator) + 1} + length(name))"
        is_valid = (
            f"startswith(chunk, concat({opening}, name, {separator}))"
            f" AND NOT {_contains_any('name', self._in_roles)} AND NOT {_contains_any('said', self._in_texts)}"
        )
        turn = f"if({is_valid}, struct({self.unescaped('name')} AS role, {self.unescaped('said')} AS text), NULL)"
        turn = _let("name", role, _let("said", text, turn))
        turns = f"transform(slice(chunks, 1, size(chunks) - 1), chunk -> {turn})"
        validated = "if(element_at(chunks, -1) = '' AND forall(parsed, one -> one IS NOT NULL), parsed, NULL)"
        return _let(
            "chunks",
            f"split({formatted}, {literal(_escape_regex(self.closing))})",
            _let("parsed", turns, validated),
        )


CHATML = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>\n", ("<|im_end|>", "<|endoftext|>")
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one row per conversation, in a single shuffle.

    Each row has the ``formatted`` text, its ``loss_mask`` and ``n_escaped``, the number of escaped turns.
    The mask has a span for the text of each ``target_role`` turn: ``start`` (zero-based) and ``length`` in
    code points, and ``byte_start`` and ``byte_length`` in UTF-8 bytes. To limit skew, a new row starts
    every ``turns_per_part`` turn numbers. Concatenate these rows by ``part``, nulls last, to
    reconstruct the conversation.

    Null text and roles become empty strings. Turns are ordered by turn number (nulls last), role and text;
    duplicates are preserved. Rows with a null ``conv_id`` form one conversation. Text is never truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    key_exprs = {"conv_id": "conv_id", "part": f"floor(turn / {turns_per_part})"}
    content_exprs = {name: f"coalesce(string({name}), '')" for name in ("role", "text")}
    partitioned = turns.selectExpr(
        *alias_expressions(key_exprs | content_exprs), "turn"
    ).repartition(*key_exprs)

    closing, attempts = literal(template.closing), []
    for escape_level in _ESCAPE_LEVELS:
        head = template.head("role", escape_level)
        body = template.body("text", escape_level)
        attempt = f"struct({head} AS head, {body} AS body, {escape_level} AS level)"
        parsed = template.parse(f"concat(attempt.head, attempt.body, {closing})")
        attempts.append(
            _let(
                "attempt",
                attempt,
                f"if({parsed} <=> array(struct(role, text)), attempt, NULL)",
            )
        )
    render_expr = f"coalesce({', '.join(attempts)}, raise_error('The markers of this chat template are ambiguous.'))"
    rendered = partitioned.selectExpr("*", f"inline(array({render_expr}))")
    rendered = rendered.withColumn("piece", expr(f"concat(head, body, {closing})"))

    window = f"OVER (PARTITION BY {', '.join(key_exprs)} ORDER BY turn NULLS LAST, role, text ROWS UNBOUNDED PRECEDING)"
    with_offsets = rendered.selectExpr(
        "*",
        f"sum(length(piece)) {window} - length(piece) + length(head) AS start",
        f"sum(octet_length(piece)) {window} - octet_length(piece) + octet_length(head) AS byte_start",
    )
    span = "struct(int(start) start, length(body) length, int(byte_start) byte_start, octet_length(body) byte_length)"
    return aggregate(
        with_offsets,
        list(key_exprs),
        formatted="array_join(sort_array(collect_list(struct(start, piece))).piece, '')",
        loss_mask=f"sort_array(collect_list(if(role = {literal(target_role)}, {span}, NULL)))",
        n_escaped="count_if(level > 0)",
    )


def parse_formatted_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the parsed ``turns`` and the unescaped ``loss_text`` selected by each row's loss mask."""
    span_text = template.unescaped(
        "string(substr(bytes, span.byte_start + 1, span.byte_length))"
    )
    loss_text = _let(
        "bytes",
        "binary(formatted)",
        f"array_join(transform(loss_mask, span -> {span_text}), '')",
    )
    return formatted.withColumns(
        {"turns": expr(template.parse("formatted")), "loss_text": expr(loss_text)}
    )


def conversation_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render, parse and hash conversations so that the round trip can be checked against the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. Partial SHA-256 digests
    cannot be merged, so the parsed parts of a multi-part conversation are concatenated before hashing.
    """
    text_exprs = {
        "transcript": r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')",
        "loss_text": "loss_text",
    }
    count_exprs = {
        "n_turns": "bigint(size(turns))",
        "n_chars": "bigint(length(formatted))",
        "n_escaped": "n_escaped",
    }

    def round_trip(df: DataFrame) -> DataFrame:
        parts = parse_formatted_conversations(
            format_conversations(df, template), template
        )
        return parts.selectExpr(
            "conv_id", "part", *alias_expressions(text_exprs | count_exprs)
        )

    turns = turns.select("conv_id", "turn", "role", "text")
    multipart_ids = prepare_join_side(
        turns.filter(f"floor(turn / {TURNS_PER_PART}) IS DISTINCT FROM 0")
        .select("conv_id")
        .distinct()
    )
    merged_parts = aggregate(
        round_trip(semi_join(turns, multipart_ids, match_nulls=True)),
        ["conv_id"],
        **{
            name: f"array_join(sort_array(collect_list(struct(part IS NULL, part, {name}))).{name}, '')"
            for name in text_exprs
        },
        **{name: f"sum({name})" for name in count_exprs},
    )
    conversations = (
        round_trip(anti_join(turns, multipart_ids, match_nulls=True))
        .drop("part")
        .unionByName(merged_parts)
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(transcript, 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "n_chars AS formatted_chars",
        "n_escaped",
    )


def _escape_control_tokens(
    content: str, tokens: tuple[str, ...], escape_level: int
) -> str:
    if escape_level == 1:
        for first_char in _first_chars(tokens):
            pattern = "|".join(
                _escape_regex(token) for token in tokens if token[0] == first_char
            )
            content = f"regexp_replace({content}, {literal(f'(?s)(?={pattern}).')}, {_char_entity(first_char)})"
    if escape_level == 2:
        for character in ["&", *_first_chars(tokens)]:
            content = (
                f"replace({content}, {literal(character)}, {_char_entity(character)})"
            )
    return content


def _let(name: str, value: str, expression: str) -> str:
    """Bind ``name`` to ``value`` within a SQL expression, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def _contains_any(content: str, tokens: tuple[str, ...]) -> str:
    return (
        "("
        + " OR ".join(f"contains({content}, {literal(token)})" for token in tokens)
        + ")"
    )


def _first_chars(tokens: tuple[str, ...]) -> list[str]:
    return sorted({token[0] for token in tokens})


def _char_entity(character: str) -> str:
    return literal(f"&{ord(character)};")


def _escape_regex(text: str) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)
