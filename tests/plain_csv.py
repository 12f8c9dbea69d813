"""Character-by-character reference CSV parser, used to verify the distributed reader."""

from __future__ import annotations

from collections.abc import Iterator


def _parse_record(content: str, pos: int) -> tuple[list[str], int] | None:
    """Return the fields of the record at ``pos`` and the next record's offset, or None if it is malformed."""
    fields = []
    while True:
        value = ""
        if content[pos] == '"':
            while content[pos] == '"':
                if (closing_quote := content.find('"', pos + 1)) < 0:
                    return None
                value = value + content[pos:closing_quote]
                pos = closing_quote + 1
            value = value[1:]
        else:
            while not content.startswith((",", "\n", "\r\n"), pos):
                value, pos = value + content[pos], pos + 1
        fields.append(value)
        if content.startswith(("\n", "\r\n"), pos):
            return fields, content.index("\n", pos) + 1
        if content[pos] != ",":
            return None
        pos += 1


def expected_outcomes(
    content: str, num_columns: int
) -> Iterator[tuple[str, tuple | str]]:
    """Yield ``("loaded", fields)`` or ``(reject_reason, text)`` per record. ``content`` must end in a line feed."""
    pos, content = 0, content.removeprefix("\ufeff")
    while pos < len(content):
        fields, end = _parse_record(content, pos) or (
            None,
            content.index("\n", pos) + 1,
        )
        if pos and (text := content[pos : end - 1].removesuffix("\r")):
            values = [
                None if value in ("", "NULL", "null", "None") else value
                for value in fields or ()
            ]
            if fields is None:
                yield "broken_quote", text
            elif len(values) != num_columns and values[0] is None:
                yield "ragged_without_key", text
            else:
                yield "loaded", (*values, *[None] * num_columns)[:num_columns]
        pos = end
