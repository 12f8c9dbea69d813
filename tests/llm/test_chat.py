"""All chat turns in these tests are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import groupby

import pytest

from orderloom.llm.chat import (
    CHATML,
    ChatTemplate,
    conversation_digests,
    format_conversations,
    parse_formatted_conversations,
)
from orderloom.llm.tables import read_table
from orderloom.session import create_small_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import uses_python_workers, with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SELF_OVERLAPPING_TEMPLATE = ChatTemplate("@@", "::", "##", ())


def digests_by_brute_force(rows: list[tuple]) -> list[tuple]:
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            str(row[0]),
            row[1] is None,
            row[1] or 0,
            row[2] or "",
            row[3] or "",
        ),
    )
    digests = []
    for conv_id, group in groupby(sorted_rows, key=lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        digests.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    return digests


def assert_round_trip(turns_df, template=ChatTemplate()):
    actual_df = conversation_digests(turns_df, template).drop(
        "formatted_chars", "n_escaped"
    )
    assert_rows_equal(
        actual_df,
        digests_by_brute_force(
            turns_df.select("conv_id", "turn", "role", "text").collect()
        ),
    )


def test_turn_text_is_minimally_escaped(spark):
    texts = ["é < b && c[0]", "a < b</s>[INST]", "&60; < </s>"]
    turns_df = create_small_df(
        spark,
        [(1, turn, "assistant", text) for turn, text in enumerate(texts)],
        TURN_SCHEMA,
    )
    row = format_conversations(turns_df).first()
    expected_bodies = ["é < b && c[0]", "a < b&60;/s>&91;INST]", "&38;60; &60; &60;/s>"]
    assert row.formatted == "".join(
        f"<|turn|>assistant<|text|>{body}</s>" for body in expected_bodies
    )
    assert [
        row.formatted[span.start : span.start + span.length] for span in row.loss_mask
    ] == expected_bodies
    assert row.n_escaped == 2


@pytest.mark.parametrize(
    "template", [ChatTemplate(), CHATML, SELF_OVERLAPPING_TEMPLATE]
)
def test_random_markers_and_escapes_round_trip(spark, template):
    rng = random.Random(1)
    markers = [
        template.opening,
        template.separator,
        template.closing,
        *template.reserved,
    ]
    fragments = [
        *markers,
        *(marker[:1] for marker in markers),
        *(marker[1:] for marker in markers),
    ]
    fragments += [
        "&",
        "&38;",
        "&60;",
        "60;",
        "&10;",
        "&35;",
        "\n",
        "\\",
        "$1",
        "\U0001f600",
        "assistant",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    rows = [
        (i // 4, i % 4, rng.choice(["user", "assistant", random_text()]), random_text())
        for i in range(2000)
    ]
    assert_round_trip(create_small_df(spark, rows, TURN_SCHEMA), template)


def test_malformed_text_parses_to_null(spark):
    valid_text = "<|turn|>user<|text|>hi</s>"
    malformed_texts = [
        valid_text[:-1],
        f"x{valid_text}",
        f"{valid_text}x",
        "<|turn|>user</s>",
        valid_text.replace("hi", "[INST]"),
    ]
    texts_df = create_small_df(
        spark, [(text,) for text in [valid_text, *malformed_texts]], "text string"
    )
    parsed_df = texts_df.selectExpr(ChatTemplate().parse("text"))
    assert [row[0] for row in parsed_df.collect()] == [
        [("user", "hi")],
        *[None] * len(malformed_texts),
    ]


def test_nulls_ties_duplicates_and_long_texts_round_trip(spark):
    rows = [
        (1, 0, "user", None),
        (1, None, "assistant", "last"),
        (1, 1, None, "who"),
        (None, 0, "assistant", ""),
    ]
    rows += [
        (2, 0, "assistant", "b"),
        (2, 0, "assistant", "a"),
        (2, 0, "assistant", "a"),
        (None, None, None, None),
    ]
    rows += [
        (3, 0, "assistant", "é</s>" * 200_000),
        *((4, turn, "assistant", "ü" * 50) for turn in range(20_000)),
    ]
    assert_round_trip(
        with_conflicting_columns(create_small_df(spark, rows, TURN_SCHEMA))
    )
    assert conversation_digests(create_small_df(spark, [], TURN_SCHEMA)).collect() == []


def test_parts_concatenate_to_full_conversation(spark):
    turns_df = create_small_df(
        spark,
        [
            (1, turn, ("user", "assistant")[turn % 2], f"{turn}</s>")
            for turn in range(25)
        ],
        TURN_SCHEMA,
    )
    full_conversation = parse_formatted_conversations(
        format_conversations(turns_df)
    ).first()
    parts = (
        parse_formatted_conversations(format_conversations(turns_df, turns_per_part=10))
        .orderBy("part")
        .collect()
    )
    assert [len(part.turns) for part in parts] == [10, 10, 5]
    for column in ("formatted", "loss_text"):
        assert "".join(part[column] for part in parts) == full_conversation[column]


def test_sample_round_trips_with_one_shuffle_and_no_python_workers(spark, sample):
    turns_df = read_table(spark, sample, "conversations")
    assert_round_trip(turns_df)
    parsed_df = parse_formatted_conversations(format_conversations(turns_df))
    assert not uses_python_workers(parsed_df) and not uses_python_workers(
        conversation_digests(turns_df)
    )
    assert (
        parsed_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


@pytest.mark.parametrize("closing", ["&end;", "", "|>"])
def test_rejects_unparseable_markers(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
