"""Synthetic texts and document tables for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom.session import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on".split(),
    "de": "der die und den von zu das sich mit des auf für".split(),
}
_SYLLABLES = "ka lo mi ren tas vel dor un ish pra sté go bli nek".split()

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id key row result size start block epoch slot shard shard_id address n_bytes n_words n_tokens kept component "
    "component_id score labels spans words whole item_id coverage"
).split()


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate text that mixes pseudo-words with the language's stop words, split into sentences and lines."""
    rng, words = random.Random(f"{lang}{seed}"), []
    for _ in range(n_words):
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(COMMON_WORDS[lang]) if rng.random() < 0.35 else pseudo_word
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [88, 5, 5, 2])[0])
    return "".join(words).rstrip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str | None = "en"
) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, lang, "web", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return create_small_df(spark, rows, DOCUMENT_SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and duplicate IDs."""
    rows = [
        (1, None, "en", "web"),
        (2, "", "en", "web"),
        (3, " \t\n ", "en", "books"),
        (4, generate_text(4, 120), None, None),
        (5, generate_text(5, 60_000), "en", "books"),
        (6, generate_text(6, 150), "en", "web"),
        (6, generate_text(6, 150), "en", "web"),
        (7, generate_text(7, 90), "en", "web"),
        (7, generate_text(70, 110), "en", "news"),
        (None, generate_text(8, 100), "en", "web"),
        (None, generate_text(9, 130), "en", "web"),
        (None, None, None, None),
        (10, "x" * 200_000, "en", "news"),
        (11, "naïve\x00 \U0001f600 ÀB\xa0c", "en", "news"),
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' columns or need quoting."""
    return df.withColumns(
        {name: lit("theirs") for name in [*CONFLICTING_COLUMNS, "a.dotted name"]}
    )


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan runs Python code on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
