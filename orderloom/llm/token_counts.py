"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

An insert adds a document's counts, a delete subtracts them, and an update does both. Each batch of
changes is aggregated and merged into the stored totals, so its cost depends on the batch size
rather than the corpus size. The totals and the batch id are committed atomically, which makes
writes idempotent: a redelivered batch is a no-op.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode_outer, grouping
from pyspark.sql.types import StructType

from orderloom.functions.sql_text import aggregate
from orderloom.llm.tables import pack_rows, unpack_rows
from orderloom.llm.words import apply_text_udf
from orderloom.session import create_empty_df
from orderloom.sources.store import Snapshot, Store

# Pre-tokenization regex for GPT-2-style byte-level BPE vocabularies.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_KEY_COLUMNS = ("source", "lang", "tokenizer")
_MEASURES = ("n_documents", "n_tokens", "n_bytes")
_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint, n_bytes bigint"
# The tokenizer's regex engine overflows its stack at about a million consecutive whitespace characters.
_MAX_WHITESPACE_RUN = 2**18


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer. Its ``version`` changes with anything that could affect token counts."""

    version: str
    ranks: bytes = field(repr=False)
    pieces: str = PRETOKENIZER_PATTERN

    @classmethod
    def from_file(
        cls, name: str, folder: str | None = None, pattern: str = PRETOKENIZER_PATTERN
    ) -> Tokenizer:
        """Load a ``.tiktoken`` rank file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        ranks = path.read_bytes()
        return cls(
            f"{path.stem}@{hashlib.sha256(ranks + pattern.encode()).hexdigest()[:12]}",
            ranks,
            pattern,
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.ranks.splitlines())
        }
        return tiktoken.Encoding(
            self.version, pat_str=self.pieces, mergeable_ranks=ranks, special_tokens={}
        )

    def count(self, text: str) -> int:
        """Count the tokens in a text. Long whitespace runs are encoded in chunks of 262,144 characters."""
        split_points = []
        if len(text) > _MAX_WHITESPACE_RUN:
            for match in re.finditer(r"\s{64,}", text):
                split_points += range(
                    match.start() + _MAX_WHITESPACE_RUN,
                    match.end(),
                    _MAX_WHITESPACE_RUN,
                )
        return sum(
            len(self._encoding.encode_ordinary(text[start:end]))
            for start, end in pairwise([0, *split_points, None])
        )


def count_tokens(documents: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Return one row per document and ``tokenizer``, replacing ``text`` with its total ``n_tokens`` and ``n_bytes``.

    Null and empty texts count as 0, and special token strings are encoded as ordinary text.
    Duplicate rows are each counted. Results replace columns of the same name. No shuffle is needed.
    """
    if not tokenizers:
        raise ValueError("Counting needs a tokenizer.")

    def count_batch_tokens(texts: list[bytes]) -> Iterator[list[tuple]]:
        for text_bytes in texts:
            text = text_bytes.decode(errors="replace")
            yield [
                (tokenizer.version, tokenizer.count(text), len(text_bytes))
                for tokenizer in tokenizers
            ]

    counts = apply_text_udf(
        count_batch_tokens,
        "array<struct<tokenizer: string, n_tokens: bigint, n_bytes: bigint>>",
        "text",
    )
    return unpack_rows(
        pack_rows(documents, counted=explode_outer(counts)), "counted"
    ).drop("text")


def to_insert_changes(counts: DataFrame) -> DataFrame:
    """Convert ``count_tokens`` output to positive deltas."""
    return _signed(counts, 1)


def to_delete_changes(counts: DataFrame) -> DataFrame:
    """Convert ``count_tokens`` output to negative deltas."""
    return _signed(counts, -1)


def to_update_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas that replace old counts with new ones, even if the source or language changed."""
    return to_delete_changes(before).unionByName(to_insert_changes(after))


class TokenTotals:
    """Persistent token totals, updated by batches of changes. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = Store(spark, path)

    def read(self) -> DataFrame:
        """Return ``n_documents``, ``n_tokens`` and ``n_bytes`` by ``source``, ``lang`` and ``tokenizer``.

        A null source or language forms its own group. Groups with no remaining documents are omitted.
        """
        return _read_totals(self._store.current())

    def with_subtotals(self) -> DataFrame:
        """Return the totals plus per-tokenizer subtotals, flagged by ``all_sources``, ``all_langs`` or both."""
        grouping_sets = [
            _KEY_COLUMNS,
            ("source", "tokenizer"),
            ("lang", "tokenizer"),
            ("tokenizer",),
        ]
        flags = [
            (grouping(name) == 1).alias(f"all_{name}s") for name in ("source", "lang")
        ]
        return (
            self.read()
            .groupingSets(grouping_sets, *_KEY_COLUMNS)
            .agg(*flags, *(F.sum(name).alias(name) for name in _MEASURES))
        )

    def commit(self, changes: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch unless its id was already committed, and return whether it was applied.

        Can be passed to ``foreachBatch``. An interrupted batch has no effect and can be retried, and an
        empty batch leaves the totals unchanged. The whole batch is rejected if it would leave invalid
        totals by subtracting more than was added, or different counts from those added.
        """
        transaction = self._store.begin()
        if not _register_batch(transaction.state, str(batch_id)):
            return False
        combined = _read_totals(transaction).unionByName(
            changes.select(*_KEY_COLUMNS, *_MEASURES)
        )
        totals = aggregate(
            combined, _KEY_COLUMNS, **{name: f"sum({name})" for name in _MEASURES}
        )
        written = transaction.replace(
            "totals", totals.filter(" OR ".join(f"{name} != 0" for name in _MEASURES))
        )
        if invalid_row := written.filter(
            "n_documents <= 0 OR n_tokens < 0 OR n_bytes < 0"
        ).first():
            raise ValueError(
                f"Batch {batch_id} takes back what was never added, and would leave {invalid_row}."
            )
        self._store.commit(transaction)
        return True


def _register_batch(state: dict, batch_id: str) -> bool:
    """Record a batch id and return whether it is new. Consecutive ids merge into one range to bound streaming state."""
    string_ids = state.setdefault("batches", [])
    id_ranges = state.setdefault("batch_runs", [])
    if batch_id in string_ids:
        return False
    if not re.fullmatch("0|[1-9][0-9]*", batch_id):
        string_ids.append(batch_id)
        return True
    numeric_id = int(batch_id)
    if any(first <= numeric_id <= last for first, last in id_ranges):
        return False
    adjacent = [
        id_range
        for id_range in id_ranges
        if numeric_id in (id_range[0] - 1, id_range[1] + 1)
    ]
    bounds = [numeric_id, *chain(*adjacent)]
    id_ranges[:] = [
        *(id_range for id_range in id_ranges if id_range not in adjacent),
        [min(bounds), max(bounds)],
    ]
    return True


def _signed(counts: DataFrame, sign: int) -> DataFrame:
    return counts.selectExpr(
        *(f"string({name}) AS {name}" for name in _KEY_COLUMNS),
        f"{sign}L AS n_documents",
        *(
            f"{sign}L * coalesce({name}, 0) AS {name}"
            for name in ("n_tokens", "n_bytes")
        ),
    )


def _read_totals(snapshot: Snapshot) -> DataFrame:
    return (
        snapshot.read("totals")
        if "totals" in snapshot
        else create_empty_df(snapshot.spark, StructType.fromDDL(_TOTALS_SCHEMA))
    )
