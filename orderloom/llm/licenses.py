"""Detect license names and notices with a word-level generalised suffix automaton.

A single pass over a text computes its matching statistics: for each word, the longest match
ending at that word in any template. Long matches that appear in the same order in both the
text and a template are chained into a span, so notices are detected even if names, years or a
sentence have changed. The cost per word does not grow with the number of templates.
"""

from __future__ import annotations

import tomllib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise, takewhile
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.tables import read_table, with_struct_fields
from orderloom.llm.words import (
    LETTERS_AND_DIGITS,
    Vocabulary,
    hash_words,
    apply_text_udf,
)

# Licenses whose name mentions are counted individually in the corpus report.
BASE_LABELS = ("apache", "gpl", "mit")

_SPAN_SCHEMA = "struct<label: string, is_name: boolean, first_word: bigint, n_words: bigint, coverage: double>"


@dataclass(frozen=True)
class LicenseTemplate:
    """A license name, which must match in full, or a license notice, which may match partially."""

    label: str
    text: str
    is_name: bool = False


@dataclass(frozen=True)
class ChainingConfig:
    """Thresholds for notice detection.

    Matches of at least ``min_match`` words, at most ``max_gap`` words apart, must cover ``min_coverage`` of a notice.
    """

    min_match: int = 4
    max_gap: int = 20
    min_coverage: float = 0.5


def read_templates(
    path: str | Path = Path(__file__).with_suffix(".toml"),
) -> list[LicenseTemplate]:
    """Load templates from a TOML file that lists ``names`` and ``notices`` under each label."""
    return [
        LicenseTemplate(label, text, kind == "names")
        for label, entry in tomllib.loads(Path(path).read_text("utf-8")).items()
        for kind in ("names", "notices")
        for text in entry.get(kind, [])
    ]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    chaining: ChainingConfig = ChainingConfig(),
) -> DataFrame:
    """Add the word count (``n_words``) and license ``spans`` of each row's full ``text``, without a shuffle.

    Each span has a ``label``, ``is_name``, ``first_word`` (zero-based), ``n_words`` and template
    ``coverage``. Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
    Every occurrence of a name is reported. Overlapping notices are resolved by most matched words,
    then by template order. Null or empty text has no words or spans. Rows are scanned independently,
    so duplicates and IDs have no effect. Existing ``n_words`` and ``spans`` columns are overwritten.
    """
    scanner = LicenseScanner(
        read_templates() if templates is None else templates, chaining
    )
    return with_struct_fields(
        documents,
        apply_text_udf(
            scanner.scan,
            f"struct<n_words: bigint, spans: array<{_SPAN_SCHEMA}>>",
            "text",
        ),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Report base license mentions, all labels and maximum coverage for each of the ``documents`` in ``folder``."""
    scanned = scan_licenses(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    base_spans = f"filter(spans, span -> span.is_name AND span.label IN {BASE_LABELS})"
    return scanned.selectExpr("*", f"{base_spans} AS base").selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(spans.label)), ',') AS labels",
        "coalesce(array_max(spans.coverage), 0) AS score",
    )


class SuffixAutomaton:
    """Recognises all substrings of the given token sequences. Each state groups substrings with the same end positions."""

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._link, self.longest = [-1], [0]
        self.prefix_states = []
        for tokens in sequences:
            state = 0
            self.prefix_states.append(
                [state := self._extend(state, token) for token in tokens]
            )

    def suffixes(self, state: int) -> Iterator[int]:
        """Yield ``state`` and each state along its suffix links, up to the root."""
        while state >= 0:
            yield state
            state = self._link[state]

    def matching_statistics(self, tokens: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._link[state]
                length = self.longest[state]
            state = self._moves[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def _extend(self, last_state: int, token: int) -> int:
        if token in self._moves[last_state]:
            return self._step(last_state, token)
        new_state = self._add_state({}, 0, self.longest[last_state] + 1)
        for state in self.suffixes(last_state):
            if token in self._moves[state]:
                self._link[new_state] = self._step(state, token)
                break
            self._moves[state][token] = new_state
        return new_state

    def _step(self, state: int, token: int) -> int:
        """Return the state whose longest substring extends that of ``state`` by ``token``, cloning the target if needed."""
        target = self._moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self.longest[state] + 1
        )
        self._link[target] = clone
        for source in takewhile(
            lambda suffix: self._moves[suffix].get(token) == target,
            self.suffixes(state),
        ):
            self._moves[source][token] = clone
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self.longest.append(max_length)
        return len(self._moves) - 1


class _MatchChain(NamedTuple):
    """Chained matches from ``start`` to ``end`` in a text, covering ``matched`` template words up to ``template_end``."""

    matched: int
    start: int
    end: int
    template_end: int


class LicenseScanner:
    """Matches license templates using a suffix automaton whose states map to names and notice positions."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], chaining: ChainingConfig
    ) -> None:
        words = hash_words(
            [template.text.encode() for template in templates], LETTERS_AND_DIGITS
        )
        if not words or not all(map(len, words)):
            raise ValueError("A scan needs templates, and each needs a word.")
        self._templates = templates
        self._chaining = chaining
        self._sizes = [len(tokens) for tokens in words]
        self._shortest = min(chaining.min_match, *self._sizes)
        self._vocabulary = Vocabulary(np.concatenate(words))
        self._automaton = automaton = SuffixAutomaton(
            [self._vocabulary.find(tokens)[1].tolist() for tokens in words]
        )

        self._names = defaultdict(list)
        self._notice_ends = defaultdict(list)
        for template_id, states in enumerate(automaton.prefix_states):
            if templates[template_id].is_name:
                self._names[states[-1]].append(template_id)
                continue
            for end, prefix_state in enumerate(states, 1):
                for state in automaton.suffixes(prefix_state):
                    if automaton.longest[state] >= chaining.min_match:
                        self._notice_ends[state].append((template_id, end))

    def scan(self, texts: list[bytes]) -> list[tuple[int, list[tuple]]]:
        """Return the word count and license spans for each text."""
        return [
            (len(words), self._spans(words))
            for words in hash_words(texts, LETTERS_AND_DIGITS)
        ]

    def _spans(self, words: np.ndarray) -> list[tuple]:
        spans, chains = [], defaultdict(list)
        for start, tokens in self._known_stretches(words):
            match_pairs = pairwise(
                chain(self._automaton.matching_statistics(tokens), [(0, 0)])
            )
            for end, ((state, length), (_, next_length)) in enumerate(
                match_pairs, start + 1
            ):
                if length >= self._shortest:
                    spans += self._names_ending(state, length, end)
                if length >= max(self._chaining.min_match, next_length):
                    for template_id, template_end in self._notice_ends.get(state, ()):
                        chains[template_id].append(
                            self._best_chain(
                                chains[template_id], length, end, template_end
                            )
                        )
        return sorted(
            [*spans, *self._notices(chains, len(words))], key=lambda span: span[2:4]
        )

    def _known_stretches(self, words: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """Yield runs of in-vocabulary words long enough to match. Out-of-vocabulary words reset the automaton."""
        positions, tokens = self._vocabulary.find(words)
        bounds = np.concatenate(
            [
                [0],
                np.flatnonzero(positions[1:] - positions[:-1] > 1) + 1,
                [len(positions)],
            ]
        )
        for i in np.flatnonzero(bounds[1:] - bounds[:-1] >= self._shortest).tolist():
            yield int(positions[bounds[i]]), tokens[bounds[i] : bounds[i + 1]].tolist()

    def _names_ending(self, state: int, length: int, end: int) -> Iterator[tuple]:
        for suffix in self._automaton.suffixes(state):
            for template_id in self._names.get(suffix, ()):
                if self._sizes[template_id] <= length:
                    yield self._templates[template_id].label, True, end - self._sizes[
                        template_id
                    ], self._sizes[template_id], 1.0

    def _best_chain(
        self, prior_chains: list[_MatchChain], length: int, end: int, template_end: int
    ) -> _MatchChain:
        """Return the chain ending in this match with the most matched words, breaking ties by latest start."""
        best = (length, end - length)
        max_distance = length + self._chaining.max_gap
        for prior in takewhile(
            lambda candidate: end - candidate.end <= max_distance,
            reversed(prior_chains),
        ):
            if (
                0
                < (template_distance := template_end - prior.template_end)
                <= max_distance
                and prior.end < end
            ):
                best = max(
                    best,
                    (
                        prior.matched + min(length, template_distance, end - prior.end),
                        prior.start,
                    ),
                )
        return _MatchChain(*best, end, template_end)

    def _notices(
        self, chains: dict[int, list[_MatchChain]], n_words: int
    ) -> Iterator[tuple]:
        is_covered = np.zeros(n_words, bool)
        ranked_chains = sorted(
            (-candidate.matched, template_id, candidate)
            for template_id in chains
            for candidate in chains[template_id]
        )
        for _, template_id, candidate in ranked_chains:
            coverage = candidate.matched / self._sizes[template_id]
            if (
                coverage >= self._chaining.min_coverage
                and not is_covered[candidate.start : candidate.end].any()
            ):
                is_covered[candidate.start : candidate.end] = True
                yield self._templates[
                    template_id
                ].label, False, candidate.start, candidate.end - candidate.start, coverage
