"""Filter out documents whose character and word distributions are outliers for their language.

Each text is profiled with two histograms: character classes, and counts of the language's common
words plus one bin for all other words. Consecutive characters of the same class count once, so a
telephone number has little weight while a symbol after every word has a lot. Each histogram is
compared with a reference distribution by Jensen-Shannon distance. The references are fitted on the
whole corpus, on the assumption that most texts are of good quality.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from orderloom.functions.sql_text import aggregate
from orderloom.llm.tables import collect_at_most, read_table, with_struct_fields
from orderloom.llm.words import (
    VERBATIM,
    Vocabulary,
    count_covered_words,
    hash_windows,
    hash_words,
    apply_text_udf,
)
from orderloom.session import materialize

MAX_LANGUAGES = 10_000

# Character classes by Unicode general category. Unlisted categories fall into one extra class.
_CHAR_CLASSES = {
    "lower case and caseless letters": "Ll Lm Lo Mn Mc Me",
    "capitals": "Lu Lt",
    "digits": "Nd Nl No",
    "white space": "Zs Zl Zp",
    "punctuation": "Pd Ps Pe Pi Pf Po",
    "symbols": "Sm Sc Sk So Pc",
}
# Characters whose usage in prose does not match their Unicode category.
_CHAR_CLASS_OVERRIDES = {"white space": "\t\n\v\f\r", "symbols": "#*%&@\\/"}
_N_CLASSES = len(_CHAR_CLASSES) + 1

_COUNTED_SYMBOLS = b"#*$%&|<>"
_QUALITY_RESULT_SCHEMA = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint,"
    " base_failed: boolean, kept: boolean, class_distance: double, word_distance: double, compared_with: string>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them
    in repeated n-grams of ``repeat_window`` words. A distance is only computed for texts that reach
    ``min_runs_for_classes`` or ``min_words_for_words``, and its threshold is widened to allow for
    sampling noise at that text length. A language needs ``min_reference_texts`` distinct texts to
    get a reference.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_class_distance: float = 0.22
    max_word_distance: float = 0.25
    min_runs_for_classes: int = 60
    min_words_for_words: int = 50
    common_words: int = 24
    min_reference_texts: int = 10

    def test_classes(
        self, counts: np.ndarray, expected: np.ndarray
    ) -> tuple[float | None, float]:
        """Return a character class histogram's distance from ``expected`` and its ratio to the threshold."""
        return _compare_distributions(
            counts, expected, self.max_class_distance, self.min_runs_for_classes
        )

    def test_words(
        self, counts: np.ndarray, expected: np.ndarray
    ) -> tuple[float | None, float]:
        """Return a common word histogram's distance from ``expected`` and its ratio to the threshold."""
        return _compare_distributions(
            counts, expected, self.max_word_distance, self.min_words_for_words
        )


@dataclass(frozen=True)
class LanguageReference:
    """A language's expected character class and common word distributions. The last word bin is all other words."""

    class_shares: np.ndarray
    common_words: Vocabulary
    word_shares: np.ndarray


def jensen_shannon_distance(p: np.ndarray, q: np.ndarray) -> float:
    """Return the distance between two distributions: 0 if they are identical, 1 if they are disjoint."""
    distributions = np.array([p + q, 2 * p, 2 * q]) / 2
    mixture_entropy, p_entropy, q_entropy = -(
        distributions * np.log2(distributions + 1e-300)
    ).sum(axis=1)
    return math.sqrt(max(mixture_entropy - (p_entropy + q_entropy) / 2, 0))


def fit_references(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> dict[str, LanguageReference]:
    """Fit a reference for each ``lang`` on all its texts of at least ``min_words`` words, in two scans.

    Texts are deduplicated and weighted equally regardless of length. Character class shares are
    medians, which makes them robust to junk. The common words are those that rank among the most
    frequent in the most texts, and their shares are averaged over the texts that pass the character
    class check. Rows without a language are skipped, and empty input produces no references.
    """
    class_table = _build_char_class_table()

    def profile_texts(texts: list[bytes]) -> Iterator[tuple | None]:
        for text, words in zip(texts, hash_words(texts, VERBATIM), strict=True):
            if len(words) < rules.min_words:
                yield None
                continue
            unique_words, counts = np.unique(words, return_counts=True)
            top_indices = np.argsort(-counts, kind="stable")[: rules.common_words]
            per_mille = np.rint(
                1000 * _normalise_counts(_class_counts(text, class_table))
            ).astype(np.int32)
            yield per_mille, unique_words[top_indices[counts[top_indices] > 1]].view(
                np.int64
            )

    profiles = apply_text_udf(
        profile_texts, "struct<classes: array<int>, favourites: array<bigint>>", "text"
    )
    profiles = materialize(
        _deduplicate_by_text(documents, profiles).select("lang", "found.*")
    )
    medians = ", ".join(f"median(classes[{i}])" for i in range(_N_CLASSES))
    languages = aggregate(
        profiles, ["lang"], classes=f"array({medians})", texts="count(1)"
    )
    languages = languages.filter(col("texts") >= rules.min_reference_texts)
    languages = languages.join(
        _find_common_words(profiles, rules.common_words), "lang", "left"
    )
    partial_references = {
        row.lang: (
            _normalise_counts(np.array(row.classes)),
            Vocabulary(np.array(row.words or [], np.int64).view(np.uint64)),
        )
        for row in collect_at_most(languages, MAX_LANGUAGES, "languages")
    }

    def compute_word_shares(
        texts: list[bytes], langs: list[bytes]
    ) -> Iterator[np.ndarray | None]:
        for text, words, lang in zip(
            texts, hash_words(texts, VERBATIM), langs, strict=True
        ):
            expected, vocab = partial_references.get(
                lang.decode(errors="replace"), (None, None)
            )
            if expected is None or len(words) < rules.min_words:
                yield None
                continue
            _, ratio = rules.test_classes(_class_counts(text, class_table), expected)
            yield (
                np.rint(10_000 * _normalise_counts(_word_counts(words, vocab))).astype(
                    np.int32
                )
                if ratio <= 1
                else None
            )

    shares = _deduplicate_by_text(
        documents, apply_text_udf(compute_word_shares, "array<int>", "text", "lang")
    )
    sums = ", ".join(f"sum(get(found, {i}))" for i in range(rules.common_words + 1))
    totals = aggregate(
        shares, ["lang"], words=f"array_compact(array({sums}))"
    ).collect()
    return {
        lang: LanguageReference(
            *partial_references[lang], _normalise_counts(np.array(words))
        )
        for lang, words in sorted(totals)
    }


def evaluate_quality(
    documents: DataFrame,
    references: Mapping[str, LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics for each row's full ``text`` and a ``kept`` flag, without a shuffle.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols`` (occurrences of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate
    an earlier line) and ``n_repeat_words``. A text is kept unless ``base_failed`` is true or its
    ``class_distance`` or ``word_distance`` exceeds the threshold. A text that does not match its
    ``lang``, or has none, is scored against the closest language, reported in ``compared_with``, so
    mislabelled texts are not penalised.

    A distance is null, and its check passes, if the text is too short or its language has no
    reference. Null and empty texts have all-zero counts and fail. Rows are evaluated independently,
    so duplicates get the same result and ids are ignored. Results replace columns of the same name.
    """
    return with_struct_fields(documents, _quality_result_column(references, rules))


def filter_quality_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged, using references fitted on the same documents."""
    return documents.filter(
        _quality_result_column(fit_references(documents, rules), rules)["kept"]
    )


def document_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quality metrics and verdict for each document in a folder's ``documents`` table."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return evaluate_quality(documents, fit_references(documents)).drop("text", "lang")


def _quality_result_column(
    references: Mapping[str, LanguageReference], rules: QualityRules
) -> Column:
    class_table = _build_char_class_table()

    def score_language(lang: str, class_counts: np.ndarray, words: np.ndarray) -> tuple:
        reference = references[lang]
        class_result = rules.test_classes(class_counts, reference.class_shares)
        word_result = rules.test_words(
            _word_counts(words, reference.common_words), reference.word_shares
        )
        return (
            max(class_result[1], word_result[1]),
            class_result[0],
            word_result[0],
            lang,
        )

    def match_language(lang: str, class_counts: np.ndarray, words: np.ndarray) -> tuple:
        if not references or (lang and lang not in references):
            return 0, None, None, None
        if lang and (label_score := score_language(lang, class_counts, words))[0] <= 1:
            return label_score
        return min(
            (
                score_language(candidate, class_counts, words)
                for candidate in references
            ),
            key=lambda score: score[0],
        )

    def evaluate_texts(texts: list[bytes], langs: list[bytes]) -> Iterator[tuple]:
        for text, words, lang in zip(
            texts, hash_words(texts, VERBATIM), langs, strict=True
        ):
            class_counts = _class_counts(text, class_table)
            word_chars = len(text.decode(errors="replace")) - _count_occurrences(
                text, b" \t\n\v\f\r"
            )
            lines = [line for line in text.split(b"\n") if line.strip()]
            n_repeated = _count_repeated_words(words, rules.repeat_window)
            base_failed = len(
                words
            ) < rules.min_words or 100 * n_repeated > rules.max_repeat_percent * len(
                words
            )
            ratio, *comparison = match_language(
                lang.decode(errors="replace"), class_counts, words
            )
            counts = (
                len(words),
                word_chars,
                _count_occurrences(text, _COUNTED_SYMBOLS),
                len(lines) - len(set(lines)),
            )
            yield *counts, n_repeated, base_failed, not base_failed and ratio <= 1, *comparison

    return apply_text_udf(evaluate_texts, _QUALITY_RESULT_SCHEMA, "text", "lang")


def _compare_distributions(
    counts: np.ndarray, expected: np.ndarray, threshold: float, min_count: int
) -> tuple[float | None, float]:
    total = int(counts.sum())
    if total < max(min_count, 1):
        return None, 0.0
    distance = jensen_shannon_distance(counts / total, expected)
    sampling_noise = (len(counts) - 1) / (8 * total * math.log(2))
    return distance, distance / math.sqrt(threshold**2 + sampling_noise)


def _deduplicate_by_text(documents: DataFrame, features: Column) -> DataFrame:
    lang = col("lang").cast("string")
    df = documents.filter(lang != "").select(
        lang.alias("lang"), xxhash64("text").alias("id"), features.alias("found")
    )
    return aggregate(df, ["lang", "id"], found="first(found)").filter(
        "found IS NOT NULL"
    )


def _find_common_words(profiles: DataFrame, top_k: int) -> DataFrame:
    """Return, per language, the ``words`` that are frequent in the most texts. Each task emits only its local top k."""
    doc_freqs = aggregate(
        profiles.selectExpr("lang", "explode(favourites) AS word"),
        ["lang", "word"],
        votes="count(1)",
    )
    ranked = doc_freqs.withColumn(
        "rank", expr("row_number() OVER (PARTITION BY lang ORDER BY votes DESC, word)")
    )
    return aggregate(
        ranked.filter(col("rank") <= top_k), ["lang"], words="collect_list(word)"
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class id."""
    class_ids = {
        category: class_id
        for class_id, names in enumerate(_CHAR_CLASSES.values())
        for category in names.split()
    }
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(
        (class_ids.get(category, len(_CHAR_CLASSES)) for category in categories),
        np.uint8,
    )
    for name, characters in _CHAR_CLASS_OVERRIDES.items():
        table[list(map(ord, characters))] = list(_CHAR_CLASSES).index(name)
    return table


def _class_counts(text: bytes, class_table: np.ndarray) -> np.ndarray:
    classes = class_table.take(
        np.frombuffer(text.decode(errors="replace").encode("utf-32-le"), "<u4")
    )
    runs = np.concatenate(
        [classes[:1], classes[1:].compress(classes[1:] != classes[:-1])]
    )
    return np.bincount(runs, minlength=_N_CLASSES)


def _word_counts(words: np.ndarray, vocab: Vocabulary) -> np.ndarray:
    _, word_ids = vocab.find(words)
    counts = np.bincount(word_ids, minlength=len(vocab) + 1)
    counts[-1] = len(words) - len(word_ids)
    return counts


def _count_repeated_words(words: np.ndarray, window_size: int) -> int:
    window_hashes = hash_windows(words, window_size)
    sorted_hashes = np.sort(window_hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    return (
        count_covered_words(Vocabulary(duplicates).find(window_hashes)[0], window_size)
        if len(duplicates)
        else 0
    )


def _count_occurrences(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / (counts.sum() or 1)
