from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from orderloom.llm.quality_rules import (
    document_quality_verdicts,
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
    filter_quality_documents,
)
from orderloom.llm.tables import read_table
from tests.comparison import assert_rows_equal
from tests.llm.corpus import COMMON_WORDS, documents, make_edge_case_rows, generate_text

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


@pytest.fixture(scope="module")
def corpus(spark):
    english_df, german_df = (
        documents(spark, [generate_text(seed, 200, lang) for seed in range(30)], lang)
        for lang in ("en", "de")
    )
    return english_df.union(german_df)


@pytest.fixture(scope="module")
def references(corpus):
    return fit_references(corpus)


def collect_quality_results(spark, references, texts, lang="en"):
    return (
        evaluate_quality(documents(spark, texts, lang), references)
        .orderBy("doc_id")
        .collect()
    )


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    p = np.array([1.0, 0])
    q = np.array([0, 1.0])
    uniform = np.array([0.5, 0.5])
    assert (jensen_shannon_distance(p, p), jensen_shannon_distance(p, q)) == (0, 1)
    assert jensen_shannon_distance(p, uniform) == pytest.approx(0.557923, abs=1e-6)


def test_sample_metrics_are_exact_and_verdicts_match_labels(spark, sample):
    verdicts_df = document_quality_verdicts(spark, sample)
    rows = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    assert_rows_equal(
        verdicts_df.select(*METRIC_COLUMNS),
        [compute_expected_metrics(*row) for row in rows],
    )
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.05


def test_repetition_metrics_handle_overlaps_and_threshold_boundary(spark, references):
    repeated_phrase = " ".join(f"w{i}" for i in range(9))
    texts = [
        "a " * 8,
        "a " * 9,
        "x\nx\r\nx\n \n \nx",
        *(
            f"{repeated_phrase} {generate_text(1, size)} {repeated_phrase}"
            for size in (42, 41)
        ),
    ]
    results = collect_quality_results(spark, references, texts)
    assert [tuple(row[column] for column in METRIC_COLUMNS) for row in results] == [
        compute_expected_metrics(*row) for row in enumerate(texts)
    ]
    assert [row.base_failed for row in results[3:]] == [False, True]


def test_histograms_detect_symbol_noise_and_keyword_stuffing(spark, references):
    # Deliberately corrupt clean text to create the low-quality examples.
    clean_text = generate_text(100, 600)
    keywords = " ".join(
        word for word in clean_text.split() if word not in COMMON_WORDS["en"]
    )
    clean_row, symbol_row, keyword_row = collect_quality_results(
        spark, references, [clean_text, clean_text.replace(" ", " || "), keywords]
    )
    assert clean_row.kept and not any(
        row.kept or row.base_failed for row in (symbol_row, keyword_row)
    )
    assert (
        symbol_row.class_distance > 0.3
        and keyword_row.class_distance < 0.1
        and keyword_row.word_distance > 0.35
    )


def test_skips_distance_checks_below_minimum_length(spark, references):
    tiny_row, short_row = collect_quality_results(
        spark,
        references,
        [" ".join("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), generate_text(1, 30)],
    )
    assert (tiny_row.kept, tiny_row.class_distance, tiny_row.word_distance) == (
        True,
        None,
        None,
    )
    assert (
        short_row.kept
        and short_row.class_distance > 0
        and short_row.word_distance is None
    )


@pytest.mark.parametrize(
    ("lang", "compared_with"), [("de", "de"), ("en", "de"), (None, "de"), ("xx", None)]
)
def test_keeps_clean_text_with_wrong_missing_or_rare_language(
    spark, references, lang, compared_with
):
    (result,) = collect_quality_results(
        spark, references, [generate_text(100, 600, "de")], lang
    )
    assert (result.kept, result.compared_with) == (True, compared_with)


def test_duplicates_do_not_skew_reference_distributions(spark, corpus, references):
    references_with_duplicates = fit_references(
        corpus.union(documents(spark, [generate_text(1, 200).upper()] * 500))
    )
    for field in ("class_shares", "word_shares"):
        before, after = (
            np.sort(getattr(fitted["en"], field))
            for fitted in (references, references_with_duplicates)
        )
        assert after == pytest.approx(before, abs=0.01)


def test_evaluates_every_edge_case_row(odd_documents, references):
    verdicts_df = evaluate_quality(odd_documents, references)
    assert_rows_equal(
        verdicts_df.select(*METRIC_COLUMNS),
        [compute_expected_metrics(*row[:2]) for row in make_edge_case_rows()],
    )
    assert_rows_equal(
        filter_quality_documents(odd_documents),
        odd_documents.filter("size(split(text, ' ')) > 20"),
    )


def test_empty_input_produces_no_references_or_verdicts(no_documents):
    assert fit_references(no_documents) == {}
    assert evaluate_quality(no_documents, {}).collect() == []
