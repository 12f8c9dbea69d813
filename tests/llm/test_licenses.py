from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.licenses import (
    ChainingConfig,
    LicenseScanner,
    SuffixAutomaton,
    LicenseTemplate,
    document_licenses,
    read_templates,
    scan_licenses,
)
from orderloom.llm.tables import read_table
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, generate_text

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BASELINE_PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}
NOTICES = {
    template.label: template.text
    for template in read_templates()
    if not template.is_name
}


def baseline_by_brute_force(doc_id: int, text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    labels_by_start = {
        start: label
        for start in range(len(words))
        for label, phrase in BASELINE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    labels = ",".join(sorted(set(labels_by_start.values())))
    return (
        doc_id,
        len(words),
        len(labels_by_start),
        min(labels_by_start, default=None),
        max(labels_by_start, default=None),
        labels,
    )


def find_notices(text: str) -> list[tuple]:
    ((_, spans),) = LicenseScanner(read_templates(), ChainingConfig()).scan(
        [text.encode()]
    )
    return [
        (label, start, length, coverage)
        for label, is_name, start, length, coverage in spans
        if not is_name
    ]


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.lists(st.text("abc", min_size=1, max_size=10), min_size=1, max_size=4),
    st.text("abcd", max_size=30),
)
def test_matching_statistics_and_name_spans_match_brute_force(templates, text):
    expected_lengths = [
        max(
            size
            for size in range(end + 1)
            if any(text[end - size : end] in template for template in templates)
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        length for _, length in SuffixAutomaton(templates).matching_statistics(text)
    ] == expected_lengths
    scanner = LicenseScanner(
        [LicenseTemplate(name, " ".join(name), True) for name in templates],
        ChainingConfig(),
    )
    ((_, spans),) = scanner.scan([" ".join(text).encode()])
    expected_matches = [
        (name, start)
        for name in templates
        for start in range(len(text))
        if text.startswith(name, start)
    ]
    assert sorted((span[0], span[2]) for span in spans) == sorted(expected_matches)


@pytest.mark.parametrize("label", NOTICES)
def test_each_notice_occurrence_matches_only_its_own_label(label):
    n_words = len(re.findall(WORD_PATTERN, NOTICES[label].lower()))
    text = f"{'x ' * 7}{NOTICES[label]} x {NOTICES[label]}".replace("\n", "\n# ")
    assert find_notices(text) == [
        (label, 7, n_words, 1.0),
        (label, 8 + n_words, n_words, 1.0),
    ]


def test_chains_edited_notice_but_not_scattered_fragments():
    ((label, match_start, _, coverage),) = find_notices(
        NOTICES["mit"].replace("Software", "Fine Widget Kit")
    )
    assert (label, match_start) == ("mit", 0) and 0.85 < coverage < 1
    words = NOTICES["mit"].split()
    fragments = [
        " ".join(words[start : start + 12]) for start in range(0, len(words), 12)
    ]
    assert (
        find_notices(f" {'x ' * 30}".join(fragments))
        == find_notices(" x ".join(fragments[::-1]))
        == []
    )


def test_baseline_positions_match_brute_force(spark, sample, tmp_path):
    texts = [
        None,
        "",
        "MIT-LICENSE mit_license mit license",
        "émit license",
        f"{generate_text(1, 50_000)} {NOTICES['lgpl']}",
    ]
    documents_df = read_table(spark, sample, "documents").union(documents(spark, texts))
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = document_licenses(spark, str(tmp_path)).collect()
    assert_rows_equal(
        [row[:6] for row in actual],
        [baseline_by_brute_force(*row[:2]) for row in documents_df.collect()],
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in actual
    )
    assert {"gpl,lgpl", "cc-by-nc"} <= {row.labels for row in actual}
    assert all(row.score == bool(row.labels) for row in actual)


def test_scans_edge_case_rows_and_empty_input(odd_documents, no_documents):
    actual = scan_licenses(odd_documents).collect()
    assert len(actual) == odd_documents.count() and all(
        row.spans == [] and row.result == "theirs" for row in actual
    )
    assert {row.doc_id: row.n_words for row in actual}.items() >= {
        1: 0,
        2: 0,
        3: 0,
        5: 60_000,
        10: 1,
        11: 3,
    }.items()
    assert scan_licenses(no_documents).collect() == []
