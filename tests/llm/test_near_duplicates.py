from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from orderloom.llm import near_duplicates
from orderloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_documents,
)
from orderloom.llm.tables import read_table
from orderloom.session import create_small_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, replace_random_words, generate_text


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def groups_by_brute_force(texts: dict[int, str | None]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id in combinations(shingle_sets, 2):
        n_shared = len(shingle_sets[left_id] & shingle_sets[right_id])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - n_shared
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def assert_matches_brute_force(spark, texts):
    assert_rows_equal(
        group_near_duplicates(documents(spark, texts)),
        groups_by_brute_force(dict(enumerate(texts))),
    )


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def test_sample_groups_match_brute_force(spark, sample):
    texts = dict(
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    assert_rows_equal(
        near_duplicate_documents(spark, sample), groups_by_brute_force(texts)
    )


def test_handles_threshold_boundary_short_texts_casing_and_long_chains(spark):
    at_threshold = [make_numbered_words(0, 104), make_numbered_words(0, 79)]
    below_threshold = [make_numbered_words(200, 304), make_numbered_words(200, 278)]
    short_texts = [
        "One two",
        "one\tTWO ",
        "two one",
        "É a",
        "é a",
        None,
        "",
        " ",
        "a a a a a a",
        "a a a a a",
        "a a a a",
    ]
    chain = [
        make_numbered_words(start, start + 100) for start in range(1400, 1000, -10)
    ]
    texts = [*at_threshold, *below_threshold, *short_texts, *chain]
    assert [row[2] for row in groups_by_brute_force(dict(enumerate(texts)))[:4]] == [
        0,
        0,
        2,
        3,
    ]
    assert_matches_brute_force(spark, texts)


def test_finds_non_hub_edges_over_multiple_passes(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_COMPARISONS_PER_PASS", 1)
    original = generate_text(1, 150)
    variants = [
        replace_random_words(original, seed, 2 + seed % 6) for seed in range(150)
    ]
    assert_matches_brute_force(
        spark,
        [
            *variants,
            *(
                replace_random_words(text, 1000 + seed, 4)
                for seed, text in enumerate(variants[:60])
            ),
        ],
    )


def test_large_cluster_and_shared_passage_require_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_links = near_duplicates._PairVerifier.links

    def links_spy(verifier, pairs):
        pair_counts.append(pairs.count())
        return original_links(verifier, pairs)

    monkeypatch.setattr(near_duplicates._PairVerifier, "links", links_spy)
    original = generate_text(1, 150)
    passage = generate_text(2, 100)
    cluster_texts = [original] * 500 + [
        replace_random_words(original, seed, 1 + seed % 8) for seed in range(1500)
    ]
    shared_passage_texts = [
        f"{passage} {generate_text(seed, 40)}" for seed in range(10, 1010)
    ]
    rows = group_near_duplicates(
        documents(spark, cluster_texts + shared_passage_texts)
    ).collect()
    assert all(row.kept for row in rows if row.doc_id >= len(cluster_texts))
    assert sum(row.component_id == 0 for row in rows) >= 500 + 750
    assert sum(pair_counts) < 10 * len(rows)


def test_sketches_accurately_estimate_high_similarity_and_reject_low_similarity(spark):
    config, pairs = SimilarityConfig(), []
    for seed in range(400):
        text = generate_text(seed, 300)
        variant = replace_random_words(text, seed, (1, 3, 8, 60)[seed % 4])
        text_sketch, variant_sketch = (
            signature[2].tolist()
            for signature in config.sign([text.encode(), variant.encode()])
        )
        pairs.append(
            (
                len(shingles(text) & shingles(variant))
                / len(shingles(text) | shingles(variant)),
                text_sketch,
                variant_sketch,
            )
        )
    pairs_df = create_small_df(
        spark, pairs, "exact double, one array<bigint>, two array<bigint>"
    )
    exact, estimate = np.array(
        pairs_df.selectExpr("exact", config.estimate("one", "two")).collect()
    ).T
    assert np.abs(estimate - exact)[exact > 0.89].mean() < 0.02
    assert abs((estimate - exact)[exact > 0.7].mean()) < 0.01
    assert estimate[exact >= 0.75].min() >= config.least_estimate
    assert (estimate[exact < 0.3] < config.least_estimate).mean() > 0.95


def test_edge_case_rows_produce_one_row_per_id(odd_documents):
    rows_by_id = {
        row.doc_id: row for row in group_near_duplicates(odd_documents).collect()
    }
    assert sorted(rows_by_id) == [1, 2, 3, 4, 5, 6, 7, 10, 11]
    assert all(row.kept for row in rows_by_id.values())
    assert [rows_by_id[doc_id].n_shingles for doc_id in (1, 2, 3, 10)] == [0, 0, 0, 1]


def test_deduplication_keeps_one_row_per_id_and_all_null_id_rows(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 2, 3, 4, 5, 6, 7, 10, 11, None, None, None)],
    )


def test_empty_input_produces_no_groups(no_documents):
    assert group_near_duplicates(no_documents).collect() == []


@pytest.mark.parametrize(
    "wrong", [{"threshold": 0}, {"bands": 0}, {"sketch_bits": 100}]
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        SimilarityConfig(**wrong)
