from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.decontamination import (
    SeedIndex,
    TilingConfig,
    contaminated_documents,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
    split_benchmark,
)
from orderloom.llm.tables import read_table
from orderloom.session import create_small_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

WORD_LISTS = st.lists(st.sampled_from("abc"), max_size=25)


def make_benchmark(spark, texts):
    return create_small_df(spark, enumerate(texts), "item_id bigint, text string")


def tiles_by_brute_force(text: list, item: list, min_match: int) -> list[tuple]:
    text, item, tiles = [*text, "text end"], [*item, "item end"], []
    while True:
        matches = [
            (
                next(
                    offset
                    for offset in range(len(item))
                    if text[text_start + offset] != item[item_start + offset]
                ),
                -item_start,
                -text_start,
            )
            for text_start in range(len(text))
            for item_start in range(len(item))
        ]
        length, item_start, text_start = map(abs, max(matches))
        if length < min_match:
            return tiles
        (
            text[text_start : text_start + length],
            item[item_start : item_start + length],
        ) = ["text mark"] * length, ["item mark"] * length
        tiles.append((text_start, item_start, length))


@settings(database=None, deadline=None, max_examples=200)
@given(
    WORD_LISTS,
    st.lists(WORD_LISTS, max_size=4),
    st.integers(1, 4),
    st.sampled_from([0.1, 0.5, 1.0]),
)
def test_tiles_match_brute_force_greedy_tiling(text, items, min_match, min_coverage):
    item_texts = [" ".join(item).encode() for item in items]
    index = SeedIndex(
        list(range(len(items))), item_texts, TilingConfig(min_match, min_coverage)
    )
    expected = []
    for item_id, item in enumerate(items):
        tiles = tiles_by_brute_force(text, item, min_match)
        if (
            tiles
            and (coverage := sum(tile[2] for tile in tiles) / len(item)) >= min_coverage
        ):
            expected.append((item_id, coverage, tiles))
    assert index.search([" ".join(text).encode()]) == [expected]


@pytest.mark.parametrize("block_bytes", [300, 2**20])
def test_finds_reordered_and_partial_overlaps_for_any_block_size(spark, block_bytes):
    item_words = [f"q{i}" for i in range(30)]
    reordered = [
        *item_words[20:],
        "and",
        "so",
        *item_words[:8],
        "then",
        *item_words[8:20],
    ]
    texts = [
        ", ".join(reordered).upper(),
        " ".join(item_words[:15]),
        " ".join(item_words[:14] * 3),
        " ".join(item_words[::-1]),
    ]
    benchmark_df = make_benchmark(
        spark, [" ".join(item_words), *(generate_text(seed, 30) for seed in range(3))]
    )
    overlaps_df = find_overlaps(
        documents(spark, texts), benchmark_df, TilingConfig(block_bytes=block_bytes)
    )
    assert sorted(overlaps_df.collect()) == [
        (0, 0, 1.0, [(21, 8, 12), (0, 20, 10), (12, 0, 8)]),
        (1, 0, 0.5, [(0, 0, 15)]),
    ]


def test_split_benchmark_preserves_items_and_bounds_block_size(spark):
    benchmark_df = make_benchmark(
        spark, ["x" * size for size in (*[0] * 40, *[400] * 8, 50_000)]
    )
    blocks = [block.collect() for block in split_benchmark(benchmark_df, 1000)]
    assert_rows_equal([item for block in blocks for item in block], benchmark_df)
    for block in blocks:
        sizes = [len(item.text) + 64 for item in block]
        assert sum(sizes) - max(sizes) < 1000


def test_flags_only_sample_documents_containing_benchmark_items(spark, sample):
    items = [
        " ".join(row.text.split())
        for row in read_table(spark, sample, "benchmark").collect()
    ]
    texts = {
        row.doc_id: " ".join(row.text.split())
        for row in read_table(spark, sample, "documents").collect()
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert sum(is_contaminated for _, is_contaminated in expected) > 5
    assert_rows_equal(
        contaminated_documents(spark, sample).select("doc_id", "contaminated"), expected
    )


def test_documents_are_searched_once_and_never_shuffled(spark, sample, no_broadcasts):
    tables = read_table(spark, sample, "documents"), read_table(
        spark, sample, "benchmark"
    )
    for transform in (find_overlaps, flag_contaminated, drop_contaminated):
        plan = transform(*tables)._jdf.queryExecution().executedPlan().toString()
        assert (
            "Exchange" not in plan
            and plan.count("ArrowEvalPython") == plan.count("by_slice(") == 1
        )


@pytest.mark.parametrize("tiling", [TilingConfig(), TilingConfig(block_bytes=300)])
def test_edge_case_rows_are_flagged_independently(spark, odd_documents, tiling):
    leaked_texts = [
        generate_text(5, 60_000)[-200:],
        generate_text(6, 30),
        generate_text(70, 30),
        generate_text(8, 30),
    ]
    benchmark_df = with_conflicting_columns(
        make_benchmark(spark, [*leaked_texts, None, "", "the of"])
    )
    benchmark_df = benchmark_df.union(benchmark_df)
    rows = flag_contaminated(odd_documents, benchmark_df, tiling).collect()
    assert len(rows) == odd_documents.count()
    flagged_rows = [(row.doc_id, row.n_items) for row in rows if row.contaminated]
    assert_rows_equal(flagged_rows, [(5, 1), (6, 1), (6, 1), (7, 1), (None, 1)])
    clean_rows = [
        row
        for row in odd_documents.collect()
        if not any(item in (row.text or "") for item in leaked_texts)
    ]
    assert_rows_equal(
        drop_contaminated(odd_documents, benchmark_df, tiling), clean_rows
    )


def test_handles_empty_documents_or_benchmark(spark, no_documents):
    assert (
        flag_contaminated(
            no_documents, make_benchmark(spark, [generate_text(1, 30)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [generate_text(1, 30)]), make_benchmark(spark, [])
        ).count()
        == 1
    )
