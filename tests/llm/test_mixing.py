from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from itertools import count

import numpy as np
import pytest

from orderloom.llm.mixing import (
    MixConfig,
    mixed_document_usage,
    permute_index,
    plan_mix,
    assign_cyclic_weights,
    allocate_word_targets,
)
from orderloom.session import create_small_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    uses_python_workers,
    with_conflicting_columns,
)

WEIGHTS = {"a": 1, "b": 3, None: 2}
SMALL_BLOCK_RECIPE = MixConfig(volume=1.0, block_words=8, shard_blocks=50)


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a corpus in which each word encodes its document ID and position."""
    texts = [
        " ".join(f"{doc_id}:{position}" for position in range(doc_id * 7 % 90))
        for doc_id in range(600)
    ]
    sources = ("a", "a", "a", "b", "b", None)
    return create_small_df(
        spark,
        [
            (doc_id, text, "en", sources[doc_id % 6], len(text))
            for doc_id, text in enumerate(texts)
        ],
        DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def mix(corpus):
    return plan_mix(corpus, WEIGHTS, SMALL_BLOCK_RECIPE)


@pytest.fixture(scope="module")
def blocks(mix):
    return mix.blocks().collect()


def assert_targets_met(usage_rows):
    sampled_words = Counter()
    for row in usage_rows:
        sampled_words[row.source, row.target] += row.taken
        assert 0 <= row.taken <= 2 * row.size
    assert all(
        abs(n_words - target) <= 0.5 for (_, target), n_words in sampled_words.items()
    )


@pytest.fixture
def targets(spark):
    def compute_targets(sizes, weights):
        sources_df = create_small_df(
            spark,
            zip(count(), sizes, weights),
            "no int, source_size bigint, weight double",
        )
        return [
            row.target
            for row in allocate_word_targets(sources_df, MixConfig())
            .orderBy("no")
            .collect()
        ]

    return compute_targets


def test_redistributes_excess_until_no_source_exceeds_its_cap(targets):
    assert targets([10, 110, 480], [1, 1, 4]) == [20, 176, 704]
    assert targets([10, 80, 510], [1, 1, 4]) == [20, 160, 720]
    assert targets([10, 0, 100], [1, 5, 0]) == [20, 0, 0]


def test_targets_match_exact_fractional_allocation(targets):
    sizes = [i**3 % 9973 for i in range(300)]
    weights = [Fraction(i % 7 + 1, 10) for i in range(300)]
    expected = [0] * 300
    remaining_words = Fraction(3, 2) * sum(sizes)
    remaining_weight = sum(weights)
    for i in sorted(range(300), key=lambda i: sizes[i] / weights[i]):
        expected[i] = min(remaining_words * weights[i] / remaining_weight, 2 * sizes[i])
        remaining_words = remaining_words - expected[i]
        remaining_weight = remaining_weight - weights[i]
    assert targets(sizes, map(float, weights)) == pytest.approx(
        list(map(float, expected)), rel=1e-12
    )


@pytest.mark.parametrize("weight", [-1, math.inf, math.nan])
def test_rejects_invalid_weight(corpus, weight):
    with pytest.raises(ValueError):
        plan_mix(corpus, {"a": weight})


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sources_df = create_small_df(
        spark,
        [(name,) for name in ("s2", None, "s10", "Z", "é", "s2")],
        "source string",
    )
    assert dict(assign_cyclic_weights(sources_df).collect()) == {
        "Z": 3,
        "s10": 1,
        "s2": 2,
        "é": 3,
        None: 1,
    }


def test_weights_table_allows_duplicates_nulls_and_unknown_sources(spark, corpus, mix):
    rows = [("a", 1), ("a", None), ("b", 1), ("b", 2), (None, 2), ("unknown", 9)]
    weights_df = with_conflicting_columns(
        create_small_df(spark, rows, "source string, weight int")
    )
    assert_rows_equal(
        plan_mix(corpus, weights_df, SMALL_BLOCK_RECIPE).usage(), mix.usage()
    )


def test_meets_targets_with_high_cardinality_and_skewed_sources(spark, no_broadcasts):
    source_expr = "if(id % 3 = 0, 'hot', string(id)) AS source"
    documents_df = spark.range(160_000).selectExpr(
        "id AS doc_id", source_expr, "repeat('word ', int(id % 5)) AS text"
    )
    usage_df = plan_mix(
        documents_df, assign_cyclic_weights(documents_df), MixConfig(block_words=4)
    ).usage()
    totals_df = (
        usage_df.groupBy("source", "target")
        .sum("taken")
        .toDF("source", "target", "taken")
    )
    actual = totals_df.selectExpr(
        "count(1)", "max(abs(taken - target)) <= 0.5", "round(sum(target))"
    ).first()
    assert tuple(actual) == (106_667, True, 1.5 * 320_000)


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permute_index_is_a_key_dependent_permutation(spark, size):
    rows = (
        spark.range(size)
        .selectExpr(
            permute_index("id", str(size), "1"), permute_index("id", str(size), "2")
        )
        .collect()
    )
    permutation_a, permutation_b = zip(*rows, strict=True)
    assert sorted(permutation_a) == sorted(permutation_b) == list(range(size))
    if size == 1000:
        assert (
            np.abs(
                np.corrcoef([permutation_a, permutation_b, range(size)]) - np.eye(3)
            ).max()
            < 0.12
        )


def test_block_word_counts_match_reported_usage(mix, blocks):
    usage_rows = mix.usage().collect()
    assert_targets_met(usage_rows)
    word_counts = Counter(word for block in blocks for word in block.tokens)
    words_per_document = Counter(
        int(word.split(":")[0]) for word in word_counts.elements()
    )
    assert words_per_document == {
        row.doc_id: row.taken for row in usage_rows if row.taken
    }
    assert max(word_counts.values()) == 2


def test_blocks_and_shards_are_full_and_blocks_are_unique_per_epoch(blocks):
    assert sorted(block.shard * 50 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert len({(block.source, block.epoch, block.block) for block in blocks}) == len(
        blocks
    )
    partial_block_counts = Counter(
        (block.source, block.epoch) for block in blocks if len(block.tokens) != 8
    )
    assert max(partial_block_counts.values()) == 1


def test_source_counts_per_shard_have_multinomial_variance(blocks):
    counts = Counter(block.shard for block in blocks if block.source == "b")
    proportion = counts.total() / len(blocks)
    variance = np.var([counts[shard] for shard in range(len(blocks) // 50 - 3)])
    assert 0.5 < variance / (50 * proportion * (1 - proportion)) < 1.7


def test_as_documents_returns_sampled_words(mix, corpus, blocks):
    mixed_df = mix.as_documents()
    assert mixed_df.dtypes == corpus.dtypes and not uses_python_workers(mixed_df)
    rows = mixed_df.collect()
    expected_counts = Counter(word for block in blocks for word in block.tokens)
    assert Counter(word for row in rows for word in row.text.split()) == expected_counts
    assert all(row.n_chars == len(row.text) for row in rows)


def test_texts_are_shuffled_once(mix, no_broadcasts):
    plan = mix.as_documents()._jdf.queryExecution().executedPlan().toString()
    text_subplan = "".join(
        line for line in plan.splitlines() if not line.lstrip().startswith(":")
    )
    assert "LocalTableScan" in text_subplan and "Aggregate" not in text_subplan
    assert text_subplan.count("Exchange") == 1


def test_heavily_duplicated_row_is_distributed_across_tasks(
    spark, corpus, settings, no_broadcasts
):
    duplicates_df = create_small_df(
        spark, [(-1, "one two three", "en", "a", 13)] * 4000, DOCUMENT_SCHEMA
    )
    mix_plan = plan_mix(
        corpus.filter("doc_id < 12").union(duplicates_df), WEIGHTS, MixConfig(volume=2)
    )
    # Lower the thresholds: Spark detects skew by compressed size, and identical rows compress very well.
    size_config_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    settings({f"spark.sql.adaptive.{key}": "1k" for key in size_config_keys})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = (
        mix_plan.as_documents()
        .selectExpr("doc_id", "spark_partition_id() AS task")
        .collect()
    )
    copies_per_task = Counter(row.task for row in rows if row.doc_id == -1)
    assert copies_per_task.total() == 8000 and max(copies_per_task.values()) < 3000


def test_mix_depends_on_seed_but_not_partitioning(corpus, mix, blocks, no_broadcasts):
    assert_rows_equal(
        plan_mix(corpus.repartition(5), WEIGHTS, SMALL_BLOCK_RECIPE).blocks(), blocks
    )
    reseeded_mix = plan_mix(
        corpus, WEIGHTS, MixConfig(volume=1.0, block_words=8, shard_blocks=50, seed=1)
    )
    assert set(reseeded_mix.usage().collect()) != set(mix.usage().collect())


def test_sample_meets_all_targets(spark, sample):
    usage_df = mixed_document_usage(spark, sample)
    rows = usage_df.collect()
    assert_targets_met(rows)
    assert len(rows) == 1000 and not uses_python_workers(usage_df)
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(row.size for row in rows), abs=10
    )


def test_counts_edge_case_rows_and_preserves_fully_sampled_documents(odd_documents):
    mix = plan_mix(
        odd_documents, assign_cyclic_weights(odd_documents), MixConfig(volume=2)
    )
    sizes = [
        (row[0], len((row[1] or "").encode().split())) for row in make_edge_case_rows()
    ]
    assert_rows_equal(
        mix.usage().select("doc_id", "size", "taken"),
        [(doc_id, size, 2 * size) for doc_id, size in sizes],
    )
    assert_rows_equal(
        mix.as_documents(),
        2 * [row for row in odd_documents.collect() if (row.text or "").strip()],
    )


def test_empty_input_or_weights_produce_empty_mix(no_documents, corpus):
    assert plan_mix(no_documents, {}).usage().collect() == []
    assert plan_mix(corpus, {}).as_documents().collect() == []
