from __future__ import annotations

import pytest

import corpus_pipeline
from orderloom.session import create_small_df
from tests.llm.corpus import documents, replace_random_words, generate_text

# Expected row count per stage for the edge-case input. Mixing samples 150% of the words, so it has no fixed count.
EDGE_CASE_ROW_COUNTS = {
    "quality_rules": 8,
    "near_duplicates": 12,
    "decontamination": 14,
    "sharding": 14,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return an input directory with a benchmark, 40 valid documents and one document per drop reason."""
    path = tmp_path_factory.mktemp("corpus")
    benchmark_text = generate_text(1000, 40)
    valid_texts = [generate_text(seed, 300) for seed in range(100, 140)]
    invalid_texts = [
        None,
        generate_text(1, 300).upper(),
        valid_texts[0],
        replace_random_words(valid_texts[1], 1, 3),
        f"{generate_text(2, 200)} {benchmark_text}",
    ]
    documents(spark, valid_texts + invalid_texts).write.parquet(
        str(path / "documents.parquet")
    )
    create_small_df(
        spark, [(0, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_pipeline_mixes_and_shards_only_valid_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in rows} == set(range(40))
    assert sum(len(row.text.split()) for row in rows) == 1.5 * 40 * 300
    assert {row.shard_bytes for row in rows} == {
        sum(len(row.text.encode()) for row in rows)
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, odd_documents, no_documents, name, stage
):
    result_df = stage(spark, odd_documents, folder)
    assert name == "sharding" or result_df.dtypes == odd_documents.dtypes
    n_rows = len(result_df.collect())
    assert n_rows == EDGE_CASE_ROW_COUNTS.get(name, n_rows) > 0
    assert stage(spark, no_documents, folder).collect() == []
