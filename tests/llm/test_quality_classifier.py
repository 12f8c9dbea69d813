from __future__ import annotations

import numpy as np
from pyspark.sql.functions import expr

from orderloom.llm.quality_classifier import (
    document_quality_scores,
    fit_neighbours,
    score_quality,
)
from orderloom.llm.tables import read_table
from orderloom.session import create_small_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, generate_text

LABEL_SCHEMA = "doc_id bigint, label int"


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, sample, tmp_path
):
    labels_df = read_table(spark, sample, "labels")
    scores_df = document_quality_scores(spark, sample)
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    positive_rate_by_label = dict(
        held_out_df.groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.98 and positive_rate_by_label[0] < 0.1

    flipped_labels_df = labels_df.withColumn(
        "quality", expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    documents_df = read_table(spark, sample, "documents").drop("lang", "source")
    documents_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(document_quality_scores(spark, str(tmp_path)), scores_df)


def test_scores_match_brute_force_weighted_knn_on_bounded_sample(spark):
    texts = [generate_text(seed, 80 + seed) for seed in range(120)]
    documents_df = documents(spark, texts)
    model = fit_neighbours(
        documents_df,
        documents_df.selectExpr("doc_id", "doc_id % 2 AS label"),
        max_examples=50,
        dimensions=10,
    )
    assert model.vectors.shape == (50, 10)
    expected = []
    for doc_id, text in enumerate(texts):
        (query_vector,) = model.embed([text.encode()])
        ranked_examples = sorted(
            (query_vector @ train_vector, label)
            for train_vector, label in zip(model.vectors, model.labels, strict=True)
        )
        similarities, labels = zip(*ranked_examples[-5:], strict=True)
        expected.append((doc_id, float(np.average(labels, weights=similarities))))
    assert_rows_equal(
        score_quality(documents_df, model, neighbours=5).select("doc_id", "score"),
        expected,
    )


def test_vote_includes_all_tied_neighbours(spark):
    documents_df = documents(spark, [generate_text(1, 100)] * 4)
    model = fit_neighbours(
        documents_df, create_small_df(spark, enumerate([1, 0, 0, 0]), LABEL_SCHEMA)
    )
    assert model.vote([generate_text(1, 100).encode()], neighbours=1).tolist() == [0.25]


def test_edge_case_rows_and_labels_produce_valid_scores(spark, odd_documents):
    labels_df = create_small_df(
        spark,
        [(1, 0), (4, 1), (5, None), (6, 1), (6, 0), (7, 1), (None, 0), (99, 0)],
        LABEL_SCHEMA,
    )
    model = fit_neighbours(odd_documents, labels_df)
    assert model.labels.tolist() == [0, 1, 0.5, 1]
    scored_rows = score_quality(odd_documents, model).collect()
    assert len(scored_rows) == odd_documents.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.score for row in scored_rows if row.doc_id in (1, 2, 3)] == [0, 0, 0]


def test_score_defaults_to_half_without_training_examples(spark, no_documents):
    model = fit_neighbours(no_documents, create_small_df(spark, [], LABEL_SCHEMA))
    assert score_quality(no_documents, model).collect() == []
    assert score_quality(documents(spark, ["a b"]), model).first().score == 0.5
