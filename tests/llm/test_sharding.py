from __future__ import annotations

from pyspark.sql.functions import lit, struct, to_json, xxhash64

from orderloom.llm import sharding
from orderloom.llm.sharding import assign_shards, document_shards, write_shards
from orderloom.session import create_small_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, uses_python_workers


def shard_recursively(
    rows: list[tuple], max_bytes: int, prefix: str = ""
) -> list[tuple]:
    total_bytes = sum(size for _, _, size in rows)
    if total_bytes <= max_bytes or len({hash_bits for _, hash_bits, _ in rows}) == 1:
        return [
            (
                doc_id,
                int("1" + prefix, 2),
                len(prefix),
                total_bytes,
                len(rows),
                total_bytes > max_bytes,
            )
            for doc_id, _, _ in rows
        ]
    buckets = {bit: [row for row in rows if row[1][len(prefix)] == bit] for bit in "01"}
    return [
        row
        for bit, bucket in buckets.items()
        for row in shard_recursively(bucket, max_bytes, prefix + bit)
    ]


def assert_matches_recursive_sharding(df, max_bytes):
    copy_index_expr = (
        "bigint(row_number() OVER (PARTITION BY content ORDER BY content)) - 1"
    )
    key_bits, row_bits = (
        f"lpad(bin(xxhash64({columns})), 64, '0')"
        for columns in ("doc_id", f"content, {copy_index_expr}")
    )
    address_expr = f"concat(left({key_bits}, 36), right({row_bits}, 24))"
    hashed_df = df.withColumn("content", xxhash64(to_json(struct("*"))))
    hashed_rows = hashed_df.selectExpr(
        "doc_id", address_expr, "coalesce(octet_length(text), 0)"
    ).collect()
    expected = shard_recursively(hashed_rows, max_bytes)
    columns = "doc_id shard_id shard_depth shard_bytes shard_rows oversized".split()
    assert_rows_equal(assign_shards(df, max_bytes).select(*columns), expected)
    return expected


def test_only_oversized_buckets_are_split(spark):
    expected = assert_matches_recursive_sharding(
        documents(spark, ["é" * (i * 37 % 400) for i in range(600)]), 5000
    )
    assert len({row[2] for row in expected}) > 1
    assert max(row[3] for row in expected) <= 5000


def test_resolves_buckets_deeper_than_directory_page_without_broadcasts(
    spark, no_broadcasts
):
    expected = assert_matches_recursive_sharding(
        documents(spark, ["x" * (40 + i % 30) for i in range(3000)]), 100
    )
    assert min(row[2] for row in expected) < 12 < max(row[2] for row in expected)


def test_appending_reassigns_only_rows_in_overflowing_shards(spark):
    documents_df = documents(spark, ["x" * 100] * 1000)
    before, after = (
        dict(assign_shards(df, 3000).select("doc_id", "shard_id").collect())
        for df in (documents_df.filter("doc_id < 950"), documents_df)
    )
    assert all(
        bin(after[doc_id]).startswith(bin(shard_id))
        for doc_id, shard_id in before.items()
    )
    assert (
        0 < sum(after[doc_id] != shard_id for doc_id, shard_id in before.items()) < 300
    )


def test_hot_key_and_duplicate_rows_are_split_into_shards_within_size_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "_COPIES_PER_TASK", 16)
    regular_rows = [(i // 2, f"{i:0100}") for i in range(300)]
    null_id_rows = [(None, f"{i:0100}") for i in range(300)]
    duplicate_rows = [(-1, "x" * 100)] * 300
    documents_df = create_small_df(
        spark,
        regular_rows + null_id_rows + duplicate_rows,
        "doc_id bigint, text string",
    )
    expected = assert_matches_recursive_sharding(documents_df.repartition(5), 2000)
    assert len(expected) == 900 and max(row[3] for row in expected) <= 2000
    assert len({row[:2] for row in expected if row[0] not in (None, -1)}) == 150


def test_preserves_edge_case_rows_and_flags_unsplittable_shards(odd_documents):
    expected = assert_matches_recursive_sharding(odd_documents, 1500)
    assert {(row[0], row[4]) for row in expected if row[5]} == {(5, 1), (10, 1)}
    sharded_df = assign_shards(odd_documents, 1500)
    assert sharded_df.select("address", "slot", "row").distinct().collect() == [
        ("theirs",) * 3
    ]
    assert sharded_df.columns.count("shard_id") == 1


def test_empty_input_produces_no_shards(no_documents):
    assert assign_shards(no_documents).select("shard_id").collect() == []


def test_each_shard_is_written_as_one_file(spark, tmp_path):
    df = spark.range(500).withColumnRenamed("id", "name")
    write_shards(
        assign_shards(df, 640, ["name"], lit(10)), str(tmp_path / "shards"), ["name"]
    )
    shard_dirs = list((tmp_path / "shards").glob("shard_id=*"))
    assert len(shard_dirs) >= 8 and all(
        len(list(shard_dir.glob("*.parquet"))) == 1 for shard_dir in shard_dirs
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "shards")).select("name"), df)


def test_shards_sample_without_python_workers(spark, sample):
    sharded_df = document_shards(spark, sample)
    assert sharded_df.filter("NOT oversized").count() == 1000
    assert not uses_python_workers(sharded_df)
