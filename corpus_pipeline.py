"""Pipeline that turns raw documents into sharded training data.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages
except the last preserve the input columns, and all accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.mixing import plan_mix, assign_cyclic_weights
from orderloom.llm.near_duplicates import drop_near_duplicates
from orderloom.llm.quality_rules import filter_quality_documents
from orderloom.llm.sharding import assign_shards, partition_by_shard
from orderloom.llm.tables import read_table
from orderloom.session import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, too short, repetitive or unrecognized-language texts. Each row is evaluated independently."""
    return filter_quality_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate group. Rows with a null ID or no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table under ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Documents appear twice, once or in part; those with no words are dropped."""
    return plan_mix(docs, assign_cyclic_weights(docs)).as_documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to a shard, overwriting any columns of the same names, and partition by shard."""
    return partition_by_shard(assign_shards(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table under ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
