"""Mix sources to target weights at block granularity, using only built-in Spark functions.

1. Each source's documents are shuffled, concatenated and split into fixed-length blocks.
2. Each output slot samples a source at random, which gives each shard multinomial source counts.
   The few draws over a source's quota are reassigned to under-quota sources, so all targets are met.
3. A source's n-th draw selects the n-th block of a pseudorandom permutation. Each epoch of a source
   has its own permutation, so blocks are sampled without replacement within an epoch.
4. Slots are joined to blocks on that block index.

Planning uses only word counts. Texts are shuffled once, when the plan is converted to blocks or documents.
Sources, weights and quotas are also DataFrames, so every web domain in a crawl can be a separate source.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    expr,
    from_json,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from orderloom.functions.sql_text import aggregate, literal
from orderloom.llm.tables import (
    document_key,
    with_hash_ordered_offsets,
    prepare_join_side,
    prepare_join_side_with_stats,
    pack_rows,
    read_table,
    with_start_offset,
)
from orderloom.operators.joins import lookup_join, union_all
from orderloom.session import materialize, materialize_all, materialize_with_metrics

_WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
_WORD_AND_SPACE_PATTERN = literal(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
_SHUFFLE_ROUNDS = 48
# Decimal sums are order-independent, so the targets do not depend on the partitioning.
_WEIGHT_TYPE = "decimal(30, 15)"


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``volume`` times the corpus word count, using each word at most ``max_epochs`` times."""

    volume: float = 1.5
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.volume < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "The volume cannot be negative, and epochs and sizes must be positive."
            )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing ``documents``.

    ``layout`` holds each row's ``size`` and ``start`` offset within its source. ``slots`` has one row per
    output block, with its ``shard``, ``slot``, ``source``, ``epoch``, ``block`` and ``length``.
    """

    documents: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int

    def usage(self) -> DataFrame:
        """Return each document row's source ``target`` and its number of sampled words (``taken``)."""
        join_keys = ["source_no", "start", "size"]
        sampled_counts = aggregate(self._spans(), join_keys, taken="sum(n_words)")
        return lookup_join(self.layout, sampled_counts, *join_keys).selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks: ``shard``, ``slot``, ``source``, ``epoch``, ``block`` and ``tokens``."""
        slot_cols = ["shard", "slot", "source", "epoch", "block"]
        spans_expr = (
            f"collect_list(struct({', '.join(slot_cols)}, start, first_word, n_words))"
        )
        texts = self._with_rows(
            aggregate(self._spans(), ["key", "start"], spans=spans_expr)
        )
        slice_expr = "transform(spans, span -> struct(span, slice(words, span.first_word + 1, span.n_words) AS tokens))"
        segments = texts.selectExpr(
            f"inline({_with_words(_WORD_PATTERN, slice_expr)})"
        ).select("span.*", "tokens")
        return aggregate(
            segments,
            slot_cols,
            tokens="flatten(sort_array(collect_list(struct(start, tokens))).tokens)",
        )

    def as_documents(self) -> DataFrame:
        """Return the documents with all their columns, once per epoch in which they are sampled.

        Fully sampled documents are unchanged. Otherwise the text is reduced to the sampled spans, keeping
        each word's trailing whitespace, and ``n_chars`` is recomputed if that column exists.
        """
        epoch_spans = aggregate(
            self._spans(),
            ["key", "start", "epoch"],
            whole="sum(n_words) = max(size)",
            spans="sort_array(collect_list(struct(first_word, n_words)))",
        )
        slice_expr = "array_join(flatten(transform(spans, span -> slice(words, span.first_word + 1, span.n_words))), '')"
        sampled = self._with_rows(epoch_spans).selectExpr(
            "row",
            "whole",
            f"if(whole, row.text, {_with_words(_WORD_AND_SPACE_PATTERN, slice_expr)}) AS text",
        )
        row = col("row").withField("text", col("text"))
        if "n_chars" in self.documents.columns:
            n_chars = length("text").cast(self.documents.schema["n_chars"].dataType)
            row = row.withField(
                "n_chars", when(col("whole"), col("row.n_chars")).otherwise(n_chars)
            )
        return sampled.select(row.alias("row")).select("row.*")

    def _spans(self) -> DataFrame:
        """Return each document's span in each slot, as ``n_words`` words starting at ``first_word``."""
        block_size = self.block_words
        blocks_expr = f"explode(sequence(start DIV {block_size}, (start + size - 1) DIV {block_size})) AS block"
        segments = self.layout.filter("size > 0").selectExpr(
            "key", "source_no", "start", "size", blocks_expr
        )
        begin = f"greatest(start, block * {block_size})"
        end = f"least(start + size, block * {block_size} + length)"
        spans = segments.join(self.slots, ["source_no", "block"]).filter(
            f"{begin} < {end}"
        )
        return spans.selectExpr(
            "*",
            f"int({begin} - start) AS first_word",
            f"int({end} - {begin}) AS n_words",
        )

    def _with_rows(self, spans: DataFrame) -> DataFrame:
        """Join the document ``row`` on ``key``. Only repeated rows go through deduplication, and hot keys are split."""
        # Match the key's stored type up front so the joins need no cast.
        rows = pack_rows(
            self.documents,
            key=_row_key(self.documents).cast(spans.schema["key"].dataType),
        )
        duplicate_keys = prepare_join_side(
            aggregate(self.layout, ["key"], n="count(1)").filter("n > 1").select("key")
        )
        if not duplicate_keys.isEmpty():
            deduplicated = rows.join(duplicate_keys, "key", "left_semi").dropDuplicates(
                ["key"]
            )
            rows = rows.join(duplicate_keys, "key", "left_anti").unionByName(
                deduplicated
            )
        return lookup_join(spans, rows, "key", how="inner")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    config: MixConfig = MixConfig(),
) -> MixPlan:
    """Plan a mix of documents (``doc_id``, ``source``, ``text``), allocating words to sources by weight.

    ``weights`` is a mapping, or a DataFrame of ``source`` and ``weight`` in which duplicate sources are summed.
    Tokens are words separated by ASCII whitespace. Each source contributes its target, rounded to the
    nearest word, so the last block of an epoch may be partial. A null source is treated like any other,
    and a source with a missing or null weight contributes nothing. Null and empty texts have size 0 and
    are never sampled; very long texts span many blocks. All rows count, including duplicates and rows
    without an id. Other columns are ignored. Empty input produces an empty mix. The result is
    deterministic for the same rows and seed, regardless of partitioning.
    """
    word_count = expr(f"bigint(coalesce(regexp_count(text, {_WORD_PATTERN}), 0))")
    source = col("source").cast("string").alias("source")
    doc_sizes, weights = materialize_all(
        documents.select(
            _row_key(documents).alias("key"), source, word_count.alias("size")
        ),
        _build_weight_table(documents.sparkSession, weights),
    )
    totals = aggregate(
        doc_sizes,
        ["source"],
        source_size="sum(size)",
        section_bits="int(log2(count(1)) / 2) + 1",
    )
    targets = allocate_word_targets(
        lookup_join(totals, weights, "source", match_nulls=True), config
    )
    quotas = _TicketRange.of(_with_quota(targets, config.block_words))

    shuffled = lookup_join(
        doc_sizes, quotas.sources, "source", how="inner", match_nulls=True
    )
    shuffled = shuffled.withColumn(
        "lot", xxhash64(lit(config.seed), "key.doc_id", "key.text_hash")
    )
    layout = with_start_offset(
        shuffled,
        "source_no",
        section="lot >> (64 - section_bits)",
        order="lot, key",
        amount="size",
    )
    layout = layout.select(
        "key", "source", "source_no", "source_size", "target", "start", "size"
    )

    draws = lookup_join(
        _sample_sources(quotas, config), quotas.sources, "source_no", how="inner"
    )
    return MixPlan(
        documents,
        *materialize_all(layout, _assign_blocks(draws, config)),
        config.block_words,
    )


def allocate_word_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count, based on its ``source_size`` and ``weight`` (to 15 decimal places).

    Words beyond a source's epoch limit are redistributed by weight to the uncapped sources until none is
    over capacity. Each iteration halves either the excess or the uncapped weight, so this converges quickly.
    """
    sources, metrics = materialize_with_metrics(
        sources.withColumn(
            "weight", expr(f"try_cast(coalesce(weight, 0) AS {_WEIGHT_TYPE})")
        ),
        words="coalesce(sum(source_size), 0)",
        weight="double(sum(weight))",
        unusable="some(weight IS NULL OR weight < 0)",
    )
    if metrics["unusable"]:
        raise ValueError("Weights must be numbers from 0 to below 1e15.")
    weight = col("weight")
    capacity = col("source_size") * config.max_epochs
    budget = config.volume * metrics["words"]
    requested = lit(0.0)
    words_per_weight = 0.0
    capped_words = 0
    uncapped_weight = metrics["weight"]
    while (
        uncapped_weight and (budget - capped_words) / uncapped_weight > words_per_weight
    ):
        words_per_weight = (budget - capped_words) / uncapped_weight
        requested = weight.cast("double") * (budget - capped_words) / uncapped_weight
        capped_words, uncapped_weight = sources.select(
            F.sum(when(requested > capacity, capacity).otherwise(0)),
            F.sum(when(requested <= capacity, weight)).cast("double"),
        ).first()
    return sources.withColumn("target", least(requested, capacity.cast("double")))


def assign_cyclic_weights(
    documents: DataFrame, pattern: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with null last."""
    sources = (
        documents.select(col("source").cast("string"))
        .distinct()
        .orderBy(asc_nulls_last("source"))
    )
    sources = sources.selectExpr(
        "source",
        "0 AS line",
        "spark_partition_id() AS task",
        "monotonically_increasing_id() id",
    )
    numbered = with_start_offset(
        materialize(sources), "line", section="task", order="id", amount="1"
    )
    weights = array(*(lit(float(weight)) for weight in pattern))
    return numbered.select(
        "source", weights[col("start") % len(pattern)].alias("weight")
    )


def mixed_document_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sampled word count of each of a folder's ``documents``, using cyclic weights 3, 1, 2."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "source", "text"
    )
    return plan_mix(documents, assign_cyclic_weights(documents)).usage()


def _row_key(documents: DataFrame) -> Column:
    """Build a key over all columns, so rows that share a key are interchangeable duplicates."""
    metadata_json = to_json(struct("*").dropFields("text"))
    return document_key(documents).withField("others_hash", xxhash64(metadata_json))


def _with_words(pattern: str, expression: str) -> str:
    """Bind ``words`` to the row's tokens in a SQL expression, so the text is tokenized only once."""
    return f"transform(array(regexp_extract_all(row.text, {pattern}, 0)), words -> {expression})[0]"


def _build_weight_table(
    spark: SparkSession, weights: DataFrame | Mapping[str | None, float]
) -> DataFrame:
    """Return a DataFrame with the total ``weight`` per ``source``."""
    if isinstance(weights, Mapping):
        entries = json.dumps(
            [
                {"source": source, "weight": float(weight or 0)}
                for source, weight in weights.items()
            ]
        )
        entries = from_json(
            lit(entries), "array<struct<source: string, weight: double>>"
        )
        weights = spark.range(1, numPartitions=1).select(inline(entries))
    return aggregate(
        weights.selectExpr("string(source) AS source", "weight"),
        ["source"],
        weight="sum(weight)",
    )


def _with_quota(sources: DataFrame, block_size: int) -> DataFrame:
    """Add each source's quota in words (``words``) and in blocks (``share``)."""
    epochs, remainder = (
        f"(words {operator} greatest(source_size, 1))" for operator in ("DIV", "%")
    )
    n_blocks = f"{epochs} * ((source_size + {block_size - 1}) DIV {block_size}) + ({remainder} + {block_size - 1}) DIV {block_size}"
    return sources.withColumn("words", expr("bigint(rint(target))")).withColumn(
        "share", expr(n_blocks)
    )


@dataclass(frozen=True)
class _TicketRange:
    """Ranges for weighted sampling: each source has ``share`` of the ``total`` tickets, starting at ``low``."""

    sources: DataFrame
    n_sources: int
    total: int

    @classmethod
    def of(cls, sources: DataFrame, group: str = "0") -> _TicketRange:
        """Assign ticket ranges starting at 0 within each ``group``, and add ``source_no`` if it is missing."""
        sources = with_hash_ordered_offsets(
            sources, "source", "share", group
        ).withColumnRenamed("start", "low")
        if "source_no" not in sources.columns:
            sources = sources.withColumn("source_no", monotonically_increasing_id())
        row_bytes = "128 + coalesce(octet_length(source), 0)"
        sources, stats = prepare_join_side_with_stats(
            sources, row_bytes, n="count(1)", total="coalesce(sum(share), 0)"
        )
        return cls(sources, stats["n"], stats["total"])

    def owners(self, tickets: DataFrame, source_filter: str = "true") -> DataFrame:
        """Match each ``ticket`` to its source using a binned range join, with as many bins as sources."""
        bin_size = self.total // (self.n_sources or 1) + 1
        bins_expr = f"explode(sequence(low DIV {bin_size}, (low + share - 1) DIV {bin_size})) AS cell"
        binned_sources = self.sources.filter(
            f"share > 0 AND {source_filter}"
        ).selectExpr("*", bins_expr)
        candidates = tickets.withColumn("cell", expr(f"ticket DIV {bin_size}")).join(
            binned_sources, "cell"
        )
        return candidates.filter("ticket >= low AND ticket < low + share")


def _sample_sources(quotas: _TicketRange, config: MixConfig) -> DataFrame:
    """Sample a source for each slot, returning its ``shard``, ``source_no`` and per-source ``draw`` index."""
    tickets = quotas.sources.sparkSession.range(quotas.total).selectExpr(
        f"id DIV {config.shard_blocks} AS shard",
        f"pmod(xxhash64({config.seed}, id), {quotas.total or 1}) AS ticket",
    )
    counts = materialize(
        aggregate(quotas.owners(tickets), ["shard", "source_no"], n="count(1)")
    )
    section = f"shard DIV {math.isqrt(quotas.total // config.shard_blocks) + 1}"
    draws = with_start_offset(counts, "source_no", section, order="shard", amount="n")
    draws = draws.selectExpr(
        "shard", "source_no", "explode(sequence(start, start + n - 1)) AS draw"
    )

    quotas_and_counts = union_all(
        [quotas.sources.select("source", "source_no", "share"), counts]
    )
    totals = aggregate(
        quotas_and_counts,
        ["source_no"],
        source="max(source)",
        quota="max(share)",
        drawn="coalesce(sum(n), 0)",
    )
    imbalances = _TicketRange.of(
        totals.withColumn("share", expr("abs(drawn - quota)")), group="drawn > quota"
    )
    draws = lookup_join(draws, imbalances.sources, "source_no", how="inner")
    excess = draws.filter("draw >= quota").selectExpr(
        "shard", "low + draw - quota AS ticket"
    )
    reassigned = imbalances.owners(excess, "drawn < quota").selectExpr(
        "shard", "source_no", "drawn + ticket - low AS draw"
    )
    return (
        draws.filter("draw < quota").select(*reassigned.columns).unionByName(reassigned)
    )


def _assign_blocks(draws: DataFrame, config: MixConfig) -> DataFrame:
    """Map each draw to a block. A source's trailing partial block comes last in each epoch."""
    block_size = config.block_words
    blocks_per_epoch = f"((source_size + {block_size - 1}) DIV {block_size})"
    # The rows are tiny but expensive to permute, so AQE must not coalesce their partitions by size.
    n_partitions = int(draws.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    epoch_draws = draws.repartition(n_partitions, "shard").selectExpr(
        "*",
        f"draw DIV {blocks_per_epoch} AS epoch",
        f"draw % {blocks_per_epoch} AS turn",
        f"source_size DIV {block_size} AS n_full",
    )
    epoch_draws = epoch_draws.withColumn(
        "key", xxhash64(lit(config.seed), "source", "epoch")
    )
    order_by = f"xxhash64({config.seed}, source, draw), source, draw"
    return epoch_draws.selectExpr(
        "shard",
        f"row_number() OVER (PARTITION BY shard ORDER BY {order_by}) - 1 AS slot",
        "source",
        "source_no",
        "epoch",
        f"if(turn < n_full, {permute_index('turn', 'n_full', 'key')}, turn) AS block",
        f"least({block_size}, least(source_size, words - epoch * source_size) - turn * {block_size}) AS length",
    )


def permute_index(index: str, size: str, key: str) -> str:
    """Build a SQL expression that maps ``index`` through a permutation of ``0 .. size - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any domain size exactly:
    each round pairs up the indexes, and a hash bit shared by the pair decides whether they swap.
    """
    partner_expr = f"pmod(pmod(xxhash64({key}, step), {size}) - at, {size})"
    swap_expr = f"if(xxhash64({key}, step, greatest(at, {partner_expr})) < 0, {partner_expr}, at)"
    return f"aggregate(sequence(1, {_SHUFFLE_ROUNDS}), bigint({index}), (at, step) -> {swap_expr})"
