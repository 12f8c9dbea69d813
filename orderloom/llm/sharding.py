"""Size-bounded sharding with extendible hashing (Fagin et al., 1979), using built-in Spark functions.

A bucket holds the rows whose addresses share a bit prefix. All rows start in one bucket, and a
bucket is split on its next bit only if it exceeds the byte limit. Adding rows therefore only
reassigns existing rows in the shards that overflow.

An address is the key hash followed by row-specific bits. Rows with the same key stay together
if they fit in one shard, and a hot key is spread over as many shards as it needs.

A bucket id is a 1 bit followed by the bucket's prefix, so bucket n splits into 2n and 2n + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from orderloom.functions.sql_text import aggregate, quoted
from orderloom.llm.tables import (
    prepare_join_side,
    pack_rows,
    read_table,
    unpack_rows,
    with_start_offset,
)
from orderloom.operators.joins import lookup_join, semi_join
from orderloom.session import materialize, materialize_with_metrics

SHARD_BYTES = 16 * 2**20

_KEY_BITS, _ROW_BITS = 36, 24
_HASH_BITS = _KEY_BITS + _ROW_BITS
# Address bits per directory page. Paging stops one deep bucket from doubling the whole directory.
_PAGE_BITS = 12
_COPIES_PER_TASK = 2**16


def assign_shards(
    rows: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key: Sequence[str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Assign each row to a shard and add its size as ``n_bytes``.

    The shard columns are ``shard_id``, ``shard_depth`` (prefix length in bits), ``shard_bytes``,
    ``shard_rows`` and ``oversized``; they replace columns of the same name. ``size`` is the row size
    in bytes and defaults to the byte length of ``text``; null counts as 0. Null keys are hashed like
    any other. Rows with the same key, including duplicates, are all retained, and are split across
    shards only if that key alone exceeds the limit. A single row over the limit is never truncated:
    it gets its own shard, flagged ``oversized``. Empty input produces no shards. The result does not
    depend on input order or partitioning.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte.")
    key_bits = shiftrightunsigned(xxhash64(*map(quoted, key)), 64 - _KEY_BITS)
    n_bytes = greatest(
        (octet_length("text") if size is None else size).cast("bigint"), lit(0)
    )
    packed = pack_rows(
        rows, address=shiftleft(key_bits + 2**_KEY_BITS, _ROW_BITS), n_bytes=n_bytes
    )

    assigned, has_hot_keys = _map_rows_to_shards(packed, max_bytes)
    if has_hot_keys:
        is_hot = expr("shard.oversized AND shard.shard_rows > 1")
        salted, _ = _map_rows_to_shards(
            _with_row_bits(assigned.filter(is_hot).drop("shard")), max_bytes
        )
        assigned = assigned.filter(~is_hot).unionByName(salted)
    return unpack_rows(
        assigned.withColumn("result", struct("n_bytes", "shard.*")), "result"
    )


def partition_by_shard(
    sharded: DataFrame, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Repartition ``assign_shards`` output by shard, sorting by key hash for a reproducible pseudo-random order."""
    return sharded.repartition("shard_id").sortWithinPartitions(
        "shard_id", xxhash64(*map(quoted, key))
    )


def write_shards(
    sharded: DataFrame, path: str, key: Sequence[str] = ("doc_id",)
) -> None:
    """Write ``assign_shards`` output to a new folder, as one Parquet file per shard."""
    partition_by_shard(sharded, key).write.partitionBy("shard_id").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shard assignment for each document in a folder's ``documents`` table."""
    return assign_shards(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).drop("text")


def _bucket(depth: int) -> Column:
    return shiftright("address", _HASH_BITS - depth)


def _with_row_bits(rows: DataFrame) -> DataFrame:
    """Salt each address using the row's content and its index among duplicates. Only needed for hot keys."""
    rows = rows.selectExpr(
        "*",
        "xxhash64(to_json(row)) AS content",
        "monotonically_increasing_id() AS row_no",
    )
    indexed = with_start_offset(
        materialize(rows),
        "content",
        f"row_no DIV {_COPIES_PER_TASK}",
        order="row_no",
        amount="1",
    )
    return indexed.selectExpr(
        "row",
        f"address + pmod(xxhash64(content, start), {2**_ROW_BITS}) AS address",
        "n_bytes",
    )


def _map_rows_to_shards(rows: DataFrame, max_bytes: int) -> tuple[DataFrame, bool]:
    """Return the rows with a ``shard`` column, and whether multiple rows with one address overflow any shard."""
    pages, has_hot_keys = _build_shard_directory(
        rows.select("address", "n_bytes"), max_bytes
    )
    assigned = rows
    for depth, page in pages.items():
        slots = page.withColumnRenamed("shard", f"shard_{depth}")
        assigned = lookup_join(
            assigned.withColumn("slot", _bucket(depth)), slots, "slot"
        )
    return (
        assigned.select(
            *rows.columns,
            coalesce(*(f"shard_{depth}" for depth in pages)).alias("shard"),
        ),
        has_hot_keys,
    )


def _build_shard_directory(
    rows: DataFrame, max_bytes: int
) -> tuple[dict[int, DataFrame], bool]:
    """Return the ``slot``-to-``shard`` lookup pages keyed by depth, and whether any multi-row shard is oversized."""
    pages, has_hot_keys = {}, False
    for top in range(0, _HASH_BITS, _PAGE_BITS):
        rows = materialize(rows)
        buckets, metrics = materialize_with_metrics(
            _split_buckets(rows, top, max_bytes),
            depth="max(if(splits, NULL, shard_depth))",
            unfinished="some(splits)",
            crowded=f"some(NOT splits AND shard_bytes > {max_bytes} AND shard_rows > 1)",
        )
        has_hot_keys |= bool(metrics["crowded"])
        if metrics["depth"] is not None or not metrics["unfinished"]:
            depth = metrics["depth"] or 0
            suffix_bits = f"{depth} - shard_depth"
            page = buckets.filter("NOT splits").selectExpr(
                f"explode(sequence(shard_id << ({suffix_bits}), ((shard_id + 1) << ({suffix_bits})) - 1)) AS slot",
                f"struct(shard_id, shard_depth, shard_bytes, shard_rows, shard_bytes > {max_bytes} AS oversized) shard",
            )
            pages[depth] = prepare_join_side(page)
        if not metrics["unfinished"]:
            break
        buckets_to_split = buckets.filter("splits").selectExpr("shard_id AS bucket")
        rows = semi_join(
            rows.withColumn("bucket", _bucket(top + _PAGE_BITS)), buckets_to_split
        ).drop("bucket")
    return pages, has_hot_keys


def _split_buckets(rows: DataFrame, top: int, max_bytes: int) -> DataFrame:
    """Split the buckets at depth ``top`` by up to one page of bits, in a single pass over their rows.

    Returns the leaf buckets, plus those at the page's maximum depth where ``splits`` is still true.
    """
    max_depth = top + _PAGE_BITS
    cells = rows.withColumn("cell", _bucket(max_depth))
    cells = aggregate(
        cells,
        ["cell"],
        n_bytes="sum(n_bytes)",
        n="count(1)",
        low="min(address)",
        high="max(address)",
    )
    cells_by_depth = cells.withColumn(
        "shard_depth", expr(f"explode(sequence({top}, {max_depth}))")
    )
    buckets = aggregate(
        cells_by_depth.withColumn(
            "shard_id", expr(f"cell >> ({max_depth} - shard_depth)")
        ),
        ["shard_id", "shard_depth"],
        shard_bytes="sum(n_bytes)",
        shard_rows="sum(n)",
        low="min(low)",
        high="max(high)",
    )
    over_parent = "OVER (PARTITION BY shard_id >> 1)"
    buckets = buckets.selectExpr(
        "*",
        f"shard_bytes > {max_bytes} AND low < high AS splits",
        f"sum(shard_bytes) {over_parent} > {max_bytes} AND min(low) {over_parent} < max(high) {over_parent} AS parent_splits",
    )
    return buckets.filter(
        f"(parent_splits OR shard_depth = 0) AND (NOT splits OR shard_depth = {max_depth})"
    )
