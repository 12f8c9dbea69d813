"""Detect benchmark contamination, even if fragmented or reordered, using greedy string tiling (Wise, 1993).

Seeds are n-grams of ``min_match`` words. Hash-joining a document's seeds with the benchmark's gives
an upper bound on its coverage of each item. Pairs that can reach the threshold are tiled by repeatedly
marking the longest common run of unmarked words in both texts. No word is counted twice.

The benchmark is sent to tasks in size-bounded blocks, each requiring one scan of the documents.
The last scan also produces the output, so a single block needs no document shuffle, regardless of how
many rows are contaminated. Matches from earlier blocks are joined in on a hash of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, expr, xxhash64

from orderloom.functions.sql_text import aggregate
from orderloom.llm.tables import (
    with_hash_ordered_offsets,
    prepare_join_side,
    pack_rows,
    read_table,
)
from orderloom.llm.words import (
    HASH_BASE,
    LETTERS_AND_DIGITS,
    Vocabulary,
    distinct,
    hash_windows,
    hash_words,
    apply_text_udf,
    concat_ranges,
)
from orderloom.operators.joins import lookup_join, union_all
from orderloom.session import materialize, materialize_with_metrics

_INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 2**64))
# Per-item overhead in addition to the text, so that blocks of very short items stay bounded too.
_ITEM_BYTES = 64
_TILES_SCHEMA = (
    "array<struct<first_word: bigint, first_item_word: bigint, n_words: bigint>>"
)


@dataclass(frozen=True)
class TilingConfig:
    """Match thresholds and block size for greedy string tiling.

    A document matches an item if tiles of at least ``min_match`` words cover ``min_coverage`` of the item's words.
    At most ``block_bytes`` of the benchmark, plus one item, are indexed at once; this does not affect the result.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    block_bytes: int = 16 * 2**20

    def __post_init__(self) -> None:
        if not 0 < self.min_coverage <= 1 or min(self.min_match, self.block_bytes) < 1:
            raise ValueError(
                "The coverage must lie in (0, 1], and all sizes must be positive."
            )


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for each matching document-item pair.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased; positions are zero-based.
    Text is never truncated. Ties between equal-length matches go to the earliest position in the item, then in
    the document. Null or empty text, or text shorter than ``min_match`` words, never matches
    on either side. Duplicate documents and null IDs are preserved; benchmark items are deduplicated.
    Other columns are ignored, and either input may be empty.
    """
    with_matches = _find_benchmark_matches(
        documents.select("doc_id", "text"), benchmark, tiling
    )
    # A non-outer explode would make Spark infer a filter on the UDF result and run the search twice.
    return with_matches.selectExpr("row.doc_id", "inline_outer(found)").filter(
        "coverage > 0"
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, match count (``n_items``) and highest-coverage match."""
    top_match = "array_max(transform(found, held -> struct(held.coverage, held.item_id, size(held.tiles) AS n_tiles)))"
    with_matches = _find_benchmark_matches(
        documents.select("doc_id", "text"), benchmark, tiling
    )
    return with_matches.withColumn("worst", expr(top_match)).selectExpr(
        "row.doc_id",
        "worst IS NOT NULL AS contaminated",
        "bigint(size(found)) AS n_items",
        "coalesce(worst.coverage, 0) AS coverage",
        "coalesce(worst.n_tiles, 0) AS n_tiles",
        "worst.item_id",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return the rows with no ``find_overlaps`` match, unchanged. Rows sharing an ID are checked independently."""
    return (
        _find_benchmark_matches(documents, benchmark, tiling)
        .filter("size(found) = 0")
        .select("row.*")
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flag contaminated documents using the ``documents`` and ``benchmark`` tables in ``folder``."""
    return flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def split_benchmark(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split items with non-null text into one or more blocks, each exceeding ``block_bytes`` by at most its last item."""
    with_sizes = items.selectExpr(
        "item_id", "text", f"octet_length(text) + {_ITEM_BYTES}L AS size"
    )
    if with_sizes.selectExpr("coalesce(sum(size), 0)").first()[0] <= block_bytes:
        return [with_sizes.drop("size")]
    with_blocks = with_hash_ordered_offsets(
        with_sizes, "item_id, text", "size"
    ).withColumn("block", expr(f"start DIV {block_bytes}"))
    with_blocks, metrics = materialize_with_metrics(
        with_blocks, blocks="sort_array(collect_set(block))"
    )
    return [
        with_blocks.filter(col("block") == block_id).select("item_id", "text")
        for block_id in metrics["blocks"]
    ]


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, tiling: TilingConfig
) -> DataFrame:
    """Return each document as a ``row`` struct, with its benchmark matches in ``found``."""
    items = (
        benchmark.select("item_id", col("text").cast("binary"))
        .filter("text IS NOT NULL")
        .distinct()
    )
    *prior_blocks, last_block = split_benchmark(items, tiling.block_bytes)
    match_schema = f"struct<item_id: {dict(items.dtypes)['item_id']}, coverage: double, tiles: {_TILES_SCHEMA}>"

    def build_search_column(block: DataFrame) -> Column:
        block_items = block.collect()
        index = SeedIndex(
            [item.item_id for item in block_items],
            [bytes(item.text) for item in block_items],
            tiling,
        )
        return apply_text_udf(index.search, f"array<{match_schema}>", "text")

    def materialize_matches(block: DataFrame) -> DataFrame:
        matches = documents.select(
            xxhash64("text").alias("text_hash"),
            explode_outer(build_search_column(block)).alias("held"),
        )
        return materialize(matches.filter("held IS NOT NULL"))

    with_matches = pack_rows(
        documents, text_hash=xxhash64("text"), found=build_search_column(last_block)
    )
    if not prior_blocks:
        return with_matches
    prior_matches = aggregate(
        union_all(map(materialize_matches, prior_blocks)),
        ["text_hash"],
        earlier="collect_set(held)",
    )
    prior_matches = prepare_join_side(
        prior_matches,
        "aggregate(earlier, 32, (bytes, held) -> bytes + 64 + 40 * size(held.tiles))",
    )
    return lookup_join(with_matches, prior_matches, "text_hash").withColumn(
        "found", expr("concat(found, coalesce(earlier, array()))")
    )


class SeedIndex:
    """Inverted index from seed n-grams to their word positions in the concatenated benchmark items."""

    def __init__(self, ids: list, texts: list[bytes], tiling: TilingConfig) -> None:
        item_words = [hash_words([text], LETTERS_AND_DIGITS)[0] for text in texts]
        self._ids, self._tiling = ids, tiling
        self._lengths = np.array([len(words) for words in item_words], np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._words = np.concatenate([np.empty(0, np.uint64), *item_words])

        positions = concat_ranges(
            self._starts, np.maximum(self._lengths - tiling.min_match + 1, 0)
        )
        seed_hashes = hash_windows(self._words, tiling.min_match)[positions]
        order = np.argsort(seed_hashes)
        self._seeds = Vocabulary(seed_hashes)
        self._places = positions[order].astype(np.int32)
        self._first_place = np.append(
            seed_hashes[order].searchsorted(self._seeds.hashes), len(seed_hashes)
        ).astype(np.int32)

    def search(self, texts: list[bytes]) -> list[list[tuple]]:
        """Return the ID, coverage and tiles of every matching item for each text."""
        return [
            list(self._items_in(words))
            for words in hash_words(texts, LETTERS_AND_DIGITS)
        ]

    def _items_in(self, words: np.ndarray) -> Iterator[tuple]:
        ngram_size = self._tiling.min_match
        hits, seed_ids = self._seeds.find(hash_windows(words, ngram_size))
        candidates = list(self._candidates(distinct(seed_ids))) if len(hits) else []
        if not candidates:
            return
        order = np.argsort(seed_ids)
        rolling_hash = _RollingHash(words)
        hits, seed_ids = hits[order], seed_ids[order]
        for item_index, positions, shared_seed_ids in candidates:
            start = self._starts[item_index]
            length = self._lengths[item_index]
            hit_offsets = seed_ids.searchsorted(shared_seed_ids)
            candidate_hits = np.sort(
                hits[
                    concat_ranges(
                        hit_offsets,
                        seed_ids.searchsorted(shared_seed_ids, "right") - hit_offsets,
                    )
                ]
            )
            item_runs = _UnmarkedRuns(
                _RollingHash(self._words[start : start + length]), positions - start
            )
            tiles = _greedy_string_tiling(
                _UnmarkedRuns(rolling_hash, candidate_hits), item_runs, ngram_size
            )
            coverage = sum(tile[2] for tile in tiles) / length
            if coverage >= self._tiling.min_coverage:
                yield self._ids[item_index], coverage, tiles

    def _candidates(
        self, seed_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the index, seed positions and seed IDs of each item that could reach ``min_coverage``."""
        counts = self._first_place[seed_ids + 1] - self._first_place[seed_ids]
        positions = self._places[concat_ranges(self._first_place[seed_ids], counts)]
        order = np.argsort(positions)
        positions = positions[order]
        ngram_size = self._tiling.min_match
        item_indices = self._starts.searchsorted(positions, "right") - 1
        group_starts = np.flatnonzero(np.diff(item_indices, prepend=-1))
        max_covered_words = np.add.reduceat(
            np.minimum(np.diff(positions, prepend=-ngram_size), ngram_size),
            group_starts,
        )
        is_candidate = (
            max_covered_words / self._lengths[item_indices[group_starts]]
            >= self._tiling.min_coverage
        )
        if is_candidate.any():
            seed_ids = np.repeat(seed_ids, counts)[order]
            for start, end in np.array(list(pairwise([*group_starts, len(positions)])))[
                is_candidate
            ]:
                yield item_indices[start], positions[start:end], distinct(
                    seed_ids[start:end]
                )


class _RollingHash:
    """Computes the Karp-Rabin hash of any run of words in a text from two prefix sums."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self._sums = np.cumsum(
            np.append(np.uint64(0), words * np.cumprod(np.full(len(words), HASH_BASE)))
        )
        self._shifts = np.cumprod(np.full(len(words), _INVERSE_BASE))

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        return (self._sums[starts + length] - self._sums[starts]) * self._shifts[starts]


class _UnmarkedRuns:
    """Tracks sorted candidate match ``starts`` and the distance (``room``) from each to the next tile or end of text."""

    def __init__(self, rolling_hash: _RollingHash, starts: np.ndarray) -> None:
        self.running, self.starts = rolling_hash, starts
        self.room = len(rolling_hash.words) - starts

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        starts = self.starts[self.room >= length]
        return starts, self.running.of(starts, length)

    def mark(self, start: int, length: int) -> None:
        before_tile_end = self.starts < start + length
        self.room[before_tile_end] = np.minimum(
            self.room[before_tile_end], start - self.starts[before_tile_end]
        )


def _find_first_match(
    doc_runs: _UnmarkedRuns, item_runs: _UnmarkedRuns, length: int
) -> tuple[int, int] | None:
    """Return the document and item offsets of the first common unmarked run of ``length`` words, or None."""
    (doc_starts, doc_hashes), (item_starts, item_hashes) = doc_runs.windows(
        length
    ), item_runs.windows(length)
    for i in np.flatnonzero(np.isin(item_hashes, doc_hashes)):
        item_words = item_runs.running.words[item_starts[i] : item_starts[i] + length]
        for start in doc_starts[doc_hashes == item_hashes[i]]:
            if np.array_equal(
                doc_runs.running.words[start : start + length], item_words
            ):
                return int(start), int(item_starts[i])
    return None


def _greedy_string_tiling(
    doc_runs: _UnmarkedRuns, item_runs: _UnmarkedRuns, min_match: int
) -> list[tuple[int, int, int]]:
    """Mark the longest match until none remain. Lengths are found by binary search and never increase."""
    tiles, max_length = [], int(item_runs.room.max())
    while match := _find_first_match(doc_runs, item_runs, min_match):
        length, probe_length = min_match, max_length
        while length < max_length:
            if longer_match := _find_first_match(doc_runs, item_runs, probe_length):
                match, length = longer_match, probe_length
            else:
                max_length = probe_length - 1
            probe_length = (length + max_length + 1) // 2
        doc_runs.mark(match[0], length)
        item_runs.mark(match[1], length)
        tiles.append((*match, length))
    return tiles
