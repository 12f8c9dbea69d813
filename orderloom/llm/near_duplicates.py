"""Cluster near-duplicates using MinHash LSH and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

1. Compute each text's MinHash band keys and odd sketch, a bitmap in which each sample flips one bit.
   Documents with identical shingle sets are reduced to one representative.
2. Documents that share a band key form a bucket. Each is paired only with the bucket's hub.
3. Equal samples cancel in the XOR of two sketches, so its population count estimates the similarity.
   Texts are fetched only for pairs that pass this filter, to verify the match on the full shingle sets.
4. If a bucket still spans multiple components, its remaining pairs are pruned by a lossless prefix
   filter and then verified in the same way.

Buckets are never capped, collected into a single task or expanded into all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from orderloom.functions.sql_text import aggregate
from orderloom.llm.tables import document_key, prepare_join_side, read_table
from orderloom.llm.words import (
    LOWER_CASE,
    distinct,
    hash_windows,
    hash_words,
    apply_text_udf,
    mix64,
)
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup_join, semi_join
from orderloom.session import materialize, materialize_with_metrics

_SIGNATURE_SCHEMA = "struct<size: bigint, fingerprint: binary, sketch: array<bigint>, bands: array<bigint>>"
_SHINGLE_BATCH_SIZE = 1024
# A pair at the threshold fails the sketch filter only if it is this many standard deviations from its mean.
_SKETCH_MARGIN = 5.5
# Comparisons per prefix entry before components are merged, so merged documents can skip the remaining ones.
_COMPARISONS_PER_PASS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: two texts match if the Jaccard similarity of their word shingles is at least ``threshold``.

    A pair shares no band with probability ``(1 - similarity ** band_rows) ** bands``. With the
    defaults that is two in a million at 0.75, and five in a billion at 0.8.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 48
    band_rows: int = 5
    sketch_bits: int = 512

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and all sizes must be positive."
            )
        if self.sketch_bits < 64 or self.sketch_bits % 64:
            raise ValueError("A sketch takes a multiple of 64 bits.")

    @property
    def samples(self) -> int:
        """The number of MinHash samples per text."""
        return self.bands * self.band_rows

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity needed to pass the sketch filter."""
        flips = 2 * self.samples * (1 - self.threshold)
        decay = math.exp(-2 * flips / self.sketch_bits)
        sampling_variance = 2 * flips * self.threshold * decay**2
        collision_variance = self.sketch_bits / 4 * (1 - decay**2) - flips * decay**2
        lower_bound = (
            decay
            - 2
            * _SKETCH_MARGIN
            * math.sqrt(sampling_variance + collision_variance)
            / self.sketch_bits
        )
        return (
            1 + self.sketch_bits / (4 * self.samples) * math.log(lower_bound)
            if lower_bound > 0
            else 0.0
        )

    def estimate(self, sketch: str, other: str) -> str:
        """Build a SQL expression that estimates similarity from two sketch columns; 0 if half their bits differ."""
        hamming_distance = " + ".join(
            f"bit_count({sketch}[{i}] ^ {other}[{i}])"
            for i in range(self.sketch_bits // 64)
        )
        scale = self.sketch_bits / (4 * self.samples)
        return f"greatest(0D, 1 + {scale}D * ln(1 - 2 * ({hamming_distance}) / {self.sketch_bits}))"

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes, ascending. A text shorter than a shingle is one shingle."""
        return [
            distinct(hash_windows(words, min(self.shingle_words, len(words) or 1)))
            for words in hash_words(texts, LOWER_CASE)
        ]

    def sign(self, texts: list[bytes]) -> Iterator[tuple]:
        """Yield the size, fingerprint, odd sketch and band keys of each text's shingle set."""
        shingle_sets = self.shingle_sets(texts)
        sample_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        multipliers = mix64(sample_ids).astype(np.uint32) | 1
        minhashes = np.full((len(shingle_sets), self.samples), 2**32 - 1, np.uint32)
        for shingles, minhash in zip(shingle_sets, minhashes, strict=True):
            hashes32 = (shingles >> 32).astype(np.uint32)[:, None]
            for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    minhash,
                    (hashes32[start : start + _SHINGLE_BATCH_SIZE] * multipliers).min(
                        axis=0
                    ),
                    out=minhash,
                )

        samples = mix64(minhashes | (sample_ids << 32))
        bands = (
            samples.reshape(len(shingle_sets), self.bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )
        parity = np.zeros((len(shingle_sets), self.sketch_bits), np.uint8)
        np.bitwise_xor.at(
            parity,
            (np.arange(len(shingle_sets))[:, None], samples % self.sketch_bits),
            1,
        )
        sketches = np.packbits(parity, axis=1).view(np.int64)
        for shingles, sketch, band_keys in zip(
            shingle_sets, sketches, bands, strict=True
        ):
            yield len(shingles), hashlib.blake2b(
                shingles, digest_size=16
            ).digest(), sketch, band_keys

    def confirm(self, texts: list[bytes], others: list[bytes]) -> Iterator[bool]:
        """Yield whether the exact Jaccard similarity of each pair of texts meets the threshold."""
        numerator, denominator = self.ratio
        for left, right in zip(
            self.shingle_sets(texts), self.shingle_sets(others), strict=True
        ):
            overlap = len(np.intersect1d(left, right, assume_unique=True))
            yield denominator * overlap >= numerator * (
                len(left) + len(right) - overlap
            )


def group_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` (its cluster's smallest id) and ``kept``.

    Words are split on ASCII whitespace, and A to Z are lowercased. Texts are never truncated; a null
    or blank text has no shingles and matches nothing. Rows that share an id are treated as one
    document, represented by the text with the smallest hash. Rows with a null id cannot be identified
    and are omitted. Other columns are ignored, and empty input produces an empty result.
    """
    return _cluster_documents(documents, config).selectExpr(
        "id AS doc_id",
        "size AS n_shingles",
        "component AS component_id",
        "id = component AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per cluster found by ``group_near_duplicates``, plus all rows with a null id."""
    duplicates = prepare_join_side(
        _cluster_documents(documents, config).filter("id != component OR n_rows > 1")
    )
    unaffected = documents.join(
        duplicates, documents["doc_id"] == duplicates["id"], "left_anti"
    )
    repeated_representatives = duplicates.filter("id = component")
    if repeated_representatives.isEmpty():
        return unaffected
    rows = documents.join(
        repeated_representatives,
        document_key(documents) == repeated_representatives["key"],
        "left_semi",
    )
    deduplicated = rows.groupBy("doc_id").agg(
        min_by(struct("*"), to_json(struct("*"))).alias("row")
    )
    return unaffected.unionByName(deduplicated.select("row.*"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the near-duplicate cluster of each document in a folder's ``documents`` table."""
    return group_near_duplicates(read_table(spark, folder, "documents"))


def _cluster_documents(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each ``id`` with its text ``key``, shingle set ``size``, ``n_rows`` and ``component``."""
    keyed_docs = documents.select(
        col("doc_id").alias("id"), document_key(documents).alias("key"), "text"
    )
    keyed_docs = keyed_docs.filter("id IS NOT NULL")
    signatures = keyed_docs.withColumn(
        "signature", apply_text_udf(config.sign, _SIGNATURE_SCHEMA, "text")
    )
    signatures = materialize(
        signatures.selectExpr(
            "monotonically_increasing_id() AS row_no", "id", "key", "signature.*"
        )
    )
    by_id = aggregate(
        signatures,
        ["id"],
        chosen="min(struct(key, row_no, size, fingerprint))",
        n_rows="count(1)",
    )
    by_id = materialize(by_id.select("id", "chosen.*", "n_rows"))
    by_fingerprint = aggregate(
        by_id.filter("size > 0"), ["fingerprint"], chosen="min(struct(id, key, row_no))"
    )
    by_fingerprint = materialize(by_fingerprint.select("fingerprint", "chosen.*"))

    unique_signatures = semi_join(signatures, by_fingerprint.select("row_no"))
    members = materialize(_get_bucket_members(unique_signatures))
    candidate_keys = prepare_join_side(
        semi_join(by_fingerprint, members.select("id")).select("key")
    )
    texts = materialize(
        keyed_docs.join(candidate_keys, "key", "left_semi")
        .select("id", "text")
        .dropDuplicates(["id"])
    )
    verifier = _PairVerifier(
        config, materialize(unique_signatures.select("id", "sketch")), texts
    )

    components = connected_components(
        verifier.links(_build_hub_pairs(members))
    ).withColumnRenamed("node", "id")
    unresolved = texts.join(
        prepare_join_side(_find_unresolved_ids(members, components)), "id", "left_semi"
    )
    components = _merge_remaining_groups(
        materialize(_build_prefix_index(unresolved, config)), components, verifier
    )

    fingerprint_components = _with_component(by_fingerprint, components).select(
        "fingerprint", "component"
    )
    return lookup_join(by_id, fingerprint_components, "fingerprint").selectExpr(
        "id", "key", "size", "n_rows", "coalesce(component, id) AS component"
    )


@dataclass(frozen=True)
class _PairVerifier:
    similarity: SimilarityConfig
    sketches: DataFrame
    texts: DataFrame

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs (``id``, ``other``) that pass the sketch filter and then the exact Jaccard check."""
        estimate = expr(self.similarity.estimate("sketch", "other_sketch"))
        candidates = self._on_both_ends(pairs, self.sketches, "sketch").filter(
            estimate >= self.similarity.least_estimate
        )
        is_match = apply_text_udf(
            self.similarity.confirm, "boolean", "text", "other_text"
        )
        return (
            self._on_both_ends(candidates, self.texts, "text")
            .filter(is_match)
            .select(*pairs.columns)
        )

    @staticmethod
    def _on_both_ends(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        other_side = table.selectExpr("id AS other", f"{column} AS other_{column}")
        return lookup_join(
            lookup_join(pairs, table, "id", how="inner"),
            other_side,
            "other",
            how="inner",
        )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return lookup_join(rows, components, "id").withColumn(
        "component", coalesce("component", "id")
    )


def _explode_bands(rows: DataFrame) -> DataFrame:
    return rows.withColumn("band", explode("bands")).drop("bands")


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return each ``id`` that shares a bucket, with its shared ``bands`` and total collision count (``company``)."""
    entries = _explode_bands(signatures.select("id", "bands"))
    shared_buckets = aggregate(entries, ["band"], others="count(1) - 1").filter(
        "others > 0"
    )
    collisions = lookup_join(entries, shared_buckets, "band", how="inner")
    return aggregate(
        collisions, ["id"], bands="collect_list(band)", company="sum(others)"
    )


def _build_hub_pairs(members: DataFrame) -> DataFrame:
    """Pair each bucket member with the bucket's hub: the member with the most collisions, likely the original."""
    entries = _explode_bands(members)
    hubs = aggregate(entries, ["band"], other="max(struct(company, id)).id")
    return (
        lookup_join(entries, hubs, "band", how="inner")
        .filter("id != other")
        .select("id", "other")
        .distinct()
    )


def _find_unresolved_ids(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ids in buckets that span multiple components and contain non-hub pairs."""
    entries = _explode_bands(_with_component(members, components))
    buckets = aggregate(
        entries, ["band"], mixed="count(1) > 2 AND min(component) < max(component)"
    )
    return (
        semi_join(entries, buckets.filter("mixed").select("band"))
        .select("id")
        .distinct()
    )


def _build_prefix_index(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Index each shingle that could be the rarest one a text shares with a matching text.

    In that case the overlap is at most ``rest``, the number of the text's shingles from that one on. This bounds
    the other set's size by ``reach``. Boilerplate is therefore indexed only for texts that contain little else.
    """

    def hash_shingles(batch: list[bytes]) -> list[np.ndarray]:
        return [hashes.view(np.int64) for hashes in config.shingle_sets(batch)]

    numerator, denominator = config.ratio
    shingle_sets = texts.select(
        "id", apply_text_udf(hash_shingles, "array<bigint>", "text").alias("shingles")
    )
    entries = shingle_sets.selectExpr("id", "size(shingles) AS size", "shingles")
    entries = entries.selectExpr("id", "size", "explode_outer(shingles) AS shingle")
    shared_shingles = aggregate(entries, ["shingle"], uses="count(1)").filter(
        "uses > 1"
    )
    max_overlap = expr(
        "bigint(row_number() OVER (PARTITION BY id ORDER BY uses DESC, shingle))"
    )
    ranked = lookup_join(entries, shared_shingles, "shingle", how="inner").withColumn(
        "rest", max_overlap
    )
    return ranked.filter(f"rest * {denominator} >= size * {numerator}L").selectExpr(
        "id",
        "shingle",
        "size",
        f"rest * {numerator + denominator} DIV {numerator} - size AS reach",
    )


def _merge_remaining_groups(
    entries: DataFrame, components: DataFrame, verifier: _PairVerifier
) -> DataFrame:
    """Merge components connected by a verified match between two prefix index entries.

    Each entry probes only candidates of a compatible size in larger components, so members of a huge
    component are never compared with each other. One pass is usually enough. If many comparisons are needed,
    each pass samples a growing fraction of the candidates, and documents stop probing a component once merged
    into it. Merges change which side of a pair is the candidate, so the final pass includes all candidates.
    """
    sample_fraction = 0.0
    while sample_fraction < 1:
        component_sizes = aggregate(components, ["component"], weight="count(1)")
        ranked = lookup_join(
            _with_component(entries, components), component_sizes, "component"
        )
        ranked = ranked.selectExpr(
            *entries.columns, "struct(coalesce(weight, 0) AS weight, component) AS rank"
        )
        ranked, index_metrics = materialize_with_metrics(ranked, entries="count(1)")
        candidates = ranked.selectExpr(
            "shingle",
            "id AS other",
            "size AS other_size",
            "reach AS other_reach",
            "rank AS other_rank",
        )
        candidate_stats = aggregate(
            candidates,
            ["shingle", "other_size"],
            top="max(other_rank)",
            widest="max(other_reach)",
            n="count(1)",
        )
        probes = lookup_join(ranked, candidate_stats, "shingle", how="inner")
        probes = probes.filter("rank < top AND other_size <= reach AND size <= widest")
        probes, probe_metrics = materialize_with_metrics(probes, comparisons="sum(n)")
        if not probe_metrics["comparisons"]:
            break

        sample_fraction = max(
            _COMPARISONS_PER_PASS
            * index_metrics["entries"]
            / probe_metrics["comparisons"],
            4 * sample_fraction,
        )
        uniform_hash = pmod(xxhash64("other"), lit(2**40)) / 2**40
        pairs = lookup_join(
            probes,
            candidates.filter(uniform_hash < sample_fraction),
            "shingle",
            "other_size",
            how="inner",
        )
        pairs = pairs.filter("rank < other_rank AND size <= other_reach").selectExpr(
            "id",
            "other",
            "rank.component AS component",
            "other_rank.component AS other_component",
        )
        components = _merged(
            components,
            verifier.links(pairs.distinct()).select("component", "other_component"),
        )
    return components


def _merged(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the component assignments after merging the components connected by ``edges``."""
    merge_map = connected_components(edges).selectExpr(
        "node AS component", "component AS merged"
    )
    relabelled = lookup_join(components, merge_map, "component").selectExpr(
        "id", "coalesce(merged, component) AS component"
    )
    return materialize(
        relabelled.unionByName(
            merge_map.selectExpr("component AS id", "merged AS component")
        )
    )
