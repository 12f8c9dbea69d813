"""Score text quality with a k-nearest-neighbours classifier in a latent semantic space.

Each text has three equally weighted feature groups: words, word shapes, and the distance to each
bigram's previous occurrence. Its TF-IDF vector is projected onto the leading singular vectors of the
training examples. Neighbour search is exact: every document is compared with every example, in batches.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, expr, xxhash64

from orderloom.functions.sql_text import aggregate
from orderloom.llm.tables import document_key, read_table
from orderloom.llm.words import (
    LOWER_CASE,
    VERBATIM,
    hash_windows,
    hash_words,
    apply_text_udf,
    slice_batch,
    utf8,
)
from orderloom.operators.joins import lookup_join

_WORD_TERMS = 512
_SHAPE_TERMS = 512
_RECURRENCE_TERMS = 32
_TERM_OFFSETS = np.cumsum([0, _WORD_TERMS, _SHAPE_TERMS, _RECURRENCE_TERMS])
_N_TERMS = int(_TERM_OFFSETS[-1])

# A word shape preserves punctuation and maps letters and digits to their character class.
_WORD_SHAPE_TABLE = VERBATIM.translate(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    )
)
# Floating-point tolerance: cosine similarities closer than this count as a tie.
_EPSILON = 1e-9


@dataclass(frozen=True)
class NeighbourModel:
    """A fitted k-NN model: IDF weights, the latent ``basis``, and the examples' unit ``vectors`` and ``labels``."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: list[bytes]) -> np.ndarray:
        """Embed texts as unit vectors in the latent space. A text with no words maps to the zero vector."""
        return _l2_normalise(_tf_idf(_term_counts(texts), self.idf) @ self.basis)

    def vote(self, texts: list[bytes], neighbours: int) -> np.ndarray:
        """Return the mean label of each text's nearest examples, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        similarities = self.embed(texts) @ self.vectors.T
        kth = max(len(self.labels) - neighbours, 0)
        cutoff = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - _EPSILON, _EPSILON
        )
        similarities *= similarities >= cutoff
        weight_sums = similarities.sum(axis=1)
        return np.round(
            similarities @ self.labels / np.where(weight_sums > 0, weight_sums, 1), 9
        )


def fit_neighbours(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 4096,
    dimensions: int = 64,
) -> NeighbourModel:
    """Fit a model on the ``label`` (0 or 1) of at most ``max_examples`` documents, sampled by hash.

    This limit bounds the model size and the data collected to the driver, regardless of corpus size.
    Document frequencies are computed over all documents. Null labels and labels with a null or unknown
    ``doc_id`` are dropped. Multiple labels for one id are averaged, and a duplicate document
    counts as one example. Other columns are ignored, and either DataFrame may be empty.
    """
    mean_labels = aggregate(
        labels.dropna(subset=["doc_id", "label"]),
        ["doc_id"],
        label="avg(double(label))",
    )
    labelled = lookup_join(
        documents.select("doc_id").distinct(), mean_labels, "doc_id", how="inner"
    )
    sampled = broadcast(
        labelled.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples = documents.select(
        "doc_id", "text", document_key(documents).alias("key")
    ).join(sampled, "doc_id")
    examples = examples.withColumn(
        "terms", apply_text_udf(_term_counts, "array<int>", "text")
    )
    table = (
        aggregate(examples, ["doc_id", "label"], terms="min_by(terms, key)")
        .toArrow()
        .sort_by("doc_id")
    )
    counts = table["terms"].combine_chunks().flatten().to_numpy().reshape(-1, _N_TERMS)

    idf = _inverse_document_frequencies(documents)
    features = _tf_idf(counts, idf)
    eigenvalues, eigenvectors = np.linalg.eigh(features.T @ features)
    basis = np.ascontiguousarray(
        eigenvectors[:, eigenvalues > _EPSILON][:, ::-1][:, :dimensions]
    )
    return NeighbourModel(
        idf, basis, _l2_normalise(features @ basis), table["label"].to_numpy()
    )


def score_quality(
    documents: DataFrame, model: NeighbourModel, neighbours: int = 9
) -> DataFrame:
    """Add a ``score`` from 0 to 1 to each row, based only on its full ``text``. No shuffle is needed.

    All examples tied with the k-th neighbour vote. A text similar to no example, such as a null or
    empty text, scores 0. If the model has no examples, every text scores 0.5. Duplicate rows get
    the same score, and any existing ``score`` column is overwritten.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))
    score = apply_text_udf(
        lambda texts: NeighbourModel(**broadcast_model.value).vote(texts, neighbours),
        "double",
        "text",
    )
    return documents.withColumn("score", score)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all of a folder's ``documents``, training on its quality ``labels`` with one third held out."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = (
        read_table(spark, folder, "labels")
        .filter(~is_held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    scored = score_quality(documents, fit_neighbours(documents, labels))
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def _term_counts(texts: list[bytes]) -> np.ndarray:
    counts = np.zeros((len(texts), _N_TERMS), np.int32)
    for row, words, shapes in zip(
        counts,
        hash_words(texts, LOWER_CASE),
        hash_words(texts, _WORD_SHAPE_TABLE),
        strict=True,
    ):
        feature_groups = (
            words % _WORD_TERMS,
            shapes % _SHAPE_TERMS,
            _recurrence_distances(hash_windows(words, 2)),
        )
        term_ids = [
            group.astype(np.intp) + offset
            for group, offset in zip(feature_groups, _TERM_OFFSETS[:-1], strict=True)
        ]
        row[:] = np.bincount(np.concatenate(term_ids), minlength=_N_TERMS)
    return counts


def _recurrence_distances(values: np.ndarray) -> np.ndarray:
    """Return the bit length of each value's distance to its previous occurrence (0 if none), in arbitrary order."""
    positions = np.argsort(values, kind="stable")
    distances = np.zeros(len(values))
    distances[1:] = np.where(
        values[positions[1:]] == values[positions[:-1]],
        positions[1:] - positions[:-1],
        0,
    )
    return np.frexp(distances)[1]


def _inverse_document_frequencies(documents: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights. Each partition emits one row per term, with its document count as an extra term."""

    def count_document_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_N_TERMS + 1, np.int64)
        for batch in batches:
            for (texts,) in slice_batch(batch.columns):
                totals += np.append(
                    np.count_nonzero(_term_counts(texts), axis=0), len(texts)
                )
        yield pa.record_batch({"term": np.arange(len(totals)), "n": totals})

    partial_counts = documents.select(utf8("text").alias("text")).mapInArrow(
        count_document_frequencies, "term bigint, n bigint"
    )
    totals = np.zeros(_N_TERMS + 1)
    for term, count in aggregate(partial_counts, ["term"], n="sum(n)").collect():
        totals[term] = count
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF vectors, L2-normalised per feature group.

    Square-root scaling dampens frequent terms and keeps a vector's direction independent of text length.
    """
    return np.hstack(
        [
            _l2_normalise(group)
            for group in np.hsplit(np.sqrt(counts) * idf, _TERM_OFFSETS[1:-1])
        ]
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > _EPSILON, norms, np.inf)
