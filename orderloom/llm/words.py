"""Convert texts to arrays of 64-bit word hashes inside Spark tasks, in size-bounded slices."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.compute import binary_length
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Byte translation tables that normalise text and map every separator to a space. Case folding is ASCII-only.
VERBATIM = re.sub(rb"[\x09-\x0D]", b" ", bytes(range(256)))
LOWER_CASE = VERBATIM.lower()
LETTERS_AND_DIGITS = re.sub(rb"[^0-9a-z\x80-\xFF]", b" ", LOWER_CASE)

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_SLICE_BYTES = 2**18
_ROW_BYTES = 2**9
_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def apply_text_udf(
    func: Callable[..., Iterable], return_type: str, *columns: str
) -> Column:
    """Apply ``func`` to text columns as an Arrow UDF, producing a column of ``return_type``.

    The function receives one list of UTF-8 bytes per column, with nulls as empty values, and returns
    one value per row. Each call gets about 256 KB, or one longer text, to limit memory use.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*batch: pa.Array) -> pa.Array:
        chunks = [
            pa.array(list(func(*texts)), arrow_type) for texts in slice_batch(batch)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(process_batch, spark_type)(*map(utf8, columns))


def utf8(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def slice_batch(batch: Sequence[pa.Array]) -> Iterator[list[list[bytes]]]:
    """Split a batch of binary columns into size-bounded slices of consecutive rows."""
    end_offsets = np.cumsum(
        sum(binary_length(column).to_numpy() for column in batch) + _ROW_BYTES
    )
    slice_starts = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES, prepend=-1))
    for start, end in pairwise([*slice_starts, len(end_offsets)]):
        yield [column[start:end].to_pylist() for column in batch]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts``, ``lengths`` and ``step``."""
    return np.repeat(
        starts - step * (np.cumsum(lengths) - lengths), lengths
    ) + np.arange(0, step * lengths.sum(), step)


def hash_words(texts: Sequence[bytes], translation_table: bytes) -> list[np.ndarray]:
    """Return each text's word hashes in order. ``translation_table`` is one of the byte tables above."""
    joined = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = word_bounds[::2], word_bounds[1::2]

    # Read each word in 8-byte chunks and hash each chunk with its offset from the end of the word.
    n_chunks = (ends - starts + 7) >> 3
    offsets = concat_ranges(starts, n_chunks, 8)
    bytes_left = np.repeat(ends, n_chunks) - offsets
    chunks = (
        np.ndarray(len(joined) - 7, "<u8", joined, strides=1)[offsets]
        & _BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    prefix_sums = np.cumsum(mix64(chunks + bytes_left.view(np.uint64) * HASH_BASE))
    hashes = np.diff(prefix_sums[np.cumsum(n_chunks) - 1], prepend=np.uint64(0))

    text_bounds = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    return [hashes[start:end] for start, end in pairwise(text_bounds.tolist())]


def hash_windows(words: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window (n-gram) of ``window_size`` words, indexed by start position."""
    n_windows = max(len(words) - window_size + 1, 0)
    hashes = words[:n_windows].copy()
    for offset in range(1, window_size):
        hashes *= HASH_BASE
        hashes += words[offset : offset + n_windows]
    return hashes


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def count_covered_words(starts: np.ndarray, window_size: int) -> int:
    """Count the words covered by at least one window of ``window_size`` words. ``starts`` must be ascending."""
    return (
        int(np.minimum(np.diff(starts), window_size).sum()) + window_size
        if len(starts)
        else 0
    )


class Vocabulary:
    """A fixed set of hashes with ids in ascending hash order, and a prefix filter for fast negative lookups."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = distinct(hashes)
        prefix_bits = len(self.hashes).bit_length() + 4
        self._shift = 64 - prefix_bits
        self._leading_bits = np.zeros(2**prefix_bits, bool)
        self._leading_bits[self.hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``hashes`` and return the input positions and vocabulary ids of the matches."""
        positions = self._leading_bits[
            (hashes >> self._shift).view(np.int64)
        ].nonzero()[0]
        candidates = hashes[positions]
        ids = self.hashes.searchsorted(candidates)
        is_match = self.hashes.take(ids, mode="clip") == candidates
        return positions[is_match], ids[is_match]
