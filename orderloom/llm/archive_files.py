"""Read and write web archives through built-in data sources, so any file system Spark supports will work."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.sources.folders import Folder, literal_path

_BATCH_BYTES = 4 * 2**20
_ROW_BYTES = 512
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")


def read_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``parse`` to each file under ``path`` and return the records with ``file`` and ``fault`` columns.

    Each task loads one raw file at a time (Spark's limit is 2 GB) and decompresses it as a stream
    into batches of a few megabytes. Corrupt gzip data produces a ``fault`` row and skips the rest of the file.
    """
    schema = StructType.fromDDL(f"file string, {schema_ddl}, fault string")
    arrow_schema = to_arrow_schema(schema)

    def parse_file(content: pa.Buffer) -> Iterator[dict]:
        stream = io.BufferedReader(pa.BufferReader(content))
        try:
            yield from parse(
                gzip.GzipFile(fileobj=stream)
                if stream.peek(2)[:2] == b"\x1f\x8b"
                else stream
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {"fault": "damaged compression"}

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for record in parse_file(content.as_buffer()):
                    rows.append(record | {"file": file_path})
                    buffered_bytes += _ROW_BYTES + len(record.get("payload") or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(literal_path(path))
    )
    return files.select("path", "content").mapInArrow(parse_batches, schema)


def write_records(
    df: DataFrame,
    serialise: Callable[[dict], bytes],
    path: str,
    suffix: str,
    compression_level: int,
) -> None:
    """Write each row as a separate gzip member to a new directory, with one file per task.

    Uses Spark's text writer so that only one attempt per task is committed. That writer requires a line
    separator, so each member's trailing zero byte doubles as one. Small members always end in zero;
    any member that does not is followed by an empty one.
    """

    def to_gzip_member(row: dict) -> bytes:
        compressed = zlib.compress(serialise(row), compression_level, wbits=31)
        return (
            compressed + zlib.compress(b"", wbits=31) if compressed[-1] else compressed
        )[:-1]

    def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_per_slice = max(len(batch) * _BATCH_BYTES // (batch.nbytes or 1), 1)
            for start in range(0, len(batch), rows_per_slice):
                members = map(
                    to_gzip_member, batch.slice(start, rows_per_slice).to_pylist()
                )
                yield pa.record_batch({"member": pa.array(members, pa.binary())})

    members = df.mapInArrow(compress_batches, "member binary").selectExpr(
        "string(member)"
    )
    members.write.text(path, compression="none", lineSep="\0")
    folder = Folder(df.sparkSession, path)
    for name in folder.names("part-*.txt"):
        folder.rename(name, name.removesuffix(".txt") + suffix)


def read_exact(stream: BinaryIO, length: int) -> bytes | None:
    """Read exactly ``length`` bytes, or return None on early EOF.

    Reads in chunks so that a corrupt length cannot trigger a huge upfront allocation.
    """
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return None if length else b"".join(chunks)


def split_http_block(block: bytes) -> dict:
    """Split a content block into ``http_header`` (if any, including the trailing blank line) and ``payload``."""
    if not block.startswith(b"HTTP/"):
        return {"http_header": b"", "payload": block}
    header_end = (
        match.end() if (match := _HTTP_HEADER_END.search(block)) else len(block)
    )
    return {"http_header": block[:header_end], "payload": block[header_end:]}
