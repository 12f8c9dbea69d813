"""Read and write WARC 1.1 files, and deduplicate their payloads.

Each record is a row with the columns in ``FIELDS`` and its block split into ``http_header`` and ``payload``.
Digests are SHA-1, encoded as lowercase hex in rows and Base32 in files.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    struct,
    try_to_timestamp,
    unix_micros,
    when,
)

from orderloom.functions.sql_text import aggregate
from orderloom.llm.archive_files import (
    read_exact,
    read_records,
    split_http_block,
    write_records,
)
from orderloom.llm.tables import prepare_join_side, pack_rows, unpack_rows
from orderloom.operators.joins import lookup_join

# Maps column names to WARC header fields.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip": "WARC-IP-Address",
    "warcinfo_id": "WARC-Warcinfo-ID",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
}

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAYLOAD_TYPES = ("response", "resource")


def write_warc(records: DataFrame, path: str, compression_level: int = 4) -> None:
    """Write records to a new folder as ``.warc.gz`` files, compressing each record separately for random access.

    Null or missing fields are omitted, and line breaks in field values are percent-encoded. A null
    header or payload is treated as empty. Block digests and lengths are computed on write. Other
    columns are ignored, and empty input produces an archive with no records.
    """
    columns = [
        name for name in (*FIELDS, "http_header", "payload") if name in records.columns
    ]
    write_records(
        records.select(*columns), _serialise_record, path, ".warc.gz", compression_level
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all plain or gzipped WARC files under a path, adding each record's ``file`` and uncompressed ``offset``.

    ``fault`` is null for valid records and set on a block digest mismatch. A corrupt section of a
    file is reported as a separate row with ``fault`` set, and reading resumes after it.
    """
    schema = ", ".join(
        [
            "offset bigint",
            *(f"{name} string" for name in FIELDS),
            "http_header binary, payload binary",
        ]
    )
    return read_records(spark, path, _parse_records, schema)


def mark_revisits(
    records: DataFrame, min_bytes: int = 1000, priority: Column | None = None
) -> DataFrame:
    """Deduplicate response payloads of at least ``min_bytes`` by converting duplicates to revisit records.

    The response with the highest ``priority`` is kept as the original. On a tie, or with no priority,
    it is chosen by earliest date and then by id. A revisit keeps its HTTP header and payload digest.
    The input is scanned twice to keep payloads out of the aggregation by digest. Payloads are
    shuffled only if the lookup table of duplicated digests is too large to broadcast.
    """
    is_eligible = (col("record_type") == "response") & (
        F.length("payload") >= min_bytes
    )
    negated_timestamp = -unix_micros(try_to_timestamp("date"))
    rank = struct(
        (lit(0) if priority is None else priority).alias("priority"),
        negated_timestamp.alias("earliness"),
    )
    packed = pack_rows(
        records, digest=when(is_eligible, col("payload_digest")), rank=rank
    )
    original_expr = "max(struct(rank, row.record_id, row.url, row.date))"
    digest_groups = aggregate(
        packed.filter("digest IS NOT NULL"),
        ["digest"],
        original=original_expr,
        n="count(1)",
    )
    originals = prepare_join_side(
        digest_groups.filter("n > 1"), "200 + coalesce(octet_length(original.url), 0)"
    )

    is_revisit = "original.record_id != row.record_id"
    result = expr(f"""struct(
            if({is_revisit}, 'revisit', row.record_type) AS record_type,
            if({is_revisit}, X'', row.payload) AS payload,
            if({is_revisit}, original.record_id, NULL) AS refers_to,
            if({is_revisit}, original.url, NULL) AS refers_to_url,
            if({is_revisit}, original.date, NULL) AS refers_to_date)""")
    for name in {"refers_to", "refers_to_url", "refers_to_date"} & set(records.columns):
        result = result.withField(name, coalesce(result[name], col("row")[name]))
    return unpack_rows(
        lookup_join(packed, originals, "digest").withColumn("result", result), "result"
    )


def with_original_records(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record each revisit refers to; null for other records."""
    originals = records.filter(col("record_type").isin(*_PAYLOAD_TYPES))
    originals = originals.select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    base = records.drop("original")
    revisits = lookup_join(
        base.filter("refers_to IS NOT NULL"),
        originals.dropDuplicates(["refers_to"]),
        "refers_to",
    )
    return revisits.unionByName(
        base.filter("refers_to IS NULL"), allowMissingColumns=True
    )


def _serialise_record(record: dict) -> bytes:
    block = (record.get("http_header") or b"") + (record.get("payload") or b"")
    fields = {
        field: record[name]
        for name, field in FIELDS.items()
        if record.get(name) is not None
    }
    if digest := record.get("payload_digest"):
        fields["WARC-Payload-Digest"] = _format_digest(bytes.fromhex(digest))
    if record.get("record_type") == "revisit":
        fields["WARC-Profile"] = _REVISIT_PROFILE
    fields |= {
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = (
        f"{field}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for field, value in fields.items()
    )
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines, "", ""]).encode(), block, b"\r\n\r\n"]
    )


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    in_corrupt_section = False
    while line := stream.readline():
        offset = stream.tell() - len(line)
        if not line.startswith(b"WARC/"):
            if line.strip() and not in_corrupt_section:
                in_corrupt_section = True
                yield {"offset": offset, "fault": "no record header"}
            continue
        fields = {}
        while line := stream.readline().strip():
            field, _, value = line.decode(errors="replace").partition(":")
            fields[field.lower()] = value.strip(" \t")
        length = fields.get("content-length", "")
        block = (
            read_exact(stream, int(length))
            if re.fullmatch("[0-9]{1,18}", length)
            else None
        )
        if in_corrupt_section := block is None:
            yield {"offset": offset, "fault": "wrong length"}
            continue
        record = {name: fields.get(field.lower()) for name, field in FIELDS.items()}
        is_http = (record["content_type"] or "").startswith("application/http")
        is_digest_valid = _digest_to_hex(fields.get("warc-block-digest")) in (
            None,
            hashlib.sha1(block).hexdigest(),
        )
        yield record | (
            split_http_block(block)
            if is_http
            else {"http_header": b"", "payload": block}
        ) | {
            "offset": offset,
            "payload_digest": _digest_to_hex(record["payload_digest"]),
            "fault": None if is_digest_valid else "wrong block digest",
        }


def _format_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _digest_to_hex(digest_field: str | None) -> str | None:
    """Convert a SHA-1 digest field to hex, returning None for any other value."""
    match = re.fullmatch(
        r"sha1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", (digest_field or "").lower()
    )
    return match and (match[2] or base64.b32decode(match[1], casefold=True).hex())
