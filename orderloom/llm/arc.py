"""Read legacy ARC archives, versions 1 and 2, and convert them to WARC.

An ARC record consists of a header line, a content block of the declared length, and a line feed.
Each archive begins with a version block, whose URL starts with ``filedesc://`` and whose content
starts with the version number. The version determines the header fields for the whole archive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from orderloom.llm.archive_files import read_exact, read_records, split_http_block
from orderloom.llm.warc import mark_revisits, write_warc

# Legacy crawlers left spaces in URLs and content types, so match fields by pattern instead of splitting.
_COMMON_HEADER_PATTERN = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?) "
)
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_HEADER_PATTERN + rb"(?P<length>\d{1,18})\r?\n"),
    2: re.compile(
        _COMMON_HEADER_PATTERN
        + rb"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+ (?P<length>\d{1,18})\r?\n"
    ),
}
_MAX_LINE_BYTES = 2**20
_RECORD_SCHEMA = (
    "offset bigint, archive_offset bigint, version int, url string, ip string, date string, content_type string,"
    " status string, checksum string, location string, http_header binary, payload binary"
)
# URL namespace for name-based UUIDs (RFC 4122).
_URL_NAMESPACE = "X'6BA7B8119DAD11D180B400C04FD430C8'"


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from all ARC files under ``path``, including gzipped and concatenated archives.

    Each row has its ``file``, uncompressed ``offset``, the ``archive_offset`` of its version block, the header
    fields (version 2 fields are null in version 1), and the content split into ``http_header`` and
    ``payload``. A corrupt region produces one row with ``fault`` set, and parsing resumes at the next header line.
    """
    return read_records(spark, path, _parse_records, _RECORD_SCHEMA)


def to_warc_records(records: DataFrame) -> DataFrame:
    """Convert each valid row from ``read_arc`` to the equivalent WARC record.

    Version blocks map to ``warcinfo``, HTTP and DNS responses to ``response``, and everything else to
    ``resource``. The record ID is a UUIDv5 of the file and offset, so it is stable across reruns and unique
    across duplicate captures. Dates are zero-padded to second precision; invalid dates default to the Unix epoch.
    """
    padded_date = "rpad(date, 14, '0')"
    timestamp = f"""regexp_replace({padded_date}, '(....)(..)(..)(..)(..)(..)', '$1-$2-$3T$4:$5:$6')"""
    is_warcinfo = "startswith(url, 'filedesc://')"
    is_http = "length(http_header) > 0"
    return records.filter("fault IS NULL").selectExpr(
        f"""CASE WHEN {is_warcinfo} THEN 'warcinfo' WHEN {is_http} OR startswith(url, 'dns:') THEN 'response'
            ELSE 'resource' END AS record_type""",
        f"{_record_id('offset')} AS record_id",
        f"concat(if(try_cast({timestamp} AS timestamp_ntz) IS NULL, '1970-01-01T00:00:00', {timestamp}), 'Z') AS date",
        f"if({is_warcinfo}, NULL, replace(url, ' ', '%20')) AS url",
        f"if({is_warcinfo} OR ip IN ('-', '0', '0.0.0.0'), NULL, ip) AS ip",
        f"if({is_warcinfo}, NULL, {_record_id('archive_offset')}) AS warcinfo_id",
        f"if({is_warcinfo}, NULL, sha1(payload)) AS payload_digest",
        f"""CASE WHEN {is_http} THEN 'application/http;msgtype=response' WHEN contains(content_type, '/')
            THEN content_type ELSE 'application/octet-stream' END AS content_type""",
        "http_header",
        "payload",
    )


def convert_arc(
    spark: SparkSession,
    source: str,
    destination: str,
    min_revisit_bytes: int | None = 1000,
    priority: Column | None = None,
    skip_damage: bool = False,
) -> None:
    """Convert the ARC files under ``source`` to WARC and write them to the new directory ``destination``.

    Identical payloads are deduplicated with ``mark_revisits`` unless ``min_revisit_bytes`` is None.
    Empty and very large payloads get no special handling, and empty input produces no records. Corrupt data
    fails the job with its file and offset unless ``skip_damage`` is set; use ``read_arc`` to list the errors.
    """
    records = read_arc(spark, source)
    if not skip_damage:
        error_message = "concat_ws(' ', fault, 'in', file, 'at', string(offset))"
        records = records.withColumn(
            "fault", expr(f"if(fault IS NULL, fault, raise_error({error_message}))")
        )
    warc_records = to_warc_records(records)
    if min_revisit_bytes is not None:
        warc_records = mark_revisits(warc_records, min_revisit_bytes, priority)
    write_warc(warc_records, destination)


def _record_id(offset_col: str) -> str:
    digest = f"sha1(concat({_URL_NAMESPACE}, binary(concat(file, '#', string({offset_col})))))"
    variant = f"translate(substr({digest}, 17, 1), '0123456789abcdef', '{'89ab' * 4}')"
    urn_template = f"concat('<urn:uuid:$1-$2-5$3-', {variant}, '$4-$5>')"
    return f"regexp_replace({digest}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}}).*', {urn_template})"


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    version = None
    archive_offset = None
    in_corrupt_region = False
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        offset = stream.tell() - len(line)
        is_version_block = line.startswith(b"filedesc://")
        if is_version_block:
            version = {b"1": 1, b"2": 2}.get(stream.peek(1)[:1])
            archive_offset = offset
        header = _HEADER_PATTERNS[version].fullmatch(line) if version else None
        if not header:
            if not in_corrupt_region:
                yield {
                    "offset": offset,
                    "fault": (
                        "unreadable header line" if version else "unknown ARC version"
                    ),
                }
            in_corrupt_region = True
            continue

        block = read_exact(stream, int(header["length"]))
        # Writers disagree on whether the blank line after a version block counts towards its length.
        if in_corrupt_region := block is None or not (
            is_version_block or stream.peek(1)[:1] in b"\r\n"
        ):
            yield {"offset": offset, "fault": "wrong length"}
            stream.seek(offset + len(line))
            continue
        fields = {
            name: value.decode(errors="replace")
            for name, value in header.groupdict().items()
        }
        yield fields | split_http_block(block) | {
            "offset": offset,
            "archive_offset": archive_offset,
            "version": version,
        }
