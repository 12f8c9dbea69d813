"""Tests for ARC and WARC archives. All captures are synthetic, and some files are deliberately corrupted."""

from __future__ import annotations

import base64
import gzip
import uuid
import zlib
from hashlib import sha1

import pytest
from pyspark.sql.functions import col

from orderloom.llm.arc import convert_arc, read_arc
from orderloom.llm.warc import read_warc, with_original_records, write_warc
from orderloom.session import create_small_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def make_arc_record(
    url: str,
    block: bytes,
    version: int = 1,
    date: str = "19961104142103",
    kind: str = "text/html",
) -> bytes:
    v2_fields = (
        "200 fac069150613fe55599cc7fa88aa089d - 209 old.arc " if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.1 {date} {kind} {v2_fields}{len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_version_block(version: int) -> bytes:
    return make_arc_record(
        "filedesc://old.arc",
        f"{version} 0 Someone\nURL and so on\n".encode(),
        version,
        kind="text/plain",
    )


@pytest.fixture
def legacy(tmp_path):
    (tmp_path / "arc").mkdir()
    return tmp_path / "arc"


@pytest.fixture
def convert(spark, legacy, tmp_path):
    def convert_and_read(**options):
        convert_arc(spark, str(legacy), str(tmp_path / "warc"), **options)
        return read_warc(spark, str(tmp_path / "warc"))

    return convert_and_read


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(spark, legacy, convert):
    edge_payload = (
        bytes(range(256))
        + b"\r\n\r\nWARC/1.1\r\n"
        + make_arc_record("http://inner.example/", b"not a record")
    )
    v1_records = [
        make_version_block(1),
        make_arc_record("http://a.example/x y", HTTP_HEADER + edge_payload),
    ]
    v1_records += [make_arc_record("dns:a.example", b"A", kind="text/dns")]
    v2_records = [
        make_version_block(2),
        make_arc_record("ftp://b.example/", b"", 2, "200102030405", "no-type"),
    ]
    v2_records += [
        make_arc_record(
            "http://c.example/",
            HTTP_HEADER,
            2,
            "20010230000000",
            "text/html; charset=x",
        )
    ]
    (legacy / "one.arc").write_bytes(b"".join(v1_records))
    (legacy / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))

    records = convert()
    http_content_type = "application/http;msgtype=response"
    expected = [
        (
            "response",
            "http://a.example/x%20y",
            "1996-11-04T14:21:03Z",
            http_content_type,
            HTTP_HEADER,
            edge_payload,
        ),
        ("response", "dns:a.example", "1996-11-04T14:21:03Z", "text/dns", b"", b"A"),
        (
            "resource",
            "ftp://b.example/",
            "2001-02-03T04:05:00Z",
            "application/octet-stream",
            b"",
            b"",
        ),
        (
            "response",
            "http://c.example/",
            "1970-01-01T00:00:00Z",
            http_content_type,
            HTTP_HEADER,
            b"",
        ),
    ]
    columns = "record_type url date content_type http_header payload payload_digest fault".split()
    captures = records.filter("record_type != 'warcinfo'")
    assert_rows_equal(
        captures.select(*columns),
        [(*row, sha1(row[-1]).hexdigest(), None) for row in expected],
    )
    version_blocks = records.filter("record_type = 'warcinfo'")
    assert_rows_equal(
        captures.select("warcinfo_id").distinct(), version_blocks.select("record_id")
    )

    arc_rows = read_arc(spark, str(legacy)).collect()
    expected_ids = [
        (f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{row.file}#{row.offset}').urn}>",)
        for row in arc_rows
    ]
    assert_rows_equal(records.select("record_id"), expected_ids)
    assert {(row.version, row.status) for row in arc_rows} == {(1, None), (2, "200")}


def test_writes_each_record_as_standard_warc_gzip_member(spark, tmp_path):
    rows = [
        ("resource", "<urn:x>", "http://a.example/\r\nX: y", b"hello"),
        (None, None, None, None),
    ]
    records = create_small_df(
        spark, rows, "record_type string, record_id string, url string, payload binary"
    )
    write_warc(with_conflicting_columns(records).coalesce(1), str(tmp_path / "warc"))
    (warc_path,) = (tmp_path / "warc").glob("*.warc.gz")
    decompressor = zlib.decompressobj(wbits=31)
    assert decompressor.decompress(warc_path.read_bytes()) == (
        b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\n"
        b"WARC-Target-URI: http://a.example/%0D%0AX: y\r\n"
        b"WARC-Block-Digest: sha1:"
        + base64.b32encode(sha1(b"hello").digest())
        + b"\r\n"
        b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
    )
    assert gzip.decompress(decompressor.unused_data).endswith(
        b"Content-Length: 0\r\n\r\n\r\n\r\n"
    )


@pytest.mark.parametrize("by_url", [False, True])
def test_deduplicates_large_payloads(legacy, convert, by_url, request):
    if by_url:
        request.getfixturevalue("no_broadcasts")
    for day in range(1, 4):
        captures = [
            make_arc_record(
                f"http://{n}.example/{day}",
                HTTP_HEADER + b"x" * n,
                date=f"2001010{day}",
            )
            for n in (999, 1000)
        ]
        (legacy / f"{day}.arc").write_bytes(make_version_block(1) + b"".join(captures))
    records = with_original_records(
        convert(priority=col("url") if by_url else None), "url"
    )
    revisits = records.filter("record_type = 'revisit'")
    original_url = f"http://1000.example/{3 if by_url else 1}"
    expected = (
        original_url,
        original_url,
        HTTP_HEADER,
        b"",
        sha1(b"x" * 1000).hexdigest(),
    )
    columns = "original.url refers_to_url http_header payload payload_digest".split()
    assert_rows_equal(revisits.select(*columns), [expected] * 2)
    assert records.filter("record_type = 'response'").count() == 4


def test_converts_duplicate_and_very_large_captures(legacy, convert):
    record = make_arc_record("http://a.example/", HTTP_HEADER + b"x" * 17_000_000)
    (legacy / "big.arc.gz").write_bytes(
        gzip.compress(
            make_version_block(1) + record + record + make_version_block(2), 1
        )
    )
    actual = (
        convert()
        .filter("url IS NOT NULL")
        .selectExpr("record_type", "length(payload)", "fault")
    )
    assert_rows_equal(actual, [("response", 17_000_000, None), ("revisit", 0, None)])


def test_reports_corruption_and_reads_subsequent_records(
    spark, legacy, convert, tmp_path
):
    valid = [
        make_arc_record(f"http://{i}.example/", HTTP_HEADER + b"line\nline")
        for i in range(4)
    ]
    record_template = (
        b"http://x.example/ 192.0.2.1 19961104142103 text/html %d\nabcdef\n"
    )
    too_long = record_template % 10**15
    too_short = record_template % 2
    parts = [
        make_version_block(1),
        valid[0],
        b"junk\nmore junk\n",
        valid[1],
        too_long,
        valid[2],
        too_short,
        valid[3],
    ]
    (legacy / "torn.arc.gz").write_bytes(gzip.compress(b"".join(parts)))
    (legacy / "cut.arc.gz").write_bytes(gzip.compress(make_version_block(1))[:20])
    (legacy / "future.arc").write_bytes(make_version_block(3) + valid[0])

    faults = [
        "unreadable header line",
        "wrong length",
        "wrong length",
        "damaged compression",
        "unknown ARC version",
    ]
    assert_rows_equal(
        read_arc(spark, str(legacy)).select("fault").dropna(),
        [(fault,) for fault in faults],
    )
    with pytest.raises(Exception, match=r"in file:\S+\.arc"):
        convert_arc(spark, str(legacy), str(tmp_path / "refused"))
    assert convert(skip_damage=True).filter("record_type = 'response'").count() == 4


def test_reports_modified_or_truncated_warc_records(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nWARC-Block-Digest: sha1:%s\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    )
    record %= sha1(b"ok").hexdigest().encode()
    (tmp_path / "a.warc").write_bytes(
        record.replace(b"\nok", b"\nno") + b"junk\n" + record + record[:-5]
    )
    faults = [row.fault for row in read_warc(spark, str(tmp_path)).collect()]
    assert faults == ["wrong block digest", "no record header", None, "wrong length"]


def test_empty_directory_returns_no_records(convert):
    assert convert().collect() == []
