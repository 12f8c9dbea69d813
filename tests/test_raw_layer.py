"""Test CSV ingestion into the raw layer. All records, including malformed ones, are synthetic."""

from __future__ import annotations

import gzip
import os
import random
import threading
from dataclasses import replace
from datetime import date, datetime

import pytest

from orderloom.sources.headers import compare_headers, read_landed_headers
from orderloom.sources.landing import LandingZone
from orderloom.sources.raw_layer import LoadError, TableLoadResult
from orderloom.sources.records import read_records
from orderloom.sources.registry import RAW_TABLES, RawTable
from orderloom.streaming.ingest import start_ingest
from tests.builders import Landing
from tests.comparison import assert_rows_equal
from tests.plain_csv import expected_outcomes

SELLERS = "raw_sellers"
CUSTOMERS = "raw_customers"
FIRST_DAY = datetime(2025, 1, 2)

VALID_RECORDS = {
    "s1,01234,Lakeside,AA": ("s1", "01234", "Lakeside", "AA"),
    '"s2","a,b","say ""hi""",""""': ("s2", "a,b", 'say "hi"', '"'),
    's3,NULL,"null",None': ("s3", None, None, None),
    's4, NULL,none,""': ("s4", " NULL", "none", None),
    's5,"ends in \\",\\n, 😀\t': ("s5", "ends in \\", "\\n", " 😀\t"),
    "#6,short": ("#6", "short", None, None),
    's7,1,2,3,surplus,"more, still"': ("s7", "1", "2", "3"),
    ",,,": (None, None, None, None),
    "end of export": ("end of export", None, None, None),
}
MULTILINE_RECORDS = {
    's8,"two\nlines","\n\r\n",AA': ("s8", "two\nlines", "\n\r\n", "AA"),
    "   ": ("   ", None, None, None),
}
QUARANTINED_RECORDS = ["NULL", ",cut off", '"None",,lost', ",,,,,,", '""']


def read_data_columns(raw, table=SELLERS):
    return raw.read(table).drop("_loaded_at", "_source_file")


@pytest.fixture(params=["whole files", "split files"])
def raw(request, warehouse, settings):
    if request.param == "split files":
        settings(
            {
                "spark.sql.files.maxPartitionBytes": 150,
                "spark.sql.files.openCostInBytes": 1,
            }
        )
    return warehouse.raw


def load_sellers(mode, raw, landing):
    if mode == "batch":
        raw.load(landing, [SELLERS])
    else:
        start_ingest(raw, landing, SELLERS).awaitTermination()


def assert_load_reconciles(raw, files):
    outcomes = [
        (name, *outcome)
        for name, content in files.items()
        for outcome in expected_outcomes(content, 4)
    ]
    loaded = [
        (*values, FIRST_DAY, name)
        for name, outcome, values in outcomes
        if outcome == "loaded"
    ]
    assert_rows_equal(raw.read(SELLERS), loaded)
    quarantined_df = raw.quarantine([SELLERS]).select(
        "file_name", "reason", "record_text"
    )
    assert_rows_equal(
        quarantined_df, [outcome for outcome in outcomes if outcome[1] != "loaded"]
    )
    totals_df = raw.history([SELLERS]).selectExpr(
        "count(*)", "sum(record_count)", "sum(rows_loaded)"
    )
    assert_rows_equal(totals_df, [(len(files), len(outcomes), len(loaded))])


@pytest.mark.parametrize(
    "expected",
    [VALID_RECORDS, VALID_RECORDS | MULTILINE_RECORDS],
    ids=["single lines", "several lines"],
)
def test_every_record_is_loaded_or_quarantined(raw, landing, expected):
    records = [*expected, "", *QUARANTINED_RECORDS, *expected]
    landing.drop(SELLERS, *records)
    landing.drop(SELLERS, name="header only.csv")
    assert raw.load(landing, [SELLERS]) == [
        TableLoadResult(SELLERS, 2, 2 * len(expected))
    ]
    assert_rows_equal(
        raw.read(SELLERS),
        [(*row, FIRST_DAY, "export.csv") for row in expected.values()] * 2,
    )
    quarantined = [
        (SELLERS, "export.csv", FIRST_DAY, text, "ragged_without_key")
        for text in QUARANTINED_RECORDS
    ]
    assert_rows_equal(raw.quarantine([SELLERS]), quarantined)
    counts = (
        len(records) - 1,
        2 * len(expected),
        8 if "   " in expected else 6,
        len(QUARANTINED_RECORDS),
    )
    assert_rows_equal(
        raw.history([SELLERS]),
        [
            (SELLERS, "export.csv", FIRST_DAY, *counts),
            (SELLERS, "header only.csv", FIRST_DAY, 0, 0, 0, 0),
        ],
    )


def test_arbitrary_quoted_text_round_trips(raw, landing):
    rng = random.Random(1)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\n\n",
        "\r",
        "\\",
        " ",
        "\t",
        "é",
        "😀",
        "word",
        '",',
        ',"',
        "\0",
        "\uffff",
    ]
    rows = [
        (
            f"s{n}",
            *("".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(3)),
        )
        for n in range(60)
    ]
    rows.append(("long", "line\n" * 120, "x", "y"))
    landing.drop(
        SELLERS,
        *(
            ",".join('"' + text.replace('"', '""') + '"' for text in row)
            for row in rows
        ),
    )
    raw.load(landing, [SELLERS])
    assert_rows_equal(read_data_columns(raw), rows)


@pytest.mark.parametrize("mode", ["batch", "stream"])
def test_malformed_headers_unclosed_quotes_and_wide_records_do_not_affect_other_records(
    warehouse, landing, mode
):
    valid_csv = "".join(f"s{n},1,a,AA\n" for n in range(48))
    files = {
        "empty header": f"\n{valid_csv}",
        "quote in header": f'id,"zip\n{valid_csv}',
        "unclosed quote": f'header\ns48,5",a,AA\ns49,"never closed,AA\n{valid_csv}',
        "wide": f"header\ns48{',' * 260_000}\ns49,\uffff,a\ufffe+\uffffb,AA\n{valid_csv}",
    }
    for name, content in files.items():
        landing.drop(SELLERS, name=name).write_bytes(content.encode())
    load_sellers(mode, warehouse.raw, landing)
    assert_load_reconciles(warehouse.raw, files)
    counts_df = warehouse.raw.history([SELLERS]).select(
        "file_name", "rows_loaded", "rows_quarantined"
    )
    assert_rows_equal(
        counts_df, zip(files, (48, 48, 49, 50), (0, 0, 1, 0), strict=True)
    )


def test_malformed_quote_quarantines_only_first_line_of_record(raw, landing):
    malformed = ['s2,"x"y,z,AA', 's3,"cut', 's6,"never closed']
    landing.drop(
        SELLERS,
        's1,5",a,AA',
        *malformed[:2],
        "s4,b,c,AA",
        's5,1,"two\nlines",AA',
        malformed[2],
        "s7,g,h,AA",
    )
    raw.load(landing, [SELLERS])
    expected = [("s1", "a"), ("s4", "c"), ("s5", "two\nlines"), ("s7", "h")]
    assert_rows_equal(
        read_data_columns(raw).select("seller_id", "seller_city"), expected
    )
    assert_rows_equal(
        raw.quarantine([SELLERS]).select("record_text", "reason"),
        [(text, "broken_quote") for text in malformed],
    )


def test_fuzzed_quotes_and_line_endings_match_reference_parser(raw, landing):
    rng, files = random.Random(2), {}
    tokens = ['"', '""', ",", "\n", "\r\n", "\r", "a", " ", '",', ',"', '"\n', '\n"']
    for n in range(12):
        weights = [rng.random() ** 3 for _ in tokens]
        files[f"{n}.csv"] = "".join(rng.choices(tokens, weights, k=300)) + "\n"
        landing.drop(SELLERS, name=f"{n}.csv").write_bytes(files[f"{n}.csv"].encode())
    raw.load(landing, [SELLERS])
    assert_load_reconciles(raw, files)


def test_single_file_is_split_across_partitions(spark, landing, settings):
    settings({"spark.sql.files.maxPartitionBytes": 1000})
    path = landing.drop(SELLERS, *(['s1,1,"two\nlines",AA', "s2,1,a,AA"] * 300))
    with read_records(spark, [str(path)]) as records_df:
        assert records_df.count() == 600
        assert records_df.selectExpr("spark_partition_id()").distinct().count() >= 8


def test_oversized_record_raises_load_error_with_file_and_line(
    warehouse, landing, monkeypatch
):
    monkeypatch.setattr("orderloom.sources.records.MAX_RECORD_BYTES", 10)
    landing.drop(SELLERS, 's1,1,"two\nlines",AA')
    with pytest.raises(LoadError, match="line 2 of export.csv is too long"):
        warehouse.raw.load(landing, [SELLERS])


def test_backlog_is_read_in_batches_but_committed_once(warehouse, landing, monkeypatch):
    monkeypatch.setattr("orderloom.sources.raw_layer.FILES_PER_STEP", 2)
    for n in range(3):
        landing.drop(SELLERS, f"s{n},1,a,AA", name=f"{n}.csv")
    assert warehouse.raw.load(landing, [SELLERS]) == [TableLoadResult(SELLERS, 3, 3)]
    assert warehouse.raw.state().versions[SELLERS] == 2


def test_loads_gzipped_file_and_skips_header_regardless_of_content(raw, landing):
    path = landing.drop(SELLERS, name="odd [name] 100% + {more}.csv.gz")
    path.write_bytes(gzip.compress('﻿ID,"OTHER\nNAME"\ns1,1,a,AA'.encode()))
    raw.load(landing, [SELLERS])
    assert_rows_equal(raw.read(SELLERS), [("s1", "1", "a", "AA", FIRST_DAY, path.name)])


def test_loaded_file_is_skipped_until_its_mtime_changes(warehouse, landing):
    def write_and_load(record, mtime):
        os.utime(landing.drop(SELLERS, record, day=None), (mtime, mtime))
        return warehouse.raw.load(landing, [SELLERS])[0].status

    statuses = [
        write_and_load("s1,1,a,AA", 86_400),
        write_and_load("s1,1,a,AA", 86_400),
        write_and_load("s2,2,b,BB", 90_000.5),
    ]
    assert statuses == ["loaded", "skipped", "loaded"]
    assert_rows_equal(
        warehouse.raw.read(SELLERS).select("seller_id", "_loaded_at"),
        [("s1", datetime(1970, 1, 2)), ("s2", datetime(1970, 1, 2, 1, 0, 0, 500_000))],
    )


def test_multipart_file_can_be_loaded_incrementally(warehouse, landing):
    for part in (1, 2):
        landing.drop(
            SELLERS,
            f"s{part},1,a,AA",
            name=f"file_name=a%2Fb.csv/{part}.csv",
            day="2025-01-02 05%3A16",
        )
        warehouse.raw.load(landing, [SELLERS])
    assert_rows_equal(
        warehouse.raw.history([SELLERS]),
        [(SELLERS, "a/b.csv", datetime(2025, 1, 2, 5, 16), 2, 2, 0, 0)],
    )


def test_truncate_reloads_only_latest_files_of_selected_tables(warehouse, landing):
    raw = warehouse.raw
    for day, key in [("2025-01-02", "old"), ("2025-01-03", "new")]:
        landing.drop(SELLERS, f"{key},1,a,AA", f"{key},1,a,AA", "NULL", day=day)
        landing.drop(CUSTOMERS, f"{key},u,1,a,AA", day=day)
    raw.load(landing, [SELLERS, CUSTOMERS])
    assert raw.load(landing, [SELLERS], truncate=True) == [
        TableLoadResult(SELLERS, 1, 2)
    ]
    assert {result.status for result in raw.load(landing, [SELLERS, CUSTOMERS])} == {
        "skipped"
    }
    assert_rows_equal(read_data_columns(raw), [("new", "1", "a", "AA")] * 2)
    assert raw.read(CUSTOMERS).count() == 2
    assert_rows_equal(
        raw.history([SELLERS, CUSTOMERS]).groupBy("table_name").count(),
        [(SELLERS, 1), (CUSTOMERS, 2)],
    )
    assert raw.quarantine([SELLERS]).count() == 1


def test_failed_table_is_unchanged_while_other_tables_load(warehouse, landing):
    landing.drop(CUSTOMERS, "c1,u,1,a,AA")
    landing.drop(SELLERS, "s1,1,a,AA")
    corrupt_file = landing.drop(SELLERS, name="damaged.csv.gz")
    with pytest.raises(LoadError, match=SELLERS) as exc_info:
        warehouse.raw.load(landing, [SELLERS, CUSTOMERS])
    assert {result.table_name: result.status for result in exc_info.value.report} == {
        CUSTOMERS: "loaded",
        SELLERS: "ERROR",
    }
    assert (
        warehouse.raw.read(SELLERS).isEmpty()
        and warehouse.raw.history([SELLERS]).isEmpty()
    )

    corrupt_file.write_bytes(gzip.compress(b"header\ns2,2,b,BB\n"))
    assert warehouse.raw.load(landing, [SELLERS, CUSTOMERS]) == [
        TableLoadResult(CUSTOMERS),
        TableLoadResult(SELLERS, 2, 2),
    ]


def test_missing_landing_dir_raises_without_truncating(
    spark, warehouse, landing, tmp_path
):
    landing.drop(SELLERS, "s1,1,a,AA")
    warehouse.raw.load(landing, [SELLERS])
    with pytest.raises(LoadError, match="PATH_NOT_FOUND"):
        warehouse.raw.load(
            LandingZone(spark, str(tmp_path / "mistyped")), [SELLERS], truncate=True
        )
    assert warehouse.raw.read(SELLERS).count() == 1


def test_column_added_to_registry_is_null_in_older_rows(
    warehouse, landing, monkeypatch
):
    landing.drop(SELLERS, "s1,1,a,AA")
    warehouse.raw.load(landing, [SELLERS])
    monkeypatch.setitem(
        RAW_TABLES, SELLERS, RawTable(SELLERS, (*RAW_TABLES[SELLERS].columns, "rating"))
    )
    landing.drop(SELLERS, "s2,2,b,BB,5", day="2025-01-03")
    warehouse.raw.load(landing, [SELLERS])
    assert_rows_equal(
        read_data_columns(warehouse.raw),
        [("s1", "1", "a", "AA", None), ("s2", "2", "b", "BB", "5")],
    )


def test_unknown_table_is_rejected(warehouse, landing):
    with pytest.raises(ValueError, match="raw_coupons"):
        warehouse.raw.load(landing, ["raw_coupons"])


def test_inventory_reports_missing_tables(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    size = sum(
        landing.drop(SELLERS, "s1,1,é,AA", name=name).stat().st_size
        for name in ("a.csv", "b.csv")
    )
    inventory_df = landing.inventory()
    assert_rows_equal(
        inventory_df.filter("present"),
        [(date(2025, 1, 2), SELLERS, 2, size, size / 2**20, True)],
    )
    assert inventory_df.filter("NOT present AND size_bytes = 0").count() == 8


def test_alternating_stream_and_batch_loads_ingest_each_file_once(warehouse, landing):
    raw = warehouse.raw
    expected = VALID_RECORDS | MULTILINE_RECORDS
    for day, use_streaming in [
        ("2025-01-02", True),
        ("2025-01-03", False),
        ("2025-01-04", True),
    ]:
        landing.drop(SELLERS, *expected, *QUARANTINED_RECORDS, day=day)
        if use_streaming:
            start_ingest(raw, landing, SELLERS).awaitTermination()
        else:
            assert raw.load(landing, [SELLERS]) == [
                TableLoadResult(SELLERS, 1, len(expected))
            ]
    start_ingest(raw, landing, SELLERS).awaitTermination()
    assert_rows_equal(read_data_columns(raw), [*expected.values()] * 3)
    assert_rows_equal(
        raw.quarantine([SELLERS]).select("record_text"),
        [(text,) for text in QUARANTINED_RECORDS] * 3,
    )


@pytest.mark.parametrize("mode", ["batch", "stream"])
def test_overwritten_file_is_reloaded(warehouse, landing, mode):
    for record, mtime in [
        ("s1,1,a,AA", 86_400),
        ("s2,2,b,BB", 90_000),
        ("s2,2,b,BB", 90_000),
    ]:
        os.utime(landing.drop(SELLERS, record, day=None), (mtime, mtime))
        load_sellers(mode, warehouse.raw, landing)
    loaded_df = warehouse.raw.read(SELLERS).select("seller_id", "_loaded_at")
    assert_rows_equal(
        loaded_df, [("s1", datetime(1970, 1, 2)), ("s2", datetime(1970, 1, 2, 1))]
    )


def test_running_stream_detects_overwritten_file(warehouse, landing):
    load_signal = threading.Semaphore(0)
    raw = replace(
        warehouse.raw,
        listener=lambda event, _: event == "loaded" and load_signal.release(),
    )
    path = landing.drop(SELLERS, "s1,1,a,AA", day=None)
    query = start_ingest(raw, landing, SELLERS, interval="1 second")
    try:
        assert load_signal.acquire(timeout=120)
        landing.drop(SELLERS, "s2,2,b,BB", day=None, name=".upload").replace(path)
        assert load_signal.acquire(timeout=120)
    finally:
        query.stop()
    assert_rows_equal(read_data_columns(raw).select("seller_id"), [("s1",), ("s2",)])


def test_accepts_lf_and_crlf_and_preserves_quoted_line_endings(raw, landing):
    landing.drop(SELLERS, name="windows").write_bytes(
        b'h\r\ns1,1,"a\nb",AA\r\n\r\ns2,2,b,"BB"\r\ns3,3,c,NULL\r\n'
    )
    landing.drop(SELLERS, name="mixed").write_bytes(
        b'h\ns4,4,"a\r\nb",AA\ns5,5,a\rb,"\r"\r\ns6,6,f,\n'
    )
    raw.load(landing, [SELLERS])
    expected = [
        ("a\nb", "AA"),
        ("b", "BB"),
        ("c", None),
        ("a\r\nb", "AA"),
        ("a\rb", "\r"),
        ("f", None),
    ]
    assert_rows_equal(
        read_data_columns(raw).select("seller_city", "seller_state"), expected
    )


def test_flat_landing_zone_routes_files_to_tables_by_name(spark, warehouse, tmp_path):
    file_names = {
        name: f"shop_{name.removeprefix('raw_')}_export.csv" for name in RAW_TABLES
    }
    file_names["raw_category_translation"] = "product_category_name_translation.csv"
    (landing_dir := tmp_path / "all files").mkdir()
    for name in [*file_names.values(), "notes.txt"]:
        (landing_dir / name).write_text("header\nvalue\n")
    warehouse.raw.load(LandingZone(spark, str(landing_dir), flat=True))
    assert_rows_equal(
        warehouse.raw.history().select("table_name", "file_name"), file_names.items()
    )


def test_compare_headers_classifies_schema_drift(landing):
    headers = {
        "ok": '\ufeff"Seller_ID", seller_zip_code_prefix,seller_city,seller_state\r',
        "reordered": "seller_id,seller_zip_code_prefix,seller_state,seller_city",
        "renamed": "seller_id,zip,seller_city,region",
        "shortened": "seller_id,seller_zip_code_prefix,seller_city",
        "extended": "seller_id,seller_zip_code_prefix,seller_city,seller_state,rating",
    }
    for status, header in headers.items():
        landing.drop(SELLERS, name=status).write_bytes(f"{header}\n1,2,3,4\n".encode())
    assert_rows_equal(
        compare_headers(read_landed_headers(landing)).drop("table_name", "landed_at"),
        [
            ("ok", "ok", None, None),
            ("reordered", "reordered", None, None),
            (
                "renamed",
                "renamed",
                "seller_zip_code_prefix, seller_state",
                "zip, region",
            ),
            ("shortened", "shortened", "seller_state", None),
            ("extended", "extended", None, "rating"),
        ],
    )
