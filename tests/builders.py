"""Builders for small test datasets. All IDs, names, comments and malformed values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.session import run_concurrently
from orderloom.sources.landing import LandingZone
from orderloom.sources.parquet import ParquetExport
from orderloom.sources.registry import RAW_TABLES
from orderloom.warehouse import Warehouse


def load(day: int) -> datetime:
    """Return the daily load timestamp for ``day``, where day 1 is 2024-01-01."""
    return datetime(2024, 1, 1, 6) + timedelta(days=day - 1)


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write raw table rows to a single Parquet file. Omitted data columns are null."""
    records = [
        {"_loaded_at": load(1), "_source_file": "made_up.csv", **row} for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(RAW_TABLES[table].schema)), path
    )


def write_raw_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all nine raw tables to ``folder``. Omitted tables are written empty."""
    for name in RAW_TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def adopt(warehouse: Warehouse, folder: str, condition: str = "true") -> None:
    """Ingest the rows matching ``condition`` from the raw tables in ``folder`` as a single load."""
    export = ParquetExport(warehouse.spark, folder)
    run_concurrently(
        warehouse.spark,
        lambda name: warehouse.raw.adopt(name, export.read(name).where(condition)),
        RAW_TABLES,
        9,
    )


class Landing(LandingZone):
    """A local landing zone with helpers for writing test files."""

    def drop(
        self,
        table: str,
        *records: str,
        name: str = "export.csv",
        day: str | None = "2025-01-02",
    ) -> Path:
        """Write records to a CSV file with the table's header. The file is unpartitioned if ``day`` is None."""
        path = Path(self.folder(table), f"landed_at={day}" if day else "", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        lines = [",".join(RAW_TABLES[table].columns), *records]
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())
        return path

    def drop_sound_order(
        self, number: int, day: str = "2025-01-02", price: str = "10.00"
    ) -> None:
        """Write one order and all its related records to files that pass validation."""
        timestamps = (
            "2024-12-01 10:00:00,2024-12-01 11:00:00,2024-12-02,2024-12-05,2024-12-09"
        )
        records = {
            "raw_orders": f"o{number},c{number},delivered,{timestamps}",
            "raw_order_items": f"o{number},1,p{number},s{number},2024-12-03,{price},2.50",
            "raw_order_payments": f"o{number},1,voucher,1,12.50",
            "raw_order_reviews": f"r{number},o{number},5,,,2024-12-06,2024-12-07",
            "raw_customers": f"c{number},u{number},01234,Lakeside,AA",
            "raw_sellers": f"s{number},04321,Hillside,BB",
            "raw_products": f"p{number},toys,10,100,1,500,10,10,10",
        }
        for table, record in records.items():
            self.drop(table, record, name=f"export_{number}.csv", day=day)


_LOAD_TIMES = [
    load(day) for day in (-30, 1, 2, 5, 70, 182, 335, 336, 337, 341, 367)
] + [datetime(2024, 12, 1)]
_STATUSES = ["delivered"] * 6 + [
    "shipped",
    "canceled",
    "unavailable",
    "created",
    "Delivered",
    "delivered ",
    "",
]
_EDGE_CASE_TIMESTAMPS = [
    "2024-11-29",
    "2024-11-29T23:59:59.999",
    " 2024-11-30 00:00:00 ",
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
    "2023-02-30 10:15:00",
    "2024-11-29 24:00:00",
    "2024-11-29 10:00",
    "2024",
    "n/a",
    "",
    "2024-11-29 10:00:00Z",
]
_EDGE_CASE_NUMBERS = [
    "0",
    "-5.25",
    " 7.5 ",
    "1e2",
    ".5",
    "5.",
    "+3",
    "0.005",
    "12,90",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "",
]
_COUNTS = [
    "1",
    "1",
    "2",
    "3",
    "01",
    "1.0",
    "2.5",
    "-0.5",
    "24",
    "25",
    "99999999999",
    "two",
]
_SCORES = ["1", "2", "3", "4", "5", "5", "0", "10", "4.5", "five"]
_ZIP_PREFIXES = ["01234", "1234", "20000", "30000", "99999", ""]
_STATES = ["AA", "AA", "BB", "aa", "CCC", "É", "😀😀"]
_CITIES = ["são lago", "são lago", "SÃO LAGO", "～", "😀"]
_CATEGORIES = ["toys", "TOYS", " toys", "tools", "garden", "books"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate raw rows with low-cardinality IDs and load times, and many ties, duplicates, orphans and nulls."""
    rng = random.Random(seed)

    def choice_gen(values):
        return lambda: rng.choice(values)

    def id_gen(prefix, cardinality):
        return (
            lambda: f"{prefix}{0 if rng.random() < 0.2 else rng.randrange(cardinality)}"
        )

    def time():
        if rng.random() < 0.25:
            return rng.choice(_EDGE_CASE_TIMESTAMPS)
        return str(
            datetime(2024, 10, 20)
            + timedelta(days=rng.randrange(60), hours=rng.choice([0, 1, 23]))
        )

    def amount():
        return (
            rng.choice(_EDGE_CASE_NUMBERS)
            if rng.random() < 0.25
            else f"{rng.randrange(1, 9999) / 100:.2f}"
        )

    def coordinate():
        return rng.choice(
            [
                "-90",
                "90.0001",
                "180",
                "-0.0",
                "0",
                "x",
                *(f"{n / 3:.4f}" for n in range(-30, 30, 7)),
            ]
        )

    order_id = id_gen("o", 90)
    customer_id = id_gen("c", 60)
    seller_id = id_gen("s", 14)
    product_id = id_gen("p", 40)
    count = choice_gen(_COUNTS)
    address = (choice_gen(_ZIP_PREFIXES), choice_gen(_CITIES), choice_gen(_STATES))
    comment = choice_gen(
        ["fine", 'said "no", twice', "late\nand\tbroken 😀", "NULL", ""]
    )
    payment_type = choice_gen(["voucher", "boleto", "credit_card", "Voucher", "barter"])
    table_specs = {
        "raw_orders": (
            220,
            [
                order_id,
                customer_id,
                choice_gen(_STATUSES),
                time,
                time,
                time,
                time,
                time,
            ],
        ),
        "raw_order_items": (
            420,
            [order_id, count, product_id, seller_id, time, amount, amount],
        ),
        "raw_order_payments": (200, [order_id, count, payment_type, count, amount]),
        "raw_order_reviews": (
            220,
            [
                id_gen("r", 130),
                order_id,
                choice_gen(_SCORES),
                comment,
                comment,
                time,
                time,
            ],
        ),
        "raw_customers": (110, [customer_id, id_gen("u", 90), *address]),
        "raw_sellers": (30, [seller_id, *address]),
        "raw_products": (
            90,
            [
                product_id,
                choice_gen(_CATEGORIES),
                count,
                count,
                count,
                amount,
                amount,
                amount,
                amount,
            ],
        ),
        "raw_category_translation": (
            9,
            [choice_gen(_CATEGORIES), choice_gen(["play", "work", None])],
        ),
        "raw_geolocation": (
            160,
            [choice_gen(_ZIP_PREFIXES[:-2]), coordinate, coordinate, *address[1:]],
        ),
    }
    tables = {}
    for name, (n_rows, generators) in table_specs.items():
        rows = []
        for _ in range(n_rows):
            values = [
                None if rng.random() < 0.08 else generate() for generate in generators
            ]
            lineage = {
                "_loaded_at": rng.choice(_LOAD_TIMES),
                "_source_file": rng.choice(["a.csv", "b.csv"]),
            }
            rows.append(
                dict(zip(RAW_TABLES[name].columns, values, strict=True)) | lineage
            )
        # Add exact duplicates, and near-duplicates from the same load that differ in only one column.
        for row in rng.sample(rows, n_rows // 3):
            column, generate = rng.choice(
                list(zip(RAW_TABLES[name].columns, generators, strict=True))[1:]
            )
            rows.append(
                rng.choice([row, row | {column: generate()}, row | {column: None}])
            )
        tables[name] = rng.sample(rows, len(rows))
    return tables
