"""Small test extracts. All names, addresses and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.datasets import (
    ALL_DATASETS,
    CLICKSTREAM,
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    Dataset,
)
from tillhouse.sources.extracts import ERASURE_REQUESTS, LINE_TABLES

Rows = list[dict]

# Load dates have gaps and include 8 March, when DST starts in the test session's time zone.
LOAD_DATES = [
    date(2026, 1, 5) + timedelta(days)
    for days in (0, 1, 20, 31, 32, 52, 53, 62, 63, 64)
]
FILE_LOAD_DATES = [
    LOAD_DATES[-1],
    LOAD_DATES[-1] + timedelta(1),
    LOAD_DATES[-1] + timedelta(3),
]

_MAX_WIDTH_ID = "W" * 64
# The last two sort differently by code point than in UTF-16.
_EDGE_CASE_IDS = [
    None,
    "",
    " C1",
    "c1",
    _MAX_WIDTH_ID + "a",
    _MAX_WIDTH_ID + "b",
    "Ａ",
    "\U0001f600",
]
_EDGE_CASE_AMOUNTS = [None, 0.0, -5.0, 0.004, 99.995, 100.0, 1.005, math.nan, math.inf]
_EDGE_CASE_TIMES = [
    None,
    "",
    "n/a",
    "08/03/2026 17:42",
    "2026-02-30T10:00:00",
    "0000-00-00 00:00:00",
]
_EDGE_CASE_TEXT = [
    None,
    "",
    " ",
    " padded ",
    "tab\t",
    'comma, "quote"',
    "ÉCOLE",
    "back\\",
    "x" * 300,
]
_PAGES = [
    "/",
    "/shop/tea",
    "/search?q=green+tea",
    "/cart/add",
    "/checkout/pay",
    "/cart/checkout",
]
_EDGE_CASE_PAGES = [
    None,
    "",
    "/CART",
    "/product/",
    "/product/P1?x#y",
    "/#a?b",
    "/" + "y" * 300 + "cart",
]


def write_extract(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write an extract as Parquet. Omitted tables are empty, and missing values are null."""
    schemas = {"erasure_requests": ERASURE_REQUESTS}
    for dataset in ALL_DATASETS:
        schemas[f"raw_{dataset.name}"] = dataset.raw_schema
        schemas[LINE_TABLES[dataset]] = dataset.lines_schema
    for name, schema in schemas.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, Rows]:
    """Generate tables with ties, duplicates, nulls and bad records; one customer has 1/3 of rows."""
    generator = _EdgeCaseGenerator(seed)
    row_factories = {
        ORDERS: generator.order,
        CLICKSTREAM: generator.page_view,
        CUSTOMERS: generator.customer,
    }
    tables = {
        "raw_products": generator.catalog(),
        LINE_TABLES[PRODUCTS]: generator.catalog_file(),
    }
    for dataset, make_row in row_factories.items():
        rows_per_load = 90 if dataset is CLICKSTREAM else 45
        rows = [make_row(load) for load in LOAD_DATES for _ in range(rows_per_load)]
        tables[f"raw_{dataset.name}"] = rows + generator.random.sample(rows, 30)
        tables[LINE_TABLES[dataset]] = [
            {"file_id": file_id, "load_date": load} | line
            for file_id, load in enumerate([*FILE_LOAD_DATES, FILE_LOAD_DATES[0]])
            for line in generator.file(dataset, [make_row(load) for _ in range(40)])
        ]
    erasure_ids = [
        " c2 ",
        "C2",
        "C17",
        "C",
        _MAX_WIDTH_ID.lower() + "z",
        "ａ",
        "",
        " ",
        None,
    ]
    tables["erasure_requests"] = [
        {"customer_id": customer_id} for customer_id in erasure_ids
    ]
    return tables


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def order(self, load: date) -> dict:
        quantity = self.random.randint(1, 4)
        price = self.random.choice([9.99, 25.0, 50.0])
        statuses = ["COMPLETED", "COMPLETED", "PENDING", "CANCELLED", "REFUNDED"]
        return {
            "order_id": self._id("O", 500),
            "customer_id": self._customer_id(),
            "product_id": self._id("P", 6),
            "quantity": self._mostly([quantity], [None, 0, -1]),
            "unit_price": self._mostly([price], _EDGE_CASE_AMOUNTS),
            "total_amount": self._mostly([quantity * price], _EDGE_CASE_AMOUNTS),
            "status": self._mostly(
                statuses, [None, "", " pending ", "COMPLETED\t", "Lost"]
            ),
            "order_timestamp": self._time(load),
            "load_date": load,
        }

    def page_view(self, load: date) -> dict:
        product_pages = [f"/product/P{i}" for i in range(3)]
        return {
            "event_id": self._id("E", 1500),
            "session_id": self._id(f"S{load:%m%d}-", 15),
            "customer_id": self._customer_id(),
            "url": self._mostly(_PAGES + product_pages, _EDGE_CASE_PAGES),
            "device": self._mostly(["Phone", "Slate"], _EDGE_CASE_TEXT),
            "referral_source": self._mostly(
                ["Search", "Typed", "Social"], _EDGE_CASE_TEXT
            ),
            "event_timestamp": self._time(load),
            "load_date": load,
        }

    def customer(self, load: date) -> dict:
        customer_id = self._customer_id()
        return {
            "customer_id": customer_id,
            "first_name": self._mostly(["Ada"], _EDGE_CASE_TEXT),
            "last_name": self._mostly(["Example"], _EDGE_CASE_TEXT),
            "email": self._mostly([f"{customer_id}@Example.test"], [None, "", " "]),
            "tier": self._mostly(["Starter", "Starter", "Elite"], _EDGE_CASE_TEXT),
            "city": self._mostly(["Northby"], _EDGE_CASE_TEXT),
            "updated_at": self._time(load),
            "load_date": load,
        }

    def catalog(self) -> Rows:
        return [
            {
                "product_id": product_id,
                "name": self._mostly(["Kettle", "Mug"], _EDGE_CASE_TEXT),
                "category": self._mostly(["Kitchen", "Garden"], _EDGE_CASE_TEXT),
                "base_price": self._mostly([9.99, 25.0], [None]),
            }
            for product_id in [
                "P0",
                "P1",
                "P1",
                "P2",
                "P3",
                "P9",
                *self.random.sample(_EDGE_CASE_IDS, 5),
            ]
        ]

    def catalog_file(self) -> Rows:
        return self.file(PRODUCTS, self.catalog())

    def file(self, dataset: Dataset, rows: Rows) -> Rows:
        records = [{name: row[name] for name in dataset.columns} for row in rows]
        if dataset.file_format == "json":
            lines = [self._json_line(record) for record in records]
        else:
            lines = [",".join(dataset.columns), *map(self._csv_line, records)]
        return [
            {"line_no": line_no, "line": line}
            for line_no, line in enumerate(lines, start=1)
        ]

    def _csv_line(self, record: dict) -> str:
        fields = [
            None if value in (math.inf, math.nan) else value
            for value in record.values()
        ]
        unparseable = [
            *fields[:3],
            self.random.choice(["two", "12,50", "$18.00"]),
            *fields[4:],
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            self._mostly(
                [fields],
                [[], fields[:3], [*fields, "surplus"], [*fields, None], unparseable],
            )
        )
        return buffer.getvalue()

    def _json_line(self, record: dict) -> str:
        line = json.dumps(record)
        schema_variants = [
            record | {"device": 7, "extra": {"event_id": [1]}},
            dict(reversed(record.items())),
            {"EVENT_ID": "E1", "device": True},
        ]
        malformed_lines = [
            "",
            " ",
            line[:-9],
            line + " x",
            line + line,
            f"[{line}]",
            "null",
            "not json",
        ]
        return self._mostly(
            [line], [*map(json.dumps, schema_variants), *malformed_lines]
        )

    def _mostly(self, typical_values: Sequence, edge_cases: Sequence):
        return self.random.choice(
            edge_cases if self.random.random() < 0.15 else typical_values
        )

    def _id(self, prefix: str, cardinality: int) -> str | None:
        return self._mostly(
            [f"{prefix}{self.random.randrange(cardinality)}"], _EDGE_CASE_IDS
        )

    def _customer_id(self) -> str | None:
        return "C1" if self.random.random() < 1 / 3 else self._id("C", 30)

    def _time(self, load: date) -> str | None:
        """Pick from a few fixed times so that ties and gaps of exactly 30 minutes are common."""
        day = load - timedelta(self._mostly([0], [-1, 1, 2, 7, 11]))
        minutes = self.random.choice([0, 10, 20, 50, 81, 120, 150, 180, 1430])
        timestamp = datetime.combine(day, time()) + timedelta(minutes=minutes)
        iso = timestamp.isoformat()
        format_variants = [
            str(timestamp),
            str(day),
            f" {iso} ",
            f"{iso}.250",
            f"{iso}Z",
            f"{iso}+02:00",
        ]
        return self._mostly([iso], format_variants + _EDGE_CASE_TIMES)
