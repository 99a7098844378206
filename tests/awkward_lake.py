"""Generate a small lake of edge-case rows. All data, including addresses and malformed text, is synthetic.

Values are sampled from short lists so that key collisions and ties are frequent, and every rule is exercised with
nulls, empty strings, spelling variants and boundary values.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom import schemas, tables
from orderloom.operators.sheets import LAYOUTS
from orderloom.sources.table import TableSpec

BLANKS = [None, ""]
SELLERS = [
    *["api.ovenquill.example/network", "shop.example", "SHOP.example"] * 3,
    "hub.zunkabite.example/partner",
    "hub.zunkabite.example/partner2",
    "krishvolo.example",
    "sabzorra.tavomeal.example",
    "tavomeal.example",
    *BLANKS,
]
BUYERS = ["app.example", "app.example", "App.example", "mall.example", *BLANKS]
ORDER_IDS = [
    *(f"{prefix}-{number}" for prefix in ("ord", "ORD") for number in range(12)),
    "É-1",
    "é-1",
    *BLANKS,
]
TRANSACTIONS = ["t1", "t1", "t1", "T1", "t2", *BLANKS]
PROVIDERS = ["p1", "p1", "P1", "p2", "P1,p1", *BLANKS]
NAMES = [
    "Café",
    " CAFÉ\t",
    "cafe\xa0",
    'say "hi", then\nleave',
    "two\r\n",
    "back\\slash\\",
    "NULL",
    " ",
    *BLANKS,
]
PINCODES = [
    *["110001", "010002", "560003"] * 3,
    "11XXX0",
    "11xxx0",
    "5600*",
    "null",
    "NULL",
    "110001\n",
    *BLANKS,
]
CODES = [
    None,
    None,
    "",
    "001",
    "NET-022",
    "023",
    "000",
    "050",
    "7",
    "07",
    "a9b",
    "1x2",
    "abc",
    "013 ",
]
ORDER_STATUSES = [
    *["Completed"] * 4,
    *[
        "Cancelled",
        "cancelled",
        " Cancelled\n",
        "\tCompleted",
        "completed",
        "DELIVERED",
        "Liquidated",
        "Accepted",
    ],
    *["Return_Picked", "Part Returned", *BLANKS],
]
FULFILMENTS = [
    "Packed",
    "Order-delivered",
    "RTO-Initiated",
    " RTO-Done",
    "pre-RTO",
    "rto",
    "Cancelled",
    *BLANKS,
]
CATEGORIES = ["F&B", "F&B", "Grocery", "Home, Kitchen", "Agri Inputs", "f&b", *BLANKS]
DOMAINS = [*["NET:RET11"] * 4, "NET:RET10", "NET:AGR10", "net:agr10", *BLANKS]
EMAILS = [
    "ann@one.example",
    " Ann@One.example ",
    "bo/b=@two.example",
    "zoë@three.example",
    "\tt@one.example",
    " ",
    "",
]
DISTANCES = [
    "3",
    "3.0",
    "3.01",
    "9.5",
    "10",
    "10.5",
    "100",
    "1000",
    "1000.1",
    "4 km",
    "NA",
    ".5",
    "5.",
    "-1",
    *BLANKS,
]
MALFORMED_TIMESTAMPS = [
    "",
    "null",
    "2025-10-02",
    "2025-10-02 08:00:00",
    "2025-10-02T08:00:00Z",
    "2025-10-02T08:00:00.000",
    " 2025-10-02T08:00:00",
    "2025-10-02T08:00:00\n",
    "2025-10-02T8:00:00",
    "2025-10-02T24:00:00",
    "2025-10-02T23:59:60",
    "2025-09-31T08:00:00",
    "２０２５-10-02T08:00:00",
]
FORMULA_FRAGMENTS = [
    *(f"[M{number}]" for number in range(40)),
    *[
        "[m1] + [M2]",
        "T[M3]",
        "'T'[M4]",
        "é[M5]",
        "𝐀[M6]",
        "([[M7]])",
        "[M8][M9]",
        "[ M1]",
        "[M",
        "1]",
        "[]",
    ],
    *[
        "SUM(Ordernhm[x])",
        "ORDERNHM",
        "credit",
        "écred",
        "𝐀cred",
        "cred𝐀",
        "cred.limit",
        "dimdate_old",
        "dimdate٣",
    ],
    *[
        "'Seller NP'[x] - dimdate",
        "Seller  NP",
        "Seller",
        "NP",
        "// social",
        "cancellation code",
        "Itemnhm²",
        " ",
    ],
    *BLANKS,
]

# The test time zone has a DST gap from 02:00 to 03:00 on 2025-10-05.
_BASE_TIMESTAMPS = [
    datetime(2025, 7, 31, 23),
    datetime(2025, 8, 1),
    datetime(2025, 9, 24),
    datetime(2025, 10, 5, 1, 30),
]
_SENTINEL_TIMESTAMPS = [
    datetime(1, 1, 1),
    datetime(1899, 12, 30),
    datetime(1970, 1, 1),
    datetime(9999, 12, 31),
]
_OFFSET_SECONDS = [
    0,
    0,
    1,
    59,
    300,
    301,
    900,
    3600,
    5400,
    86_399,
    86_400,
    86_401,
    6 * 86_400,
    7 * 86_400,
]
_DURATIONS = [
    None,
    -5,
    0,
    1,
    2,
    3,
    4,
    5,
    15,
    16,
    30,
    45,
    60,
    61,
    120,
    121,
    300,
    301,
    900,
    901,
    1800,
    3600,
    3601,
]


def write_table(path: Path, spec: TableSpec, rows: list[dict]) -> None:
    """Write the rows to a single Parquet file with the spec's schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(spec.schema)), path)


class EdgeCaseRowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def draw(self, **choices: list) -> dict:
        return {
            column: self.random.choice(values) for column, values in choices.items()
        }

    def time(self) -> datetime:
        if self.random.random() < 0.02:
            return self.random.choice(_SENTINEL_TIMESTAMPS)
        return self.random.choice(_BASE_TIMESTAMPS) + timedelta(
            seconds=self.random.choice(_OFFSET_SECONDS)
        )

    def stored_time(self) -> datetime | None:
        return self.random.choice(
            [
                None,
                self.time(),
                self.time(),
                self.time() + timedelta(microseconds=999_999),
            ]
        )

    def time_text(self, malformed_rate: float) -> str | None:
        if self.random.random() < malformed_rate:
            return self.random.choice(MALFORMED_TIMESTAMPS)
        return self.random.choice(
            [None, self.time().isoformat(), self.time().isoformat()]
        )

    def feed_row(self, record_id: int, timestamp_columns: tuple[str, ...]) -> dict:
        """Generate the fields common to both feeds. `timestamp_columns` get malformed values on only two feed days."""
        day = self.random.choice([1, 1, 1, 2, 5, 7, 8, 9, 14])
        malformed_rate = 0.1 if day in (2, 9) else 0
        updated_at = datetime(
            2025, 10, day, self.random.choice([2, 23]), 30
        ).isoformat()
        return {
            "record_id": record_id,
            **{column: self.time_text(malformed_rate) for column in timestamp_columns},
            **self.draw(
                row_updated_at=[updated_at] * 150 + MALFORMED_TIMESTAMPS + [None],
                on_confirm_sync_response=["ACK"] * 20 + ["NACK", "nack", " NACK", None],
                on_confirm_error_code=[None] * 40 + ["", "40002", "30001"],
                fulfillment_status=FULFILMENTS,
                cancellation_code=CODES,
                delivery_pincode=PINCODES,
            ),
        }

    def order_ids(self) -> dict:
        return self.draw(
            network_order_id=ORDER_IDS,
            network_transaction_id=TRANSACTIONS,
            buyer_np=BUYERS,
            seller_np=SELLERS,
            provider_id=PROVIDERS,
            seller_pincode=PINCODES,
            domain_code=DOMAINS,
        )

    def order_item(self, record_id: int) -> dict:
        details = self.draw(
            seller_name=NAMES,
            item_category=["F&B", "Grocery", "Jars", "Jars", *BLANKS],
            item_consolidated_category=CATEGORIES,
            order_status=ORDER_STATUSES,
            f_cancellation_code=CODES,
        )
        return (
            self.feed_row(record_id, schemas.ORDER_FEED_TIMESTAMP_COLUMNS)
            | self.order_ids()
            | details
        )

    def stored_order(self, _index: int) -> dict:
        timestamps_and_durations = {
            column.name: (
                self.stored_time()
                if column.dataType == schemas.TIMESTAMP_NTZ
                else self.random.choice(_DURATIONS)
            )
            for column in schemas.ORDERS
            if column.dataType in (schemas.TIMESTAMP_NTZ, schemas.DOUBLE)
        }
        details = self.draw(
            seller_name=[f"store {self.random.randrange(3000)}"] * 300 + NAMES,
            delivery_pincode=[*PINCODES, "Undefined"],
            cancellation_code=[*CODES, "Undefined"],
            order_date=[self.time().date()] * 9 + [None],
            on_time_del=[0, 1, None],
            no_key=[1] * 6 + [0, 0, 2, None],
            order_status=["Delivered"] * 6
            + ["Cancelled", "In Process", "Part Delivered", "delivered", *BLANKS],
            category=CATEGORIES,
            consolidated_category=NAMES,
            modified_date=[date(2025, 9, 1), date(2025, 9, 2), None],
        )
        return timestamps_and_durations | self.order_ids() | details

    def booking(self) -> dict:
        return self.draw(
            bap_id=["shop.example"] * 8 + BLANKS,
            bpp_id=["fast.example"] * 6 + ["FAST.example", "slow.example", *BLANKS],
            order_id=[f"LO-{number}" for number in range(8)] + BLANKS,
            transaction_id=TRANSACTIONS,
            fulfillment_type=["Delivery", "RTO", *BLANKS],
            latest_order_status=[
                "Completed",
                "Cancelled",
                "Cancelled",
                "cancelled",
                "Accepted",
                *BLANKS,
            ],
            pick_up_pincode=PINCODES,
            shipment_type=["Express", "express", *BLANKS],
            motorable_distance=DISTANCES,
            cod_order=["yes", "YES", " yes", "no", *BLANKS],
            provider_name=NAMES,
        )

    def logistics_items(self, count: int) -> list[dict]:
        """Generate logistics feed rows. Every second row is a new version of the previous one with few or no changes."""
        rows = []
        for record_id in range(count):
            row = (
                self.feed_row(record_id, schemas.LOGISTICS_FEED_TIMESTAMP_COLUMNS)
                | self.booking()
            )
            row |= self.draw(
                network_retail_order_id=ORDER_IDS,
                network_retail_order_category=CATEGORIES,
            )
            row |= self.draw(
                order_created_at=[
                    row["order_created_at"],
                    *(ts.isoformat() for ts in _BASE_TIMESTAMPS),
                ]
            )
            if record_id % 2:
                varying_columns = [
                    "record_id",
                    "motorable_distance",
                    "pickup_tat",
                    "on_confirm_error_code",
                ]
                row = rows[-1] | {
                    column: row[column]
                    for column in [*varying_columns, self.random.choice(list(row))]
                }
            rows.append(row)
        return rows

    def stored_shipment(self, _index: int) -> dict:
        timestamps = {
            column.name: self.stored_time()
            for column in schemas.SHIPMENTS
            if column.dataType == schemas.TIMESTAMP_NTZ
        }
        details = self.draw(
            order_created_at=[*_BASE_TIMESTAMPS, None],
            delivered_date=[None, self.time()],
            order_date=[self.time().date(), None],
            fulfillment_status=FULFILMENTS,
            cancellation_code=CODES,
            retail_order_id=[
                *ORDER_IDS,
                *(f"unknown-{number}" for number in range(200)),
            ],
            delivery_pincode=PINCODES,
            retail_category=CATEGORIES,
            drop_row=[0] * 12 + [1, None],
            row_updated=[date(2025, 9, 30), date(2025, 10, 1), None],
        )
        return timestamps | self.booking() | details

    def sheet_rows(self) -> list[dict]:
        """Generate five fetches per sheet: two valid, one wider than its header, one headerless and one header-only."""
        keys = {
            "pincode": PINCODES,
            "cancellation_codes": CODES,
            "buyer": BUYERS,
            "seller": SELLERS,
        }
        rows = [
            {
                "sheet": "notes",
                "fetched_on": date(2025, 9, 1),
                "row_no": 1,
                "cells": ["anything"],
            }
        ]
        for sheet, layout in LAYOUTS.items():
            ids = [
                value
                for value in keys.get(sheet) or keys[sheet.partition("_")[0]]
                if value is not None
            ]
            sampled_ids = self.random.sample(sorted(set(ids)), len(set(ids)) - 1)
            for day, defect in enumerate(
                self.random.sample(["", "", "wide", "headless", "bare"], 5), start=1
            ):
                value_columns = [
                    *layout.columns[1:],
                    self.random.choice(layout.columns[1:]),
                    "remarks",
                ]
                columns = [
                    layout.columns[0],
                    *self.random.sample(value_columns, len(value_columns)),
                ]
                header = [
                    self.heading(name, layout.aliases.get(name, name))
                    for name in columns
                ]
                pools = [
                    sampled_ids,
                    *(
                        EMAILS if "email" in name else ["", "A", "b", " b", "007"]
                        for name in columns[1:]
                    ),
                ]
                lengths = [*range(len(columns)), *[len(columns)] * 20]
                data = [
                    [
                        self.random.choice(pool)
                        for pool in pools[: self.random.choice(lengths)]
                    ]
                    for _ in range(20)
                ]
                grid = {"bare": [header], "wide": [header[:-1], *data]}.get(
                    defect, [header, *data]
                )
                rows += [
                    {
                        "sheet": sheet,
                        "fetched_on": date(2025, 9, day),
                        "row_no": row_no,
                        "cells": cells,
                    }
                    for row_no, cells in enumerate(
                        grid, start=2 if defect == "headless" else 1
                    )
                ]
        return rows

    def heading(self, name: str, alias: str) -> str:
        return self.random.choice(
            [
                name,
                name.replace("_", "-").upper(),
                f" {alias[:2]} {alias[2:]}\n".title(),
            ]
        )

    def measure_lines(self) -> list[dict]:
        """Generate measure lines for workbooks with dense and sparse row numbers."""
        names = [*(f"M{number}" for number in range(40)), "m1", " ", *BLANKS * 4]
        return [
            {"workbook_id": workbook_id, "row_no": 1 + line * spacing}
            | self.draw(
                table_name=["Sales", "Sales", " ", *BLANKS],
                measure_name=names,
                formula=FORMULA_FRAGMENTS,
            )
            for workbook_id, spacing in enumerate([1, 1, 1, 3, 700, 5000])
            for line in range(120)
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.random.choices(rows, k=len(rows) // 10)
        return self.random.sample(with_duplicates, len(with_duplicates))


def write_edge_case_lake(lake_dir: Path, seed: int = 1) -> None:
    generator = EdgeCaseRowGenerator(seed)
    dimension_members = {
        "seller_np": ["shop.example", "shop.example", "KRISHVOLO.example", None],
        "buyer_np": ["app.example", "gone.example", None],
        "category": ["F&B", "grocery", None, None],
        "provider_key": ["shop.example_p1", "shop.example_p1", "shop.example_P2", None],
    }
    rows_by_table = {
        tables.ORDER_ITEMS: generator.with_copies(
            [*map(generator.order_item, range(2000))]
        ),
        tables.ORDER_LEVEL: generator.with_copies(
            [*map(generator.stored_order, range(1200))]
        ),
        tables.LOGISTICS_ITEMS: generator.with_copies(generator.logistics_items(1200)),
        tables.LOGISTICS_MASTER: generator.with_copies(
            [*map(generator.stored_shipment, range(700))]
        ),
        tables.SHEET_ROWS: generator.sheet_rows(),
        tables.MEASURE_LINES: generator.measure_lines(),
        **{
            tables.DIMENSIONS[name]: [{name: value} for value in values]
            for name, values in dimension_members.items()
        },
    }
    for spec, rows in rows_by_table.items():
        write_table(lake_dir / f"{spec.name}.parquet", spec, rows)
