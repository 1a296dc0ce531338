"""Generate a small snapshot with frequent edge cases and hot keys covering a third of the rows.

All data is synthetic, including the PII and the corrupt lines and payloads. The date range spans
the start of daylight saving time.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from mealmill.schemas import ORDER_FIELDS
from mealmill.sources.snapshot import TABLE_SCHEMAS

START = datetime(2024, 3, 7)
FILES_PER_TABLE = 3

NAMES = [
    "Ann Lee",
    "solo",
    " \tBo\u00a0Ek ",
    "",
    "  ",
    "ann@example.test",
    "NA",
    "Zoë 7",
]
ADDRESSES = [
    "Easton",
    "1, Mill Lane,",
    " 1, MILL LANE, EASTON\u3000",
    '2, "The Barn", Back\\Lane, Weston\t',
    "12 Dock Road Norton",
    "",
    "note " * 600 + ", Weston",
]
RESTAURANTS = [
    None,
    "",
    " ",
    "HOT POT\u00a0",
    "hot  pot",
    "o'neil's GRILL",
    "cafe9x",
    "ΟΔΟΣ ΦΑΓΗΤΟΥ",
    "東京 ramen",
    "élan-vital",
    "straße 7",
]
STORED_RESTAURANTS = [
    None,
    "",
    "Hot Pots",
    "Hot Po",
    "hot pot",
    "Cot Pots",
    "Élan",
    "ｚ",
    "😀",
    "A",
]
PRICES = [None, 0.0, 0.01, 1.0, 1.01, 200.0, 200.01, 500.0, 800.0, 800.01, 99999999.99]
PRICE_STRINGS = ["NA", " 1e2 ", "+.5", "12,5", "Infinity"]
INVALID_TIMESTAMPS = [
    "2024-02-30 10:00:00",
    "07/03/2024",
    "2024-03-07",
    " 2024-03-07 10:00:00",
    "soon",
]
DEFECTS = [
    {"price": -0.01},
    {"price": math.nan},
    {"rating": 0.9},
    {"rating": math.nan},
    {"order_status": None},
    {"order_status": " Completed\u00a0"},
    {"order_status": "CANCELLED"},
    {"order_status": "", "phone": None},
    {"customer_name": None, "address": None, "rating": 5.1},
]
BAD_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "42",
    "{}",
    '{"order_id": "ORD1"',
    '{"order_id": "ORD1"} trailing',
    '[{"order_id": "ORD1"}]',
    "{'order_id': 'ORD1'}",
]


class _RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases):
        return self.choice(edge_cases) if self.random() < 0.3 else default

    def hot(self, hot_value, default):
        return hot_value if self.random() < 1 / 3 else default

    def moment(self, days):
        dst_gap_timestamp = datetime(2024, 3, 10, 2, self.randrange(60))
        uniform_timestamp = START + timedelta(seconds=self.randrange(days * 86400))
        return self.hot(dst_gap_timestamp, uniform_timestamp)

    def order(self):
        address = f"{self.randrange(200)}, Mill Lane, Easton"
        order_id = self.mostly(f"ORD{self.randrange(900)}", [None, "", "ord2"])
        return {
            "order_id": self.hot("ORD1", order_id),
            "customer_name": self.choice(NAMES),
            "phone": self.hot(
                "0000000000", self.mostly(f"00{self.randrange(150)}", ["", "+1 2"])
            ),
            "address": self.mostly(address, ADDRESSES),
            "restaurant_name": self.hot("Hot Pot", self.choice(RESTAURANTS)),
            "food_item": self.mostly("veg roll", [None, "", " SOUP+2x bread "]),
            "price": self.mostly(self.randrange(15000, 120000) / 100, PRICES),
            "order_status": self.mostly("completed", ["cancelled", "refunded"]),
            "order_timestamp": self.mostly(
                str(self.moment(6)), [None, "2024-03-09 00:00:00"]
            ),
            "rating": self.mostly(self.randrange(10, 51) / 10, [None, 1.0, 5.0]),
        }

    def faulty_order(self):
        return self.order() | self.mostly({}, DEFECTS)

    def masked_order(self):
        timestamp = None if self.random() < 0.05 else self.moment(20)
        price = self.mostly(
            self.choice([250.0, self.randrange(15000, 120000) / 100]), PRICES
        )
        restaurant = self.mostly(f"Diner {self.randrange(12) ** 3}", STORED_RESTAURANTS)
        return {
            "customer_name": self.mostly(
                "Ann ***", [" ***", "a@example.test ***", "Bo Ek", "7 x"]
            ),
            "phone": self.hot(
                "f" * 16, self.mostly(f"{self.randrange(40):016x}", ["555", ""])
            ),
            "restaurant_name": self.hot("Hot Pot", restaurant),
            "food_item": self.mostly("Veg Roll", [None, "", "A", "B", "C", "D", "É"]),
            "price": price,
            "order_status": self.mostly(
                "completed", ["cancelled", "refunded", "Completed"]
            ),
            "order_timestamp": timestamp,
            "order_hour": timestamp and timestamp.hour,
            "order_date": timestamp and timestamp.date(),
            "is_weekend": bool(timestamp and timestamp.weekday() >= 5),
            "price_bucket": ("mid" if price <= 500 else "luxury") if price else None,
            "rating": self.mostly(self.randrange(10, 51) / 10, [None, 3.05]),
            "city": self.mostly(
                "Easton", [None, "", "easton", "Weston", "12 Dock Road"]
            ),
        }


def write_edge_case_snapshot(output_dir):
    """Write each table as a directory of Parquet files and return the snapshot path."""
    rng = _RandomDataGenerator(7)
    tables = {
        "raw_orders": _raw_orders(rng),
        "landed_orders": _landed_orders(rng),
        "order_csv_lines": _csv_lines(rng),
        "order_messages": _messages(rng),
        "curated_orders": _curated_orders(rng),
        "warehouse_orders": _warehouse_orders(rng),
        "erasure_requests": _erasure_requests(),
    }
    for name, rows in tables.items():
        rows = list(rows)
        rng.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(FILES_PER_TABLE):
            table = pa.Table.from_pylist(
                rows[part::FILES_PER_TABLE], to_arrow_schema(TABLE_SCHEMAS[name])
            )
            pq.write_table(table, output_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(output_dir)


def _batch_id(day):
    return f"{START + timedelta(days=day):%Y%m%d}_230000"


def _raw_orders(rng):
    for i in range(700):
        order = rng.faulty_order()
        day = rng.hot(3, rng.randrange(6))
        if day == 1 and i % 5 == 0:
            order["order_timestamp"] = rng.choice(INVALID_TIMESTAMPS)
        if day == 4:
            order["phone"] = None
        if i % 50 == 0:
            order["address"] = "3, Two\nLines\r\nLane,\rEaston"
        received_at = rng.moment(7) + timedelta(microseconds=rng.choice([0, 999999]))
        yield dict(
            order, arrival_seq=3 * i, batch_id=_batch_id(day), received_at=received_at
        )


def _landed_orders(rng):
    for i in range(600):
        order = rng.order()
        day = rng.hot(3, rng.randrange(6))
        if day == 1 and i % 5 == 0:
            order["order_timestamp"] = rng.choice(INVALID_TIMESTAMPS)
        if day == 2:
            order["rating"] = None
        yield order | {"arrival_seq": 2 * i - 100, "batch_id": _batch_id(day)}


def _csv_lines(rng):
    fields = list(ORDER_FIELDS)
    headers = {
        -3: fields,
        2: fields[::-1],
        9: ["note", *fields, "note", "price"],
        10: fields,
        11: fields[:-1],
        12: [name.upper() for name in fields],
        13: [],
    }
    for file_id, header in headers.items():
        lines = [_format_csv_line(header, rng)]
        for _ in range(150 if file_id == 10 else 50):
            order = rng.faulty_order()
            if file_id == 2 and rng.random() < 0.2:
                order["order_timestamp"] = rng.choice(INVALID_TIMESTAMPS)
            order["price"] = rng.mostly(order["price"], PRICE_STRINGS)
            values = [order.get(name, "x") for name in header]
            line = _format_csv_line(values, rng)
            short_line = _format_csv_line(values[:-1], rng)
            malformed_lines = [
                "",
                " ",
                lines[0],
                short_line,
                f"{line},",
                f'{short_line},"cut',
            ]
            lines.append(rng.mostly(line, malformed_lines))
        for line_no, line in enumerate(lines, start=1):
            yield {"file_id": file_id, "line_no": line_no, "line_text": line}
    yield {"file_id": 14, "line_no": 1, "line_text": ",".join(fields)}
    yield {"file_id": 15, "line_no": 2, "line_text": ",".join(fields)}


def _format_csv_line(values, rng):
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()


def _messages(rng):
    type_mismatches = [
        {"price": "12"},
        {"rating": True},
        {"phone": 555},
        {"food_item": ["roll"]},
    ]
    schema_compatible = [
        {"x": {"price": "x"}},
        {"price": 300},
        {"order_timestamp": "soon"},
        {"PRICE": ""},
    ]
    for message_id in range(400):
        order = rng.faulty_order() | rng.mostly({}, type_mismatches + schema_compatible)
        fields = {name: value for name, value in order.items() if value is not math.nan}
        json_options = {
            "ensure_ascii": rng.random() < 0.5,
            "indent": rng.mostly(None, [1]),
        }
        payload = json.dumps(fields, **json_options)
        message = {
            "message_id": message_id,
            "publish_time": rng.moment(4)
            + timedelta(microseconds=rng.choice([0, 999999])),
            "payload": (
                BAD_PAYLOADS[message_id] if message_id < len(BAD_PAYLOADS) else payload
            ),
        }
        yield from [message] * (250 if message_id == 77 else rng.mostly(1, [2]))


def _curated_orders(rng):
    for day in range(18):
        order_ids = {f"NEW{day}-{i}" for i in range(8)}
        order_ids |= {
            rng.choice([None, None, "ORD5", "", f"NEW{day - 1}-0", f"NEW{day - 2}-1"])
        }
        for order_id in sorted(order_ids, key=str):
            yield rng.masked_order() | {
                "order_id": order_id,
                "batch_id": _batch_id(day),
            }


def _warehouse_orders(rng):
    for order_id in [None, "", *[f"ORD{i}" for i in range(3, 1400, 2)]]:
        order = rng.masked_order()
        loaded_at = START + timedelta(days=rng.randrange(20), hours=23)
        order["is_weekend"] = int(order["is_weekend"])
        yield order | {"order_id": order_id, "loaded_at": loaded_at}


def _erasure_requests():
    phones = [
        None,
        "",
        "none",
        "0000000000",
        "+1 2",
        "+1 2",
        " 007",
        *map("00{}".format, range(6)),
    ]
    for request_id, phone in enumerate(phones):
        yield {"request_id": request_id, "phone": phone, "requested_at": START}
