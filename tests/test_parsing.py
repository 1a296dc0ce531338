"""Tests for parsing orders from CSV lines, inbox files and queue messages.

The malformed lines and payloads are synthetic test data.
"""

import csv
import gzip
import io
import json
import random
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from mealmill import schemas
from mealmill.errors import MissingBatchError
from mealmill.functions.csv_fields import NULL_MARKERS
from mealmill.session import settings, create_small_df
from mealmill.sources.csv_lines import check_headers, parse_files
from mealmill.sources.inbox import Inbox, write_inbox
from mealmill.sources.messages import parse_messages
from tests.support import HEADER, ORDER, csv_line, collect_rows, collect_values


def make_csv_lines(spark, *files):
    rows = [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines, start=1)
    ]
    return create_small_df(spark, rows, schemas.CSV_LINES)


def collect_parsed_records(spark, *lines):
    return (
        parse_files(make_csv_lines(spark, lines)).records.orderBy("line_no").collect()
    )


def collect_parsed_messages(spark, *payloads):
    rows = [(i, datetime(2024, 1, 1), payload) for i, payload in enumerate(payloads)]
    return sorted(
        parse_messages(create_small_df(spark, rows, schemas.MESSAGES)).collect()
    )


def extract_order_fields(row):
    return {name: row[name] for name in schemas.ORDER_FIELDS}


def test_arbitrary_text_round_trips_from_python_csv_writer(spark):
    rng = random.Random(3)
    fragments = [
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "a",
        "0",
        "é",
        "😀",
        "NA",
        "'",
        "\x00",
        "\u2028",
    ]
    text_fields = [
        name for name in schemas.ORDER_FIELDS if name not in schemas.NUMBER_FIELDS
    ]
    orders = [
        ORDER
        | {
            name: "".join(rng.choices(fragments, k=rng.randrange(5)))
            for name in text_fields
        }
        for _ in range(500)
    ]
    orders.append(ORDER | {"address": 'a "long" note, ' * 20_000})
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, ["extra", *reversed(schemas.ORDER_FIELDS)], lineterminator="\n"
    )
    writer.writeheader()
    writer.writerows(orders)

    records = collect_parsed_records(spark, *buffer.getvalue().split("\n"))

    assert [extract_order_fields(record) for record in records] == [
        {
            name: None if value in NULL_MARKERS else value
            for name, value in order.items()
        }
        for order in orders
    ]


def test_numeric_fields_accept_sign_exponent_and_surrounding_spaces(spark):
    prices = {
        " 12.5 ": 12.5,
        "-3": -3.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1E2": 100.0,
        "nan": None,
    }
    records = collect_parsed_records(
        spark, HEADER, *[csv_line(price=price) for price in prices]
    )
    assert [(row.malformed, row.price) for row in records] == [
        (False, p) for p in prices.values()
    ]


def test_malformed_lines_keep_raw_text_and_have_null_fields(spark):
    lines = [
        csv_line(price=price)
        for price in ("abc", "Infinity", "1d", "0x1p3", " ", "1,5")
    ]
    lines += [
        csv_line(rating="four"),
        csv_line() + ",",
        csv_line()[:-1],
        'ORD1,"cut ""off""',
    ]
    records = collect_parsed_records(spark, HEADER, *lines)
    assert [(row.malformed, row.line_text) for row in records] == [
        (True, line) for line in lines
    ]
    assert {
        value for record in records for value in extract_order_fields(record).values()
    } == {None}


def test_short_lines_are_null_padded_and_empty_lines_are_skipped(spark):
    (record,) = collect_parsed_records(spark, HEADER, "", "ORD7,Ann")
    assert (record.line_no, record.malformed) == (3, False)
    assert (record.order_id, record.customer_name, record.phone) == (
        "ORD7",
        "Ann",
        None,
    )


def test_header_check_requires_exact_column_names(spark):
    lines = make_csv_lines(
        spark,
        [f'"note",{HEADER},note', "x", "", "y"],
        [HEADER.replace("rating", "Rating").replace("phone", " phone")],
        ["", "x"],
    )
    assert collect_rows(check_headers(lines)) == [
        (0, True, "", "note,note", 2),
        (1, False, "phone,rating", " phone,Rating", 0),
        (2, False, HEADER, "", 1),
    ]


def test_inbox_preserves_line_order_across_input_splits(spark, tmp_path):
    lines = [f"line {line_no}" for line_no in range(1, 301)]
    (tmp_path / "b 1+%").mkdir()
    (tmp_path / "b 1+%" / "a.csv").write_text("\n".join(lines[:200]))
    (tmp_path / "b 1+%" / "b.csv").write_bytes("\r\n".join(lines[200:]).encode())
    (tmp_path / "b2.csv.gz").write_bytes(gzip.compress(b"first\n\nthird\n"))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        delivery = Inbox(spark, str(tmp_path)).read()
        numbered_lines = collect_rows(
            delivery.lines, "batch_id", "arrival_seq", "line_no", "line_text"
        )

    with pytest.raises(SparkRuntimeException, match="the blocks have changed"):
        collect_rows(delivery.lines, "line_no")
    assert collect_values(delivery.files, "batch_id") == ["b 1+%", "b 1+%", "b2"]
    assert numbered_lines == [
        *[("b 1+%", i + 1, i % 200 + 1, line) for i, line in enumerate(lines)],
        ("b2", 1, 1, "first"),
        ("b2", 2, 2, ""),
        ("b2", 3, 3, "third"),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_inbox_preserves_quoted_line_breaks(spark, tmp_path, line_end):
    addresses = [
        '1, "Mill"\nLane,\n\nEaston',
        "a long note\n" * 200_000,
        "\n",
        "back\\",
    ]
    orders = [ORDER | {"address": address} for address in addresses]
    with open(tmp_path / "b1.csv", "w", newline="") as file:
        writer = csv.DictWriter(
            file, sorted(ORDER, reverse=True), lineterminator=line_end
        )
        writer.writeheader()
        writer.writerows(orders)

    lines = Inbox(spark, str(tmp_path), multiline=True).read().lines
    records = parse_files(lines).records.orderBy("arrival_seq").collect()

    assert [
        extract_order_fields(record) == order for record, order in zip(records, orders)
    ] == [True] * 4


def test_single_file_inbox_is_read_as_one_batch(spark, tmp_path):
    (tmp_path / "monday.csv").write_text(HEADER)
    delivery = Inbox(spark, str(tmp_path / "monday.csv")).read()
    assert collect_rows(delivery.lines, "batch_id", "line_text") == [("monday", HEADER)]


def test_missing_inbox_error_includes_path(spark, tmp_path):
    with pytest.raises(MissingBatchError, match="nowhere"):
        Inbox(spark, str(tmp_path / "nowhere")).read()


def test_write_inbox_splits_large_batch_into_files_with_headers(spark, tmp_path):
    rows = [("b1", line_no, f"line {line_no}") for line_no in range(1, 26)]
    archived = create_small_df(
        spark, rows, "batch_id string, line_no long, line_text string"
    )
    write_inbox(archived, str(tmp_path / "inbox"), lines_per_file=10)

    lines = (
        Inbox(spark, str(tmp_path / "inbox"))
        .read()
        .lines.orderBy("arrival_seq")
        .collect()
    )

    assert [line.line_text for line in lines if line.line_no == 1] == ["line 1"] * 3
    assert [line.line_text for line in lines if line.line_no > 1] == [
        row[2] for row in rows[1:]
    ]


def test_message_fields_are_matched_by_name_regardless_of_json_formatting(spark):
    order = ORDER | {"customer_name": 'Zoë "Z" Lee\n', "price": 300}
    payloads = [
        json.dumps(order),
        json.dumps(order, sort_keys=True, indent=2, ensure_ascii=False),
        json.dumps(
            {"Price": "x", "meta": {"price": "x", "phone": 1}} | order, separators=",:"
        ),
        json.dumps(order).replace('"phone"', '"\\u0070hone"').replace("300", "3e2"),
    ]
    parsed = collect_parsed_messages(spark, *payloads)
    assert [(row.malformed, extract_order_fields(row)) for row in parsed] == [
        (False, order)
    ] * len(payloads)


def test_missing_and_null_message_fields_are_not_malformed(spark):
    parsed = collect_parsed_messages(spark, "{}", '{"price": null, "phone": null}')
    assert [(row.malformed, row.price, row.phone) for row in parsed] == [
        (False, None, None)
    ] * 2


def test_payload_must_be_single_json_object_with_valid_types(spark):
    valid = json.dumps(ORDER)
    type_mismatches = [
        {"price": "300"},
        {"price": "NaN"},
        {"price": ""},
        {"price": float("nan")},
        {"rating": True},
        {"rating": [4]},
        {"phone": 9000000001},
        {"address": {"city": "Easton"}},
        {"order_status": False},
    ]
    payloads = [json.dumps(ORDER | override) for override in type_mismatches]
    payloads += [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        f"[{valid}]",
        valid.replace('"', "'"),
    ]
    payloads += [
        valid[:-1],
        f"{valid} x",
        f"{valid},{valid}",
        f"{valid}]",
        valid[:-1] + ",}",
    ]
    payloads += [valid.replace("300.0", "0300"), valid.replace("300.0", "3.0.0")]
    payloads += [
        '{"order_id":{"a":1,"a":2},"price":1}',
        '{"phone":[{"a":1,"a":2}],"address":7}',
    ]

    parsed = collect_parsed_messages(spark, *payloads)

    assert [row.payload for row in parsed if not row.malformed] == []
    assert {
        value for row in parsed for value in extract_order_fields(row).values()
    } == {None}
