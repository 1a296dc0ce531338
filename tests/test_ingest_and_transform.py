"""Test the jobs that write the landing, quarantine and curated zones, and quarantine replay."""

import json
from datetime import datetime

import pytest

from mealmill import notices
from mealmill.errors import MissingBatchError
from mealmill.plans.ingest import ingest_files, ingest_orders
from mealmill.plans.load import append_new_orders, load_batches
from mealmill.plans.recovery import replay_quarantine
from mealmill.plans.transform import transform_batches
from mealmill.sources import storage, zones
from mealmill.sources.lake import Lake
from mealmill.sources.zones import CSV, unpack_extra_fields
from tests.support import (
    CURATED_ORDER,
    HEADER,
    csv_line,
    write_inbox_files,
    read_all_files,
    collect_batch_ids,
    raw_orders,
    collect_rows,
    collect_values,
)


def test_each_file_is_landed_or_rejected_independently(lake, inbox, caplog):
    negative_line = csv_line(price=-1)
    malformed_line = csv_line(price="abc")
    write_inbox_files(
        inbox,
        dirty=[HEADER, negative_line, csv_line(), malformed_line],
        empty=[],
        header_only=[HEADER],
        incomplete=[HEADER.replace("phone,", "").replace(",rating", ""), "x"],
    )
    result = ingest_files(lake, inbox)

    assert collect_rows(result.batches.drop("infinite_prices")) == [
        ("dirty", "landed", "", 3, 1, 2, 66.7, True),
        ("empty", "refused", HEADER, 0, 0, 0, None, False),
        ("header_only", "landed", "", 0, 0, 0, None, False),
        ("incomplete", "refused", "phone,rating", 0, 0, 0, None, False),
    ]
    assert (
        lake.landing.batch_ids()
        == lake.quarantine.batch_ids()
        == ["dirty", "header_only"]
    )
    assert collect_rows(lake.landing.read(), "arrival_seq", "phone") == [
        (3, "9000000001")
    ]
    assert collect_rows(
        lake.quarantine.read(), "arrival_seq", "reasons", "original_text"
    ) == [
        (2, "price", negative_line),
        (4, "malformed", malformed_line),
    ]
    assert "dirty: 66.7% of the records are dirty" in caplog.text
    assert "missing columns: phone,rating" in caplog.text


def test_corrected_file_overwrites_batch_in_landing_and_quarantine(lake, inbox):
    for price in (-1, 1):
        write_inbox_files(inbox, b1=[HEADER, csv_line(), csv_line(price=price)])
        ingest_files(lake, inbox)
    assert collect_values(lake.landing.read(), "price") == [1.0, 300.0]
    assert lake.quarantine.read().count() == 0


def test_empty_inbox_produces_no_batches(lake, inbox):
    result = ingest_files(lake, inbox)
    assert (
        collect_batch_ids(result.passed),
        collect_batch_ids(result.stopped),
        result.batches.count(),
    ) == ([], [], 0)


def test_transforming_an_empty_zone_fails(lake):
    with pytest.raises(MissingBatchError):
        transform_batches(lake)


def test_transform_reports_failed_batch_and_is_idempotent(spark, lake):
    orders = raw_orders(
        spark,
        {},
        {"order_id": "ORD1"},
        {"batch_id": "b2", "order_timestamp": "soon"},
        {"batch_id": "b3", "phone": None},
    )
    ingest_orders(lake, orders)
    transform_batches(lake)
    result = transform_batches(lake)

    assert collect_rows(result.batches) == [
        ("b1", "curated", 2, 1, 1, 0),
        ("b2", "failed", 1, 0, 1, 1),
        ("b3", "curated", 0, 0, 0, 0),
    ]
    assert lake.curated.batch_ids() == collect_batch_ids(result.passed) == ["b1", "b3"]
    assert [row.asDict() for row in lake.curated.read().collect()] == [CURATED_ORDER]


def test_csv_zones_produce_the_same_curated_orders(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), CSV)
    ingest_orders(lake, raw_orders(spark, {}))
    transform_batches(lake)
    assert [row.asDict() for row in lake.curated.read().collect()] == [CURATED_ORDER]


def test_quarantine_replay_recovers_each_order_only_once(spark, lake):
    orders = raw_orders(
        spark,
        {"order_id": "landed"},
        {"order_id": "landed", "order_status": "Completed"},
        {"order_id": "lost", "order_status": " REFUNDED\u00a0"},
        {"order_id": "lost", "order_status": "Completed"},
        {"order_id": "broken", "order_status": "Completed", "price": -1.0},
    )
    ingest_orders(lake, orders)

    assert collect_rows(
        replay_quarantine(lake, "replay1"), "arrival_seq", "disposition"
    ) == [
        (2, "superseded"),
        (3, "recovered"),
        (4, "superseded"),
        (5, "still_invalid"),
    ]
    assert "recovered" not in collect_values(
        replay_quarantine(lake, "replay2"), "disposition"
    )
    assert collect_rows(
        lake.landing.read(), "batch_id", "order_id", "order_status"
    ) == [
        ("b1", "landed", "completed"),
        ("replay1", "lost", "refunded"),
    ]
    assert (5, "price,order_status") in collect_rows(
        lake.quarantine.read(), "arrival_seq", "reasons"
    )


def test_quarantine_replay_recovers_duplicate_from_earliest_file(lake, inbox):
    early, late = (csv_line(order_status="Completed", price=price) for price in (1, 2))
    write_inbox_files(
        inbox, b1=[HEADER, csv_line(order_id="other"), early], b2=[HEADER, late]
    )
    ingest_files(lake, inbox)
    replay_quarantine(lake, "replay")
    assert collect_values(lake.landing.read(["replay"]), "price") == [1.0]


def test_previously_curated_batch_is_not_loaded_after_failed_rerun(spark, lake):
    ingest_orders(
        lake, raw_orders(spark, {"order_timestamp": "soon"}, {"batch_id": "b0"})
    )
    transform_batches(lake, strict_times=False)

    assert collect_batch_ids(transform_batches(lake).stopped) == ["b1"]

    assert lake.curated.latest_batch_id() == "b0"
    assert collect_batch_ids(load_batches(lake).batches) == ["b0"]
    assert collect_values(lake.orders.read(), "order_id") == ["ORD2"]


def test_batch_rejected_on_redelivery_is_removed_from_all_zones(lake, inbox):
    outdated_lines = [csv_line(order_id="outdated", price=price) for price in (100, -1)]
    write_inbox_files(inbox, b1=[HEADER, *outdated_lines], b2=[HEADER, csv_line()])
    transform_batches(lake, ingest_files(lake, inbox).passed)
    write_inbox_files(inbox, b1=["order_id", "ORD9"])

    result = ingest_files(lake, inbox, ["b1"])

    assert collect_rows(result.batches, "outcome", "total_records") == [("refused", 0)]
    assert "outdated" not in read_all_files(lake.root)
    assert collect_batch_ids(lake.received.read()) == lake.curated.batch_ids() == ["b2"]
    assert collect_batch_ids(transform_batches(lake).batches) == ["b2"]


def test_pipeline_avoids_per_file_driver_rows_and_storage_calls(
    lake, inbox, monkeypatch
):
    contents = [
        [HEADER],
        ["order_id"],
        [HEADER, csv_line()],
        [HEADER, csv_line(price=-1)],
    ]
    write_inbox_files(inbox, **{f"b{i:03d}": contents[i % 4] for i in range(240)})
    monkeypatch.setattr(zones, "MOST_NAMED_BATCHES", 5)
    monkeypatch.setattr(notices, "MOST_NOTICES", 5)
    driver_results, storage_calls = [], []

    def spy_on(target, name, record):
        original = getattr(target, name)
        monkeypatch.setattr(
            target, name, lambda *args: record(result := original(*args)) or result
        )

    spy_on(type(lake.spark.range(0)), "collect", driver_results.append)
    spy_on(storage, "child_names", driver_results.append)
    spy_on(storage, "locate", storage_calls.append)

    transform_result = transform_batches(lake, ingest_files(lake, inbox).passed)
    load_result = append_new_orders(
        lake.orders, lake.curated.read(transform_result.passed)
    )

    assert max(map(len, driver_results)) <= 10 and len(storage_calls) < 150
    assert (transform_result.batches.count(), load_result.batches.count()) == (180, 60)


def test_infinite_price_is_ingested_and_logs_alert(lake, inbox, caplog):
    write_inbox_files(inbox, b1=[HEADER, csv_line(price="1e999")])
    batches = ingest_files(lake, inbox).batches
    assert collect_rows(batches, "clean_records", "infinite_prices") == [(1, 1)]
    assert "b1: 1 prices are infinite" in caplog.text


def test_extra_columns_are_preserved_in_landing_and_quarantine(spark, lake, inbox):
    extra_fields = {"received_at": datetime(2024, 3, 10, 2, 30, 0, 123456)}
    ingest_orders(lake, raw_orders(spark, extra_fields, extra_fields | {"phone": None}))
    for zone in lake.landing, lake.quarantine:
        unpacked_df = unpack_extra_fields(zone.stored(), "received_at timestamp_ntz")
        assert collect_values(unpacked_df, "received_at") == [
            extra_fields["received_at"]
        ]

    write_inbox_files(inbox, b2=[f"note,{HEADER}", f'"ring, ""twice""",{csv_line()}'])
    ingest_files(lake, inbox)
    assert json.loads(lake.landing.stored(["b2"]).first().extra_fields) == {
        "note": 'ring, "twice"'
    }
