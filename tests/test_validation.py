"""Tests for the validation rules that route orders to the landing zone or quarantine."""

import math

import pytest

from mealmill.errors import SchemaError
from mealmill.operators import validation
from tests.support import raw_orders, collect_rows, collect_values

VALIDATION_CASES = [
    ({}, ""),
    ({"price": 0.0, "rating": 1.0}, ""),
    ({"price": None, "rating": 5.0}, ""),
    ({"price": math.nan, "rating": math.nan}, ""),
    ({"customer_name": "", "phone": " ", "rating": None}, ""),
    ({"order_id": None, "restaurant_name": None, "order_timestamp": "soon"}, ""),
    ({"price": -0.01}, "price"),
    ({"order_status": None}, "order_status"),
    ({"order_status": "Completed"}, "order_status"),
    ({"order_status": "completed "}, "order_status"),
    ({"rating": 0.9, "price": None}, "rating"),
    ({"rating": 5.1}, "rating"),
    ({"address": None, "customer_name": None}, "customer_name,address"),
    ({"phone": None, "price": -1.0}, "price,phone"),
]


def test_reasons_list_every_failed_rule(spark):
    routed = validation.route_orders(
        raw_orders(spark, *[overrides for overrides, _ in VALIDATION_CASES])
    )
    assert [
        (row.reasons, row.zone) for row in routed.orderBy("arrival_seq").collect()
    ] == [
        (reasons, "quarantine" if reasons else "landing")
        for _, reasons in VALIDATION_CASES
    ]


def test_split_assigns_each_order_to_exactly_one_output(spark):
    orders = raw_orders(spark, *[overrides for overrides, _ in VALIDATION_CASES])
    valid, quarantined = validation.split(orders)
    assert valid.columns == orders.columns
    assert quarantined.columns == [*orders.columns, "reasons"]
    arrival_seqs = collect_values(valid, "arrival_seq") + collect_values(
        quarantined, "arrival_seq"
    )
    assert sorted(arrival_seqs) == collect_values(orders, "arrival_seq")


def test_routing_fails_fast_and_lists_all_missing_columns(spark):
    with pytest.raises(SchemaError, match="phone, rating"):
        validation.route_orders(raw_orders(spark, {}).drop("rating", "phone"))


def test_alerts_only_when_invalid_rate_exceeds_thirty_percent(spark, caplog):
    batches = {"at": (3, 10), "over": (4, 10), "barely_over": (901, 3003)}
    orders = [
        {"batch_id": batch_id, "price": -1.0 if i < invalid_count else 1.0}
        for batch_id, (invalid_count, total) in batches.items()
        for i in range(total)
    ]
    quality = validation.compute_batch_quality(
        validation.route_orders(raw_orders(spark, *orders))
    )
    validation.log_quality_alerts(quality)

    assert collect_rows(quality, "batch_id", "dirty_pct", "alert") == [
        ("at", 30.0, False),
        ("barely_over", 30.0, True),
        ("over", 40.0, True),
    ]
    assert [record.args[1] for record in caplog.records] == ["barely_over", "over"]
