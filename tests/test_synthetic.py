"""Tests for synthetic order generation and defect injection."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mealmill.operators import validation
from mealmill.queries import ingestion
from mealmill.session import settings
from mealmill.sources import synthetic
from mealmill.sources.snapshot import read_table
from tests.support import landed_orders, collect_rows

CORRUPTED_FIELDS = [
    "customer_name",
    "phone",
    "price",
    "order_status",
    "rating",
    "address",
]


def assert_distribution(values, probabilities):
    counts = Counter(values)
    total = counts.total()
    assert counts.keys() == probabilities.keys()
    for value, prob in probabilities.items():
        assert abs(counts[value] / total - prob) < 5 * math.sqrt(
            prob * (1 - prob) / total
        )


def test_synthetic_orders_are_valid_and_match_expected_distributions(spark, snapshot):
    count = read_table(spark, snapshot, "raw_orders").count()
    orders = ingestion.synth_orders(spark, snapshot).collect()

    assert sorted(row.order_id for row in orders) == [
        f"ORD{n:05d}" for n in range(1, count + 1)
    ]
    for row in orders:
        assert re.fullmatch(r"9[1-9]\d{8}", row.phone)
        assert re.fullmatch(r"[1-9]\d{0,2}, [\w ]+, \w+", row.address)
        assert re.fullmatch(r"2024-\d\d-\d\d \d\d:\d\d:00", row.order_timestamp)
        assert row.order_timestamp <= "2024-12-30 23:59:00"
        assert 150 <= row.price == round(row.price, 2) <= 1200
        assert 1 <= row.rating == round(row.rating, 1) <= 5
    assert len({row.customer_name for row in orders}) == 100
    assert_distribution(
        (row.order_status for row in orders), synthetic.STATUS_PROBABILITIES
    )
    restaurants = (row.restaurant_name for row in orders)
    assert_distribution(restaurants, dict.fromkeys(synthetic.RESTAURANTS, 0.1))
    cities = (row.address.rpartition(", ")[2] for row in orders)
    assert_distribution(cities, dict.fromkeys(synthetic.CITIES, 0.2))


def test_generated_orders_depend_only_on_seed(spark):
    orders = collect_rows(synthetic.generate_orders(spark, 200, seed=1))
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        assert collect_rows(synthetic.generate_orders(spark, 200, seed=1)) == orders
    assert collect_rows(synthetic.generate_orders(spark, 200, seed=2)) != orders


@pytest.mark.usefixtures("as_if_huge")
def test_ten_percent_of_orders_get_one_defect_round_robin(spark, odd_snapshot):
    landed = read_table(spark, odd_snapshot, "landed_orders").drop("batch_id")
    originals = {row.arrival_seq: row for row in landed.collect()}

    routed = validation.route_orders(
        ingestion.inject_defects(spark, odd_snapshot)
    ).collect()

    assert sorted(row.arrival_seq for row in routed) == sorted(originals)
    defect_counts = Counter(
        row.defect_kind for row in routed if row.defect_kind is not None
    )
    assert defect_counts == Counter(i % 6 for i in range(len(originals) // 10))
    for row in routed:
        changed = [
            name
            for name in landed.columns
            if row[name] != originals[row.arrival_seq][name]
        ]
        expected = "" if row.defect_kind is None else CORRUPTED_FIELDS[row.defect_kind]
        assert ",".join(changed) == row.reasons == expected


def test_defect_injection_is_independent_of_partitioning(spark):
    orders = synthetic.generate_orders(spark, 300)
    reordered = orders.repartition(3).sortWithinPartitions(F.desc("price"))
    expected = collect_rows(synthetic.inject_defects(orders, "order_id"))
    assert collect_rows(synthetic.inject_defects(reordered, "order_id")) == expected


@pytest.mark.parametrize("count", [0, 9])
def test_injects_no_defects_below_ten_orders(spark, count):
    result = synthetic.inject_defects(
        landed_orders(spark, *[{}] * count), "arrival_seq"
    )
    assert collect_rows(result, "defect_kind") == [(None,)] * count
