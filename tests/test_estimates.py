"""Check that sketch estimates stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from mealmill.operators.id_filter import IdFilter
from mealmill.queries import insights, loading
from mealmill.sources import storage
from tests.support import run_in_duckdb


@pytest.fixture(params=["large_snapshot", "odd_snapshot"])
def any_snapshot(request):
    return request.getfixturevalue(request.param)


def query_completed_orders(snapshot, columns):
    statement = (
        f"SELECT {columns} FROM warehouse_orders WHERE order_status = 'completed'"
    )
    return run_in_duckdb(snapshot, statement)[1]


def test_approx_active_customers_within_error_bounds(spark, any_snapshot):
    phones = defaultdict(list)
    for city, day, phone in query_completed_orders(
        any_snapshot, "city, order_date, phone"
    ):
        if day:
            phones[city, day].append(phone)

    actual = insights.approx_active_customers(spark, any_snapshot).collect()

    assert Counter(row[:3] for row in actual) == {
        (*key, len(phones[key])): 1 for key in phones
    }
    for city, day, _, *estimates in actual:
        for days, estimate in zip((1, 7, 28), estimates):
            window = [
                phones.get((city, day - timedelta(offset)), [])
                for offset in range(days)
            ]
            assert estimate == pytest.approx(len(set().union(*window)), rel=0.05, abs=2)


def test_approx_price_quantiles_within_rank_error(spark, any_snapshot):
    prices = defaultdict(list)
    for restaurant, price in query_completed_orders(
        any_snapshot, "restaurant_name, price"
    ):
        if price is not None:
            prices[restaurant].append(price)

    actual = insights.approx_price_quantiles(spark, any_snapshot).collect()

    assert len(actual) == len(prices)
    for restaurant, count, min_price, *estimates, max_price in actual:
        exact = sorted(prices[restaurant])
        assert (count, min_price, max_price) == (len(exact), exact[0], exact[-1])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.99), estimates):
            min_rank = bisect_left(exact, estimate) + 1
            max_rank = bisect_right(exact, estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_known_orders_has_no_false_negatives_and_few_false_positives(
    spark, any_snapshot
):
    def count_order_ids(table):
        _, rows = run_in_duckdb(any_snapshot, f"SELECT order_id FROM {table}")
        return Counter(order_id for order_id, in rows if order_id is not None)

    incoming = count_order_ids("raw_orders")
    loaded = count_order_ids("warehouse_orders").keys()

    actual = loading.approx_known_orders(spark, any_snapshot).collect()

    flagged_ids = {row.order_id for row in actual if row.maybe_loaded}
    assert sorted(row[:2] for row in actual) == sorted(incoming.items())
    assert incoming.keys() & loaded <= flagged_ids
    assert len(flagged_ids - loaded) <= 0.01 * len(incoming.keys() - loaded) + 5


def test_id_filter_is_compact_and_can_be_reopened_and_extended(spark, tmp_path):
    ids = spark.range(100_000).select(
        "id", F.format_string("ORD%09d", "id").alias("order_id")
    )
    IdFilter.build(ids.filter("id < 99000"), str(tmp_path), capacity=100_000)

    reopened = IdFilter(spark, str(tmp_path))
    reopened.add(ids.filter("id >= 99000"))

    assert reopened.screen(ids).filter("maybe_loaded").count() == 100_000
    assert storage.size_in_bytes(spark, str(tmp_path)) < 3 * 100_000
