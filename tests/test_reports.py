"""Tests for sort order, limits and null handling in the seven reports."""

import pytest

from mealmill.analytics import reports
from mealmill.plans.report import publish_reports, run_sql
from mealmill.sources.snapshot import read_table
from tests.support import collect_rows, stored_orders


def test_null_order_id_counts_towards_revenue_but_not_order_count(spark):
    orders = stored_orders(
        spark, {"price": 1.0}, {"price": 1.01, "order_id": None, "rating": None}
    )
    assert collect_rows(reports.top_restaurants(orders)) == [
        ("Tea House", 1, 2.01, 1.01, 4.0)
    ]


def test_ties_are_broken_by_ascending_group_key_with_nulls_last(spark):
    hours = [None, 10, 9, 3, 2, 1, 20, 20]
    orders = stored_orders(spark, *[{"order_hour": hour} for hour in hours])
    assert [row.order_hour for row in reports.peak_hours(orders).collect()] == [
        20,
        1,
        2,
        3,
        9,
    ]


def test_cancellation_rate_requires_ten_orders_and_does_not_treat_refunds_as_cancelled(
    spark,
):
    statuses = ["cancelled", "refunded", *["completed"] * 8]
    orders = stored_orders(
        spark,
        *[{"order_status": status} for status in statuses],
        *[{"restaurant_name": "Small", "order_status": "cancelled"}] * 9,
    )
    assert collect_rows(reports.cancellation_rate(orders)) == [
        ("Tea House", 10, 1, 10.0)
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_published_reports_match_standalone_reports(spark, odd_snapshot, tmp_path):
    orders = read_table(spark, odd_snapshot, "warehouse_orders")
    published = publish_reports(orders, str(tmp_path)).reports()
    assert list(published) == list(reports.REPORTS)
    for name, report in reports.REPORTS.items():
        expected = report.build(orders)
        assert published[name].dtypes == expected.dtypes
        assert published[name].collect() == expected.collect()


def test_empty_input_produces_empty_reports(spark, tmp_path):
    assert (
        publish_reports(stored_orders(spark), str(tmp_path)).stacked().collect() == []
    )


def test_parameter_binding_prevents_sql_injection(spark):
    orders = stored_orders(spark, {}, {"city": "x' OR '1' = '1"})
    sql = "SELECT order_id FROM warehouse_orders WHERE city = :city"
    assert collect_rows(run_sql(orders, sql, {"city": "x' OR '1' = '1"})) == [("ORD2",)]
