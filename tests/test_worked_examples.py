"""Edge-case tests for audit and analytics queries, with hand-calculated expected results."""

import hashlib
import math
from datetime import date, datetime, timedelta

import pytest

from mealmill.queries import ingestion, insights, loading, reporting, transformation
from mealmill.sources.snapshot import table_path
from tests.support import (
    curated_orders,
    landed_orders,
    raw_orders,
    collect_rows,
    stored_orders,
)

BUILDERS = {
    "raw": raw_orders,
    "landed": landed_orders,
    "curated": curated_orders,
    "warehouse": stored_orders,
}
CANCELLED, REFUNDED = ({"order_status": status} for status in ("cancelled", "refunded"))
NO_ID = {"order_id": None}
FRIDAY = date(2024, 1, 5)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a query runner that builds input tables from per-row overrides of the default order."""

    def run_query(query, **tables):
        for name, overrides in tables.items():
            path = table_path(str(tmp_path), f"{name}_orders")
            BUILDERS[name](spark, *overrides).coalesce(1).write.parquet(path)
        return query(spark, str(tmp_path))

    return run_query


def orders_from_columns(**columns):
    """Convert parallel sequences of column values into one dict of overrides per order."""
    return [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]


def day(offset):
    return FRIDAY + timedelta(days=offset)


def test_weekend_vs_weekday_breaks_ties_by_name_and_rounds_half_up(answer):
    orders = orders_from_columns(is_weekend=[1, 1, 0, 0], price=[1.0, 1.01, None, 5.0])
    result = answer(reporting.weekend_vs_weekday, warehouse=[*orders, NO_ID, CANCELLED])
    assert result.collect() == [
        ("Weekday", 2, 305.0, 152.5),
        ("Weekend", 2, 2.01, 1.01),
    ]


def test_price_buckets_exclude_null_and_break_ties_by_name(answer):
    orders = orders_from_columns(
        price_bucket=["mid", "budget", "budget", None], price=[400.0, 200.0, 200.0, 0.0]
    )
    orders += [{"price_bucket": "luxury", "price": None}, REFUNDED]
    assert answer(reporting.price_bucket_volume, warehouse=orders).collect() == [
        ("budget", 2, 400.0),
        ("mid", 1, 400.0),
        ("luxury", 1, None),
    ]


def test_city_revenue_groups_null_empty_and_case_variants_separately(answer):
    orders = orders_from_columns(
        city=[None, "", "easton", "Easton"], rating=[1.0, None, 2.0, 4.25]
    ) + [NO_ID]
    assert answer(reporting.city_revenue, warehouse=orders).collect() == [
        ("Easton", 1, 600.0, 4.13),
        ("", 1, 300.0, None),
        ("easton", 1, 300.0, 2.0),
        (None, 1, 300.0, 1.0),
    ]


def test_dedup_metrics_treat_null_ids_as_one_key(answer):
    ids = ["A", None, None, None, "A", None, "a"]
    orders = orders_from_columns(order_id=ids, batch_id=["b1"] * 4 + ["b2"] * 3)
    assert collect_rows(answer(transformation.dedup_metrics, landed=orders)) == [
        ("b1", 4, 2, 2, 3, 0),
        ("b2", 3, 0, 3, 1, 2),
    ]


def test_duplicate_conflicts_detect_case_and_null_differences_but_treat_nan_as_null(
    answer,
):
    orders = orders_from_columns(
        order_id=["A", "A", None, None], rating=[None, math.nan, 1.0, 2.0]
    )
    conflicting = {"batch_id": "b2", "food_item": "Veg roll", "phone": None}
    orders += [{"order_id": "B"} | overrides for overrides in ({}, {}, conflicting)]
    assert collect_rows(answer(transformation.duplicate_conflicts, raw=orders)) == [
        ("A", 2, 1, 1, 2, 1, ""),
        ("B", 3, 2, 5, 7, 2, "phone,food_item"),
    ]


def test_quarantine_reasons_count_each_failed_rule_and_never_match_null_ids(answer):
    orders = orders_from_columns(
        order_id=["A", None, None], price=[-1.0, -1.0, 0.0], phone=["1", None, "1"]
    )
    orders += [{"rating": math.nan}, {"order_id": "A", "batch_id": "b2"}]
    assert collect_rows(answer(ingestion.quarantine_reasons, raw=orders)) == [
        ("b1", "phone", 1, 0, 0, 0.25),
        ("b1", "price", 2, 1, 1, 0.5),
    ]


def test_quarantine_sample_takes_up_to_twenty_weighted_rows_per_stratum(answer):
    result = answer(
        ingestion.quarantine_sample, raw=[{"price": -1.0}] * 25 + [{"phone": None}, {}]
    )
    sampled_seqs = sorted(
        range(1, 26), key=lambda n: hashlib.sha256(b"%d" % n).hexdigest()
    )[:20]
    assert collect_rows(result, "arrival_seq", "reasons", "stratum_rows", "weight") == [
        *[(seq, "price", 25, 1.25) for seq in sorted(sampled_seqs)],
        (26, "phone", 1, 1.0),
    ]


def test_column_profile_distinguishes_missing_from_blank_and_counts_code_points(answer):
    orders = orders_from_columns(
        food_item=[None, "", "　", "😀😀"],
        price=[None, math.nan, 0.0, -0.0],
        phone=[None] * 4,
    )
    profile = answer(ingestion.raw_column_profile, raw=orders)
    assert collect_rows(
        profile.filter("column_name in ('food_item', 'phone', 'price')")
    ) == [
        ("b1", "food_item", 4, 1, 2, 3, 2),
        ("b1", "phone", 4, 4, 0, 0, None),
        ("b1", "price", 4, 2, 0, 1, None),
    ]


def test_latency_quantiles_round_rank_up(answer):
    timestamps = ["2024-01-06 00:00:05", "2024-01-06 00:00:00", "2024-01-05 23:59:59"]
    orders = [
        *orders_from_columns(order_timestamp=timestamps),
        {},
        {"batch_id": "b2", "order_timestamp": "soon"},
    ]
    assert collect_rows(answer(ingestion.arrival_latency, raw=orders)) == [
        ("b1", 4, 0, 2, 1, 0, 60, 60),
        ("b2", 0, 1, 0, 0, None, None, None),
    ]


def test_feed_drift_is_total_variation_distance_over_valid_orders(answer):
    next_batch = [
        {"batch_id": "b2", "price": price}
        for price in (300.0, 900.0, 900.0, None, -1.0)
    ]
    result = answer(ingestion.feed_drift, raw=[{}, CANCELLED, *next_batch])
    assert collect_rows(result) == [
        ("b2", "order_hour", 4, 2, 0.0, "23"),
        ("b2", "order_status", 4, 2, 0.5, "completed"),
        ("b2", "price_bucket", 4, 2, 0.75, "luxury"),
        ("b2", "rating", 4, 2, 0.0, "4"),
    ]


def test_imputation_shifts_restaurant_rating_towards_median(answer):
    orders = orders_from_columns(
        restaurant_name=["a", "A ", "b", "c"], rating=[5.0, None, 2.0, None]
    )
    assert collect_rows(answer(transformation.imputation_impact, landed=orders)) == [
        ("A", 1, 1, 5.0, 4.25),
        ("B", 1, 0, 2.0, 2.0),
        ("C", 0, 1, None, 3.5),
    ]


def test_load_conflicts_compare_against_warehouse_or_earliest_batch(answer):
    curated = orders_from_columns(
        order_id=["A", "A", "B", "B", "B", None],
        batch_id=["b1", "b2", "b1", "b2", "b3", "b1"],
        city=["Easton", None, "Weston", "weston", "Weston", "Easton"],
    )
    result = answer(
        loading.load_conflicts, curated=curated, warehouse=[{"order_id": "A"}, NO_ID]
    )
    assert collect_rows(result) == [
        ("b1", "A", "warehouse", ""),
        ("b2", "A", "warehouse", "city"),
        ("b2", "B", "b1", "city"),
        ("b3", "B", "b1", ""),
    ]


def test_group_of_exactly_five_satisfies_k_anonymity(answer):
    names = ["Ann ***"] * 5 + ["Bo ***"] * 4 + ["Cy ***"] * 2
    orders = [
        *orders_from_columns(customer_name=names, phone="12345678900"),
        {"city": "1 Mill Lane"},
    ]
    assert collect_rows(answer(loading.reidentification_risk, warehouse=orders)) == [
        (None, 1, 1, 1, 1.0),
        ("Easton", 10, 1, 5, 0.5),
    ]


def test_order_loaded_at_or_after_midnight_is_late(answer):
    load_times = [
        datetime(2024, 1, *parts) for parts in [(4,), (5, 23, 59, 59), (6,), (9,)]
    ]
    orders = orders_from_columns(
        loaded_at=load_times, price=[100.0, 200.0, 100.0, None]
    )
    orders += [{"order_date": day(1), "price": 0.0}, {"order_date": None}, CANCELLED]
    assert collect_rows(answer(loading.late_order_restatements, warehouse=orders)) == [
        (FRIDAY, 2, 2, 300.0, 400.0, 0.25, 4),
        (day(1), 1, 0, 0.0, 0.0, None, 0),
    ]


def test_duplicate_submission_window_is_300_seconds_inclusive(answer):
    start = datetime(2024, 3, 9, 23, 58)
    orders = orders_from_columns(
        order_timestamp=[start + timedelta(seconds=s) for s in (0, 0, 300, 601)]
    )
    orders += [
        {"order_timestamp": start} | overrides
        for overrides in ({"price": 300.01}, NO_ID)
    ]
    assert collect_rows(answer(loading.double_submits, warehouse=orders)) == [
        ("ORD2", "ORD1", 0, "Tea House", 300.0),
        ("ORD3", "ORD2", 300, "Tea House", 300.0),
    ]


def test_price_outliers_differ_from_median_by_more_than_factor_of_four(answer):
    orders = orders_from_columns(price=[24.99, 25.0, 90.0, 110.0, 400.0, 400.01])
    orders += orders_from_columns(food_item=["Rare", "Rare"], price=[1.0, 900.0])
    result = answer(loading.price_outliers, warehouse=orders)
    assert collect_rows(
        result, "price", "median_price", "peer_orders", "direction"
    ) == [
        (24.99, 100.0, 6, "low"),
        (400.01, 100.0, 6, "high"),
    ]


def test_scorecard_ranks_ties_equally_and_applies_ten_order_minimum(answer):
    overrides = {
        "A": [{}, *[CANCELLED] * 8, REFUNDED],
        "B": [NO_ID],
        "C": [CANCELLED] * 9,
    }
    orders = [
        {"restaurant_name": name} | fields
        for name in overrides
        for fields in overrides[name]
    ]
    orders.append({"restaurant_name": None})
    assert collect_rows(answer(insights.restaurant_scorecard, warehouse=orders)) == [
        ("A", 10, 1, 8, 1, 300.0, 2700.0, 4.0, 1, 1),
        ("B", 1, 1, 0, 0, 300.0, 0.0, 4.0, 1, None),
        ("C", 9, 0, 9, 0, 0.0, 2700.0, None, 3, None),
    ]


def test_trend_windows_count_calendar_days(answer):
    orders = orders_from_columns(
        order_date=[day(0), day(6), day(7), day(14)], price=[1.0, 2.0, 4.0, 12.0]
    )
    assert collect_rows(
        answer(insights.restaurant_trend, warehouse=orders).drop("restaurant_name")
    ) == [
        (day(0), 1.0, 1.0, 0.0, None, 1.0),
        (day(6), 2.0, 3.0, 0.0, None, 3.0),
        (day(7), 4.0, 6.0, 1.0, 6.0, 7.0),
        (day(14), 12.0, 12.0, 6.0, 2.0, 19.0),
    ]


def test_cancellation_spike_triggers_at_exactly_twice_the_28_day_baseline(answer):
    orders = [
        {"order_date": day(offset)} | (CANCELLED if i < cancelled_count else {})
        for offset, cancelled_count in [(0, 1), (28, 2), (29, 3)]
        for i in range(10)
    ]
    result = answer(insights.cancellation_spikes, warehouse=orders)
    assert collect_rows(result.drop("restaurant_name")) == [
        (day(0), 10, 1, 0, 0, 0.1, None, False),
        (day(28), 10, 2, 10, 1, 0.2, 0.1, True),
        (day(29), 10, 3, 10, 2, 0.3, 0.2, False),
    ]


def test_share_denominator_includes_dishes_outside_top_five(answer):
    orders = orders_from_columns(
        food_item=[*"aBCDEFF", None], price=[10.0] * 5 + [50.0, None, 99.0]
    )
    assert collect_rows(
        answer(insights.top_dishes, warehouse=orders).drop("restaurant_name")
    ) == [
        (1, "F", 2, 50.0, 0.5),
        *[
            (position, dish, 1, 10.0, 0.1)
            for position, dish in enumerate("BCDE", start=2)
        ],
    ]


def test_dish_at_exactly_minimum_support_is_popular(answer):
    orders = orders_from_columns(
        food_item=["Usual"] * 1997 + ["Edge", "Edge", "Rare", None]
    ) + [CANCELLED]
    assert collect_rows(answer(insights.approx_popular_dishes, warehouse=orders)) == [
        ("Tea House", "Edge", 2, 2000),
        ("Tea House", "Usual", 1997, 2000),
    ]


def test_city_leaders_sort_null_names_and_null_revenue_last(answer):
    orders = orders_from_columns(
        restaurant_name=[None, "b", "C", "A", "D", "E"], price=[9.0] * 3 + [None] * 3
    )
    result = answer(insights.daily_city_leaders, warehouse=[*orders, {"city": None}])
    assert collect_rows(result, "city", "position", "restaurant_name") == [
        (None, 1, "Tea House"),
        *[
            ("Easton", position, name)
            for position, name in enumerate(["C", "b", None, "A", "D"], 1)
        ],
    ]


def test_cube_distinguishes_null_city_from_total_and_counts_distinct_customers(answer):
    orders = orders_from_columns(
        city=[None, "Easton", "Easton"], phone="112", price=[1.0, 2.0, 3.0]
    )
    cube = collect_rows(answer(insights.revenue_cube, warehouse=orders))
    assert len(cube) == 8 * 2 + 8
    assert [row for row in cube if row[0] in (4, 11, 15)] == [
        (4, date(2024, 1, 1), None, 0, "mid", 3, 2, 6.0, 2.0),
        (11, None, None, None, None, 1, 1, 1.0, 1.0),
        (11, None, "Easton", None, None, 2, 2, 5.0, 2.5),
        (15, None, None, None, None, 3, 2, 6.0, 2.0),
    ]


def test_heatmap_flags_all_tied_maxima_as_peaks(answer):
    dates = [day(2), day(9), day(3), day(3), FRIDAY, None]
    orders = orders_from_columns(
        order_date=dates, price=[1.0, 2.0, None, None, 5.0, 6.0]
    )
    assert collect_rows(answer(insights.demand_heatmap, warehouse=orders)) == [
        ("Easton", 1, 23, 2, None, 0.4, True),
        ("Easton", 5, 23, 1, 5.0, 0.2, False),
        ("Easton", 7, 23, 2, 3.0, 0.4, True),
    ]


def test_customers_with_equal_spend_share_a_decile(answer):
    orders = orders_from_columns(
        phone="aabcd",
        price=[0.1, 0.2, 0.3, 9.0, None],
        restaurant_name=["b", "C", None, "A", "A"],
        order_date=[day(-3), FRIDAY, None, day(4), FRIDAY],
    )
    assert collect_rows(answer(insights.customer_value, warehouse=orders)) == [
        ("a", 2, 0.3, day(-3), FRIDAY, 1, "C", 3),
        ("b", 1, 0.3, None, None, None, None, 3),
        ("c", 1, 9.0, day(4), day(4), -3, "A", 1),
        ("d", 1, 0.0, FRIDAY, FRIDAY, 1, "A", 8),
    ]


def test_cohort_week_ends_on_sunday(answer):
    orders = orders_from_columns(
        phone="aaabc", order_date=[day(2), day(3), day(4), day(-4), day(3)]
    )
    assert collect_rows(answer(insights.customer_retention, warehouse=orders)) == [
        (day(-4), 0, 2, 2, 1.0, 600.0),
        (day(-4), 1, 2, 1, 0.5, 600.0),
        (day(3), 0, 1, 1, 1.0, 300.0),
    ]


def test_households_link_transitively_and_ignore_blank_addresses_and_guest_phone(
    answer,
):
    orders = orders_from_columns(
        phone="12233004", address=["X", " x ", "y", "Y", " ", "y", "z", "z"]
    )
    orders.append({"phone": "4", "address": ""})
    *connected, isolated = (
        hashlib.sha256(phone.encode()).hexdigest()[:16] for phone in "1234"
    )
    expected = [
        *[(token, min(connected), 3, 2) for token in connected],
        (isolated, isolated, 1, 1),
    ]
    assert collect_rows(answer(insights.customer_households, landed=orders)) == sorted(
        expected
    )


def test_small_sample_ratings_shrink_towards_mean(answer):
    # The only customer's effect stays 0, so each restaurant's effect is its deviation / (1 + 5).
    orders = orders_from_columns(
        restaurant_name=["A", "B", "C", None], rating=[5.0, 2.0, None, 1.0]
    )
    assert collect_rows(answer(insights.adjusted_ratings, warehouse=orders)) == [
        ("A", 1, 5.0, pytest.approx(3.75)),
        ("B", 1, 2.0, pytest.approx(3.25)),
    ]
