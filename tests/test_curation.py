"""Tests for transforming landed orders into curated orders."""

from mealmill.operators.curation import curate
from mealmill.operators.dedup import deduplicate_within_batch
from tests.support import CURATED_ORDER, landed_orders, collect_rows, collect_values


def test_order_is_normalised_masked_and_enriched(spark):
    assert curate(landed_orders(spark, {})).orders.first().asDict() == CURATED_ORDER


def test_deduplication_keeps_first_record_intact_within_each_batch(spark):
    orders_df = landed_orders(
        spark,
        {"order_id": "A", "arrival_seq": 9, "price": 100.0},
        {"order_id": "A", "price": None},
        {"order_id": "A", "batch_id": "b2"},
        {"order_id": "a"},
        {"order_id": None},
        {"order_id": None},
    )
    deduped_df = deduplicate_within_batch(orders_df)
    assert collect_rows(deduped_df, "arrival_seq", "price") == [
        (2, None),
        (3, 300),
        (4, 300),
        (5, 300),
    ]


def test_imputes_rating_with_batch_median_after_deduplication(spark):
    orders_df = landed_orders(
        spark,
        *[{"rating": rating} for rating in (1.0, 2.0, 4.0, 5.0, None)],
        {"order_id": "ORD1", "rating": 5.0},
        {"batch_id": "unrated", "rating": None},
    )
    assert collect_values(curate(orders_df).orders, "rating") == [
        None,
        1.0,
        2.0,
        3.0,
        4.0,
        5.0,
    ]


def test_median_is_exact_for_high_precision_ratings(spark):
    high_precision = [{"rating": rating} for rating in (4.0001, 4.0005, 4.0003, None)]
    standard_precision = [
        {"batch_id": "b2", "rating": rating} for rating in (1.0, 2.0, None)
    ]
    imputed_df = curate(
        landed_orders(spark, *high_precision, *standard_precision)
    ).orders
    assert collect_values(
        imputed_df.filter("order_id in ('ORD4', 'ORD7')"), "rating"
    ) == [1.5, 4.0003]


def test_invalid_timestamp_fails_batch_only_if_row_remains_after_deduplication(spark):
    orders_df = landed_orders(
        spark,
        {},
        {"order_id": "ORD1", "order_timestamp": "soon"},
        {"batch_id": "b2"},
        {"batch_id": "b2", "order_timestamp": "soon"},
    )
    result = curate(orders_df)
    assert collect_rows(result.batches, "batch_id", "failed") == [
        ("b1", False),
        ("b2", True),
    ]
    assert collect_values(result.orders, "batch_id") == ["b1"]


def test_lenient_curation_treats_invalid_timestamp_as_null(spark):
    curated_df = curate(
        landed_orders(spark, {"order_timestamp": "soon"}), strict_times=False
    ).orders
    assert collect_rows(curated_df, "order_hour", "order_date", "is_weekend") == [
        (None, None, False)
    ]
