"""Test that models beat their baselines, avoid holdout leakage and handle edge-case rows."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mealmill.analytics.warehouse import last_load_date
from mealmill.models import cancellations, demand, ratings, recommendations, segments
from mealmill.queries import insights
from mealmill.sources.snapshot import read_table
from tests.support import collect_rows, run_in_duckdb, stored_orders, collect_values


@pytest.fixture
def odd_orders(spark, odd_snapshot):
    return read_table(spark, odd_snapshot, "warehouse_orders")


def with_recent_orders_cancelled(orders, days):
    is_recent = F.col("order_date") > F.date_sub(last_load_date(orders), days)
    return orders.withColumns(
        {
            "order_status": F.when(is_recent, "cancelled").otherwise(
                F.col("order_status")
            ),
            "rating": F.when(is_recent, 1.0).otherwise(F.col("rating")),
        }
    )


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def split_visits_at_cutoff(snapshot):
    """Return the restaurants each customer ordered from before and during the last two weeks."""
    sql = """
        SELECT phone, restaurant_name,
            order_date >= (SELECT max(loaded_at)::DATE - 13 FROM warehouse_orders)
        FROM warehouse_orders
        WHERE order_status = 'completed' AND restaurant_name IS NOT NULL
            AND order_date IS NOT NULL"""
    visits = defaultdict(set), defaultdict(set)
    for phone, restaurant, is_recent in run_in_duckdb(snapshot, sql)[1]:
        visits[is_recent][phone].add(restaurant)
    return visits


def recommendations_by_customer(recommendations_df):
    recs_by_customer = defaultdict(list)
    for row in sorted(recommendations_df.collect()):
        recs_by_customer[row.phone].append(row)
    return recs_by_customer


def test_cancellation_model_beats_constant_baseline(spark, large_snapshot):
    result = cancellations.score_recent_orders(
        read_table(spark, large_snapshot, "warehouse_orders")
    )
    scored = result.orders.toPandas()
    num_positive = scored.cancelled.sum()
    num_negative = (~scored.cancelled).sum()
    auc = (
        scored.risk.rank()[scored.cancelled].mean() - (num_positive + 1) / 2
    ) / num_negative
    loss = log_loss(scored.cancelled, scored.risk)

    assert auc >= 0.58
    assert loss < log_loss(scored.cancelled, scored.cancelled.mean())
    assert result.quality[:2] == pytest.approx((auc, loss), abs=0.002)


def test_cancellation_model_has_no_holdout_leakage(odd_orders):
    def predict_risks(orders):
        return dict(
            collect_rows(
                cancellations.score_recent_orders(orders).orders, "order_id", "risk"
            )
        )

    risks = predict_risks(odd_orders)
    assert risks and all(0 < risk < 1 for risk in risks.values())
    assert predict_risks(with_recent_orders_cancelled(odd_orders, 14)) == pytest.approx(
        risks
    )


def test_rating_model_beats_constant_baseline(spark, large_snapshot):
    result = ratings.predict_ratings(read_table(spark, large_snapshot, "landed_orders"))
    holdout = result.orders.where("role = 'holdout'").toPandas()
    rmse = math.sqrt(((holdout.given_rating - holdout.predicted_rating) ** 2).mean())

    assert rmse <= 0.9 * holdout.given_rating.std(ddof=0)
    assert result.quality.model_error == pytest.approx(rmse)


def test_rating_model_has_no_holdout_leakage(spark, odd_snapshot):
    def predict(orders):
        return dict(
            collect_rows(
                ratings.predict_ratings(orders).orders, "order_id", "predicted_rating"
            )
        )

    landed = read_table(spark, odd_snapshot, "landed_orders")
    is_holdout = F.sha2("order_id", 256).rlike("^[01]")
    reversed_rating = F.when(is_holdout, 6 - F.col("rating")).otherwise(F.col("rating"))

    predictions = predict(landed)
    assert predictions and all(1 <= rating <= 5 for rating in predictions.values())
    assert predict(landed.withColumn("rating", reversed_rating)) == pytest.approx(
        predictions
    )


def test_demand_forecast_beats_seasonal_naive_baseline(spark, large_snapshot):
    forecast = insights.demand_forecast(spark, large_snapshot).toPandas()
    assert set(forecast.groupby("restaurant_name").forecast_date.nunique()) == {7}
    model_sse = ((forecast.predicted_orders - forecast.actual_orders) ** 2).sum()
    assert model_sse < ((forecast.last_week_orders - forecast.actual_orders) ** 2).sum()


def test_demand_forecast_has_no_holdout_leakage(odd_orders):
    def forecast(orders):
        rows = demand.backtest_last_week(orders).collect()
        return {
            (row.restaurant_name, row.forecast_date): row.predicted_orders
            for row in rows
        }

    predictions = forecast(odd_orders)
    assert predictions and all(
        0 <= order_count < math.inf for order_count in predictions.values()
    )
    assert forecast(with_recent_orders_cancelled(odd_orders, 8)) == pytest.approx(
        predictions
    )


def test_segmentation_converges_to_compact_clusters(spark, large_snapshot):
    customers = insights.customer_segments(spark, large_snapshot).toPandas()
    features = np.column_stack(
        [
            np.log(customers.total_orders),
            np.log1p(customers.avg_order_value),
            customers.weekend_share,
            customers.avg_hour,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers.segment) == set(range(5))
    centroids = np.array(
        [features[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)

    assert (nearest_centroid == customers.segment).mean() >= 0.95
    assert ((features - centroids[customers.segment]) ** 2).sum() <= 0.6 * (
        features**2
    ).sum()


@pytest.mark.parametrize(
    "prices", [[], [None, 0.0], [9.0], [9.0, 9.0], [9.0, 90.0, None]], ids=str
)
def test_segmentation_handles_fewer_customers_than_clusters(spark, prices):
    overrides = [{"phone": str(i), "price": price} for i, price in enumerate(prices)]
    labels = collect_values(
        segments.segment_customers(stored_orders(spark, *overrides)), "segment"
    )
    assert len(labels) == len([price for price in prices if price])
    assert len(set(labels)) == len({price for price in prices if price})


def test_recommendations_beat_popularity_baseline(spark, large_snapshot):
    visited, holdout = split_visits_at_cutoff(large_snapshot)
    customer_counts = Counter(name for names in visited.values() for name in names)
    popular = sorted(customer_counts, key=lambda name: (-customer_counts[name], name))

    def recommend_popular(phone):
        return [
            name
            for name in popular[: len(visited[phone]) + 5]
            if name not in visited[phone]
        ][:5]

    recs = recommendations_by_customer(
        insights.restaurant_recommendations(spark, large_snapshot)
    )
    hits = sum(
        any(row.restaurant_name in holdout[phone] for row in recs[phone])
        for phone in visited
    )
    assert hits > sum(
        not holdout[phone].isdisjoint(recommend_popular(phone)) for phone in visited
    )


@pytest.mark.usefixtures("as_if_huge")
def test_recommends_up_to_five_unvisited_restaurants_per_customer(
    odd_orders, odd_snapshot
):
    visited, _ = split_visits_at_cutoff(odd_snapshot)
    known_restaurants = set().union(*visited.values())

    recs = recommendations_by_customer(
        recommendations.recommend_before_holdout(odd_orders)
    )

    assert recs.keys() <= visited.keys()
    for phone in visited:
        names = {row.restaurant_name for row in recs[phone]}
        scores = [row.score for row in recs[phone]]
        assert names <= known_restaurants - visited[phone]
        assert len(names) == min(5, len(known_restaurants - visited[phone]))
        assert [row.position for row in recs[phone]] == list(range(1, len(names) + 1))
        assert scores == sorted(scores, reverse=True)
