"""Predict missing ratings and adjust restaurant mean ratings for rater bias."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmill.functions.amounts import sum_cents, without_nan
from mealmill.functions.text import lower_case
from mealmill.models.additive import LINEAR, AdditiveModel
from mealmill.operators.dedup import keep_first
from mealmill.operators.skew import HotKeys, Lookup
from mealmill.operators.tallies import filter_completed, filter_not_null
from mealmill.operators.validation import HIGHEST_RATING, LOWEST_RATING
from mealmill.sources.scratch import materialise

TRAINING = "training"
HOLDOUT = "holdout"
MISSING = "missing"

# Rating model features, mapped to their shrinkage.
FEATURES = {"order_status": 1, "restaurant": 2, "dish": 15, "customer": 4}

_PHONE_DIGITS = 10

log = logging.getLogger(__name__)


class RatingMetrics(NamedTuple):
    """Holdout RMSE of the model and of the median baseline."""

    model_error: float | None
    median_error: float | None


class PredictedRatings(NamedTuple):
    """Predictions for missing and holdout ratings, with their evaluation metrics."""

    orders: DataFrame
    quality: RatingMetrics


def predict_ratings(landed: DataFrame) -> PredictedRatings:
    """Predict ratings for unrated orders and for a holdout of one in eight rated orders."""
    is_holdout = F.substring(F.sha2("order_id", 256), 1, 1).isin("0", "1")
    split = (
        F.when(F.isnull("rating"), MISSING)
        .when(is_holdout, HOLDOUT)
        .otherwise(TRAINING)
    )
    normalised_phone = F.right(
        F.regexp_replace("phone", r"\D", ""), F.lit(_PHONE_DIGITS)
    )
    features = filter_not_null(landed, "order_id").select(
        "order_id",
        "arrival_seq",
        "order_status",
        without_nan(F.col("rating")).alias("rating"),
        F.xxhash64(lower_case(F.col("restaurant_name"))).alias("restaurant"),
        F.xxhash64(lower_case(F.col("food_item"))).alias("dish"),
        F.xxhash64(normalised_phone).alias("customer"),
    )
    deduplicated = keep_first(features, ["order_id"], ["arrival_seq"])
    orders = materialise(deduplicated.withColumn("role", split))

    training = orders.filter(F.col("role") == TRAINING)
    mean, median = training.agg(F.avg("rating"), F.median("rating")).first()
    model = AdditiveModel(LINEAR, mean or (LOWEST_RATING + HIGHEST_RATING) / 2)
    model.fit(training, "rating", FEATURES)
    clipped_rating = F.least(
        F.greatest("guess", F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
    )
    predictions = materialise(
        model.predict(orders.filter(F.col("role") != TRAINING), "guess").select(
            "order_id",
            "role",
            F.col("rating").alias("given_rating"),
            clipped_rating.alias("predicted_rating"),
        )
    )
    errors = predictions.agg(
        _rmse(F.col("predicted_rating")), _rmse(F.lit(median))
    ).first()
    metrics = RatingMetrics(*errors)
    log.info("rating model: %s", metrics)
    return PredictedRatings(predictions, metrics)


def _rmse(prediction: Column) -> Column:
    return F.sqrt(F.avg(F.pow(F.col("given_rating") - prediction, 2)))


def adjusted_ratings(
    orders: DataFrame, iterations: int = 10, shrinkage: float = 5
) -> DataFrame:
    """Return each restaurant's mean rating, both raw and adjusted for rater bias and sample size.

    Restaurant and customer effects are fitted by alternating least squares. Each iteration
    estimates the restaurant effects given the customer effects, then the reverse. Each effect is
    shrunk as if it had ``shrinkage`` additional ratings at the global mean.

    The ratings are partitioned by customer once. As long as the restaurant effects are small
    enough to broadcast, no iteration shuffles the ratings again.
    """
    pair_totals = materialise(
        filter_completed(orders, "restaurant_name", "rating")
        .groupBy("restaurant_name", "phone")
        .agg(
            F.count("*").alias("ratings"),
            (sum_cents(F.col("rating")) / 100).alias("points"),
        )
    )
    count = F.col("ratings")
    rating_sum = F.col("points")
    mean = F.lit(pair_totals.agg(F.sum(rating_sum) / F.sum(count)).first()[0]).cast(
        "double"
    )
    effect = F.sum(rating_sum - count * (mean + F.col("effect"))) / (
        F.sum(count) + shrinkage
    )

    def estimate_effects(key_col: str, with_other_effects: DataFrame) -> DataFrame:
        return with_other_effects.groupBy(key_col).agg(effect.alias("effect"))

    hot_keys = HotKeys.of(pair_totals, ["phone"])
    by_customer = hot_keys.lay_out(
        pair_totals, max(len(pair_totals.inputFiles()), 1)
    ).persist()
    try:
        with_effects = by_customer.withColumn("effect", F.lit(0.0))
        for _ in range(iterations - 1):
            restaurants = Lookup(
                estimate_effects("restaurant_name", with_effects), ["restaurant_name"]
            )
            customers = estimate_effects("phone", restaurants.attach(by_customer))
            with_effects = hot_keys.join(by_customer, customers.hint("merge"))
        return materialise(
            with_effects.groupBy("restaurant_name").agg(
                F.sum(count).alias("rated_orders"),
                (F.sum(rating_sum) / F.sum(count)).alias("avg_rating"),
                (mean + effect).alias("adjusted_rating"),
            )
        )
    finally:
        by_customer.unpersist()
