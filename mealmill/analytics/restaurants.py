"""Analyses covering all restaurants, beyond the top five shown in the reports."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mealmill.analytics.reports import MIN_ORDERS, TOP_N, report_sort_keys
from mealmill.functions.amounts import sum_cents, sum_cents_or_zero
from mealmill.operators.components import build_edges_by_key, with_component
from mealmill.operators.overlap import find_most_similar
from mealmill.operators.ranking import top_n_per_group, with_rank
from mealmill.operators.skew import Lookup, count_rows_by_bucket, key_bucket
from mealmill.operators.tallies import filter_completed, has_status, filter_not_null
from mealmill.schemas import CANCELLED, COMPLETED, REFUNDED, STATUSES
from mealmill.sources.scratch import materialise

PRICE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def scorecard(orders: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Compute per-restaurant status counts, earned and lost revenue and ranks; ties rank equal."""
    is_completed = has_status(COMPLETED)
    price = F.col("price")
    lost_price = F.when(has_status(CANCELLED, REFUNDED), price)
    rating = F.when(is_completed, F.col("rating"))
    metrics = materialise(
        filter_not_null(orders, "restaurant_name")
        .groupBy("restaurant_name")
        .agg(
            F.count("*").alias("total_orders"),
            *[
                F.count_if(has_status(status)).alias(f"{status}_orders")
                for status in STATUSES
            ],
            (sum_cents_or_zero(F.when(is_completed, price)) / 100).alias(
                "total_revenue"
            ),
            (sum_cents_or_zero(lost_price) / 100).alias("lost_revenue"),
            F.try_divide(sum_cents(rating), F.count(rating) * 100).alias("avg_rating"),
        )
    )
    total = F.col("total_orders")
    rate = F.when(total >= min_orders, F.col("cancelled_orders") / total)
    ranked = with_rank(
        metrics.withColumn("rate", rate), "total_revenue", "revenue_rank"
    )
    return with_rank(ranked, "rate", "cancellation_rank").drop("rate")


def revenue_trend(orders: DataFrame) -> DataFrame:
    """Compute each restaurant's daily, trailing 7-day, prior 7-day and cumulative revenue."""
    total_cents = F.sum("cents")
    trailing_week = total_cents.over(_day_range_window(-6, 0))
    previous_week = F.coalesce(total_cents.over(_day_range_window(-13, -7)), F.lit(0.0))
    return (
        filter_completed(orders, "restaurant_name", "order_date")
        .groupBy("restaurant_name", "order_date")
        .agg(sum_cents_or_zero(F.col("price")).alias("cents"))
        .withColumn("day", F.unix_date("order_date"))
        .select(
            "restaurant_name",
            "order_date",
            (F.col("cents") / 100).alias("day_revenue"),
            (trailing_week / 100).alias("revenue_7d"),
            (previous_week / 100).alias("previous_7d"),
            F.try_divide(trailing_week, previous_week).alias("growth_ratio"),
            (
                total_cents.over(_day_range_window(Window.unboundedPreceding, 0)) / 100
            ).alias("revenue_to_date"),
        )
    )


def cancellation_spikes(
    orders: DataFrame,
    baseline_days: int = 28,
    factor: int = 2,
    min_orders: int = MIN_ORDERS,
) -> DataFrame:
    """Compute daily cancellation rates per restaurant, flagging those >= ``factor`` x baseline."""
    total = F.col("total_orders")
    cancelled = F.col("cancelled_orders")
    baseline_total = F.col("baseline_orders")
    baseline_cancelled = F.col("baseline_cancelled")

    def sum_over_baseline(count: Column) -> Column:
        return F.coalesce(
            F.sum(count).over(_day_range_window(-baseline_days, -1)), F.lit(0)
        )

    # Cross-multiply to compare the rates; cast to decimal so that large counts do not overflow.
    meets_threshold = cancelled.cast("decimal(18)") * baseline_total >= total.cast(
        "decimal(18)"
    ) * (baseline_cancelled * factor)
    return (
        filter_not_null(orders, "restaurant_name", "order_date")
        .groupBy("restaurant_name", "order_date")
        .agg(
            F.count("*").alias("total_orders"),
            F.count_if(has_status(CANCELLED)).alias("cancelled_orders"),
        )
        .withColumn("day", F.unix_date("order_date"))
        .withColumns(
            {
                "baseline_orders": sum_over_baseline(total),
                "baseline_cancelled": sum_over_baseline(cancelled),
            }
        )
        .withColumns(
            {
                "day_rate": cancelled / total,
                "baseline_rate": F.try_divide(baseline_cancelled, baseline_total),
                "is_spike": (F.least(total, baseline_total) >= min_orders)
                & (cancelled > 0)
                & meets_threshold,
            }
        )
        .drop("day")
    )


def _day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-restaurant calendar-day window over daily totals (at most one row per date)."""
    return (
        Window.partitionBy("restaurant_name")
        .orderBy("day")
        .rangeBetween(start_offset, end_offset)
    )


def top_dishes(orders: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return each restaurant's top dishes by revenue, with their share of its revenue."""
    dishes = materialise(
        filter_completed(orders, "restaurant_name", "food_item")
        .groupBy("restaurant_name", "food_item")
        .agg(
            F.count("*").alias("total_orders"),
            sum_cents_or_zero(F.col("price")).alias("cents"),
        )
    )
    restaurant_totals = dishes.groupBy("restaurant_name").agg(
        F.sum("cents").alias("menu_cents")
    )
    return (
        top_n_per_group(
            dishes, ["restaurant_name"], report_sort_keys("cents", "food_item"), limit
        )
        .join(restaurant_totals, "restaurant_name")
        .select(
            "restaurant_name",
            "position",
            "food_item",
            "total_orders",
            (F.col("cents") / 100).alias("total_revenue"),
            F.try_divide("cents", "menu_cents").alias("revenue_share"),
        )
    )


def popular_dishes(orders: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find heavy hitters: restaurant dishes with at least ``1 / one_in`` of completed orders.

    A first pass counts rows in a fixed number of hash buckets, giving an upper bound for each dish.
    Only dishes in buckets that reach the threshold are counted, so the long tail is never shuffled.
    """
    dish_keys = ["restaurant_name", "food_item"]
    completed = filter_completed(orders, *dish_keys)
    bucket_sizes = count_rows_by_bucket(completed, dish_keys)
    total_orders = sum(bucket_sizes.values())
    threshold = math.ceil(total_orders / one_in)
    return (
        completed.filter(
            key_bucket(dish_keys).isin(
                [bucket for bucket, size in bucket_sizes.items() if size >= threshold]
            )
        )
        .groupBy(*dish_keys)
        .agg(F.count("*").alias("est_orders"))
        .filter(F.col("est_orders") >= threshold)
        .withColumn("all_orders", F.lit(total_orders).cast("long"))
    )


def price_quantiles(orders: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate each restaurant's price quantiles with relative rank error <= ``1/accuracy``."""
    quantiles = F.percentile_approx("price", list(PRICE_QUANTILES.values()), accuracy)
    return (
        filter_completed(orders, "price")
        .groupBy("restaurant_name")
        .agg(
            F.count("*").alias("priced_orders"),
            F.min("price").alias("min_price"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ],
            F.max("price").alias("max_price"),
        )
    )


def find_competitors(
    orders: DataFrame, limit: int = TOP_N, min_shared: int = 3
) -> DataFrame:
    """Find each restaurant's closest competitors by relative customer overlap."""
    restaurant_customers = filter_completed(orders, "restaurant_name").select(
        "restaurant_name", "phone"
    )
    return find_most_similar(
        restaurant_customers.toDF("name", "member"), limit, min_shared
    ).withColumnsRenamed(
        {
            "name": "restaurant_name",
            "neighbour": "competitor_name",
            "shared": "shared_customers",
        }
    )


def cluster_restaurant_names(orders: DataFrame) -> DataFrame:
    """Map each restaurant name to the most frequent spelling in its cluster.

    Clusters are connected components of names within edit distance 1, ignoring case. To avoid
    pairwise comparison, each name emits patterns with an optional wildcard character at one
    position. Two names are within one edit if and only if they share a pattern.
    """
    names = materialise(
        orders.filter(F.col("restaurant_name") != "")
        .groupBy("restaurant_name")
        .agg(F.count("*").alias("order_rows"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    text, position = F.col("text"), F.col("place")
    deletion_variant = F.when(
        position <= F.length(text), F.overlay(text, F.lit(""), position, 1)
    )
    digests = [
        F.unhex(F.md5(F.concat(position, F.lit(":"), variant)))
        for variant in (text, deletion_variant)
    ]
    patterns = (
        names.withColumn("text", F.lower("restaurant_name"))
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.length(text) + 1)))
        .select("id", F.explode(F.array(*digests)).alias("pattern"))
    )
    clustered = materialise(
        with_component(names, "id", build_edges_by_key(patterns, "id", "pattern"))
    )
    canonical_name = F.min_by(
        "restaurant_name", F.struct(-F.col("order_rows"), "restaurant_name")
    )
    clusters = clustered.groupBy("component").agg(
        canonical_name.alias("canonical_name"),
        F.count("*").alias("cluster_names"),
        F.sum("order_rows").alias("cluster_rows"),
    )
    return Lookup(clusters, ["component"]).attach(clustered).drop("component", "id")
