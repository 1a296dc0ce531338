"""Warehouse table audits: profiling, integrity checks, anomalies and late-arriving orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmill.functions.amounts import (
    price_bucket,
    rounded_amount,
    sum_cents,
    sum_cents_or_zero,
    to_cents,
)
from mealmill.functions.times import is_weekend, seconds_between
from mealmill.operators import validation
from mealmill.operators.ranking import with_median, with_previous
from mealmill.operators.tallies import filter_completed, filter_not_null


def last_load_date(orders: DataFrame) -> Column:
    """Return the table's latest load date as a literal, used as the as-of date for analyses."""
    return F.lit(orders.agg(F.max("loaded_at").cast("date")).first()[0]).cast("date")


def load_profile(orders: DataFrame) -> DataFrame:
    """Summarise the table in one row: row count, restaurant count, mean price and date range."""
    mean_cents = F.try_divide(sum_cents(F.col("price")), F.count("price"))
    return orders.agg(
        F.count("*").alias("total_orders"),
        F.count_distinct("restaurant_name").alias("unique_restaurants"),
        rounded_amount(mean_cents).alias("avg_order_value"),
        F.min("order_date").alias("earliest_date"),
        F.max("order_date").alias("latest_date"),
    )


def partition_profile(orders: DataFrame) -> DataFrame:
    """Profile each date partition: row count, restaurant count and name range, and price sum."""
    return (
        orders.groupBy("order_date", "restaurant_name")
        .agg(F.count("*").alias("rows"), sum_cents(F.col("price")).alias("cents"))
        .groupBy("order_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("restaurant_name").alias("restaurants"),
            F.min("restaurant_name").alias("first_restaurant"),
            F.max("restaurant_name").alias("last_restaurant"),
            (F.sum("cents") / 100).alias("price_sum"),
        )
    )


def integrity_audit(orders: DataFrame) -> DataFrame:
    """Count the rows in each load that violate table constraints, which Parquet does not enforce.

    Duplicate rows for an order id are attributed to the latest load that wrote that id.
    """
    order_timestamp = F.col("order_timestamp")
    rejection_rules = validation.rejection_rules()
    is_infinite = F.col("price") == float("inf")
    has_valid_calendar = (
        F.col("order_hour").eqNullSafe(F.hour(order_timestamp))
        & F.col("order_date").eqNullSafe(order_timestamp.cast("date"))
        & F.col("is_weekend").eqNullSafe(is_weekend(order_timestamp).cast("int"))
    )
    checks = {
        "missing_ids": F.isnull("order_id"),
        "invalid_values": rejection_rules["price"]
        | rejection_rules["order_status"]
        | rejection_rules["rating"]
        | is_infinite,
        "wrong_calendar": ~has_valid_calendar,
        "wrong_bucket": ~F.col("price_bucket").eqNullSafe(price_bucket(F.col("price"))),
        "future_orders": order_timestamp > F.col("loaded_at"),
    }
    load_counts = orders.groupBy("loaded_at").agg(
        F.count("*").alias("total_rows"),
        *[F.count_if(condition).alias(name) for name, condition in checks.items()],
    )
    duplicate_counts = (
        filter_not_null(orders, "order_id")
        .groupBy("order_id")
        .agg((F.count("*") - 1).alias("surplus"), F.max("loaded_at").alias("loaded_at"))
        .groupBy("loaded_at")
        .agg(F.sum("surplus").alias("repeated_ids"))
    )
    return load_counts.join(duplicate_counts, "loaded_at", "left").fillna(
        0, ["repeated_ids"]
    )


def revenue_restatements(orders: DataFrame) -> DataFrame:
    """Compare each date's end-of-day revenue with its revenue including late-arriving orders."""
    days_late = F.datediff(F.col("loaded_at").cast("date"), "order_date")
    is_late, price = days_late > 0, F.col("price")
    final_cents = sum_cents_or_zero(price)
    late_cents = sum_cents_or_zero(F.when(is_late, price))
    return (
        filter_completed(orders, "order_date")
        .groupBy("order_date")
        .agg(
            F.count_if(~is_late).alias("on_time_orders"),
            F.count_if(is_late).alias("late_orders"),
            (sum_cents_or_zero(F.when(~is_late, price)) / 100).alias(
                "reported_revenue"
            ),
            (final_cents / 100).alias("final_revenue"),
            F.try_divide(late_cents, final_cents).alias("late_share"),
            F.greatest(F.max(days_late), F.lit(0)).alias("max_days_late"),
        )
    )


def find_duplicate_submissions(
    orders: DataFrame, within_seconds: int = 300
) -> DataFrame:
    """Find orders with the same customer, restaurant, dish and price as one placed just before."""
    match_keys = ["phone", "restaurant_name", "food_item", "price"]
    sort_keys = ["order_timestamp", "order_id"]
    candidates = filter_not_null(orders, *match_keys[1:], *sort_keys).select(
        *match_keys, *sort_keys
    )
    previous_ts = F.col("previous.order_timestamp")
    current_ts = F.col("order_timestamp")
    return (
        with_previous(candidates, match_keys, sort_keys)
        .filter(
            current_ts - previous_ts <= F.make_dt_interval(secs=F.lit(within_seconds))
        )
        .select(
            "order_id",
            F.col("previous.order_id").alias("previous_order_id"),
            seconds_between(previous_ts, current_ts).alias("gap_seconds"),
            "restaurant_name",
            "price",
        )
    )


def price_outliers(
    orders: DataFrame, factor: int = 4, min_orders: int = 3
) -> DataFrame:
    """Find prices above ``median * factor`` or below ``median / factor`` per restaurant dish."""
    dish_keys = ["restaurant_name", "food_item"]
    required_cols = ["order_id", *dish_keys, "price"]
    priced_orders = filter_not_null(orders, *required_cols).select(
        *required_cols, to_cents(F.col("price")).alias("cents")
    )
    cents, median = F.col("cents"), F.col("median")
    direction = F.when(cents > median * factor, "high").when(
        cents * factor < median, "low"
    )
    return (
        with_median(priced_orders, dish_keys, "cents")
        .filter((F.col("group_rows") >= min_orders) & direction.isNotNull())
        .select(
            *required_cols,
            (median / 100).alias("median_price"),
            F.col("group_rows").alias("peer_orders"),
            direction.alias("direction"),
        )
    )
