"""Forecast completed orders per restaurant.

Most restaurants have too few orders to estimate their own weekly seasonality or trend. The forecast
is therefore top-down: it fits both on the whole market, then allocates by recent market share.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmill.analytics.warehouse import last_load_date
from mealmill.operators.tallies import filter_completed
from mealmill.sources.scratch import materialise

DAYS_PER_WEEK = 7
HALF_LIFE_DAYS = 28


def backtest_last_week(orders: DataFrame) -> DataFrame:
    """Forecast the latest full week using only earlier data."""
    return forecast_week(orders, F.date_sub(last_load_date(orders), DAYS_PER_WEEK))


def forecast_week(
    orders: DataFrame, start_date: Column, min_history: int = 10
) -> DataFrame:
    """Forecast a week from ``start_date`` for restaurants with ``min_history`` or more past orders.

    Alongside ``predicted_orders``, the result has ``last_week_orders`` as a seasonal naive
    baseline and the ``actual_orders`` recorded for each day.
    """
    day, count = F.col("day"), F.col("count")
    daily_orders = materialise(
        filter_completed(orders, "restaurant_name", "order_date")
        .groupBy("restaurant_name", F.datediff("order_date", start_date).alias("day"))
        .count()
    )
    market_forecast, market_weight = _market_forecast(daily_orders.filter(day < 0))

    def count_orders_on(offset: int) -> Column:
        return F.sum(F.when(day == offset, count).otherwise(0))

    market_share = F.sum(F.when(day < 0, _recency_weight() * count)) / (
        market_weight or 1.0
    )
    daily_forecasts = [
        F.struct(
            F.date_add(start_date, offset).alias("forecast_date"),
            count_orders_on(offset).alias("actual_orders"),
            count_orders_on(offset - DAYS_PER_WEEK).alias("last_week_orders"),
            (market_share * market_forecast.get(offset, 0.0)).alias("predicted_orders"),
        )
        for offset in range(DAYS_PER_WEEK)
    ]
    return (
        daily_orders.groupBy("restaurant_name")
        .agg(
            F.sum(F.when(day < 0, count)).alias("history"),
            F.array(*daily_forecasts).alias("week"),
        )
        .filter(F.col("history") >= min_history)
        .select("restaurant_name", F.inline("week"))
    )


def _recency_weight() -> Column:
    return F.pow(2.0, F.col("day") / HALF_LIFE_DAYS)


def _market_forecast(history: DataFrame) -> tuple[dict[int, float], float]:
    """Return the market forecast for days 0 to 6 and the recency-weighted total of past orders.

    Fits daily totals by weighted least squares, with an intercept per weekday and a shared slope.
    """
    day = F.col("day").cast("double")
    total = F.col("total")
    weight = _recency_weight()

    def weighted_avg(value: Column) -> Column:
        return F.try_divide(F.sum(weight * value), F.sum(weight))

    weekday_stats = (
        history.groupBy("day")
        .agg(F.sum("count").alias("total"))
        .groupBy(F.pmod("day", F.lit(DAYS_PER_WEEK)).alias("offset"))
        .agg(
            F.sum(weight).alias("weight"),
            weighted_avg(day).alias("centre"),
            weighted_avg(total).alias("level"),
            (weighted_avg(day * day) - weighted_avg(day) * weighted_avg(day)).alias(
                "variance"
            ),
            (weighted_avg(day * total) - weighted_avg(day) * weighted_avg(total)).alias(
                "covariance"
            ),
        )
        .filter(F.col("weight") > 0)
        .collect()
    )
    # The ridge penalty shrinks the slope when there are only a week or two of history.
    sum_squares = (
        sum(row.weight * row.variance for row in weekday_stats) + DAYS_PER_WEEK**2
    )
    slope = sum(row.weight * row.covariance for row in weekday_stats) / sum_squares
    return (
        {
            row.offset: max(0.0, row.level + slope * (row.offset - row.centre))
            for row in weekday_stats
        },
        sum(row.weight * row.level for row in weekday_stats),
    )
