"""Analytics and model queries for restaurants, cities and customers."""

from pyspark.sql import DataFrame, SparkSession

from mealmill.analytics import cities, customers, restaurants
from mealmill.models import cancellations, demand, ratings, recommendations, segments
from mealmill.sources.snapshot import read_table


def _orders(spark: SparkSession, snapshot: str) -> DataFrame:
    return read_table(spark, snapshot, "warehouse_orders")


def restaurant_scorecard(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each restaurant's metrics and its ranks by revenue and cancellation rate."""
    return restaurants.scorecard(_orders(spark, snapshot))


def restaurant_trend(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each restaurant's daily revenue, rolling 7-day revenue, growth and running total."""
    return restaurants.revenue_trend(_orders(spark, snapshot))


def cancellation_spikes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return daily cancellation rates per restaurant, flagging any at least twice the baseline."""
    return restaurants.cancellation_spikes(_orders(spark, snapshot))


def top_dishes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each restaurant's top five dishes by revenue."""
    return restaurants.top_dishes(_orders(spark, snapshot))


def approx_popular_dishes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find restaurant dishes that account for at least 0.1% of completed orders."""
    return restaurants.popular_dishes(_orders(spark, snapshot))


def approx_price_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate price quartiles and upper-tail quantiles per restaurant."""
    return restaurants.price_quantiles(_orders(spark, snapshot))


def restaurant_overlap(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each restaurant's top five competitors by customer overlap."""
    return restaurants.find_competitors(_orders(spark, snapshot))


def restaurant_name_clusters(spark: SparkSession, snapshot: str) -> DataFrame:
    """Map each restaurant name to its canonical spelling."""
    return restaurants.cluster_restaurant_names(_orders(spark, snapshot))


def daily_city_leaders(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the top five restaurants by revenue for each day and city."""
    return cities.rank_restaurants_daily(_orders(spark, snapshot))


def revenue_cube(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate sales by month, city, day type and price bucket, including all subtotals."""
    return cities.revenue_cube(_orders(spark, snapshot))


def demand_heatmap(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate orders by city, weekday and hour."""
    return cities.demand_heatmap(_orders(spark, snapshot))


def approx_active_customers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate daily, weekly and four-week active customer counts per city."""
    return cities.active_customers(_orders(spark, snapshot))


def customer_value(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each customer's recency, frequency, spend and favourite restaurant."""
    return customers.customer_value(_orders(spark, snapshot))


def customer_retention(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute weekly customer retention by first-order cohort."""
    return customers.weekly_retention(_orders(spark, snapshot))


def customer_households(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group phone tokens into households by shared addresses in the landed orders."""
    return customers.group_households(read_table(spark, snapshot, "landed_orders"))


def adjusted_ratings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return restaurant ratings adjusted for customer bias and small sample sizes."""
    return ratings.adjusted_ratings(_orders(spark, snapshot))


def rating_model(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict ratings for unrated landed orders and the holdout set."""
    return ratings.predict_ratings(read_table(spark, snapshot, "landed_orders")).orders


def cancellation_model(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict cancellation risk for the latest two weeks of orders."""
    return cancellations.score_recent_orders(_orders(spark, snapshot)).orders


def demand_forecast(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return forecast and actual order counts per restaurant for the latest full week."""
    return demand.backtest_last_week(_orders(spark, snapshot))


def customer_segments(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute behavioural features and use them to assign each customer to one of five segments."""
    return segments.segment_customers(_orders(spark, snapshot))


def restaurant_recommendations(spark: SparkSession, snapshot: str) -> DataFrame:
    """Recommend five restaurants each customer has not ordered from.

    The latest two weeks are held out from training.
    """
    return recommendations.recommend_before_holdout(_orders(spark, snapshot))
