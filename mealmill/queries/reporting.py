"""The seven reports, the jobs that publish them, and the daily summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmill.analytics import reports
from mealmill.plans.end_to_end import run_end_to_end
from mealmill.plans.load import append_new_orders
from mealmill.plans.report import publish_reports, publish_lake_reports, run_sql
from mealmill.plans.summary import DailySummary
from mealmill.queries.rehearsal import create_empty_lake, restore_inbox, restore_lake
from mealmill.schemas import COMPLETED
from mealmill.sources.scratch import create_scratch_folder
from mealmill.sources.snapshot import read_table
from mealmill.sources.tables import order_date_in

ABOVE_CITY_AVERAGE_SQL = """
WITH restaurants AS (
    SELECT city, restaurant_name, count(*) AS orders, sum(CAST(price AS DECIMAL(18, 2))) AS revenue
    FROM warehouse_orders
    WHERE order_status = :status
      AND city IS NOT NULL AND restaurant_name IS NOT NULL AND price IS NOT NULL
    GROUP BY city, restaurant_name
), cities AS (
    SELECT city, sum(orders) AS orders, sum(revenue) AS revenue
    FROM restaurants
    GROUP BY city
    HAVING sum(restaurants.orders) >= :floor
)
SELECT city, restaurant_name, r.orders AS priced_orders,
       double(r.revenue) / r.orders AS avg_order_value,
       double(c.revenue) / c.orders AS city_avg_order_value
FROM restaurants r JOIN cities c USING (city)
WHERE r.orders >= :floor AND r.revenue * c.orders > c.revenue * r.orders
"""


def _orders(spark: SparkSession, snapshot: str) -> DataFrame:
    return read_table(spark, snapshot, "warehouse_orders")


def top_restaurants(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the top five restaurants by revenue."""
    return reports.top_restaurants(_orders(spark, snapshot))


def status_distribution(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the count and percentage of orders in each status."""
    return reports.status_distribution(_orders(spark, snapshot))


def peak_hours(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the five busiest hours of the day."""
    return reports.peak_hours(_orders(spark, snapshot))


def weekend_vs_weekday(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compare weekend and weekday sales."""
    return reports.weekend_vs_weekday(_orders(spark, snapshot))


def price_bucket_volume(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate sales by price bucket."""
    return reports.price_bucket_volume(_orders(spark, snapshot))


def cancellation_rate(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the five restaurants with the highest cancellation rate."""
    return reports.cancellation_rate(_orders(spark, snapshot))


def city_revenue(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate sales and ratings by city."""
    return reports.city_revenue(_orders(spark, snapshot))


def job_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish the seven reports and return their rows as one DataFrame."""
    return publish_reports(
        _orders(spark, snapshot), create_scratch_folder(spark)
    ).stacked()


def scan_day(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the seven reports for the latest load date, scanning only that date's partition."""
    lake = restore_lake(spark, snapshot, "warehouse_orders")
    last_load_date = (
        _orders(spark, snapshot).agg(F.max("loaded_at").cast("date")).first()[0]
    )
    return publish_lake_reports(lake, last_load_date).stacked()


def job_end_to_end(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the full pipeline from CSV files into an empty lake and return the seven reports."""
    return run_end_to_end(
        restore_inbox(spark, snapshot), create_empty_lake(spark)
    ).edition.stacked()


def daily_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write the sales summary by date and restaurant, then read it back."""
    summary = DailySummary(create_empty_lake(spark))
    summary.rebuild(_orders(spark, snapshot))
    return summary.figures()


def daily_summary_refresh(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load new curated orders, refresh the summary and return it with refreshed rows flagged."""
    lake = restore_lake(spark, snapshot, "warehouse_orders")
    summary = DailySummary(lake)
    summary.rebuild(_orders(spark, snapshot))
    append_new_orders(lake.orders, read_table(spark, snapshot, "curated_orders"))
    refreshed_dates = summary.refresh()
    return summary.figures().withColumn("refreshed", order_date_in(refreshed_dates))


def sql_query(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run a parameterised ad hoc query for restaurants above their city's average order value."""
    parameters = {"status": COMPLETED, "floor": reports.MIN_ORDERS}
    return run_sql(_orders(spark, snapshot), ABOVE_CITY_AVERAGE_SQL, parameters)
