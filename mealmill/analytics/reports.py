"""The seven restaurant performance reports.

Each takes warehouse orders, either row-level or pre-aggregated, and returns rows sorted by one
measure descending, then by the group key ascending, with nulls last in both.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealmill.functions.amounts import rounded_percentage
from mealmill.operators import tallies
from mealmill.operators.tallies import aggregate_measures, filter_completed
from mealmill.sources.scratch import materialise

# Default row limit for rankings, and the minimum order count for reporting a restaurant's rate.
TOP_N = 5
MIN_ORDERS = 10


def report_sort_keys(measure: str, group_key: str) -> list[Column]:
    """Return sort keys for ``measure`` descending, then ``group_key`` ascending, nulls last."""
    return [F.col(measure).desc_nulls_last(), F.col(group_key).asc_nulls_last()]


def top_restaurants(orders: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the restaurants with the highest revenue from completed orders."""
    return (
        aggregate_measures(filter_completed(orders), "restaurant_name")
        .select("restaurant_name", *tallies.sales_measures())
        .orderBy(REPORTS["top_restaurants"].order())
        .limit(limit)
    )


def status_distribution(orders: DataFrame) -> DataFrame:
    """Return each status's row count and percentage; the global window has one row per status."""
    percentage = rounded_percentage(
        F.col("row_count"), F.sum("row_count").over(Window.partitionBy())
    )
    return (
        aggregate_measures(orders, "order_status")
        .select(
            "order_status",
            F.col("row_count").alias("count"),
            percentage.alias("percentage"),
        )
        .orderBy(REPORTS["status_distribution"].order())
    )


def peak_hours(orders: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the hours of the day with the most completed orders."""
    return (
        aggregate_measures(filter_completed(orders), "order_hour")
        .select("order_hour", "total_orders", tallies.avg_order_value())
        .orderBy(REPORTS["peak_hours"].order())
        .limit(limit)
    )


def weekend_vs_weekday(orders: DataFrame) -> DataFrame:
    """Compare completed orders and revenue between weekends and weekdays."""
    day_type = F.when(F.col("is_weekend") == 1, "Weekend").otherwise("Weekday")
    return (
        aggregate_measures(filter_completed(orders), day_type.alias("day_type"))
        .select(
            "day_type",
            "total_orders",
            tallies.total_revenue(),
            tallies.avg_order_value(),
        )
        .orderBy(REPORTS["weekend_vs_weekday"].order())
    )


def price_bucket_volume(orders: DataFrame) -> DataFrame:
    """Return the completed order count and revenue per price bucket."""
    return (
        aggregate_measures(filter_completed(orders, "price_bucket"), "price_bucket")
        .select("price_bucket", "total_orders", tallies.total_revenue())
        .orderBy(REPORTS["price_bucket_volume"].order())
    )


def cancellation_rates(orders: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Return unsorted cancellation rates for restaurants with at least ``min_orders`` orders."""
    return (
        aggregate_measures(orders, "restaurant_name")
        .filter(F.col("total_orders") >= min_orders)
        .select(
            "restaurant_name",
            "total_orders",
            "cancelled_orders",
            tallies.cancellation_rate_pct(),
        )
    )


def cancellation_rate(
    orders: DataFrame, limit: int = TOP_N, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return the top restaurants by cancellation rate; refunds do not count as cancellations."""
    rates = cancellation_rates(orders, min_orders)
    return rates.orderBy(REPORTS["cancellation_rate"].order()).limit(limit)


def city_revenue(orders: DataFrame) -> DataFrame:
    """Return the completed order count, revenue and average rating per city."""
    return (
        aggregate_measures(filter_completed(orders), "city")
        .select("city", "total_orders", tallies.total_revenue(), tallies.avg_rating())
        .orderBy(REPORTS["city_revenue"].order())
    )


class Report(NamedTuple):
    """A report definition: its builder function, grouping dimension and sort columns."""

    build: Callable[[DataFrame], DataFrame]
    dimension: str
    label: str
    measure: str

    def order(self) -> list[Column]:
        """Return the report's sort keys."""
        return report_sort_keys(self.measure, self.label)


REPORTS = {
    report.build.__name__: report
    for report in (
        Report(top_restaurants, "restaurant_name", "restaurant_name", "total_revenue"),
        Report(status_distribution, "order_status", "order_status", "count"),
        Report(peak_hours, "order_hour", "order_hour", "total_orders"),
        Report(weekend_vs_weekday, "is_weekend", "day_type", "total_orders"),
        Report(price_bucket_volume, "price_bucket", "price_bucket", "total_revenue"),
        Report(
            cancellation_rate,
            "restaurant_name",
            "restaurant_name",
            "cancellation_rate_pct",
        ),
        Report(city_revenue, "city", "city", "total_revenue"),
    )
}

# Grouping sets aggregated in a single scan. Low-cardinality dimensions share one set.
_GRAINS = (
    ("order_status", "order_hour", "is_weekend", "price_bucket"),
    ("order_status", "restaurant_name"),
    ("order_status", "city"),
)

# Measure columns of the stacked output, and the report columns that are renamed to match them.
_STACKED_MEASURES = (
    "total_orders",
    "total_revenue",
    "avg_order_value",
    "avg_rating",
    "cancelled_orders",
    "percentage",
)
_STACKED_COLUMN_ALIASES = {
    "count": "total_orders",
    "cancellation_rate_pct": "percentage",
}


def all_reports(orders: DataFrame) -> dict[str, DataFrame]:
    """Build all seven reports, keyed by name, from one scan so they reflect the same snapshot."""
    dimensions = list(dict.fromkeys(name for grain in _GRAINS for name in grain))
    grouping_flags = {f"by_{name}": F.grouping(name) == 0 for name in dimensions}
    totals = materialise(
        tallies.with_measures(orders)
        .groupingSets(_GRAINS, *dimensions)
        .agg(
            *tallies.measure_sums(),
            *[flag.alias(name) for name, flag in grouping_flags.items()],
        )
    )

    def filter_to_grain(dimension: str) -> DataFrame:
        grain = next(grain for grain in _GRAINS if dimension in grain)
        return totals.filter(f"by_{grain[-1]}")

    return {
        name: report.build(filter_to_grain(report.dimension))
        for name, report in REPORTS.items()
    }


def stack_reports(ranked_reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports that have a ``position`` column, adding ``report`` and ``label`` columns."""
    labelled_reports = [
        df.withColumns(
            {"report": F.lit(name), "label": F.col(REPORTS[name].label).cast("string")}
        ).withColumnsRenamed(_STACKED_COLUMN_ALIASES)
        for name, df in ranked_reports.items()
    ]
    stacked = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_reports
    )
    return stacked.select(
        "report", F.col("position").cast("int"), "label", *_STACKED_MEASURES
    )
