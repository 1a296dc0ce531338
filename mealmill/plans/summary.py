"""Daily restaurant revenue, pre-aggregated so that rankings do not scan the order table."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmill.analytics import reports
from mealmill.functions.times import time_literal
from mealmill.operators.tallies import (
    MEASURE_SCHEMA,
    aggregate_measures,
    total_cents,
    filter_completed,
)
from mealmill.schemas import COMPLETED
from mealmill.sources import storage
from mealmill.sources.lake import Lake
from mealmill.sources.tables import DatePartitionedTable, order_date_in

_GROUP_KEYS = ("order_date", "restaurant_name")
_TIMESTAMP_NAME_FORMAT = "%Y%m%d_%H%M%S_%f"


def get_affected_dates(new_orders: DataFrame) -> set[date | None]:
    """Return the distinct dates of the completed orders, including late-arriving ones."""
    dates = filter_completed(new_orders).select("order_date").distinct()
    return {row.order_date for row in dates.collect()}


class DailySummary:
    """Aggregates of completed orders by date and restaurant, partitioned like the order table.

    The processed loads and rewrites of the order table are checkpointed only after the summary
    has been written, so an interrupted refresh is safe to rerun.
    """

    def __init__(self, lake: Lake):
        schema = f"order_date date, restaurant_name string, {MEASURE_SCHEMA}"
        self.spark = lake.spark
        self.orders = lake.orders
        self.table = DatePartitionedTable(
            lake.spark, lake.path("daily_summary"), schema, _GROUP_KEYS[1:]
        )
        self._loads = f"{self.table.path}/_covers/loads"
        self._rewrites = f"{self.table.path}/_covers/rewrites"

    def rebuild(self, orders: DataFrame | None = None) -> None:
        """Rebuild all partitions from the lake's order table or from an export of it."""
        orders = self.orders.read() if orders is None else orders
        self.table.rebuild(aggregate_measures(filter_completed(orders), *_GROUP_KEYS))
        self._note_covered(orders, self.orders.rewrites.ids())

    def refresh(self) -> set[date | None]:
        """Recompute and return the dates whose orders have changed since the last checkpoint."""
        load_checkpoints = storage.child_names(self.spark, self._loads)
        watermark = (
            datetime.strptime(load_checkpoints[-1], _TIMESTAMP_NAME_FORMAT)
            if load_checkpoints
            else datetime.min
        )
        self.orders.prepare()
        orders = self.orders.read()
        new_orders = orders.filter(F.col("loaded_at") > time_literal(watermark))
        processed_rewrites = storage.child_names(self.spark, self._rewrites)
        new_rewrites = {*self.orders.rewrites.ids()} - {*processed_rewrites}
        dates = get_affected_dates(new_orders).union(
            *map(self.orders.rewritten_dates, new_rewrites)
        )
        self.recompute(orders, dates)
        self._note_covered(new_orders, new_rewrites)
        return dates

    def recompute(self, orders: DataFrame, dates: set[date | None]) -> None:
        """Overwrite only the given date partitions; ``orders`` must include all their orders."""
        self.table.prepare()
        if dates:
            self.table.replace(
                aggregate_measures(
                    filter_completed(orders.filter(order_date_in(dates))), *_GROUP_KEYS
                ),
                dates,
            )

    def figures(self) -> DataFrame:
        """Return the summary as sums and counts, from which any period's means can be derived."""
        return self.table.read().select(
            *_GROUP_KEYS,
            "total_orders",
            (total_cents("price") / 100).alias("price_sum"),
            "price_count",
            (total_cents("rating") / 100).alias("rating_sum"),
            "rating_count",
        )

    def top_restaurants(
        self,
        start_date: date | None = None,
        end_date: date | None = None,
        limit: int = reports.TOP_N,
    ) -> DataFrame:
        """Rank restaurants by revenue over an inclusive date range (all time by default)."""
        summary = self.table.read()
        if start_date:
            summary = summary.filter(F.col("order_date") >= start_date)
        if end_date:
            summary = summary.filter(F.col("order_date") <= end_date)
        return reports.top_restaurants(
            summary.withColumn("order_status", F.lit(COMPLETED)), limit
        )

    def _note_covered(self, orders: DataFrame, rewrite_ids: Iterable[str]) -> None:
        if watermark := orders.agg(F.max("loaded_at")).first()[0]:
            storage.make_folder(
                self.spark, f"{self._loads}/{watermark:{_TIMESTAMP_NAME_FORMAT}}"
            )
        for rewrite_id in rewrite_ids:
            storage.make_folder(self.spark, f"{self._rewrites}/{rewrite_id}")
