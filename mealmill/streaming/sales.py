"""Streaming sales metrics, available ahead of the nightly reports."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from mealmill import schemas
from mealmill.analytics.reports import cancellation_rates
from mealmill.functions.text import title_case
from mealmill.functions.times import parse_time, time_literal
from mealmill.operators import tallies, validation
from mealmill.operators.curation import replace_nan_with_null
from mealmill.operators.dedup import keep_last
from mealmill.operators.keys import ID_KEY, id_key
from mealmill.operators.tallies import aggregate_measures, filter_completed
from mealmill.session import create_small_df
from mealmill.sources.lake import Lake
from mealmill.sources.messages import parse_messages
from mealmill.sources.partitions import PARQUET, PartitionedFolder
from mealmill.sources.scratch import materialise, scratch_scope
from mealmill.sources.tables import DatePartitionedTable
from mealmill.streaming.copies import (
    deduplicate_ordered_stream,
    keep_earliest_records,
    require_in_order,
)
from mealmill.streaming.job import StreamJob
from mealmill.streaming.sinks import (
    MICRO_BATCH,
    MicroBatchSink,
    create_running_totals_table,
)

_DAILY_KEY_SCHEMA = "order_date date, restaurant_name string"

# The order fields needed for sales metrics; no other order fields are kept in state.
_SALE_SCHEMA = f"order_id string, order_status string, {_DAILY_KEY_SCHEMA}, price double, rating double"


def _extract_sales(orders: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return replace_nan_with_null(orders).select(
        *extra_cols,
        "order_id",
        "order_status",
        parse_time(F.col("order_timestamp")).cast("date").alias("order_date"),
        title_case(F.col("restaurant_name")).alias("restaurant_name"),
        "price",
        "rating",
    )


def _aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    return aggregate_measures(
        filter_completed(sales, "order_date"), "order_date", "restaurant_name"
    )


class CancellationRateStream(StreamJob):
    """Maintains per-restaurant cancellation rates, using the first record of each landed order."""

    name = "cancellation_rate"
    input_schema = schemas.LANDED_ORDERS
    arrives_by = "arrival_seq"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.totals = create_running_totals_table(
            self.spark, self.path("totals"), "restaurant_name string"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        orders = stream.select(
            "arrival_seq", "order_id", "restaurant_name", "order_status"
        )
        deduplicated = deduplicate_ordered_stream(orders, ["order_id"], ["arrival_seq"])
        return deduplicated.writeStream.outputMode("update").foreachBatch(self._count)

    def result(self) -> DataFrame:
        return cancellation_rates(self.totals.read())

    def _count(self, orders: DataFrame, micro_batch_id: int) -> None:
        restaurant = title_case(F.col("restaurant_name")).alias("restaurant_name")
        null_amounts = dict.fromkeys(schemas.NUMBER_FIELDS, F.lit(None).cast("double"))
        self.totals.update(
            aggregate_measures(orders.withColumns(null_amounts), restaurant),
            micro_batch_id,
        )


class DailyRevenueStream(StreamJob):
    """Maintains daily sales per restaurant from the queue, including arbitrarily late orders.

    Only the earliest published message for each order is counted. Messages arrive out of order, so
    a counted message can be superseded and is then retracted from the totals. Counted messages are
    partitioned by the micro-batch in which their order was first seen, which is tracked in state.
    A retraction therefore reads a single partition, however long the stream has been running.
    """

    name = "daily_revenue"
    input_schema = schemas.MESSAGES

    def __init__(self, lake: Lake):
        super().__init__(lake)
        counted_schema = f"{_SALE_SCHEMA}, key_seen_at long, {MICRO_BATCH} long"
        self.counted = PartitionedFolder(
            self.spark, self.path("counted"), counted_schema, "key_seen_at"
        )
        self.totals = create_running_totals_table(
            self.spark, self.path("totals"), _DAILY_KEY_SCHEMA
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        order_by = ["publish_time", "message_id"]
        valid_sales = _extract_sales(
            validation.split(parse_messages(stream)).clean, *order_by
        )
        earliest = keep_earliest_records(valid_sales, ["order_id"], order_by).filter(
            "is_fresh"
        )
        return earliest.writeStream.outputMode("update").foreachBatch(self._count)

    def result(self) -> DataFrame:
        return self.totals.read().select(
            "order_date", "restaurant_name", *tallies.sales_measures()
        )

    def _count(self, earliest: DataFrame, micro_batch_id: int) -> None:
        with scratch_scope(self.spark):
            earliest = materialise(
                earliest.withColumn(MICRO_BATCH, F.lit(micro_batch_id).cast("long"))
            )
            replacements = earliest.filter(~F.col("is_new"))
            affected_partitions = (
                replacements.select("key_seen_at").distinct().collect()
            )
            superseded = (
                self.counted.read(first_seen for first_seen, in affected_partitions)
                .filter(F.col(MICRO_BATCH) < micro_batch_id)
                .select("*", id_key())
                .join(replacements.select(id_key()), ID_KEY, "left_semi")
            )
            retractions = tallies.negate_measures(
                _aggregate_daily_sales(keep_last(superseded, [ID_KEY], [MICRO_BATCH]))
            )
            self.totals.update(
                _aggregate_daily_sales(earliest).unionByName(retractions),
                micro_batch_id,
            )
            counted_sales = earliest.select(*self.counted.schema.names)
            PARQUET.replace_partitions(
                counted_sales, self.counted.path, "key_seen_at", MICRO_BATCH
            )


class DayCloseStream(StreamJob):
    """Publishes each day's restaurant revenue once, after the day and its grace period have ended.

    Stream time is the maximum ``received_at`` seen so far, and rows must arrive in that order. A
    watermark cannot replace it, since it would track order timestamps, which may be wrong.
    Orders that arrive after their day has closed are written to ``late_orders``.
    """

    name = "day_close"
    input_schema = schemas.RAW_ORDERS
    arrives_by = "received_at"

    def __init__(self, lake: Lake, grace: timedelta = timedelta(hours=24)):
        super().__init__(lake)
        self.grace = grace
        self.totals = create_running_totals_table(
            self.spark, self.path("totals"), _DAILY_KEY_SCHEMA
        )
        self.clock = MicroBatchSink(self.spark, self.path("clock"), "now timestamp_ntz")
        late_schema = f"arrival_seq long, received_at timestamp_ntz, {_SALE_SCHEMA}"
        self.late_orders = MicroBatchSink(
            self.spark, self.path("late_orders"), late_schema
        )
        closed_schema = f"{_DAILY_KEY_SCHEMA}, total_orders long, total_revenue double"
        self.closed_days = DatePartitionedTable(
            self.spark, self.path("days"), closed_schema, ["restaurant_name"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Invalid rows only advance stream time, so they all share one state key.
        order_by = ["received_at", "arrival_seq"]
        sales = _extract_sales(
            validation.route_orders(stream),
            *order_by,
            validation.is_clean().alias("is_valid"),
        )
        sales = sales.withColumn(
            "order_id", F.when(F.col("is_valid"), F.col("order_id"))
        )
        max_received_at = F.max("received_at").alias("latest")
        orders = require_in_order(
            keep_earliest_records(
                sales, ["order_id", "is_valid"], order_by, max_received_at
            )
        )
        return orders.writeStream.outputMode("update").foreachBatch(self._advance)

    def result(self) -> DataFrame:
        return self.closed_days.read()

    def _advance(self, orders: DataFrame, micro_batch_id: int) -> None:
        previous_time = self._time_before(micro_batch_id)
        with scratch_scope(self.spark):
            orders = materialise(orders)
            current_time = max(
                previous_time, orders.agg(F.max("latest")).first()[0] or previous_time
            )
            sales = filter_completed(orders.filter("is_new and is_valid"), "order_date")
            is_late = self._is_closed(
                F.greatest("received_at", time_literal(previous_time))
            )
            self.late_orders.write(sales.filter(is_late), micro_batch_id)
            self.totals.update(
                _aggregate_daily_sales(sales.filter(~is_late)), micro_batch_id
            )

        if self._days_closed(current_time) > self._days_closed(previous_time):
            is_newly_closed = self._is_closed(
                time_literal(current_time)
            ) & ~self._is_closed(time_literal(previous_time))
            daily_totals = self.totals.read().withColumn(
                "total_revenue", tallies.total_cents("price") / 100
            )
            self.closed_days.replace(daily_totals.filter(is_newly_closed))
        self.clock.write(
            create_small_df(self.spark, [[current_time]], "now timestamp_ntz"),
            micro_batch_id,
        )

    def _time_before(self, micro_batch_id: int) -> datetime:
        previous_ids = [
            batch_id for batch_id in self.clock.numbers() if batch_id < micro_batch_id
        ]
        return (
            self.clock.read(previous_ids[-1:]).first().now
            if previous_ids
            else datetime.min
        )

    def _is_closed(self, as_of: Column) -> Column:
        day_end = F.date_add("order_date", 1).cast("timestamp_ntz")
        return as_of >= day_end + F.lit(self.grace)

    def _days_closed(self, as_of: datetime) -> int:
        return (as_of - datetime.min - self.grace).days
