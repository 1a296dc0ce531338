"""Hourly monitors for the order queue.

Windows never close: a delivery counts towards its publish hour however late it arrives.
"""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from mealmill.functions.times import parse_time, seconds_between
from mealmill.operators import validation
from mealmill.schemas import MESSAGES
from mealmill.sources.lake import Lake
from mealmill.sources.messages import parse_messages
from mealmill.streaming.copies import drop_redeliveries
from mealmill.streaming.job import StreamJob
from mealmill.streaming.sinks import create_upsert_table


class HourlyMonitor(StreamJob):
    """Maintains a metrics table with one row per hourly window, keyed by ``window_start``.

    ``horizon`` limits how long redeliveries are detected; see ``drop_redeliveries``.
    """

    input_schema = MESSAGES
    metric_columns: ClassVar[str]

    def __init__(self, lake: Lake, horizon: str | None = None):
        super().__init__(lake)
        self.horizon = horizon
        schema = f"window_start timestamp_ntz, {self.metric_columns}"
        self.table = create_upsert_table(
            self.spark, self.path("metrics"), schema, ["window_start"]
        )

    @abstractmethod
    def metrics(self, messages: DataFrame) -> DataFrame:
        """Build the streaming aggregation that populates the metrics table."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.metrics(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )

    def store(self, hourly_metrics: DataFrame, micro_batch_id: int) -> None:
        """Upsert the hourly windows updated by a micro-batch."""
        self.table.update(hourly_metrics, micro_batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class QualityMonitor(HourlyMonitor):
    """Counts distinct invalid messages per hour and alerts when their rate is too high."""

    name = "quality"
    metric_columns = (
        "total_messages long, quarantined_messages long, malformed_messages long, "
        "dirty_pct double, alert boolean"
    )

    def __init__(
        self,
        lake: Lake,
        horizon: str | None = None,
        limit_pct: float = validation.REJECTION_THRESHOLD_PCT,
    ):
        super().__init__(lake, horizon)
        self.limit_pct = limit_pct

    def metrics(self, messages: DataFrame) -> DataFrame:
        routed_orders = validation.route_orders(parse_messages(messages))
        validation_results = routed_orders.select(
            "message_id", "publish_time", "zone", "malformed"
        )
        hourly_metrics = _aggregate_hourly(
            drop_redeliveries(validation_results, self.horizon),
            total_messages=F.count("*"),
            quarantined_messages=F.count_if(~validation.is_clean()),
            malformed_messages=F.count_if("malformed"),
        )
        quarantined = F.col("quarantined_messages")
        total = F.col("total_messages")
        return hourly_metrics.withColumns(
            validation.dirty_share(quarantined, total, self.limit_pct)
        )

    def store(self, hourly_metrics: DataFrame, micro_batch_id: int) -> None:
        super().store(hourly_metrics, micro_batch_id)
        validation.log_quality_alerts(
            self.table.changes_of(micro_batch_id), "window_start"
        )


class DeliveryMonitor(HourlyMonitor):
    """Counts deliveries and redeliveries per hour, and measures order-to-publish lag."""

    name = "delivery"
    metric_columns = (
        "deliveries long, messages long, redeliveries long, timed_messages long, "
        "avg_lag_seconds double, max_lag_seconds long"
    )

    def metrics(self, messages: DataFrame) -> DataFrame:
        lag = seconds_between(
            parse_time(F.col("order_timestamp")), F.col("publish_time")
        )
        message_lags = parse_messages(messages).select(
            "message_id", "publish_time", lag.alias("lag")
        )

        # The union has one row with an id per distinct message, and one null-id row per delivery.
        combined = drop_redeliveries(message_lags, self.horizon).unionByName(
            messages.select("publish_time"), allowMissingColumns=True
        )
        delivery_count = F.count_if(F.isnull("message_id"))
        return _aggregate_hourly(
            combined,
            deliveries=delivery_count,
            messages=F.count("message_id"),
            redeliveries=delivery_count - F.count("message_id"),
            timed_messages=F.count("lag"),
            avg_lag_seconds=F.avg("lag"),
            max_lag_seconds=F.max("lag"),
        )


def _aggregate_hourly(df: DataFrame, **aggregates: Column) -> DataFrame:
    return (
        df.groupBy(F.window("publish_time", "1 hour"))
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .select(F.col("window.start").alias("window_start"), *aggregates)
    )
