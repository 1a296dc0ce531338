"""The streaming jobs, each backfilled from the snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmill.functions.times import time_literal
from mealmill.queries.rehearsal import create_empty_lake, restore_lake
from mealmill.sources.snapshot import table_path
from mealmill.streaming import monitors, sales, stages
from mealmill.streaming.job import StreamJob
from mealmill.streaming.queue import process_closed_batches
from mealmill.streaming.replay import backfill


def _backfill_messages(job: StreamJob, snapshot: str) -> DataFrame:
    return backfill(job, table_path(snapshot, "order_messages"))


def stream_ingest(spark: SparkSession, snapshot: str) -> DataFrame:
    """Parse each queue delivery and return it with its zone and failed validation rules."""
    routed_df = _backfill_messages(
        stages.IngestStream(create_empty_lake(spark)), snapshot
    )
    return routed_df.drop("publish_time", "payload")


def stream_mask_enrich(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deduplicate valid messages and return them as masked, enriched orders."""
    return _backfill_messages(stages.CurationStream(create_empty_lake(spark)), snapshot)


def stream_daily_revenue(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate daily sales per restaurant from the message queue."""
    return _backfill_messages(
        sales.DailyRevenueStream(create_empty_lake(spark)), snapshot
    )


def stream_quality_alert(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the share of invalid messages in each hourly window."""
    return _backfill_messages(
        monitors.QualityMonitor(create_empty_lake(spark)), snapshot
    )


def stream_delivery_health(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return delivery counts, redelivery counts and lag for each hourly window."""
    return _backfill_messages(
        monitors.DeliveryMonitor(create_empty_lake(spark)), snapshot
    )


def stream_dedup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deduplicate raw orders, keeping the first occurrence of each."""
    return backfill(
        stages.DedupStream(create_empty_lake(spark)), table_path(snapshot, "raw_orders")
    )


def stream_day_close(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return revenue per restaurant for closed daily windows, excluding late orders."""
    return backfill(
        sales.DayCloseStream(create_empty_lake(spark)),
        table_path(snapshot, "raw_orders"),
    )


def stream_cancellation_rate(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each restaurant's cancellation rate, updated as landed orders arrive."""
    job = sales.CancellationRateStream(create_empty_lake(spark))
    return backfill(job, table_path(snapshot, "landed_orders"))


def stream_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load raw batches as they arrive, then read back the inserted orders."""
    job = stages.LoadStream(restore_lake(spark, snapshot, "warehouse_orders"))
    previous_load_time = job.lake.orders.totals().last_stamp
    backfill(job, table_path(snapshot, "raw_orders"))
    orders = job.lake.orders.read(job.loaded_dates)
    return orders.filter(F.col("loaded_at") > time_literal(previous_load_time)).drop(
        "loaded_at"
    )


def stream_end_to_end(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the full pipeline from the queue to the warehouse and return the seven reports."""
    job = stages.IngestStream(restore_lake(spark, snapshot, "warehouse_orders"))
    _backfill_messages(job, snapshot)
    return process_closed_batches(job).stacked()
