"""Pipeline from the order queue to the reports.

The stream validates messages on arrival. Only closed batches are written to the lake's zones,
since deduplication and the median rating depend on all messages in a batch. After that they are
processed like any other batch and tracked in the nightly run's journal.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmill.operators.ranking import with_row_number
from mealmill.operators.validation import REJECTION_THRESHOLD_PCT, MALFORMED
from mealmill.plans.ingest import ingest_orders
from mealmill.plans.nightly import REPORT, NightlyRun
from mealmill.plans.report import Edition, publish_lake_reports
from mealmill.plans.results import StageResult
from mealmill.sources.lake import Lake
from mealmill.sources.zones import make_batch_id
from mealmill.streaming.stages import IngestStream


class QueueFeed(NamedTuple):
    """A feed of an ingestion stream's batches, limited to those closed by ``closed_by`` if set.

    A late-arriving message causes its batch to be reprocessed. The whole batch is curated again
    and orders missing from the table are inserted; already loaded orders are not updated.
    """

    stream: IngestStream
    closed_by: datetime | None = None
    limit_pct: float = REJECTION_THRESHOLD_PCT

    def batches(self) -> DataFrame:
        deliveries = self.stream.deliveries()
        if self.closed_by:
            deliveries = deliveries.filter(
                F.col("batch_id") <= make_batch_id(self.closed_by)
            )
        return deliveries.groupBy("batch_id").agg(F.count("*").alias("delivery"))

    def ingest(self, lake: Lake, batches: DataFrame) -> StageResult:
        batch_ids = [batch_id for batch_id, in batches.collect()]
        deliveries = self.stream.deliveries().filter(F.col("batch_id").isin(batch_ids))
        messages = with_row_number(
            deliveries.dropDuplicates(["message_id"]),
            ["publish_time", "message_id"],
            "arrival_seq",
        )
        parsed = messages.withColumn(MALFORMED, F.col("reasons") == MALFORMED)
        orders = parsed.withColumnRenamed("payload", "original_text").drop(
            "zone", "reasons"
        )
        return ingest_orders(lake, orders, self.limit_pct)


def create_queue_run(feed: QueueFeed) -> NightlyRun:
    """Create a queue run that treats unparseable timestamps as null instead of failing a batch."""
    return NightlyRun(feed.stream.lake, feed, strict_times=False)


def process_closed_batches(
    stream: IngestStream, closed_by: datetime | None = None
) -> Edition:
    """Load the stream's closed batches through the zones into the table, and publish reports."""
    stage_results = create_queue_run(QueueFeed(stream, closed_by)).run()
    return stage_results.get(REPORT) or publish_lake_reports(stream.lake)
