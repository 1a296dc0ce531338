"""Streaming jobs for the pipeline stages between the message queue and the warehouse."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from mealmill import schemas
from mealmill.errors import StreamOrderError
from mealmill.operators import validation
from mealmill.operators.curation import apply_row_transforms
from mealmill.plans.ingest import ingest_orders
from mealmill.plans.load import append_new_orders
from mealmill.plans.transform import transform_batches
from mealmill.sources.journal import Journal
from mealmill.sources.lake import Lake
from mealmill.sources.messages import parse_messages
from mealmill.sources.scratch import scratch_scope
from mealmill.streaming.copies import drop_redeliveries, deduplicate_ordered_stream
from mealmill.streaming.job import StreamJob
from mealmill.streaming.sinks import MICRO_BATCH, MicroBatchSink

BATCH_CUTOFF_HOUR = 23


def assign_batch_id(timestamp: Column) -> Column:
    """Return the ID of the first daily batch whose cutoff is after ``timestamp``."""
    day = (
        (timestamp + F.lit(timedelta(hours=24 - BATCH_CUTOFF_HOUR)))
        .cast("date")
        .cast("string")
    )
    return F.concat(F.replace(day, F.lit("-")), F.lit(f"_{BATCH_CUTOFF_HOUR:02d}0000"))


class IngestStream(StreamJob):
    """Parses messages, lands the valid ones and quarantines the rest with their payload.

    Both zones are partitions of one file sink, so a micro-batch commits to them atomically.
    ``mealmill.streaming.queue`` processes each batch downstream once it has closed.
    """

    name = "ingest"
    input_schema = schemas.MESSAGES

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        routed_df = (
            validation.route_orders(parse_messages(stream))
            .withColumn("payload", F.when(~validation.is_clean(), F.col("payload")))
            .select(*schemas.ROUTED_MESSAGES.names)
            .withColumn("batch_id", assign_batch_id(F.col("publish_time")))
        )
        sink = routed_df.writeStream.format("parquet").option(
            "path", self.path("zones")
        )
        return sink.partitionBy("zone", "batch_id")

    def deliveries(self) -> DataFrame:
        """Return routed messages with their publish-time ``batch_id``, even for late arrivals."""
        schema = f"{schemas.ROUTED_MESSAGES.toDDL()}, batch_id string"
        return self.spark.read.schema(schema).parquet(self.path("zones"))

    def result(self) -> DataFrame:
        return self.deliveries().select(*schemas.ROUTED_MESSAGES.names)


class DedupStream(StreamJob):
    """Deduplicates orders by ``order_id``, keeping the first occurrence.

    State holds only each order's ID and arrival sequence, not its payload. The stateful operator
    emits a marker row (``is_ticket``) for each first occurrence, and the sink keeps the rows whose
    ``arrival_seq`` has a marker.
    """

    name = "dedup"
    input_schema = schemas.RAW_ORDERS
    arrives_by = "arrival_seq"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.output = MicroBatchSink(self.spark, self.path("orders"), self.input_schema)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        arrivals_df = stream.select("order_id", "arrival_seq")
        first_arrivals_df = deduplicate_ordered_stream(
            arrivals_df, ["order_id"], ["arrival_seq"]
        )
        markers_df = first_arrivals_df.select(
            "arrival_seq", F.lit(True).alias("is_ticket")
        )
        combined_df = stream.unionByName(markers_df, allowMissingColumns=True)
        return combined_df.writeStream.outputMode("update").foreachBatch(self._admit)

    def result(self) -> DataFrame:
        return self.output.read().drop(MICRO_BATCH)

    def _admit(self, combined_df: DataFrame, micro_batch: int) -> None:
        marker_first = Window.partitionBy("arrival_seq").orderBy(F.desc("is_ticket"))
        flagged_df = combined_df.withColumn(
            "has_ticket", F.lag("is_ticket").over(marker_first)
        )
        self.output.write(flagged_df.filter("has_ticket"), micro_batch)


class CurationStream(StreamJob):
    """Transforms each valid message into a masked, enriched order. No PII is stored.

    ``horizon`` limits the deduplication window for redeliveries; see ``drop_redeliveries``.
    """

    name = "curate"
    input_schema = schemas.MESSAGES

    def __init__(self, lake: Lake, horizon: str | None = None):
        super().__init__(lake)
        self.horizon = horizon

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_df = validation.split(parse_messages(stream)).clean
        curated_df = apply_row_transforms(
            valid_df, token_key=self.lake.tokens.checked_key()
        )
        deduped_df = drop_redeliveries(
            curated_df.select(*schemas.CURATED_MESSAGES.names), self.horizon
        )
        return deduped_df.writeStream.format("parquet").option(
            "path", self.path("curated")
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(schemas.CURATED_MESSAGES).parquet(
            self.path("curated")
        )


class LoadStream(StreamJob):
    """Ingests, transforms and loads raw batches into the lake's orders table as they arrive.

    Unparseable order timestamps are treated as null, so one bad record cannot fail the stream. A
    batch must arrive within one micro-batch, because its median rating is computed over all its
    rows. Replaying an identical batch is a no-op; replaying it with different rows fails the stream.

    ``loaded_dates`` tracks the dates this instance has appended orders to, across query restarts.
    """

    name = "load"
    input_schema = schemas.RAW_ORDERS
    arrives_by = "batch_id"

    def __init__(
        self, lake: Lake, limit_pct: float = validation.REJECTION_THRESHOLD_PCT
    ):
        super().__init__(lake)
        self.limit_pct = limit_pct
        self.taken = Journal(
            self.spark, self.path("batches"), "checksum decimal(38, 0)"
        )
        self.loaded_dates: set[date | None] = set()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._load)

    def result(self) -> DataFrame:
        return self.lake.orders.read()

    def _load(self, orders: DataFrame, micro_batch: int) -> None:
        checksum = F.sum(F.xxhash64("arrival_seq").cast("decimal(38, 0)"))
        with scratch_scope(self.spark):
            ingested = ingest_orders(
                self.lake,
                orders,
                self.limit_pct,
                self._require_whole_batches,
                checksum=checksum,
            )
            curated = transform_batches(
                self.lake,
                ingested.passed,
                strict_times=False,
                counted_in="clean_records",
            )
            loaded = append_new_orders(
                self.lake.orders, self.lake.curated.read(curated.passed)
            )
        self.loaded_dates.update(loaded.dates)

    def _require_whole_batches(self, batches: DataFrame) -> None:
        previous_df = self.taken.latest().withColumnRenamed("checksum", "earlier")
        if (
            mismatch := batches.join(previous_df, "batch_id")
            .filter("checksum != earlier")
            .first()
        ):
            raise StreamOrderError(
                f"batch {mismatch.batch_id} was loaded from a part of its rows; undo that load and "
                "deliver the batch whole"
            )
        self.taken.record(batches)
