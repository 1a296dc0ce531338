"""Base class for streaming jobs: output paths, checkpointing and query startup."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from mealmill.session import settings, shuffle_partitions
from mealmill.sources import storage
from mealmill.sources.lake import Lake

# Duplicates are detected however late they arrive, so state grows with the stream. RocksDB keeps
# it off-heap, and changelog checkpointing uploads only each micro-batch's changes.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in ``<lake>/streams/<name>``.

    Restarting a job on the same lake resumes it with exactly-once results. If ``arrives_by`` names
    a column, its values must be strictly increasing from one micro-batch to the next.
    """

    name: ClassVar[str]
    input_schema: ClassVar[StructType]
    arrives_by: ClassVar[str | None] = None

    def __init__(self, lake: Lake):
        self.lake = lake
        self.spark = lake.spark

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far as a batch DataFrame."""

    def path(self, name: str) -> str:
        """Return the path of the job's subdirectory ``name``."""
        return self.lake.path(f"streams/{self.name}/{name}")

    def file_source(
        self, path: str, max_bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Create a streaming source from a Parquet directory or a single Parquet file."""
        reader = self.spark.readStream.schema(self.input_schema)
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        if storage.is_file(self.spark, path):
            # Spark only streams from directories and globs, so wrap the file name in a glob.
            parent, separator, filename = path.rpartition("/")
            path = f"{parent}{separator}{{{filename}}}"
        return reader.parquet(path).select(*self.input_schema.names)

    def start(
        self,
        stream: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query on any stream that matches the input schema.

        ``every`` sets the trigger interval; without it, the query processes the available data and
        stops. The number of state partitions is fixed on first start and defaults to the session's
        shuffle partitions.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        num_partitions = str(state_partitions or shuffle_partitions(self.spark))
        writer = self.writer(stream).option(
            "checkpointLocation", self.path("checkpoint")
        )
        with settings(
            self.spark,
            STATE_STORE_CONFIG | {"spark.sql.shuffle.partitions": num_partitions},
        ):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame, state_partitions: int | None = None) -> None:
        """Process all currently available data, blocking until the query terminates."""
        self.start(stream, state_partitions=state_partitions).awaitTermination()
