"""Idempotent ``foreachBatch`` sinks that are safe when Spark replays a micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mealmill.operators.dedup import keep_last
from mealmill.operators.tallies import MEASURE_SCHEMA, aggregate_measures
from mealmill.session import as_schema
from mealmill.sources.journal import DatasetMetadata
from mealmill.sources.partitions import PartitionedFolder

MICRO_BATCH = "micro_batch"
COMPACT_EVERY = 25


class MicroBatchSink(PartitionedFolder):
    """A sink that writes one partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        sink_schema = StructType(
            [*as_schema(schema), StructField(MICRO_BATCH, LongType())]
        )
        super().__init__(spark, path, sink_schema, MICRO_BATCH)

    def write(self, df: DataFrame, micro_batch: int) -> None:
        """Write a micro-batch to its partition, overwriting any previous attempt."""
        batch_df = df.withColumn(MICRO_BATCH, F.lit(micro_batch)).select(
            *self.schema.names
        )
        self.file_format.replace_partitions(batch_df, self.path, MICRO_BATCH)

    def numbers(self) -> list[int]:
        """Return the sorted IDs of the micro-batches that wrote rows."""
        return sorted(map(int, self.partitions()))


class ResultTable:
    """A merge-on-read table that a stream updates incrementally.

    Each micro-batch writes only its changes, which ``fold`` merges into the current state on read.
    Periodic compaction into a snapshot limits how many changes a reader has to merge. Changes and
    snapshots rotate through a fixed number of partitions (slots), so history does not accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame],
    ):
        storage_schema = f"{schema}, {MICRO_BATCH} long, slot int"
        self._changes = PartitionedFolder(
            spark, f"{path}/changes", storage_schema, "slot"
        )
        self._versions = PartitionedFolder(
            spark, f"{path}/versions", storage_schema, "slot"
        )
        self._ledger = DatasetMetadata(spark, f"{path}/ledger")
        self.fold = fold

    def update(self, changes: DataFrame, micro_batch: int) -> None:
        """Write a micro-batch's changes and compact the table when due."""
        self._changes.replace(
            _with_slot_columns(changes, micro_batch, _change_slot(micro_batch))
        )
        if (micro_batch + 1) % COMPACT_EVERY == 0 and self._version() < micro_batch:
            slot = _snapshot_slot(micro_batch)
            self._versions.replace(_with_slot_columns(self.read(), micro_batch, slot))
            self._ledger.finish(version=micro_batch)

    def changes_of(self, micro_batch: int) -> DataFrame:
        """Return a micro-batch's changes, provided its slot has not been reused."""
        slot_df = self._changes.read([_change_slot(micro_batch)])
        return slot_df.filter(F.col(MICRO_BATCH) == micro_batch)

    def read(self) -> DataFrame:
        """Return the latest snapshot merged with all subsequent changes."""
        version = self._version()
        batch_col = F.col(MICRO_BATCH)
        snapshot_df = self._versions.read([_snapshot_slot(version)]).filter(
            batch_col == version
        )
        slots = map(_change_slot, range(version + 1, version + 1 + COMPACT_EVERY))
        changes_df = self._changes.read(slots).filter(batch_col > version)
        return self.fold(snapshot_df.unionByName(changes_df).drop("slot")).drop(
            MICRO_BATCH
        )

    def _version(self) -> int:
        return self._ledger.facts().get("version", -1)


def _with_slot_columns(df: DataFrame, micro_batch: int, slot: int) -> DataFrame:
    return df.withColumns(
        {MICRO_BATCH: F.lit(micro_batch).cast("long"), "slot": F.lit(slot)}
    )


def _change_slot(micro_batch: int) -> int:
    return micro_batch % (2 * COMPACT_EVERY)


def _snapshot_slot(micro_batch: int) -> int:
    return micro_batch // COMPACT_EVERY % 2


def create_upsert_table(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str]
) -> ResultTable:
    """Create a table that upserts changes by key."""
    return ResultTable(
        spark, path, schema, lambda df: keep_last(df, keys, [MICRO_BATCH])
    )


def create_running_totals_table(
    spark: SparkSession, path: str, key_schema: str
) -> ResultTable:
    """Create a table that sums deltas per key and drops keys with no remaining rows."""
    keys = as_schema(key_schema).names

    def merge_totals(df: DataFrame) -> DataFrame:
        return aggregate_measures(df, *keys).filter(F.col("row_count") > 0)

    return ResultTable(spark, path, f"{key_schema}, {MEASURE_SCHEMA}", merge_totals)
