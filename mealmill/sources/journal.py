"""Durable, append-only logs for batch state and dataset metadata."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmill.operators.dedup import keep_last
from mealmill.session import as_schema
from mealmill.sources import storage
from mealmill.sources.partitions import PartitionedFolder

FULL_PAGE_EVERY = 16
_BEGUN, _FINISHED = ".begun", ".json"


class Journal:
    """A log of numbered Parquet pages with one row per batch. A batch's latest row is its state.

    Every ``FULL_PAGE_EVERY`` pages, a full page checkpoints the state of all batches. Readers start
    at the latest full page, so they open only a few pages regardless of how many runs or
    micro-batches have been logged.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.spark = spark
        self.path = path
        self.schema = as_schema(f"batch_id string, {columns}")
        page_schema = f"{self.schema.toDDL()}, page long"
        self._pages = PartitionedFolder(spark, f"{path}/pages", page_schema, "page")

    def record(self, entries: DataFrame) -> None:
        """Atomically append the entries as a new page."""
        staging_path = f"{self.path}/draft-{uuid.uuid4().hex}"
        typed_columns = [
            F.col(field.name).cast(field.dataType) for field in self.schema
        ]
        page_number = len(self._pages.partitions()) + 1
        page_df = entries.select(*typed_columns)
        if page_number % FULL_PAGE_EVERY == 0:
            page_df = _latest_entry_per_batch(
                self._recent_pages().union(
                    page_df.withColumn("page", F.lit(page_number))
                )
            )
        page_df.write.parquet(staging_path)
        storage.make_folder(self.spark, self._pages.path)
        storage.move(self.spark, staging_path, f"{self._pages.path}/page={page_number}")

    def record_and_read(self, entries: DataFrame) -> DataFrame:
        """Append and return the entries, reading them back unless the new page is a full page."""
        self.record(entries)
        page_number = len(self._pages.partitions())
        recorded_df = (
            self._pages.read([page_number])
            if page_number % FULL_PAGE_EVERY
            else entries
        )
        return recorded_df.select(*self.schema.names)

    def latest(self) -> DataFrame:
        """Return the latest entry for each batch."""
        return _latest_entry_per_batch(self._recent_pages())

    def _recent_pages(self) -> DataFrame:
        last_page = len(self._pages.partitions())
        return self._pages.read(
            range(last_page - last_page % FULL_PAGE_EVERY, last_page + 1)
        )


def _latest_entry_per_batch(pages_df: DataFrame) -> DataFrame:
    return keep_last(pages_df, ["batch_id"], ["page"]).drop("page")


class DatasetMetadata:
    """Key-value metadata for a dataset, valid only while no change is in progress."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def begin(self) -> None:
        """Mark the start of a change. The metadata is treated as stale until ``finish`` is called."""
        self._add(_BEGUN, "")

    def finish(self, **metadata: object) -> None:
        """Commit the given values as the current metadata."""
        self._add(_FINISHED, json.dumps(metadata))

    def is_settled(self) -> bool:
        """Return whether metadata has been committed and no change has started since."""
        return any(name.endswith(_FINISHED) for name in self._entries()[-1:])

    def facts(self) -> dict:
        """Return the last committed metadata, even if it is stale."""
        commit_files = [name for name in self._entries() if name.endswith(_FINISHED)]
        if not commit_files:
            return {}
        return json.loads(
            storage.read_text(self.spark, f"{self.path}/{commit_files[-1]}")
        )

    def _add(self, kind: str, text: str) -> None:
        storage.create_text_file_atomically(
            self.spark, f"{self.path}/{len(self._entries()):09d}{kind}", text
        )

    def _entries(self) -> list[str]:
        names = storage.child_names(self.spark, self.path)
        return [name for name in names if name.endswith((_BEGUN, _FINISHED))]
