"""Crash-safe overwrites of a dataset's partitions with rows derived from the same dataset.

Spark replaces partitions one at a time, so a failure midway could lose the only copy of some rows.
The new data is therefore fully staged first, and an interrupted rewrite resumes from that copy.

A successful rewrite deletes its staged copy. There is a single staging path, so a copy left behind
by a failure is never older than the dataset's last rewrite, and the next rewrite overwrites it.
"""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mealmill.sources import storage
from mealmill.sources.scratch import written_for_now

_STAGED, _PUBLISHED = ".staged", ".published"


class RewriteManager:
    """Stages and publishes the rewrites of one dataset.

    ``publish`` writes the staged rows to the dataset. It may be retried, so it must be idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, publish: Callable[[DataFrame, dict], None]
    ):
        self.spark = spark
        self.path = path
        self._copy = f"{path}/rows"
        self._publish = publish

    def apply(self, df: DataFrame, **metadata: object) -> None:
        """Stage and publish ``df``. The metadata is persisted and passed to ``publish``."""
        if self._ids(_STAGED):
            raise RuntimeError(
                f"the rows were read before the rewrite in {self.path} was finished"
            )
        with written_for_now(df, self._copy):
            marker_path = f"{self.path}/{uuid.uuid4().hex}{_STAGED}"
            storage.create_text_file_atomically(
                self.spark, marker_path, json.dumps(metadata)
            )
            self.finish()

    def finish(self) -> None:
        """Publish the pending rewrite, if one has been fully staged."""
        for marker_prefix in [
            f"{self.path}/{rewrite_id}" for rewrite_id in self._ids(_STAGED)
        ]:
            metadata = json.loads(
                storage.read_text(self.spark, marker_prefix + _STAGED)
            )
            self._publish(self.spark.read.parquet(self._copy), metadata)
            storage.move(
                self.spark, marker_prefix + _STAGED, marker_prefix + _PUBLISHED
            )

    def ids(self) -> list[str]:
        """Return the IDs of all published rewrites."""
        return self._ids(_PUBLISHED)

    def notes(self, rewrite_id: str) -> dict:
        """Return the metadata of a published rewrite."""
        return json.loads(
            storage.read_text(self.spark, f"{self.path}/{rewrite_id}{_PUBLISHED}")
        )

    def has_served(self, purpose: str) -> bool:
        """Return whether any published rewrite has the given ``purpose`` in its metadata."""
        return any(
            self.notes(rewrite_id).get("purpose") == purpose
            for rewrite_id in self.ids()
        )

    def _ids(self, state_suffix: str) -> list[str]:
        names = storage.child_names(self.spark, self.path)
        return [
            name.removesuffix(state_suffix)
            for name in names
            if name.endswith(state_suffix)
        ]
