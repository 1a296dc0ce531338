"""Skew-resistant joins, for when one key accounts for a large share of the rows.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
The common case here, joining a DataFrame to an aggregate of itself, does not qualify.
"""

import copy
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmill.session import shuffle_partitions
from mealmill.sources import storage
from mealmill.sources.scratch import materialise, scratch_path

BROADCAST_BYTES = 10 * 1024 * 1024
KEY_BUCKETS = 1 << 16
SMALLEST_LANE_ROWS = 50_000
_SALTS_PER_TASK = 4


def key_bucket(keys: Sequence[str]) -> Column:
    """Hash the key columns into one of ``KEY_BUCKETS`` buckets."""
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS)).cast("int")


def count_rows_by_bucket(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Count the rows per key bucket. This detects hot keys without shuffling the rare ones."""
    counts = df.groupBy(key_bucket(keys).alias("bucket")).count().toArrow().to_pydict()
    return dict(zip(counts["bucket"], counts["count"]))


@dataclass(frozen=True)
class HotKeys:
    """The key buckets that are too large for one task; ``lanes`` maps each to its salt count."""

    keys: Sequence[str]
    lanes: dict[int, int]
    row_count: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys in a single pass over the key columns."""
        bucket_sizes = count_rows_by_bucket(df, keys)
        row_count = sum(bucket_sizes.values())
        total_salts = min(
            _SALTS_PER_TASK * shuffle_partitions(df.sparkSession), KEY_BUCKETS // 4
        )
        rows_per_salt = max(row_count / total_salts, SMALLEST_LANE_ROWS)
        salt_counts = {
            bucket: math.ceil(size / rows_per_salt)
            for bucket, size in bucket_sizes.items()
        }
        return cls(
            keys,
            {bucket: count for bucket, count in salt_counts.items() if count > 1},
            row_count,
        )

    def is_hot(self) -> Column:
        """Return whether a row's key falls into a salted bucket."""
        return key_bucket(self.keys).isin(list(self.lanes))

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to a lookup table with few rows per key, replicating those for each salt."""
        if not self.lanes:
            return df.join(lookup, list(self.keys), how)
        all_salts = F.explode(F.sequence(F.lit(0), self._lane_count() - 1))
        replicated = lookup.withColumn(self._lane, all_salts)
        return (
            self._with_lane(df)
            .join(replicated, [*self.keys, self._lane], how)
            .drop(self._lane)
        )

    def lay_out(self, df: DataFrame, n_partitions: int) -> DataFrame:
        """Partition and sort ``df`` as ``join`` requires, for caching across repeated joins."""
        keys = [*self.keys, self._lane] if self.lanes else self.keys
        return (
            self._with_lane(df)
            .repartition(n_partitions, *keys)
            .sortWithinPartitions(*keys)
        )

    @property
    def _lane(self) -> str:
        return "_".join(["_lane", *self.keys])

    def _with_lane(self, df: DataFrame) -> DataFrame:
        """Add a salt column derived from each row's partition id.

        This also spreads out identical rows and, unlike a random salt, stays the same when a
        failed task is retried.
        """
        if not self.lanes or self._lane in df.columns:
            return df
        return df.withColumn(self._lane, F.spark_partition_id() % self._lane_count())

    def _lane_count(self) -> Column:
        salt_counts = F.map_from_arrays(
            F.lit(list(self.lanes)), F.lit(list(self.lanes.values()))
        )
        return F.when(self.is_hot(), salt_counts[key_bucket(self.keys)]).otherwise(1)


class Lookup:
    """A lookup table with few rows per key, materialised so its size is known before joining."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        path = scratch_path(df.sparkSession)
        self.keys = list(keys)
        self.rows = materialise(df, path)
        self.is_small = storage.size_in_bytes(df.sparkSession, path) <= BROADCAST_BYTES

    def with_rows(self, df: DataFrame, keys: Sequence[str] | None = None) -> "Lookup":
        """Derive a lookup that reuses this one's size check; ``df`` must be no larger."""
        derived = copy.copy(self)
        derived.rows, derived.keys = df, list(keys or self.keys)
        return derived

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the table to ``df``: broadcast if small, otherwise shuffled with hot keys salted."""
        if self.is_small:
            return df.join(F.broadcast(self.rows), self.keys, how)
        return HotKeys.of(df, self.keys).join(df, self.rows, how)
