"""Result types returned by the pipeline jobs."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Possible batch outcomes for each stage.
LANDED, REFUSED = "landed", "refused"
CURATED, FAILED = "curated", "failed"
LOADED, REJECTED = "loaded", "rejected"


@dataclass(frozen=True)
class StageResult:
    """A stage's result: one persisted row per batch with ``batch_id``, ``outcome`` and metrics."""

    batches: DataFrame

    @property
    def passed(self) -> DataFrame:
        """Result rows for successful batches, usable as the next stage's batch selection."""
        return self.batches.filter(~has_failure_outcome())

    @property
    def stopped(self) -> DataFrame:
        """Result rows for refused, failed or rejected batches."""
        return self.batches.filter(has_failure_outcome())


@dataclass(frozen=True)
class LoadResult(StageResult):
    """The result of a verified load, with its timestamp and the date partitions it wrote to.

    A strict load also reports the table's ``profile``; frequent loads skip that scan.
    """

    loaded_at: datetime
    dates: list[date | None]
    profile: Row | None = None


@dataclass(frozen=True)
class UpsertResult:
    """An upsert's inserted and replaced row counts, and the date partitions it rewrote."""

    inserted: int
    replaced: int
    dates: list[date | None]
    loaded_at: datetime


def has_failure_outcome() -> Column:
    """Return a predicate matching batches whose ``outcome`` is refused, failed or rejected."""
    return F.col("outcome").isin(REFUSED, FAILED, REJECTED)
