"""Nightly pipeline: run new batches through all stages and resume interrupted runs.

After a failure, the scheduler only needs to restart the run. The journal tracks which stage is
pending for each batch, and every stage is safe to rerun.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmill.errors import MissingBatchError, StageOrderError
from mealmill.functions.times import STANDARD_FORMATS
from mealmill.operators.skew import Lookup
from mealmill.plans.ingest import ingest_files, ingest_orders
from mealmill.plans.load import append_new_orders
from mealmill.plans.report import Edition, publish_lake_reports
from mealmill.plans.results import (
    FAILED,
    LOADED,
    LoadResult,
    StageResult,
    has_failure_outcome,
)
from mealmill.plans.transform import transform_batches
from mealmill.sources.inbox import Inbox
from mealmill.sources.journal import Journal
from mealmill.sources.lake import Lake
from mealmill.sources.scratch import materialise

INGEST, TRANSFORM, LOAD, REPORT = STAGES = ("ingest", "transform", "load", "report")
STARTED, FINISHED, PENDING = "started", "finished", "pending"

# A batch's most recent stage, that stage's state, and the row count after each stage so far.
_JOURNAL_ENTRY_SCHEMA = """
    delivery long, stage string, state string, received long, landed long, kept long, inserted long
"""


class Feed(Protocol):
    """A source of raw orders that exposes only complete batches."""

    def batches(self) -> DataFrame:
        """Return each ``batch_id`` and its ``delivery`` number; a change triggers reingestion."""

    def ingest(self, lake: Lake, batches: DataFrame) -> StageResult:
        """Ingest the given batches into the landing zone."""


class OrderFeed(NamedTuple):
    """A feed of typed raw orders with ``batch_id`` and ``arrival_seq`` columns."""

    orders: DataFrame

    def batches(self) -> DataFrame:
        return self.orders.select("batch_id", F.lit(1).alias("delivery")).distinct()

    def ingest(self, lake: Lake, batches: DataFrame) -> StageResult:
        return ingest_orders(
            lake, Lookup(batches, ["batch_id"]).attach(self.orders, "left_semi")
        )


class FileFeed(NamedTuple):
    """A feed backed by an inbox of CSV files."""

    inbox: Inbox

    def batches(self) -> DataFrame:
        return (
            self.inbox.files().select("batch_id", F.lit(1).alias("delivery")).distinct()
        )

    def ingest(self, lake: Lake, batches: DataFrame) -> StageResult:
        # Collect the batch ids to the driver because Spark's reader needs the pending file names.
        return ingest_files(lake, self.inbox, batches.toArrow()["batch_id"].to_pylist())


class _StageRun(NamedTuple):
    """A stage's result and the journal entries it wrote."""

    result: StageResult | Edition
    entries: DataFrame


@dataclass
class NightlyRun:
    """Run the pipeline on a feed; see ``transform_batches`` for the timestamp parsing options.

    Each stage processes all its pending batches in one pass. This is equivalent to processing them
    sequentially, oldest first, since each id is loaded from its oldest batch either way.
    ``release`` and ``accounts`` do not require a feed.
    """

    lake: Lake
    feed: Feed | None = None
    strict_times: bool = True
    time_formats: Sequence[str] = STANDARD_FORMATS
    journal: Journal = field(init=False)

    def __post_init__(self):
        self.journal = Journal(
            self.lake.spark, self.lake.path("journal"), _JOURNAL_ENTRY_SCHEMA
        )

    def run(self, through: str = REPORT) -> dict[str, StageResult | Edition]:
        """Run pending stages up to and including ``through`` and return the results by stage.

        Progress is read from the journal once; each stage then passes on its finished batches.
        """
        progress = materialise(
            self._progress().withColumn("next_stage", self._next_stage())
        )
        pending_stages = {
            stage for stage, in progress.select("next_stage").distinct().collect()
        }
        results, pending = {}, progress.limit(0)
        for stage in STAGES[: STAGES.index(through) + 1]:
            if stage in pending_stages:
                backlog = progress.filter(F.col("next_stage") == stage)
                pending = pending.unionByName(backlog, allowMissingColumns=True)
            elif pending.isEmpty():
                continue
            results[stage], entries = self._run(stage, pending)
            pending = entries.filter(F.col("state") == FINISHED)
        return results

    def run_stage(self, stage: str, batch_id: str | None = None) -> None:
        """Run or retry a stage for a batch (latest by default); later stages become pending."""
        batches = self._progress()
        selected = (
            batches.filter(F.col("batch_id") == batch_id) if batch_id else batches
        )
        selected = materialise(selected.orderBy(F.desc("batch_id")).limit(1))
        if (batch := selected.first()) is None:
            raise MissingBatchError(f"the feed has no batch {batch_id or 'at all'}")
        finished_stage_count = (
            STAGES.index(batch.stage) + (batch.state == FINISHED) if batch.stage else 0
        )
        if finished_stage_count < STAGES.index(stage):
            raise StageOrderError(
                f"batch {batch.batch_id} has not got as far as {stage}"
            )
        self._run(stage, selected)

    def release(self, time_formats: Sequence[str] = STANDARD_FORMATS) -> LoadResult:
        """Reprocess and load the batches that failed timestamp parsing, using ``time_formats``.

        Timestamps that match no format are treated as null. Batches are read from the landing zone.
        """
        lenient_run = replace(self, strict_times=False, time_formats=time_formats)
        lenient_run._transform(
            materialise(
                self.journal.latest().filter(_has_stage_state(TRANSFORM, FAILED))
            )
        )
        return self._load(
            materialise(self.journal.latest().filter(self._due_for(LOAD)))
        ).result

    def accounts(self) -> StageResult:
        """Reconcile row counts for every ingested batch; the five counts sum to ``received``.

        ``held_back`` counts the rows of a batch that failed or has not been loaded yet. A failed
        batch must be released manually, or repaired and retried.
        """
        received, landed, kept, inserted = map(
            F.col, ["received", "landed", "kept", "inserted"]
        )
        is_loaded = _has_stage_state(LOAD, FINISHED) | _has_stage_state(
            REPORT, FINISHED
        )
        has_failed = F.col("state") == FAILED
        outcome = F.when(is_loaded, LOADED).when(has_failed, FAILED).otherwise(PENDING)
        attempted, written = (
            F.when(is_loaded, count).otherwise(0) for count in (kept, inserted)
        )
        return StageResult(
            self.journal.latest().select(
                "batch_id",
                outcome.alias("outcome"),
                received,
                (received - landed).alias("quarantined"),
                (landed - kept).alias("duplicates"),
                (kept - attempted).alias("held_back"),
                (attempted - written).alias("skipped"),
                written.alias("inserted"),
            )
        )

    def _progress(self) -> DataFrame:
        """Return each batch's journal entry, if any, with the feed's delivery as ``on_offer``."""
        feed_batches = self.feed.batches().withColumnRenamed("delivery", "on_offer")
        return feed_batches.join(self.journal.latest(), "batch_id", "full")

    def _next_stage(self) -> Column:
        """Return a batch's earliest pending stage, so that a redelivery restarts from ingest."""
        return F.coalesce(*[F.when(self._due_for(stage), stage) for stage in STAGES])

    @staticmethod
    def _due_for(stage: str) -> Column:
        if stage == INGEST:
            return F.col("on_offer") != F.coalesce("delivery", F.lit(-1))
        previous_stage = STAGES[STAGES.index(stage) - 1]
        return _has_stage_state(previous_stage, FINISHED) | _has_stage_state(
            stage, STARTED
        )

    def _run(self, stage: str, pending: DataFrame) -> _StageRun:
        handlers = dict(
            zip(STAGES, [self._ingest, self._transform, self._load, self._report])
        )
        return handlers[stage](pending)

    def _ingest(self, pending: DataFrame) -> _StageRun:
        result = self.feed.ingest(self.lake, pending.select("batch_id"))
        entries = self._record(
            pending.join(result.batches, "batch_id"),
            INGEST,
            _state_from_outcome(),
            delivery=F.col("on_offer"),
            received=F.col("total_records"),
            landed=F.col("clean_records"),
            kept=F.col("clean_records"),
        )
        return _StageRun(result, entries)

    def _transform(self, pending: DataFrame) -> _StageRun:
        result = transform_batches(
            self.lake,
            pending,
            self.strict_times,
            self.time_formats,
            counted_in="landed",
        )
        batch_stats = pending.join(result.batches, "batch_id")
        entries = self._record(
            batch_stats, TRANSFORM, _state_from_outcome(), kept=F.col("remaining_rows")
        )
        return _StageRun(result, entries)

    def _load(self, pending: DataFrame) -> _StageRun:
        started_entries = None

        # Record the counts before the write. A retry keeps the original counts, because it would
        # otherwise count the rows written by the interrupted attempt as existing orders.
        def record_load_start(batch_stats: DataFrame) -> None:
            nonlocal started_entries
            entries = pending.join(
                batch_stats.withColumnRenamed("inserted", "new"), "batch_id", "left"
            )
            is_retry = _has_stage_state(LOAD, STARTED)
            inserted = F.when(is_retry, F.col("inserted")).otherwise(
                F.zeroifnull("new")
            )
            started_entries = self._record(
                entries, LOAD, F.lit(STARTED), inserted=inserted
            )

        self.lake.tokens.require_settled()
        curated = self.lake.curated.read(pending)
        result = append_new_orders(
            self.lake.orders, curated, before_write=record_load_start
        )
        return _StageRun(result, self._record(started_entries, LOAD, F.lit(FINISHED)))

    def _report(self, pending: DataFrame) -> _StageRun:
        reports = publish_lake_reports(self.lake)
        return _StageRun(reports, self._record(pending, REPORT, F.lit(FINISHED)))

    def _record(
        self, batches: DataFrame, stage: str, state: Column, **metrics: Column
    ) -> DataFrame:
        entries = batches.withColumns(
            {"stage": F.lit(stage), "state": state, **metrics}
        )
        return self.journal.record_and_read(entries)


def _has_stage_state(stage: str, state: str) -> Column:
    return (F.col("stage") == stage) & (F.col("state") == state)


def _state_from_outcome() -> Column:
    return F.when(has_failure_outcome(), FAILED).otherwise(FINISHED)
