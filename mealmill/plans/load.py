"""Load curated orders into the warehouse table while enforcing key uniqueness.

There are three ways to handle an id that already exists in the table: reject its batch
(``load_batches``), skip the row (``append_new_orders``) or replace the existing row
(``upsert_orders``). Each writes its rows with a single ``loaded_at`` and verifies the row count.

Cost scales with the incoming data: a load reads the key index, the date partitions that the index
says may contain its ids, and the partitions that it writes to.
"""

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmill.analytics.warehouse import load_profile
from mealmill.errors import LoadVerificationError
from mealmill.functions.times import time_literal
from mealmill.notices import log_findings
from mealmill.operators.dedup import keep_last
from mealmill.operators.keys import find_conflicting_batches, find_new_orders
from mealmill.operators.ranking import with_running_total
from mealmill.operators.skew import Lookup
from mealmill.operators.tallies import filter_not_null
from mealmill.plans.results import (
    LOADED,
    REJECTED,
    LoadResult,
    StageResult,
    UpsertResult,
)
from mealmill.session import run_concurrently
from mealmill.sources import storage
from mealmill.sources.lake import Lake
from mealmill.sources.order_table import OrderTable, Totals
from mealmill.sources.scratch import (
    materialise_in_parent_scope,
    materialise,
    scratch_scope,
)
from mealmill.sources.tables import sort_dates
from mealmill.sources.zones import Batches

Clock = Callable[[], datetime]

_CLOSED_MARKER = ".closed"

log = logging.getLogger(__name__)


class _Load:
    """A single table load: tracks pre-load totals and the load timestamp, and verifies counts."""

    def __init__(self, table: OrderTable, clock: Clock):
        table.prepare()
        self.table = table
        self._attempts = f"{table.path}/_attempts"
        self._undo_open_attempts()
        self.before = table.totals()
        # Timestamps strictly increase, even if the clock does not, so each identifies one load.
        min_loaded_at = self.before.last_stamp + timedelta(seconds=1)
        self.stamp = max(clock(), min_loaded_at).replace(microsecond=0)

    def stamped(self, curated: DataFrame) -> DataFrame:
        columns = {
            "is_weekend": F.col("is_weekend").cast("int"),
            "loaded_at": time_literal(self.stamp),
        }
        return curated.withColumns(columns).select(*self.table.schema.names)

    def append(
        self, curated: DataFrame, counts_by_date: dict[date | None, int]
    ) -> list[date | None]:
        if counts_by_date:
            self.table.append(self.stamped(curated))
            is_new = F.col("loaded_at") == time_literal(self.stamp)
            written = Totals.of(self.table.as_seen(counts_by_date).filter(is_new))
            self.verify(
                sum(counts_by_date.values()), written.rows, written.rows_without_id
            )
        return sort_dates(counts_by_date)

    def verify(self, expected: int, added: int, added_without_id: int = 0) -> None:
        total_rows = self.before.rows + added
        if added != expected:
            raise LoadVerificationError(
                f"{self.table.path} holds {total_rows} rows after a load, not {total_rows - added + expected}"
            )
        null_id_count = self.before.rows_without_id + added_without_id
        self.table.note_totals(Totals(total_rows, null_id_count, self.stamp))
        log.info(
            "%d rows were added to %s, which now holds %d",
            added,
            self.table.path,
            total_rows,
        )

    @contextmanager
    def all_or_nothing(self) -> Iterator[None]:
        """Record the attempt so that the next load rolls it back if the block does not complete."""
        attempt_path = f"{self._attempts}/{uuid.uuid4().hex}"
        storage.create_text_file_atomically(
            self.table.spark, attempt_path, self.stamp.isoformat()
        )
        yield
        storage.move(self.table.spark, attempt_path, attempt_path + _CLOSED_MARKER)

    def _undo_open_attempts(self) -> None:
        spark = self.table.spark
        names = storage.child_names(spark, self._attempts)
        for attempt_path in [
            f"{self._attempts}/{name}" for name in names if "." not in name
        ]:
            loaded_at = datetime.fromisoformat(storage.read_text(spark, attempt_path))
            remove_load(self.table, loaded_at)
            storage.move(spark, attempt_path, attempt_path + _CLOSED_MARKER)
            log.warning("the unfinished load of %s was undone", loaded_at)


def load_batches(
    lake: Lake, batches: Batches = None, clock: Clock = datetime.now
) -> LoadResult:
    """Append curated batches (all by default), oldest first, rejecting any with key conflicts.

    A rejected batch is not written, so its ids do not block later batches. All batches share one
    key check and one write. An interrupted load is rolled back by the next one, so that retried
    batches do not conflict with their own rows.
    """
    lake.tokens.require_settled()
    table, batch_sizes = lake.orders, lake.curated.sizes(batches)
    load = _Load(table, clock)
    with scratch_scope(lake.spark), load.all_or_nothing():
        curated = lake.curated.read(batches)
        batch_sizes, conflicts = run_concurrently(
            lake.spark,
            lambda: materialise(batch_sizes),
            lambda: find_conflicting_batches(curated, table.near(curated)),
        )
        accepted = lake.curated.read(
            batch_sizes.join(conflicts, "batch_id", "left_anti")
        )
        result, dates = run_concurrently(
            lake.spark,
            lambda: StageResult(
                materialise_in_parent_scope(
                    _build_load_report(batch_sizes, conflicts, load.before.rows)
                )
            ),
            lambda: load.append(accepted, _count_rows_by_date(accepted)),
        )
    log_findings(
        result.stopped.select("batch_id", "conflicting_rows"),
        lambda row: log.error(
            "batch %s is rejected; rows that break the key: %d", *row
        ),
    )
    profile = load_profile(table.read()).first()
    log.info("the table after the load: %s", profile.asDict())
    return LoadResult(result.batches, load.stamp, dates, profile)


def _build_load_report(
    batch_sizes: DataFrame, conflicts: DataFrame, initial_row_count: int
) -> DataFrame:
    conflict_count = F.zeroifnull("conflicting_rows")
    inserted_count = F.when(conflict_count == 0, F.col("batch_rows")).otherwise(0)
    batch_stats = batch_sizes.join(conflicts, "batch_id", "left").withColumn(
        "rows_inserted", inserted_count
    )
    rows_after = F.col("so_far") + initial_row_count
    return with_running_total(
        batch_stats, "batch_id", "rows_inserted", "so_far"
    ).select(
        "batch_id",
        F.when(conflict_count == 0, LOADED).otherwise(REJECTED).alias("outcome"),
        "batch_rows",
        conflict_count.alias("conflicting_rows"),
        (rows_after - F.col("rows_inserted")).alias("rows_before"),
        "rows_inserted",
        rows_after.alias("rows_after"),
    )


def append_new_orders(
    table: OrderTable,
    curated: DataFrame,
    clock: Clock = datetime.now,
    before_write: Callable[[DataFrame], None] | None = None,
) -> LoadResult:
    """Append orders with new ids, each from its oldest batch; null counts as a single id.

    The load is idempotent: a replay adds nothing, and a retry completes a partial write.
    ``before_write`` is called with the per-batch metrics before the new rows are written.
    """
    load = _Load(table, clock)
    with scratch_scope(table.spark):
        new_orders = find_new_orders(
            curated, table.near(curated), load.before.rows_without_id > 0
        )
        metric_columns = "batch_rows", "inserted", "skipped"
        batch_stats = new_orders.batches.select(
            "batch_id", F.lit(LOADED).alias("outcome"), *metric_columns
        )
        counts_by_date = _count_rows_by_date(new_orders.dates, copies="inserted")
        if before_write:
            before_write(batch_stats)
        dates = load.append(new_orders.orders, counts_by_date)
    return LoadResult(batch_stats, load.stamp, dates)


def upsert_orders(
    table: OrderTable, curated: DataFrame, clock: Clock = datetime.now
) -> UpsertResult:
    """Upsert the latest version of each order by ``order_id``.

    Only date partitions that gain or lose rows are rewritten. Rows with a null id are ignored.
    """
    load = _Load(table, clock)
    with scratch_scope(table.spark):
        latest = materialise(
            keep_last(filter_not_null(curated, "order_id"), ["order_id"], ["batch_id"])
        )
        candidates = table.near(latest).select("order_id", "order_date")
        matched = Lookup(candidates.join(latest, "order_id", "left_semi"), ["order_id"])
        matched_counts = _count_rows_by_date(matched.rows)
        incoming_counts = _count_rows_by_date(latest)
        replaced_count = sum(matched_counts.values())
        inserted_count = sum(incoming_counts.values()) - replaced_count
        if dates := sort_dates(matched_counts | incoming_counts):
            existing = table.read(dates)
            existing_count, _ = run_concurrently(
                table.spark, existing.count, lambda: table.index.add(latest)
            )
            unchanged = matched.attach(existing, "left_anti")
            # A broadcast join preserves the clustering of the existing rows.
            unchanged = unchanged if matched.is_small else table.clustered(unchanged)
            table.rewrite(
                unchanged.unionByName(table.clustered(load.stamped(latest))), dates
            )
            load.verify(inserted_count, table.as_seen(dates).count() - existing_count)
    log.info("%d orders were inserted and %d replaced", inserted_count, replaced_count)
    return UpsertResult(inserted_count, replaced_count, dates, load.stamp)


def remove_load(table: OrderTable, loaded_at: datetime) -> dict[date | None, int]:
    """Delete the rows written by one load and return the deleted row counts by date.

    The deleted ids can be loaded again. Rows that an upsert replaced are not restored.
    """
    table.prepare()
    is_from_load = F.col("loaded_at") == time_literal(loaded_at)
    removed_counts = _count_rows_by_date(table.read().filter(is_from_load))
    if dates := sort_dates(removed_counts):
        table.rewrite(table.read(dates).filter(~is_from_load), dates)
    return removed_counts


def _count_rows_by_date(
    orders: DataFrame, copies: str | None = None
) -> dict[date | None, int]:
    """Count rows by date, or sum the pre-aggregated count column named by ``copies``."""
    count_expr = F.sum(copies) if copies else F.count("*")
    return dict(orders.groupBy("order_date").agg(count_expr).collect())
