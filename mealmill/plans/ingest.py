"""Ingestion: land valid orders, quarantine the rest and alert on high rejection rates."""

import logging
import math
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from mealmill.notices import alerts, log_findings
from mealmill.operators import validation
from mealmill.operators.skew import Lookup
from mealmill.operators.validation import REJECTION_THRESHOLD_PCT
from mealmill.plans.results import LANDED, REFUSED, StageResult, has_failure_outcome
from mealmill.schemas import ORDER_FIELDS, ROUTED_ORDERS
from mealmill.sources.csv_lines import missing_columns, parse_files
from mealmill.sources.inbox import Inbox, pin_file_splits
from mealmill.sources.lake import Lake
from mealmill.sources.scratch import materialise_in_parent_scope, scratch_scope
from mealmill.sources.zones import pack_extra_fields

_COUNT_COLUMNS = ("total_records", "clean_records", "quarantined_records")

# Input is already clustered by batch, so batches above this size are written without a shuffle.
_SMALL_BATCH_ROWS = 100_000

log = logging.getLogger(__name__)


def ingest_files(
    lake: Lake,
    inbox: Inbox,
    batch_ids: Collection[str] | None = None,
    limit_pct: float = REJECTION_THRESHOLD_PCT,
) -> StageResult:
    """Ingest the given CSV batches from the inbox, or all by default. Reruns are idempotent.

    If any file lacks required columns, its whole batch is rejected and data from earlier deliveries
    of that batch is removed from the zones; other batches continue. Quarantined records keep their
    raw line in ``original_text``. The returned counts reflect the zones' contents after the write.
    """
    with scratch_scope(lake.spark), pin_file_splits(lake.spark):
        delivery = inbox.read(batch_ids)
        parsed = parse_files(delivery.lines, delivery.first_lines)
        batches = Lookup(
            _validate_headers(delivery.files, parsed.headers), ["batch_id"]
        )
        rejected = batches.with_rows(batches.rows.filter(has_failure_outcome()))

        routed = validation.route_orders(rejected.attach(parsed.records, "left_anti"))
        original_text = F.when(~validation.is_clean(), F.col("line_text"))
        lake.curated.withdraw(rejected.rows)
        lake.received.store(
            routed.withColumn("original_text", original_text),
            batches.rows.withColumn("is_present", ~has_failure_outcome()),
        )
        quality = _compute_ingest_quality(lake.received.read(batches.rows), limit_pct)
        report = batches.rows.join(quality, "batch_id", "left")
        report = materialise_in_parent_scope(
            report.fillna(0, [*_COUNT_COLUMNS, "infinite_prices"]).fillna(
                False, ["alert"]
            )
        )
    return _log_and_build_result(report)


def ingest_orders(
    lake: Lake,
    orders: DataFrame,
    limit_pct: float = REJECTION_THRESHOLD_PCT,
    before_write: Callable[[DataFrame], None] | None = None,
    **extra_aggs: Column,
) -> StageResult:
    """Ingest typed orders that already have ``batch_id`` and ``arrival_seq`` columns.

    Existing data for those batches is overwritten in the zones. A parser may supply ``malformed``
    and ``original_text``; any other extra columns are preserved in ``extra_fields``.

    ``extra_aggs`` are aggregates to add to the per-batch metrics. ``before_write`` is called with
    those metrics before the zones are modified.
    """
    validation.require_columns(orders, ["batch_id", "arrival_seq", *ORDER_FIELDS])
    known_cols = {*ROUTED_ORDERS.names, validation.MALFORMED} - {
        "reasons",
        "extra_fields",
    }
    original_text = (
        F.col("original_text") if "original_text" in orders.columns else F.lit(None)
    )
    routed = validation.route_orders(
        orders.withColumn(
            "extra_fields", pack_extra_fields(orders.drop(*known_cols).columns)
        )
    ).withColumn("original_text", original_text.cast("string"))

    with scratch_scope(lake.spark):
        quality = _compute_ingest_quality(routed, limit_pct, **extra_aggs)
        outcome_cols = F.lit(LANDED).alias("outcome"), F.lit("").alias(
            "missing_columns"
        )
        report = materialise_in_parent_scope(
            quality.select("batch_id", *outcome_cols, *quality.columns[1:])
        )
        if before_write:
            before_write(report)
        lake.received.store(
            _repartition_small_batches(routed, report),
            report.withColumn("is_present", F.lit(True)),
        )
    return _log_and_build_result(report)


def _validate_headers(files: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each batch's outcome and the required columns missing from any of its files."""
    missing = F.flatten(F.collect_set(missing_columns(F.coalesce("names", F.array()))))
    ordered_missing = F.array_join(
        F.array_intersect(F.lit(list(ORDER_FIELDS)), missing), ","
    )
    outcome = F.when(F.col("missing_columns") == "", LANDED).otherwise(REFUSED)
    return (
        files.join(headers, "file_id", "left")
        .groupBy("batch_id")
        .agg(ordered_missing.alias("missing_columns"))
        .select("batch_id", outcome.alias("outcome"), "missing_columns")
    )


def _compute_ingest_quality(
    routed: DataFrame, limit_pct: float, **extra_aggs: Column
) -> DataFrame:
    """Compute per-batch quality metrics, including a count of infinite prices.

    No rule rejects a price such as 1e999, but it would make revenue totals infinite.
    """
    n_infinite = F.count_if(validation.is_clean() & (F.col("price") == math.inf))
    return validation.compute_batch_quality(
        routed, limit_pct, infinite_prices=n_infinite, **extra_aggs
    )


def _repartition_small_batches(routed: DataFrame, report: DataFrame) -> DataFrame:
    """Shuffle each small batch into a single partition to avoid writing many small files."""
    large_batches = report.filter(F.col("total_records") > _SMALL_BATCH_ROWS).select(
        "batch_id"
    )
    if large_batches.isEmpty():
        return routed.hint("rebalance", "batch_id")
    large_batches = Lookup(large_batches, ["batch_id"])
    small_batch_orders = large_batches.attach(routed, "left_anti").hint(
        "rebalance", "batch_id"
    )
    return large_batches.attach(routed, "left_semi").unionByName(small_batch_orders)


def _log_and_build_result(report: DataFrame) -> StageResult:
    def log_batch_issues(batch: Row) -> None:
        if batch.missing_columns:
            log.error(
                "batch %s is refused; missing columns: %s",
                batch[0],
                batch.missing_columns,
            )
        if batch.alert:
            validation.log_quality_alert(batch)
        if batch.infinite_prices:
            alerts.warning(
                "batch_id %s: %d prices are infinite", batch[0], batch.infinite_prices
            )

    log_findings(
        report.filter(
            has_failure_outcome() | F.col("alert") | (F.col("infinite_prices") > 0)
        ),
        log_batch_issues,
    )
    return StageResult(report)
