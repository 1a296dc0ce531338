"""Transform landed batches and write them to the curated zone."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from mealmill.functions.times import STANDARD_FORMATS
from mealmill.notices import log_findings
from mealmill.operators.curation import curate
from mealmill.plans.results import CURATED, FAILED, StageResult, has_failure_outcome
from mealmill.sources.lake import Lake
from mealmill.sources.scratch import materialise_in_parent_scope, scratch_scope
from mealmill.sources.zones import Batches

log = logging.getLogger(__name__)


def transform_batches(
    lake: Lake,
    batches: Batches = None,
    strict_times: bool = True,
    time_formats: Sequence[str] = STANDARD_FORMATS,
    counted_in: str | None = None,
) -> StageResult:
    """Curate landed batches (all by default), overwriting their output from earlier runs.

    Batches are processed in one pass but fail independently: a failed batch is reported and
    removed from the curated zone, while the others continue. ``counted_in`` names a column of
    ``batches`` that holds their landed row counts, which avoids a recount.
    """
    token_key = lake.tokens.checked_key()
    with scratch_scope(lake.spark):
        batch_sizes = lake.landing.sizes(batches, counted_in)
        curation = curate(
            lake.landing.read(batches), strict_times, time_formats, token_key
        )
        result = StageResult(
            materialise_in_parent_scope(_report(batch_sizes, curation.batches))
        )
        lake.curated.store(
            curation.orders,
            result.batches.withColumn("is_present", ~has_failure_outcome()),
        )
    log_findings(result.stopped, _log_failure)
    return result


def _report(batch_sizes: DataFrame, batch_stats: DataFrame) -> DataFrame:
    remaining_count = F.zeroifnull("remaining_rows")
    return batch_sizes.join(batch_stats, "batch_id", "left").select(
        "batch_id",
        F.when(F.col("failed"), FAILED).otherwise(CURATED).alias("outcome"),
        F.col("batch_rows").alias("input_rows"),
        (F.col("batch_rows") - remaining_count).alias("duplicates_removed"),
        remaining_count.alias("remaining_rows"),
        F.zeroifnull("unreadable_times").alias("unreadable_times"),
    )


def _log_failure(batch: Row) -> None:
    log.error(
        "batch %s failed; unreadable times: %d", batch.batch_id, batch.unreadable_times
    )
