"""Recovery jobs: reprocess failed runs, replay quarantined orders and roll back bad loads."""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmill.functions.text import lower_case
from mealmill.operators import validation
from mealmill.operators.dedup import keep_first
from mealmill.operators.keys import ID_KEY, id_key
from mealmill.plans.load import append_new_orders, remove_load
from mealmill.plans.results import LoadResult, StageResult
from mealmill.plans.summary import DailySummary
from mealmill.plans.transform import transform_batches
from mealmill.session import create_small_df
from mealmill.sources.lake import Lake
from mealmill.sources.scratch import materialise
from mealmill.sources.zones import Batches

RECOVERED = "recovered"
SUPERSEDED = "superseded"
STILL_INVALID = "still_invalid"


class ReprocessResult(NamedTuple):
    """Transform and load results of a reprocessing run."""

    transformed: StageResult
    loaded: LoadResult


def reprocess_landing(lake: Lake, batches: Batches = None) -> ReprocessResult:
    """Transform landed batches (all by default) again and append orders missing from the table.

    Whole batches are transformed before any row is skipped, so the orders get the same values
    regardless of where an earlier attempt stopped.
    """
    transform_result = transform_batches(lake, batches)
    load_result = append_new_orders(
        lake.orders, lake.curated.read(transform_result.passed)
    )
    return ReprocessResult(transform_result, load_result)


def rollback_load(lake: Lake, loaded_at: datetime) -> dict[date | None, int]:
    """Roll back a load, refresh the daily summary if present, and return deleted counts by date."""
    removed_counts = remove_load(lake.orders, loaded_at)
    summary = DailySummary(lake)
    if summary.table.dates():
        summary.refresh()
    return removed_counts


def replay_quarantine(
    lake: Lake, batch_id: str, feed_wide_seq: bool = False
) -> DataFrame:
    """Normalise the status of quarantined orders and land those now valid as a new batch.

    An order is recovered once, and only if it never landed; other repaired rows are superseded.
    The quarantine keeps all its rows and rejection reasons as an audit trail. Returns those rows
    with the normalised status and their ``disposition``.

    Deduplication keeps the earliest repaired row. Line numbers restart in each file, so rows are
    ordered by batch first, unless ``feed_wide_seq`` says that ``arrival_seq`` spans all batches.
    """
    if batch_id in lake.landing.partitions():
        raise FileExistsError(f"the landing zone already has a batch {batch_id}")
    arrival_keys = (
        ["arrival_seq", "batch_id"] if feed_wide_seq else ["batch_id", "arrival_seq"]
    )
    revalidated = validation.route_orders(
        lake.quarantine.read().withColumn(
            "order_status", lower_case(F.col("order_status"))
        )
    )
    repaired = revalidated.filter(validation.is_clean())

    deduplicated = keep_first(
        repaired.select(id_key(), *arrival_keys), [ID_KEY], arrival_keys
    )
    landed_ids = lake.landing.read().select(id_key()).distinct()
    to_recover = materialise(
        deduplicated.join(landed_ids, ID_KEY, "left_anti").select(arrival_keys)
    )

    if not to_recover.isEmpty():
        recovered = repaired.join(to_recover, arrival_keys, "left_semi")
        landing_columns = {
            "batch_id": F.lit(batch_id),
            "original_text": F.lit(None).cast("string"),
        }
        batch = create_small_df(
            lake.spark, [(batch_id, True)], "batch_id string, is_present boolean"
        )
        lake.received.store(recovered.withColumns(landing_columns), batch)

    default_disposition = F.when(validation.is_clean(), SUPERSEDED).otherwise(
        STILL_INVALID
    )
    return (
        revalidated.join(
            to_recover.withColumn("disposition", F.lit(RECOVERED)), arrival_keys, "left"
        )
        .withColumn("disposition", F.coalesce("disposition", default_disposition))
        .drop("zone")
    )
