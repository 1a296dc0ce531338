"""The whole way from CSV files to the reports, in one application."""

from collections.abc import Sequence
from typing import NamedTuple

from mealmill.functions.times import STANDARD_FORMATS
from mealmill.plans.ingest import ingest_files
from mealmill.plans.load import append_new_orders
from mealmill.plans.report import Edition, publish_lake_reports
from mealmill.plans.results import LoadResult, StageResult
from mealmill.plans.transform import transform_batches
from mealmill.sources.inbox import Inbox
from mealmill.sources.lake import Lake


class PipelineResult(NamedTuple):
    """What each stage of a run did."""

    ingested: StageResult
    transformed: StageResult
    loaded: LoadResult
    edition: Edition


def run_end_to_end(
    inbox: Inbox, lake: Lake, time_formats: Sequence[str] = STANDARD_FORMATS
) -> PipelineResult:
    """Ingest, transform and load the batches of the inbox, then report on the whole table.

    A batch that is refused or fails goes no further and holds up no other. Orders that are
    already loaded are skipped, so a second run over the same files changes nothing.
    """
    ingested = ingest_files(lake, inbox)
    transformed = transform_batches(lake, ingested.passed, time_formats=time_formats)
    loaded = append_new_orders(lake.orders, lake.curated.read(transformed.passed))
    return PipelineResult(ingested, transformed, loaded, publish_lake_reports(lake))
