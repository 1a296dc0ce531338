"""Capped logging of per-batch findings, since a run can have any number of batches."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

MOST_NOTICES = 100

alerts = logging.getLogger("mealmill.alerts")


def log_findings(
    findings: DataFrame, log_fn: Callable[[Row], None], sort_col: str = "batch_id"
) -> None:
    """Log the latest ``MOST_NOTICES`` findings and how many more are in the job's stored result."""
    latest = findings.orderBy(F.desc(sort_col)).take(MOST_NOTICES + 1)
    if len(latest) > MOST_NOTICES:
        omitted_count = findings.count() - MOST_NOTICES
        alerts.warning(
            "%d older findings are in the result but are not logged", omitted_count
        )
    for finding in reversed(latest[:MOST_NOTICES]):
        log_fn(finding)
