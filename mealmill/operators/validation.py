"""Validation rules that route each order to the landing zone or to quarantine."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from mealmill.errors import SchemaError
from mealmill.functions.amounts import rounded_percentage, without_nan
from mealmill.functions.text import join_matching_names
from mealmill.notices import alerts, log_findings
from mealmill.schemas import LANDING, ORDER_FIELDS, QUARANTINE, STATUSES

# Validation settings: the rating range, the required fields, and the percentage of quarantined
# records above which an alert is raised.
LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0
REQUIRED_FIELDS = ("customer_name", "phone", "address")
REJECTION_THRESHOLD_PCT = 30

MALFORMED = "malformed"


class ValidationResult(NamedTuple):
    """The valid orders, and the rejected ones with their ``reasons``."""

    clean: DataFrame
    quarantined: DataFrame


def require_columns(orders: DataFrame, required: Sequence[str] = ORDER_FIELDS) -> None:
    """Fail fast if required columns are missing, with a ``SchemaError`` that lists them all."""
    if missing := [name for name in required if name not in orders.columns]:
        raise SchemaError(f"missing columns: {', '.join(missing)}")


def rejection_rules() -> dict[str, Column]:
    """Return each rule's failure condition. A null result, e.g. for a missing price, passes."""
    status = F.col("order_status")
    return {
        "price": F.col("price") < 0,
        "order_status": status.isNull() | ~status.isin(*STATUSES),
        "rating": ~without_nan(F.col("rating")).between(LOWEST_RATING, HIGHEST_RATING),
        **{name: F.col(name).isNull() for name in REQUIRED_FIELDS},
    }


def route_orders(orders: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of failed rules, and the destination ``zone``.

    A record that the parser marked as ``malformed`` has that as its only reason.
    """
    require_columns(orders)
    rules = rejection_rules()
    reasons = join_matching_names(rules)
    is_invalid = reduce(or_, rules.values())
    if MALFORMED in orders.columns:
        reasons = F.when(F.col(MALFORMED), MALFORMED).otherwise(reasons)
        is_invalid |= F.col(MALFORMED)
    zone = F.when(is_invalid, QUARANTINE).otherwise(LANDING)
    return orders.withColumns({"reasons": reasons, "zone": zone})


def is_clean() -> Column:
    """Return whether a row is routed to the landing zone."""
    return F.col("zone") == LANDING


def split(orders: DataFrame) -> ValidationResult:
    """Split orders into disjoint valid and quarantined sets, preserving their original columns."""
    routed = route_orders(orders)
    return ValidationResult(
        routed.filter(is_clean()).drop("zone", "reasons"),
        routed.filter(~is_clean()).drop("zone"),
    )


def dirty_share(
    n_invalid: Column, n_total: Column, limit_pct: float
) -> dict[str, Column]:
    """Return the ``dirty_pct`` and ``alert`` columns; the alert uses the unrounded percentage."""
    return {
        "dirty_pct": rounded_percentage(n_invalid, n_total, decimals=1),
        "alert": n_invalid * 100 > n_total * limit_pct,
    }


def compute_batch_quality(
    routed: DataFrame, limit_pct: float = REJECTION_THRESHOLD_PCT, **extra_aggs: Column
) -> DataFrame:
    """Count valid and quarantined records per batch, flagging rejection rates above ``limit_pct``.

    ``extra_aggs`` are additional aggregates to include.
    """
    n_total = F.count("*")
    n_invalid = F.count_if(~is_clean())
    counts = {
        "total_records": n_total,
        "clean_records": n_total - n_invalid,
        "quarantined_records": n_invalid,
    }
    metrics = counts | dirty_share(n_invalid, n_total, limit_pct) | extra_aggs
    return routed.groupBy("batch_id").agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )


def log_quality_alerts(quality: DataFrame, key_col: str = "batch_id") -> None:
    """Warn on the ``mealmill.alerts`` logger about the flagged batches or hours, and go on."""
    log_findings(
        quality.filter("alert"), lambda row: log_quality_alert(row, key_col), key_col
    )


def log_quality_alert(row: Row, key_col: str = "batch_id") -> None:
    """Log a data quality warning for one batch or hour."""
    dirty_pct = row.dirty_pct
    alerts.warning(
        "%s %s: %.1f%% of the records are dirty", key_col, row[key_col], dirty_pct
    )
