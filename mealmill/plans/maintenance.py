"""Table maintenance jobs. Each rewrites only the affected date partitions and is safe to rerun."""

import logging
import math
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealmill.analytics.exposure import pii_leak_conditions
from mealmill.functions import privacy
from mealmill.operators.skew import Lookup
from mealmill.sources.scratch import scratch_scope
from mealmill.sources.tables import FILE_NUMBER, DatePartitionedTable, sort_dates

# About 128 MB of orders.
TARGET_ROWS_PER_FILE = 5_000_000

log = logging.getLogger(__name__)


class PartitionStats(NamedTuple):
    """File and row counts for one date partition."""

    files: int
    rows: int


def remask_leaks(
    table: DatePartitionedTable, token_key: str | None = None
) -> dict[date | None, int]:
    """Mask the PII flagged by the masking audit and return the repaired row counts by date.

    Phones are tokenised and addresses are replaced with ``UNKNOWN_CITY``. Names are masked,
    including the first word if it still leaks PII. ``loaded_at`` is preserved.
    """
    table.prepare()
    leak_conditions = pii_leak_conditions()
    leaking_rows = table.read().filter(reduce(or_, leak_conditions.values()))
    repaired_counts = dict(leaking_rows.groupBy("order_date").count().collect())

    masked_name = privacy.masked_name(F.col("customer_name"))
    safe_name = F.when(
        privacy.is_leaking_name(masked_name), privacy.NAME_MASK
    ).otherwise(masked_name)
    repairs = {
        "customer_name": F.when(leak_conditions["name_leaks"], safe_name),
        "phone": F.when(
            leak_conditions["phone_leaks"],
            privacy.phone_token(F.col("phone"), token_key),
        ),
        "city": F.when(leak_conditions["address_leaks"], privacy.UNKNOWN_CITY),
    }
    if dates := sort_dates(repaired_counts):
        columns = {
            name: repair.otherwise(F.col(name)) for name, repair in repairs.items()
        }
        table.rewrite(table.read(dates).withColumns(columns), dates)
    log.info(
        "%d rows on %d dates were masked again",
        sum(repaired_counts.values()),
        len(dates),
    )
    return repaired_counts


def get_partition_stats(
    table: DatePartitionedTable,
) -> dict[date | None, PartitionStats]:
    """Return file and row counts for each non-empty date partition."""
    if not table.dates():
        return {}
    stats = (
        _count_rows_by_file(table.read())
        .groupBy("order_date")
        .agg(F.count("*"), F.sum("count"))
    )
    return {day: PartitionStats(files, rows) for day, files, rows in stats.collect()}


def compact(
    table: DatePartitionedTable, file_rows: int = TARGET_ROWS_PER_FILE
) -> list[date | None]:
    """Compact the small files produced by frequent loads and return the rewritten dates.

    A partition is rewritten if it has more files than needed at ``file_rows`` rows per file. Input
    files are never split, and each output file is sorted in the table's clustering order.
    """
    table.prepare()
    dates = sort_dates(
        day
        for day, stats in get_partition_stats(table).items()
        if stats.files > math.ceil(stats.rows / file_rows)
    )
    if dates:
        with scratch_scope(table.spark):
            existing = table.read(dates)
            running_total = F.sum("count").over(
                Window.partitionBy("order_date").orderBy("_file")
            )
            file_number = F.floor((running_total - F.col("count")) / file_rows).alias(
                FILE_NUMBER
            )
            file_lookup = Lookup(
                _count_rows_by_file(existing).select("_file", file_number), ["_file"]
            )
            table.rewrite(file_lookup.attach(_with_file_path(existing)), dates)
    log.info("%d dates of %s were compacted", len(dates), table.path)
    return dates


def _with_file_path(df: DataFrame) -> DataFrame:
    return df.withColumn("_file", F.col("_metadata.file_path"))


def _count_rows_by_file(df: DataFrame) -> DataFrame:
    return _with_file_path(df).groupBy("order_date", "_file").count()
