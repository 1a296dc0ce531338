"""Jobs that erase PII from the lake or rekey its phone tokens.

Both rewrite data through a staging copy, so they can be interrupted at any point and rerun.
"""

import logging
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmill.functions import privacy
from mealmill.operators.skew import Lookup
from mealmill.session import run_concurrently
from mealmill.sources.lake import Lake
from mealmill.sources.scratch import materialise, scratch_scope
from mealmill.sources.tables import DatePartitionedTable, sort_dates
from mealmill.sources.zones import Zone

PERSONAL_FIELDS = ("customer_name", "phone", "address", "original_text")
_REKEY_MARKER = "rekeying"

log = logging.getLogger(__name__)


def erase_customers(lake: Lake, requests: DataFrame) -> dict[str, int]:
    """Null out the PII of all orders with a requested ``phone`` and return row counts by store.

    Phones are matched exactly in raw data and by token in masked data. A phone with no digit from
    1 to 9 is a placeholder shared by many customers, and is ignored. No rows are deleted, so
    metrics are unaffected; ``city`` is cleared only if it contains an address. Only the batches
    and date partitions with a match are rewritten.
    """
    phones = requests.filter(F.col("phone").rlike("[1-9]")).select("phone").distinct()
    token = privacy.phone_token(F.col("phone"), lake.tokens.checked_key())
    with scratch_scope(lake.spark):
        phone_lookup = Lookup(
            phones.withColumn("_is_requested", F.lit(True)), ["phone"]
        )
        token_lookup = phone_lookup.with_rows(
            phone_lookup.rows.withColumn("phone", token).distinct()
        )
        tasks = {
            "landing": partial(_erase_in_zone, lake.landing, phone_lookup),
            "quarantine": partial(_erase_in_zone, lake.quarantine, phone_lookup),
            "curated": partial(_erase_in_zone, lake.curated, token_lookup),
            "warehouse": partial(_erase_in_table, lake.orders, token_lookup),
        }
        erased_counts = dict(zip(tasks, run_concurrently(lake.spark, *tasks.values())))
    log.info("rows whose personal fields were erased: %s", erased_counts)
    return erased_counts


def rekey_tokens(lake: Lake) -> None:
    """Convert each stored phone hash to an HMAC token exactly once, using the lake's key.

    Afterwards, jobs that tokenise phones must open the lake with the same key.
    """
    for path in iter_rekey_steps(lake):
        log.info("the tokens in %s are keyed", path)


def iter_rekey_steps(lake: Lake) -> Iterator[str]:
    """Run the steps of ``rekey_tokens``, yielding each store's path once it is rekeyed."""
    if not lake.tokens.begin_rekeying():
        return
    token = privacy.hmac_token(F.col("phone"), lake.tokens.key)
    zone, table = lake.curated, lake.orders

    zone.rewrites.finish()
    if not zone.rewrites.has_served(_REKEY_MARKER):
        zone.rewrites.apply(
            zone.stored().withColumn("phone", token), purpose=_REKEY_MARKER
        )
    yield zone.path

    table.prepare()
    if not table.rewrites.has_served(_REKEY_MARKER):
        table.rewrite(
            table.read().withColumn("phone", token), table.dates(), _REKEY_MARKER
        )
    lake.tokens.finish_rekeying()
    yield table.path


def _erase_in_zone(zone: Zone, requested: Lookup) -> int:
    zone.rewrites.finish()
    match_counts = materialise(
        requested.attach(zone.stored(), "semi").groupBy("batch_id").count()
    )
    erased_count = match_counts.agg(F.sum("count")).first()[0] or 0
    if erased_count:
        zone.rewrites.apply(
            _erase_personal_fields(zone.stored(match_counts), requested)
        )
    return erased_count


def _erase_in_table(table: DatePartitionedTable, requested: Lookup) -> int:
    table.prepare()
    match_counts = dict(
        requested.attach(table.read(), "semi").groupBy("order_date").count().collect()
    )
    if dates := sort_dates(match_counts):
        redacted = _erase_personal_fields(table.read(dates), requested)
        table.rewrite(
            redacted if requested.is_small else table.clustered(redacted), dates
        )
    return sum(match_counts.values())


def _erase_personal_fields(orders: DataFrame, requested: Lookup) -> DataFrame:
    def redact_column(name: str) -> Column:
        is_pii = privacy.is_leaking_city(F.col(name)) if name == "city" else F.lit(True)
        return F.when(F.col("_is_requested") & is_pii, None).otherwise(F.col(name))

    columns = {
        name: redact_column(name)
        for name in (*PERSONAL_FIELDS, "city")
        if name in orders.columns
    }
    return requested.attach(orders, "left").withColumns(columns).select(orders.columns)
