"""Check incoming order ids against the warehouse's primary key, which is unique across all dates.

The checks take the candidate stored orders, as selected by ``prefilter_by_incoming_ids`` or the
table's index, and compare ids only.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealmill.functions.text import join_matching_names
from mealmill.operators.dedup import keep_first
from mealmill.operators.tallies import filter_not_null
from mealmill.session import run_concurrently, create_small_df
from mealmill.sources.scratch import materialise_in_parent_scope, materialise

ID_KEY = "_id_key"

# The load simulation collects one count per subset of these batches and the table: at most 32,768.
BATCHES_PER_PASS = 14

# Maximum size of the broadcast Bloom filter in 64-bit words; enough for about 20 million ids.
SIEVE_WORDS = 1 << 21
_ID_SUFFIX_LENGTH = 6

COMPARED_FIELDS = (
    "customer_name",
    "phone",
    "restaurant_name",
    "food_item",
    "price",
    "order_status",
    "order_timestamp",
    "rating",
    "city",
)


class NewOrders(NamedTuple):
    """The orders to insert, with total, ``inserted`` and ``skipped`` row counts per batch.

    ``dates`` holds the ``inserted`` count for each ``order_date`` of the new orders.
    """

    orders: DataFrame
    batches: DataFrame
    dates: DataFrame


def id_key() -> Column:
    """Return a non-null join key derived from ``order_id``, aliased as ``ID_KEY``.

    A null-safe join would also work, but Spark partitions it differently from a group-by on the
    id. This key lets both share one shuffle.
    """
    return F.coalesce(F.concat("order_id", F.lit("#")), F.lit("")).alias(ID_KEY)


def id_prefix() -> Column:
    """Return the id without its suffix; a million consecutive ids share one prefix."""
    return F.left("order_id", F.length("order_id") - _ID_SUFFIX_LENGTH)


def prefilter_by_incoming_ids(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Drop stored rows with a null id, and most with no incoming match, without shuffling them.

    The incoming ids and their prefixes are added to a bounded-size Bloom filter, which is
    broadcast. False positives increase with the number of ids; there are no false negatives.
    """

    def word_index(id_hash: Column) -> Column:
        return F.pmod(F.shiftright(id_hash, 18), F.lit(SIEVE_WORDS))

    def bitmask(id_hash: Column) -> Column:
        offsets = [
            F.shiftright(id_hash, 6 * n).bitwiseAND(63).cast("int") for n in range(3)
        ]
        bit1, bit2, bit3 = (
            F.call_function("shiftleft", F.lit(1).cast("long"), n) for n in offsets
        )
        return bit1.bitwiseOR(bit2).bitwiseOR(bit3)

    id_hashes = F.xxhash64(id_prefix(), F.lit("stem")), F.xxhash64("order_id")
    bloom_filter = (
        incoming.select(F.explode(F.array(*id_hashes)).alias("digest"))
        .groupBy(word_index(F.col("digest")).alias("_word"))
        .agg(F.bit_or(bitmask(F.col("digest"))).alias("_bits"))
    )
    candidates = filter_not_null(stored, "order_id")
    for id_hash in id_hashes:
        all_bits_set = F.col("_bits").bitwiseAND(bitmask(id_hash)) == bitmask(id_hash)
        candidates = candidates.join(
            F.broadcast(bloom_filter),
            (word_index(id_hash) == F.col("_word")) & all_bits_set,
            "left_semi",
        )
    return candidates


def find_new_orders(
    curated: DataFrame, stored: DataFrame, has_null_id: bool
) -> NewOrders:
    """Return the row from the oldest batch for each id not in the table. Null counts as one id.

    The rows to skip are identified by id only and are usually few, so full rows need no shuffle.
    The per-batch counts outlive the current ``scratch_scope``.
    """
    null_key = create_small_df(
        curated.sparkSession, [[""]] * has_null_id, f"{ID_KEY} string"
    )
    existing_keys = filter_not_null(stored, "order_id").select(id_key()).union(null_key)
    id_counts = _places(curated.select(id_key(), "batch_id"), existing_keys)
    table_first_window = Window.partitionBy(ID_KEY).orderBy(
        F.asc_nulls_first("batch_id")
    )
    is_first = F.row_number().over(table_first_window) == 1
    skipped = materialise(
        id_counts.withColumn("skipped", F.col("copies") - is_first.cast("int")).filter(
            F.col("batch_id").isNotNull() & (F.col("skipped") > 0)
        )
    )
    is_fully_skipped = F.col("skipped") == F.col("copies")
    keyed_orders = curated.select("*", id_key())
    new_orders = keyed_orders.join(
        skipped.filter(is_fully_skipped), [ID_KEY, "batch_id"], "left_anti"
    )

    # Count by batch and by date in one pass. ``skipped`` accounts for rows the anti join removed.
    n_retained = F.count_if(F.isnull("skipped"))
    n_skipped = F.zeroifnull(F.sum("skipped"))
    n_duplicates = F.zeroifnull(F.sum(F.when(~is_fully_skipped, F.col("skipped"))))
    metrics = {
        "batch_rows": n_retained - n_duplicates + n_skipped,
        "inserted": n_retained - n_duplicates,
        "skipped": n_skipped,
        "repeats": n_duplicates,
        "by_batch": F.grouping("batch_id") == 0,
    }
    counts = materialise_in_parent_scope(
        new_orders.select("batch_id", "order_date")
        .unionByName(skipped, allowMissingColumns=True)
        .groupingSets([["batch_id"], ["order_date"]], "batch_id", "order_date")
        .agg(*[expr.alias(name) for name, expr in metrics.items()])
    )
    batch_counts = counts.filter("by_batch").select(
        "batch_id", "batch_rows", "inserted", "skipped"
    )
    date_counts = counts.filter("not by_batch and inserted > 0").select(
        "order_date", "inserted"
    )
    if not counts.filter("repeats > 0").isEmpty():
        # A batch that was not deduplicated contains a new id more than once.
        new_orders = materialise(keep_first(new_orders, [ID_KEY], ["batch_id"]))
        date_counts = new_orders.groupBy("order_date").agg(
            F.count("*").alias("inserted")
        )
    return NewOrders(new_orders.select(curated.columns), batch_counts, date_counts)


def find_conflicting_batches(curated: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ``conflicting_rows`` for each batch that would be rejected when loading oldest first.

    Whether a batch conflicts depends on which earlier batches were accepted. One pass over all ids
    finds the duplicates, usually few. The loads are then simulated on those ids only, processing
    the affected batches in chunks. Null ids never conflict; duplicate ids within a batch do.
    """
    incoming_keys = filter_not_null(curated, "order_id").select(id_key(), "batch_id")
    duplicate_ids = materialise(
        _places(incoming_keys, filter_not_null(stored, "order_id").select(id_key()))
        .withColumn("all_copies", F.sum("copies").over(Window.partitionBy(ID_KEY)))
        .filter("all_copies > 1")
    )
    rejected = {}
    while True:
        pending = (
            filter_not_null(duplicate_ids, "batch_id")
            .select("batch_id")
            .distinct()
            .orderBy("batch_id")
        )
        batch_ids = [batch_id for batch_id, in pending.take(BATCHES_PER_PASS)]
        rejected |= _simulate_batch_loads(duplicate_ids, batch_ids) if batch_ids else {}
        if len(batch_ids) < BATCHES_PER_PASS:
            schema = "batch_id string, conflicting_rows long"
            return create_small_df(curated.sparkSession, rejected.items(), schema)
        # Accepted batches now count as part of the table, whose rows have a null batch id.
        pending_batch_id = F.when(~F.col("batch_id").isin(batch_ids), F.col("batch_id"))
        is_rejected = (
            F.col("batch_id").isin(list(rejected.keys() & batch_ids)).eqNullSafe(True)
        )
        duplicate_ids = materialise(
            duplicate_ids.filter(~is_rejected).withColumn("batch_id", pending_batch_id)
        )


def _places(incoming_keys: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Count the ``copies`` of each id per batch and in the table (null ``batch_id``)."""
    all_keys = incoming_keys.unionByName(existing_keys, allowMissingColumns=True)
    return all_keys.groupBy(ID_KEY, "batch_id").agg(F.count("*").alias("copies"))


def _simulate_batch_loads(
    duplicate_ids: DataFrame, batch_ids: Sequence[str]
) -> dict[str, int]:
    """Count ids by a bitmask of their sources and return the conflict count per rejected batch."""
    load_position = F.array_position(F.lit(list(batch_ids)), F.col("batch_id")).cast(
        "int"
    )
    relevant_ids = duplicate_ids.filter(load_position.isNull() | (load_position > 0))
    source_bit = F.call_function(
        "shiftleft", F.lit(1), F.coalesce(load_position, F.lit(0))
    )
    source_masks = relevant_ids.groupBy(ID_KEY).agg(
        F.bit_or(source_bit).alias("places")
    )
    mask_counts, row_counts = run_concurrently(
        duplicate_ids.sparkSession,
        source_masks.groupBy("places").count().collect,
        lambda: dict(relevant_ids.groupBy("batch_id").sum("copies").collect()),
    )

    rejected, loaded_mask = {}, 1
    for position, batch_id in enumerate(batch_ids, start=1):
        batch_bit = 1 << position
        n_new_ids = sum(
            n for mask, n in mask_counts if mask & batch_bit and not mask & loaded_mask
        )
        if n_new_ids == row_counts[batch_id]:
            loaded_mask |= batch_bit
        else:
            rejected[batch_id] = row_counts[batch_id] - n_new_ids
    return rejected


def explain_conflicts(curated: DataFrame, stored: DataFrame) -> DataFrame:
    """List incoming orders whose id already exists, with its source and the fields that differ.

    The baseline is the warehouse row if there is one, otherwise the row from the id's oldest batch.
    Ids are unique within a curated batch, so each window partition has at most one row per batch
    and one from the warehouse.
    """
    incoming = filter_not_null(curated, "order_id").select(
        "order_id", "batch_id", *COMPARED_FIELDS
    )
    stored_candidates = prefilter_by_incoming_ids(
        stored.select("order_id", *COMPARED_FIELDS), curated
    )
    id_window = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("batch_id"))
    baseline = F.col("known")
    differs = {
        name: ~F.col(name).eqNullSafe(baseline[name]) for name in COMPARED_FIELDS
    }
    return (
        incoming.unionByName(stored_candidates, allowMissingColumns=True)
        .withColumn(
            "known", F.first(F.struct("batch_id", *COMPARED_FIELDS)).over(id_window)
        )
        .filter(~F.col("batch_id").eqNullSafe(baseline["batch_id"]))
        .select(
            "batch_id",
            "order_id",
            F.coalesce(baseline["batch_id"], F.lit("warehouse")).alias("known_in"),
            join_matching_names(differs).alias("differing_fields"),
        )
    )
