"""Remove, count and compare duplicate order records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmill.functions.amounts import without_nan
from mealmill.functions.text import join_matching_names
from mealmill.operators.ranking import top_n_per_group
from mealmill.operators.skew import Lookup
from mealmill.schemas import NUMBER_FIELDS, ORDER_FIELDS


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted by ``order_by``. Null keys are grouped like any other.

    Each task selects its own first row before the shuffle, so even a heavily skewed key shuffles
    only one row per task.
    """
    return top_n_per_group(df, keys, order_by, 1).drop("position")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Like ``keep_first``, but keep the last row per key."""
    return top_n_per_group(df, keys, [F.desc(name) for name in order_by], 1).drop(
        "position"
    )


def deduplicate_within_batch(landed: DataFrame) -> DataFrame:
    """Keep the earliest-arriving record of each order within its batch."""
    return keep_first(landed, ["order_id", "batch_id"], ["arrival_seq"])


def duplicate_counts(landed: DataFrame) -> DataFrame:
    """Count, per batch, rows ``deduplicate_within_batch`` drops and ids seen in earlier batches."""
    id_counts = landed.groupBy("order_id", "batch_id").agg(F.count("*").alias("copies"))
    batch_counts = id_counts.groupBy("batch_id").agg(
        F.sum("copies").alias("input_rows"),
        F.count("*").alias("remaining_rows"),
        F.max("copies").alias("most_copies"),
    )
    # This always-true filter makes both branches depend on the counts, so they reuse one shuffle.
    new_id_counts = (
        id_counts.filter(F.col("copies") > 0)
        .groupBy("order_id")
        .agg(F.min("batch_id").alias("batch_id"))
        .groupBy("batch_id")
        .agg(F.count("*").alias("new_ids"))
    )
    return batch_counts.join(new_id_counts, "batch_id", "left").select(
        "batch_id",
        "input_rows",
        (F.col("input_rows") - F.col("remaining_rows")).alias("duplicates_removed"),
        "remaining_rows",
        "most_copies",
        (F.col("remaining_rows") - F.zeroifnull("new_ids")).alias(
            "seen_in_earlier_batch"
        ),
    )


def find_conflicting_duplicates(orders: DataFrame) -> DataFrame:
    """Report which fields differ between the records of each duplicated order.

    Duplicate ids are found from a narrow projection first, so only their rows are compared.
    """
    fields = [name for name in ORDER_FIELDS if name != "order_id"]
    orders_with_id = orders.filter(F.col("order_id").isNotNull())
    id_counts = orders_with_id.groupBy("order_id").count()
    duplicate_ids = Lookup(
        id_counts.filter(F.col("count") > 1).drop("count"), ["order_id"]
    )
    duplicates = duplicate_ids.attach(orders_with_id).withColumns(
        {name: without_nan(F.col(name)) for name in NUMBER_FIELDS}
    )
    arrival_stats = duplicates.groupBy("order_id").agg(
        F.count("*").alias("copies"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("arrival_seq").alias("first_seq"),
        F.max("arrival_seq").alias("last_seq"),
    )
    has_conflict = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in fields
    }
    version_stats = (
        duplicates.select("order_id", *fields)
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("versions"),
            join_matching_names(has_conflict).alias("differing_fields"),
        )
    )
    return arrival_stats.join(version_stats, "order_id")
