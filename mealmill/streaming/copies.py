"""Stateful stream deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Retention period for per-micro-batch deduplication state. Messages are lost if the application
# clock moves backwards by more than this.
LOCAL_MEMORY = "1 hour"


def drop_redeliveries(messages: DataFrame, horizon: str | None = None) -> DataFrame:
    """Deduplicate by ``message_id``. Redeliveries are identical, so any one of them can be kept.

    Ids stay in state indefinitely, or for a ``horizon`` such as ``"7 days"`` after arrival. A
    horizon bounds the state, and the result is exact if all redeliveries arrive within it.

    Streaming deduplication shuffles every row by key. Duplicates are therefore first dropped per
    input partition and micro-batch, which spreads a heavily redelivered message across many tasks.
    That first-stage state soon expires, leaving one state entry per id.
    """
    helper_cols = {"_source": F.spark_partition_id(), "_arrival": F.current_timestamp()}
    df = messages.withColumns(helper_cols).withWatermark(
        "_arrival", horizon or LOCAL_MEMORY
    )
    df = df.dropDuplicates(["message_id", *helper_cols])
    deduplicate = (
        df.dropDuplicatesWithinWatermark
        if horizon
        else df.drop(*helper_cols).dropDuplicates
    )
    return deduplicate(["message_id"]).select(messages.columns)


def keep_earliest_records(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the earliest record so far, by ``order_by``, for each key in a micro-batch.

    Requires update mode. ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch,
    so this uses an aggregation, which also pre-aggregates hot keys before the shuffle. Spark gives
    each micro-batch one timestamp and reuses it on retry, from which these columns are derived:

    - ``is_new``: the key did not appear in an earlier micro-batch
    - ``is_fresh``: the record arrived in this micro-batch
    - ``seen_at`` and ``key_seen_at``: when the record and the key were first seen

    ``extra_aggs`` are additional aggregates over all records for the key.
    """
    value_cols = [name for name in stream.columns if name not in {*keys, *order_by}]
    return (
        stream.withColumn("seen_at", F.unix_micros(F.current_timestamp()))
        .groupBy(*keys)
        .agg(
            F.min(F.struct(*order_by, "seen_at", *value_cols)).alias("_least"),
            F.min("seen_at").alias("key_seen_at"),
            (F.min("seen_at") == F.max("seen_at")).alias("is_new"),
            *extra_aggs,
        )
        .select("*", "_least.*")
        .withColumn(
            "is_fresh", F.col("seen_at") == F.unix_micros(F.current_timestamp())
        )
        .drop("_least")
    )


def deduplicate_ordered_stream(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit the first record for each key once, for a stream that arrives sorted by ``order_by``.

    Requires update mode. The query fails if a duplicate sorts before an already emitted record.
    """
    return require_in_order(keep_earliest_records(stream, keys, order_by)).filter(
        "is_new"
    )[stream.columns]


def require_in_order(earliest: DataFrame) -> DataFrame:
    """Pass through the output of ``keep_earliest_records``, failing on out-of-order records.

    A record is out of order if it supersedes one from an earlier micro-batch.
    """
    error = F.raise_error(
        F.lit("an earlier copy of an order came in a later micro-batch")
    )
    is_out_of_order = F.col("is_fresh") & ~F.col("is_new")
    return earliest.withColumn(
        "is_new", F.when(is_out_of_order, error).otherwise(F.col("is_new"))
    )
