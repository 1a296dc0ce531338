"""Replay stored data through a streaming job, for backfills or testing."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmill.operators.ranking import with_running_total
from mealmill.session import core_count, shuffle_partitions
from mealmill.sources import storage
from mealmill.sources.partitions import PartitionedFolder
from mealmill.sources.scratch import scratch_scope
from mealmill.streaming.job import StreamJob

BYTES_PER_MICRO_BATCH = 256 * 1024**3
BYTES_PER_STATE_PARTITION = 128 * 1024**2
# Ensures that even a small backfill restores its state after a restart, as a large one does.
MIN_REPLAY_CHUNKS = 2


def backfill(
    job: StreamJob, input_path: str, max_bytes: int = BYTES_PER_MICRO_BATCH
) -> DataFrame:
    """Stream a Parquet file or directory through the job in micro-batches of about ``max_bytes``.

    Jobs that require ordered input are replayed in chunks, and the size determines only the number
    of chunks. Other jobs read the input in place. Returns the job's result. If interrupted, repeat
    the same call to resume the backfill.
    """
    input_bytes = storage.size_in_bytes(job.spark, input_path)
    target_partitions = max(
        core_count(job.spark), input_bytes // BYTES_PER_STATE_PARTITION
    )
    state_partitions = min(target_partitions, shuffle_partitions(job.spark))
    if job.arrives_by:
        df = job.spark.read.schema(job.input_schema).parquet(input_path)
        num_chunks = max(math.ceil(input_bytes / max_bytes), MIN_REPLAY_CHUNKS)
        return replay(job, df, job.arrives_by, num_chunks, state_partitions)
    job.catch_up(job.file_source(input_path, max_bytes), state_partitions)
    return job.result()


def replay(
    job: StreamJob,
    df: DataFrame,
    order_by: str,
    num_chunks: int,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay ``df`` via the job's ``feed`` directory in ascending chunks and return the result.

    Rows with the same ``order_by`` value share a chunk. The job stops after processing each chunk
    and restarts from its checkpoint for the next. The input is split only once, and an interrupted
    replay resumes with the chunks that are still staged.
    """
    spark = job.spark
    staging_dir = job.path("waiting")
    feed_dir = job.path("feed")
    if not storage.exists(spark, feed_dir):
        lower_splits = F.filter(
            F.array(*_compute_split_points(df, order_by, num_chunks)),
            lambda point: point < F.col(order_by),
        )
        chunked = df.withColumn("instalment", F.size(lower_splits))
        staged_chunks = PartitionedFolder(
            spark, staging_dir, chunked.schema, "instalment"
        )
        staged_chunks.replace(chunked, range(num_chunks))
        storage.make_folder(spark, feed_dir)
    for chunk_id in range(num_chunks):
        if not storage.exists(spark, f"{feed_dir}/{chunk_id}"):
            storage.move(
                spark, f"{staging_dir}/instalment={chunk_id}", f"{feed_dir}/{chunk_id}"
            )
        job.catch_up(job.file_source(f"{feed_dir}/*"), state_partitions)
    return job.result()


def _compute_split_points(
    df: DataFrame, order_by: str, num_chunks: int
) -> list[Column]:
    """Return literals that split ``df`` roughly evenly. Strings are assumed to be batch ids."""
    dtype = dict(df.dtypes)[order_by]
    if dtype == "string":
        with scratch_scope(df.sparkSession):
            batch_counts = with_running_total(
                df.groupBy(order_by).count(), order_by, "count", "through"
            )
            chunk_id = F.floor(
                (F.col("through") - F.col("count")) * num_chunks / df.count()
            )
            upper_bounds = batch_counts.groupBy(chunk_id).agg(F.max(order_by)).collect()
        split_points = [last_batch_id for _, last_batch_id in sorted(upper_bounds)[:-1]]
    else:
        probabilities = [i / num_chunks for i in range(1, num_chunks)]
        quantiles = F.percentile_approx(
            order_by, F.lit(probabilities).cast("array<double>")
        )
        split_points = df.agg(quantiles.cast("array<string>")).first()[0] or []
    return [F.lit(point).cast(dtype) for point in dict.fromkeys(split_points)]
