"""Exact ranks, quantiles and row numbers that never sort a whole group in one task."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealmill.operators.skew import HotKeys, Lookup
from mealmill.session import shuffle_partitions
from mealmill.sources.scratch import materialise

# Maps a group's size to a 1-based position in its ascending sort order.
Position = Callable[[Column], Column]

_BANDS_PER_E_FOLD = 64
_SLICES_PER_TASK = 4

# Captures the task number and the per-task file counter from a Spark part file name.
_PART_FILE_PATTERN = r"part-(\d+)-.*c(\d+)\."


def quantile_position(numerator: int, denominator: int) -> Position:
    """Return the ``Position`` of the quantile ``numerator / denominator``, rounded up."""
    return lambda size: F.call_function(
        "div", size * numerator + (denominator - 1), F.lit(denominator)
    )


def get_values_at_positions(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
    copies: str | None = None,
) -> DataFrame:
    """Return ``group_rows`` and the numeric value at each named position for every group.

    Rows with a null key or value are ignored. ``copies`` names an optional weight column: the
    number of rows that each input row represents.
    """

    def covers(position: Position) -> Column:
        offset = position(F.col("group_rows")) - F.col("rows_below")
        return offset.between(1, F.col("rows_at"))

    covers_any = reduce(or_, map(covers, positions.values()))
    aggs = [
        F.max(F.when(covers(pos), F.col(value_col))).alias(name)
        for name, pos in positions.items()
    ]
    return (
        _running_counts(df, keys, value_col, covers_any, copies)
        .groupBy(*keys)
        .agg(F.max("group_rows").alias("group_rows"), *aggs)
    )


def with_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a greater value; null for nulls."""
    rank = F.col("group_rows") - F.col("rows_below") - F.col("rows_at") + 1
    ranks = _running_counts(df, [], value_col, F.lit(True)).select(
        value_col, rank.alias(output_col)
    )
    return Lookup(ranks, [value_col]).attach(df, "left").select(*df.columns, output_col)


def _running_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    predicate: Column,
    copies: str | None = None,
) -> DataFrame:
    """Count equal (``rows_at``), lower (``rows_below``) and all ``group_rows`` per group and value.

    Equal values are counted first. The cumulative sum then runs in two steps: across logarithmic
    buckets, at most a few thousand per group, and across the values within each bucket.
    ``predicate`` is a condition on the three counts that filters both buckets and values.
    """
    value = F.col(value_col).cast("double")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BANDS_PER_E_FOLD)
    value_counts = (
        df.dropna(subset=[*keys, value_col])
        .groupBy(*keys, value_col)
        .agg((F.sum(copies) if copies else F.count("*")).alias("rows_at"))
        .withColumn("_band", bucket)
    )
    group_window = Window.partitionBy(*keys)
    bucket_offsets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("rows_at").alias("rows_at"))
        .withColumn(
            "rows_below",
            F.sum("rows_at").over(group_window.orderBy("_band")) - F.col("rows_at"),
        )
        .withColumn("group_rows", F.sum("rows_at").over(group_window))
        .filter(predicate)
        .drop("rows_at")
    )
    bucket_cumsum = F.sum("rows_at").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    return (
        value_counts.join(bucket_offsets, [*keys, "_band"])
        .withColumn(
            "rows_below", F.col("rows_below") + bucket_cumsum - F.col("rows_at")
        )
        .filter(predicate)
        .drop("_band")
    )


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact ``median`` and count (``group_rows``) of each group's non-null values."""
    lower_middle = quantile_position(1, 2)
    positions = {
        "lower": lower_middle,
        "upper": lambda size: size + 1 - lower_middle(size),
    }
    return get_values_at_positions(df, keys, value_col, positions).select(
        *keys, ((F.col("lower") + F.col("upper")) / 2).alias("median"), "group_rows"
    )


def with_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add each group's exact ``median`` and ``group_rows``; keys and values must be non-null.

    Regular groups use a single window. Hot groups use ``get_values_at_positions`` instead.
    """
    window = Window.partitionBy(*keys)
    group_stats = {
        "median": F.median(value_col).over(window),
        "group_rows": F.count("*").over(window),
    }
    hot_keys = HotKeys.of(df, keys)
    if not hot_keys.lanes:
        return df.withColumns(group_stats)

    hot_df = df.filter(hot_keys.is_hot())
    regular_df = df.filter(~hot_keys.is_hot()).withColumns(group_stats)
    return regular_df.unionByName(
        Lookup(compute_medians(hot_df, keys, value_col), keys).attach(hot_df)
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number using a distributed sort."""
    return with_stored_position(materialise(df.orderBy(*order_by)), output_col)


def with_stored_position(parquet_df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number, in write order, to a Parquet directory written by a single job.

    Parquet metadata gives each row's index in its file, so only per-file row counts are summed.
    """
    indexed = parquet_df.withColumns(
        {
            "_file": F.col("_metadata.file_name"),
            output_col: F.col("_metadata.row_index") + 1,
        }
    )
    if len(parquet_df.inputFiles()) <= 1:
        return indexed.drop("_file")
    write_order = [
        F.regexp_extract("_file", _PART_FILE_PATTERN, group).cast("long")
        for group in (1, 2)
    ]
    row_counts = (
        indexed.groupBy("_file").count().withColumn("_written", F.struct(*write_order))
    )
    file_offsets = with_running_total(
        row_counts, "_written", "count", "_through"
    ).select("_file", (F.col("_through") - F.col("count")).alias("_before"))
    with_offsets = Lookup(file_offsets, ["_file"]).attach(indexed)
    return with_offsets.select(
        *parquet_df.columns, (F.col(output_col) + F.col("_before")).alias(output_col)
    )


def with_running_total(
    df: DataFrame, order_by: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` up to and including each row; ``order_by`` must be unique.

    The rows are range-partitioned, and only the per-partition totals are collected to the driver.
    """
    partitioned = df.repartitionByRange(order_by)
    tagged = materialise(partitioned.withColumn("_slice", F.spark_partition_id()))
    totals = dict(tagged.groupBy("_slice").sum(value_col).collect())
    offsets = accumulate(
        (totals.get(n, 0) for n in range(max(totals, default=0))), initial=0
    )
    offset = F.lit(list(offsets))[F.col("_slice")]
    partition_cumsum = F.sum(value_col).over(
        Window.partitionBy("_slice").orderBy(order_by)
    )
    return tagged.withColumn(output_col, offset + partition_cumsum).drop("_slice")


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the ``order_by`` columns of the preceding row in the group.

    ``order_by`` must be unique within a group. Regular groups use a single window. Hot groups are
    range-partitioned, and only each partition's first and last rows are shuffled together to fill
    in the lag across partition boundaries.
    """
    lag = F.lag(F.struct(*order_by))
    group_lag = lag.over(Window.partitionBy(*keys).orderBy(*order_by))
    hot_keys = HotKeys.of(df, keys)
    if not hot_keys.lanes:
        return df.withColumn("previous", group_lag)

    n_partitions = _SLICES_PER_TASK * shuffle_partitions(df.sparkSession)
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    partitioned = materialise(
        df.filter(hot_keys.is_hot())
        .repartitionByRange(n_partitions, *keys, *order_by)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("previous", lag.over(partition_window))
        .withColumn(
            "_edge",
            F.isnull("previous") | F.lead("_slice").over(partition_window).isNull(),
        )
    )
    boundary_rows = partitioned.filter("_edge").withColumn(
        "previous", F.coalesce("previous", group_lag)
    )
    hot_df = (
        partitioned.filter(~F.col("_edge"))
        .unionByName(boundary_rows)
        .drop("_slice", "_edge")
    )
    return (
        df.filter(~hot_keys.is_hot())
        .withColumn("previous", group_lag)
        .unionByName(hot_df)
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position``.

    Spark also applies a limit on ``row_number`` before the shuffle, so each task shuffles at most
    ``limit`` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)
