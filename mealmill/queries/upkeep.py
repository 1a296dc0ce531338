"""Lake recovery, maintenance and data privacy jobs, each run against the snapshot."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealmill.functions.times import STANDARD_FORMATS, matched_format_index
from mealmill.operators.dedup import deduplicate_within_batch
from mealmill.operators.keys import ID_KEY, id_key
from mealmill.plans import load, maintenance, nightly, personal_data, recovery
from mealmill.plans.summary import DailySummary
from mealmill.queries.rehearsal import (
    read_rows_added_since,
    create_empty_lake,
    restore_loads,
    restore_lake,
)
from mealmill.session import create_small_df
from mealmill.sources.lake import Lake
from mealmill.sources.order_table import OrderTable
from mealmill.sources.partitions import PartitionedFolder
from mealmill.sources.scratch import materialise
from mealmill.sources.snapshot import read_table
from mealmill.sources.zones import unpack_extra_fields

RELEASE_FORMATS = (*STANDARD_FORMATS, "yyyy-MM-dd'T'HH:mm:ss", "dd/MM/yyyy HH:mm")
EXAMPLE_TOKEN_KEY = "example-key-1"


def erase_customers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Apply customer erasure requests to all four stores and return the stores' rows."""
    table_names = "landed_orders", "raw_orders", "curated_orders", "warehouse_orders"
    lake = restore_lake(spark, snapshot, *table_names)
    personal_data.erase_customers(lake, read_table(spark, snapshot, "erasure_requests"))
    pii_cols = "customer_name", "phone", "address", "city"
    other_cols = "restaurant_name", "price", "order_status", "loaded_at"
    zones = {
        "landing": lake.landing,
        "quarantine": lake.quarantine,
        "curated": lake.curated,
    }
    stores = zones | {"warehouse": lake.orders}
    return _union_stores(
        stores, "batch_id", "arrival_seq", "order_id", *pii_cols, *other_cols
    )


def rekey_tokens(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rekey phone tokens, simulating an interrupted run and a retry, and return all masked rows."""
    root = restore_lake(spark, snapshot, "curated_orders", "warehouse_orders").root
    lake = Lake(spark, root, token_key=EXAMPLE_TOKEN_KEY)
    next(personal_data.iter_rekey_steps(lake))
    personal_data.rekey_tokens(lake)
    columns = "order_id", "customer_name", "phone", "price", "order_date", "loaded_at"
    return _union_stores(
        {"curated": lake.curated, "warehouse": lake.orders}, "batch_id", *columns
    )


def job_release_batches(spark: SparkSession, snapshot: str) -> DataFrame:
    """Release the batches held back by a nightly run and return each order's load outcome."""
    lake = restore_lake(spark, snapshot, "warehouse_orders")
    run = nightly.NightlyRun(
        lake, nightly.OrderFeed(read_table(spark, snapshot, "raw_orders"))
    )
    run.run(through=nightly.LOAD)
    result = run.release(RELEASE_FORMATS)

    landed_df = unpack_extra_fields(
        lake.landing.stored(result.batches), "received_at timestamp_ntz"
    )
    time_format = matched_format_index(F.col("order_timestamp"), RELEASE_FORMATS).alias(
        "time_format"
    )
    deduplicated_df = deduplicate_within_batch(
        landed_df.select(
            "arrival_seq", "batch_id", "received_at", "order_id", time_format
        )
    )
    value_cols = "order_timestamp", "order_hour", "order_date", "is_weekend", "rating"
    curated_df = lake.curated.read(result.batches).select(
        id_key(), "batch_id", *value_cols
    )
    inserted_df = read_rows_added_since(result, lake.orders.read(result.dates)).select(
        id_key()
    )
    is_first_batch = F.col("batch_id") == F.min("batch_id").over(
        Window.partitionBy(ID_KEY)
    )
    outcome = F.when(F.col("is_added") & is_first_batch, "inserted").otherwise(
        "skipped"
    )
    return (
        deduplicated_df.select("*", id_key())
        .join(curated_df, [ID_KEY, "batch_id"])
        .join(inserted_df.withColumn("is_added", F.lit(True)), ID_KEY, "left")
        .select(*deduplicated_df.columns, *value_cols, outcome.alias("outcome"))
    )


def compact_table(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compact the table and return each row with its partition's file counts before and after."""
    table = create_empty_lake(spark).orders
    restore_loads(table, read_table(spark, snapshot, "warehouse_orders"))
    stats_before = maintenance.get_partition_stats(table)
    maintenance.compact(table)
    stats_after = maintenance.get_partition_stats(table)
    file_counts = [
        (day, stats_before[day].files, files) for day, (files, _) in stats_after.items()
    ]
    file_counts = create_small_df(
        spark, file_counts, "day date, files_before long, files_after long"
    )
    join_condition = F.col("order_date").eqNullSafe(F.col("day"))
    return table.read().join(F.broadcast(file_counts), join_condition).drop("day")


def register_table(spark: SparkSession, snapshot: str) -> DataFrame:
    """Register the table, load into it by name and count rows per partition before and after."""
    name = f"orders_{uuid.uuid4().hex}"
    restore_lake(spark, snapshot, "warehouse_orders").orders.register(name)
    counts_before = materialise(_count_rows_by_date(spark.table(name), "rows_before"))
    table = OrderTable.named(spark, name)
    load.append_new_orders(table, read_table(spark, snapshot, "curated_orders"))
    counts_after = _count_rows_by_date(spark.table(name), "rows_after")
    partitions = create_small_df(
        spark, [[day] for day in table.listed_dates()], "order_date date"
    )
    return _join_metrics_by_date(partitions, counts_before, counts_after).fillna(0)


def rollback_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Roll back the latest load and report rows removed, rows left and summary totals per date."""
    orders = read_table(spark, snapshot, "warehouse_orders")
    lake = restore_lake(spark, snapshot, "warehouse_orders")
    summary = DailySummary(lake)
    summary.rebuild(orders)
    removed_counts = recovery.rollback_load(lake, lake.orders.totals().last_stamp)
    summary_aggs = F.count("*").alias("summary_rows"), F.sum("price_sum").alias(
        "total_revenue"
    )
    return _join_metrics_by_date(
        orders.select("order_date").distinct(),
        create_small_df(
            spark, removed_counts.items(), "order_date date, rows_removed long"
        ),
        _count_rows_by_date(lake.orders.read(), "rows_left"),
        summary.figures().groupBy("order_date").agg(*summary_aggs),
    ).fillna(0, ["rows_removed", "rows_left", "summary_rows"])


def _union_stores(stores: dict[str, PartitionedFolder], *columns: str) -> DataFrame:
    """Union all stores, tagging each row with its ``store``. Missing columns are null."""

    def read_store(name: str) -> DataFrame:
        df = stores[name].read()
        return df.select(F.lit(name).alias("store"), *{*columns} & {*df.columns})

    union_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), map(read_store, stores)
    )
    return union_df.select("store", *columns)


def _count_rows_by_date(orders: DataFrame, name: str) -> DataFrame:
    return orders.groupBy("order_date").agg(F.count("*").alias(name))


def _join_metrics_by_date(dates: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    """Left join each metrics DataFrame to ``dates`` with a null-safe match on ``order_date``."""
    for metric_df in metric_dfs:
        join_condition = F.col("order_date").eqNullSafe(F.col("day"))
        dates = dates.join(
            metric_df.withColumnRenamed("order_date", "day"), join_condition, "left"
        )
        dates = dates.drop("day")
    return dates
