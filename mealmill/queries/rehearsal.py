"""Helpers for restoring a job's initial state from a snapshot."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmill.functions.times import time_literal
from mealmill.operators import validation
from mealmill.plans.results import LoadResult
from mealmill.session import run_concurrently
from mealmill.sources.inbox import Inbox, write_inbox
from mealmill.sources.lake import Lake
from mealmill.sources.partitions import PARQUET, FileFormat
from mealmill.sources.scratch import create_scratch_folder
from mealmill.sources.snapshot import read_table
from mealmill.sources.tables import DatePartitionedTable

_MIN_LONG = -(2**63)


def create_empty_lake(spark: SparkSession, zone_format: FileFormat = PARQUET) -> Lake:
    """Create an empty lake in the cluster's shared scratch folder."""
    return Lake(spark, create_scratch_folder(spark), zone_format)


def restore_lake(spark: SparkSession, snapshot: str, *table_names: str) -> Lake:
    """Restore the given snapshot tables into the zones and warehouse table of a new lake.

    For ``raw_orders``, only rows that fail validation are restored, to the quarantine zone.
    """
    lake = create_empty_lake(spark)
    zones = {"landed": lake.landing, "raw": lake.quarantine, "curated": lake.curated}

    def restore_table(table_name: str) -> None:
        df = read_table(spark, snapshot, table_name)
        if table_name == "raw_orders":
            df = validation.split(df).quarantined
        if zone := zones.get(table_name.removesuffix("_orders")):
            df.write.partitionBy("batch_id").parquet(zone.path)
        else:
            lake.orders.rebuild(df)

    run_concurrently(
        spark, *[partial(restore_table, table_name) for table_name in table_names]
    )
    return lake


def restore_loads(table: DatePartitionedTable, orders: DataFrame) -> None:
    """Populate a new table with one file per date and load, as the original loads wrote it."""
    table.prepare()
    # Use one task per load so that each load writes one file per date partition.
    load_times = sorted(ts for ts, in orders.select("loaded_at").distinct().collect())
    rank = F.array_position(
        F.array(*map(time_literal, load_times)), F.col("loaded_at")
    ).cast("int")
    partitioned_df = (
        orders.repartitionById(len(load_times), rank - 1) if load_times else orders
    )
    sorted_df = partitioned_df.sortWithinPartitions("order_date", "restaurant_name")
    sorted_df.write.mode("append").partitionBy("order_date").parquet(table.path)


def restore_inbox(spark: SparkSession, snapshot: str) -> Inbox:
    """Create a new inbox with files rebuilt from the snapshot's CSV lines."""
    inbox = Inbox(spark, f"{create_scratch_folder(spark)}/inbox")
    lines = read_table(spark, snapshot, "order_csv_lines")
    write_inbox(
        lines.withColumn("batch_id", file_id_to_batch_id(F.col("file_id"))), inbox.path
    )
    return inbox


def file_id_to_batch_id(file_id: Column) -> Column:
    """Encode an archived file's id as a batch id whose string order matches the numeric order."""
    sign = F.when(file_id < 0, "-").otherwise("")
    digits = F.when(file_id < 0, file_id - _MIN_LONG).otherwise(file_id)
    return F.concat(sign, F.lpad(digits.cast("string"), 19, "0"))


def batch_id_to_file_id(batch_id: Column) -> Column:
    """Decode a batch id produced by ``file_id_to_batch_id`` back to its file id."""
    digits = F.right(batch_id, F.lit(19)).cast("long")
    return F.when(batch_id.startswith("-"), digits + _MIN_LONG).otherwise(digits)


def read_rows_added_since(first_load: LoadResult, df: DataFrame) -> DataFrame:
    """Return the rows inserted by ``first_load`` and any later load, without ``loaded_at``."""
    return df.filter(F.col("loaded_at") >= time_literal(first_load.loaded_at)).drop(
        "loaded_at"
    )
