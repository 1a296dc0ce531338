"""Queries for loading, recovering and auditing the warehouse table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmill.analytics import exposure, warehouse
from mealmill.operators.id_filter import IdFilter
from mealmill.operators.keys import explain_conflicts
from mealmill.plans import load, maintenance, nightly
from mealmill.plans.recovery import reprocess_landing
from mealmill.queries.rehearsal import read_rows_added_since, restore_lake
from mealmill.sources.scratch import create_scratch_folder
from mealmill.sources.snapshot import read_table


def job_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load curated batches, rejecting those with key conflicts, and return each batch's outcome."""
    lake = restore_lake(spark, snapshot, "warehouse_orders", "curated_orders")
    return load.load_batches(lake).batches


def append_new_orders(spark: SparkSession, snapshot: str) -> DataFrame:
    """Append curated orders not yet in the warehouse and read back the inserted rows."""
    lake = restore_lake(spark, snapshot, "warehouse_orders")
    load_result = load.append_new_orders(
        lake.orders, read_table(spark, snapshot, "curated_orders")
    )
    return read_rows_added_since(load_result, lake.orders.read())


def upsert_orders(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert the latest curated version of each order and return all rows with a non-null ID."""
    lake = restore_lake(spark, snapshot, "warehouse_orders")
    load.upsert_orders(lake.orders, read_table(spark, snapshot, "curated_orders"))
    return lake.orders.read().filter(F.col("order_id").isNotNull()).drop("loaded_at")


def job_nightly_restart(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stop a nightly run before loading, restart it and return reconciled row counts per batch."""
    lake = restore_lake(spark, snapshot, "warehouse_orders")
    feed = nightly.OrderFeed(read_table(spark, snapshot, "raw_orders"))
    nightly.NightlyRun(lake, feed).run(through=nightly.TRANSFORM)
    restarted_run = nightly.NightlyRun(lake, feed)
    restarted_run.run()
    return restarted_run.accounts().batches


def job_reprocess_landing(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reprocess the landing zone after a partial run and return the orders added by either run."""
    lake = restore_lake(spark, snapshot, "warehouse_orders", "landed_orders")
    batch_ids = lake.landing.batch_ids()
    partial_result = reprocess_landing(lake, batch_ids[: len(batch_ids) // 2])
    reprocess_landing(lake)
    return read_rows_added_since(partial_result.loaded, lake.orders.read())


def load_conflicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return curated orders with key conflicts and the fields that differ from the existing row."""
    existing_df = read_table(spark, snapshot, "warehouse_orders")
    return explain_conflicts(read_table(spark, snapshot, "curated_orders"), existing_df)


def approx_known_orders(spark: SparkSession, snapshot: str) -> DataFrame:
    """Flag raw order IDs that may already be loaded, using a persisted membership filter."""
    id_filter = IdFilter.build(
        read_table(spark, snapshot, "warehouse_orders"), create_scratch_folder(spark)
    )
    return id_filter.screen(read_table(spark, snapshot, "raw_orders"))


def sink_partitioned(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write the partitioned, clustered warehouse table and return per-partition statistics."""
    lake = restore_lake(spark, snapshot, "warehouse_orders")
    return warehouse.partition_profile(lake.orders.read())


def load_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the warehouse table's row count, restaurant count, mean price and date range."""
    return warehouse.load_profile(read_table(spark, snapshot, "warehouse_orders"))


def masking_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count rows with unmasked PII per load."""
    return exposure.masking_audit(read_table(spark, snapshot, "warehouse_orders"))


def remask_leaks(spark: SparkSession, snapshot: str) -> DataFrame:
    """Mask leaked PII in the warehouse table and read back the PII columns of all rows."""
    table = restore_lake(spark, snapshot, "warehouse_orders").orders
    maintenance.remask_leaks(table)
    return table.read().select(
        "order_id", "order_date", "customer_name", "phone", "city"
    )


def reidentification_risk(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count customers per city who could be re-identified from their masked name."""
    return exposure.reidentification_risk(
        read_table(spark, snapshot, "warehouse_orders")
    )


def table_integrity(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count rows per load with key violations, invalid values or inconsistent derived columns."""
    return warehouse.integrity_audit(read_table(spark, snapshot, "warehouse_orders"))


def late_order_restatements(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute daily revenue restatements caused by late-arriving orders."""
    return warehouse.revenue_restatements(
        read_table(spark, snapshot, "warehouse_orders")
    )


def double_submits(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find likely duplicate submissions with different order IDs."""
    return warehouse.find_duplicate_submissions(
        read_table(spark, snapshot, "warehouse_orders")
    )


def price_outliers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find orders priced far from the median for the same restaurant and dish."""
    return warehouse.price_outliers(read_table(spark, snapshot, "warehouse_orders"))
