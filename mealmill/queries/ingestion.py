"""Queries for ingesting, validating and profiling incoming orders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmill.analytics import feeds
from mealmill.operators import validation
from mealmill.plans.ingest import ingest_files, ingest_orders
from mealmill.plans.recovery import replay_quarantine
from mealmill.queries.rehearsal import (
    batch_id_to_file_id,
    create_empty_lake,
    restore_inbox,
    restore_lake,
)
from mealmill.sources import csv_lines, synthetic
from mealmill.sources.scratch import materialise, create_scratch_folder
from mealmill.sources.snapshot import read_table
from mealmill.sources.zones import CSV, make_batch_id


def scan_csv(spark: SparkSession, snapshot: str) -> DataFrame:
    """Parse the CSV files into typed records by header name and flag malformed lines."""
    lines_df = read_table(spark, snapshot, "order_csv_lines")
    return csv_lines.parse_files(lines_df).records.drop("line_text", "extra_fields")


def check_schema(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report missing and extra columns for each CSV file."""
    return csv_lines.check_headers(read_table(spark, snapshot, "order_csv_lines"))


def job_ingest(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest the CSV files and return each file's outcome and record counts per zone."""
    batches_df = ingest_files(
        create_empty_lake(spark), restore_inbox(spark, snapshot)
    ).batches
    files_df = batches_df.select(
        batch_id_to_file_id(F.col("batch_id")).alias("file_id"), "*"
    )
    return files_df.drop("batch_id", "missing_columns", "infinite_prices")


def sink_quarantine(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest the CSV files and read back the quarantined lines with their rejection reasons."""
    lake = create_empty_lake(spark)
    ingest_files(lake, restore_inbox(spark, snapshot))
    file_id = batch_id_to_file_id(F.col("batch_id")).alias("file_id")
    return lake.quarantine.read().select(
        file_id, "order_id", "reasons", "original_text"
    )


def scan_latest_batch(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the latest batch from the landing zone."""
    return restore_lake(spark, snapshot, "landed_orders").landing.read_latest()


def land_csv_batches(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest raw orders into a CSV-backed lake and read back the landing zone."""
    lake = create_empty_lake(spark, CSV)
    ingest_orders(lake, read_table(spark, snapshot, "raw_orders"))
    return lake.landing.read()


def route_records(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each raw order's target zone and failed validation rules.

    Use ``split`` to separate valid from rejected rows.
    """
    routed_df = validation.route_orders(read_table(spark, snapshot, "raw_orders"))
    return routed_df.select("arrival_seq", "batch_id", "order_id", "zone", "reasons")


def batch_quality(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count clean and quarantined records per raw batch and log data quality alerts."""
    routed_df = validation.route_orders(read_table(spark, snapshot, "raw_orders"))
    quality_df = materialise(validation.compute_batch_quality(routed_df))
    validation.log_quality_alerts(quality_df)
    return quality_df


def quarantine_reasons(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count rejected rows by batch and validation rule."""
    return feeds.rejection_reasons(read_table(spark, snapshot, "raw_orders"))


def quarantine_sample(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return a deterministic, weighted sample of rejected rows, stratified by batch and reasons."""
    return feeds.rejection_sample(read_table(spark, snapshot, "raw_orders"))


def quarantine_replay(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest raw orders, replay the quarantine and return each rejected row's disposition."""
    lake = create_empty_lake(spark)
    ingest_orders(lake, read_table(spark, snapshot, "raw_orders"))
    replayed_df = replay_quarantine(
        lake, make_batch_id(datetime.now()), feed_wide_seq=True
    )
    return replayed_df.select("arrival_seq", "order_id", "order_status", "disposition")


def raw_column_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count missing, blank and distinct values per column in each raw batch."""
    return feeds.column_profile(read_table(spark, snapshot, "raw_orders"))


def arrival_latency(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute order arrival latency statistics per batch."""
    return feeds.arrival_latency(read_table(spark, snapshot, "raw_orders"))


def feed_drift(spark: SparkSession, snapshot: str) -> DataFrame:
    """Measure each batch's status, price, hour and rating drift against earlier batches."""
    return feeds.feature_drift(read_table(spark, snapshot, "raw_orders"))


def synth_orders(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write synthetic orders matching the raw feed's row count to CSV and read them back."""
    orders_df = synthetic.generate_orders(
        spark, read_table(spark, snapshot, "raw_orders").count()
    )
    output_path = f"{create_scratch_folder(spark)}/orders"
    CSV.writer(orders_df).save(output_path)
    return CSV.reader(spark, orders_df.schema).load(output_path)


def inject_defects(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the landed orders with 10% of rows corrupted in ways validation must catch."""
    landed_df = read_table(spark, snapshot, "landed_orders").drop("batch_id")
    corrupted_df = synthetic.inject_defects(landed_df, "arrival_seq")
    return corrupted_df.select("arrival_seq", "defect_kind", *landed_df.columns[1:])
