"""Queries that deduplicate, normalise, mask and enrich orders."""

from pyspark.sql import DataFrame, SparkSession

from mealmill.operators import curation, dedup
from mealmill.plans.transform import transform_batches
from mealmill.queries.rehearsal import restore_lake
from mealmill.sources.snapshot import read_table


def job_transform(spark: SparkSession, snapshot: str) -> DataFrame:
    """Transform all landed batches, then read back the curated zone."""
    lake = restore_lake(spark, snapshot, "landed_orders")
    transform_batches(lake)
    return lake.curated.read()


def dedup_first(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deduplicate orders within each landed batch, keeping the first occurrence."""
    return dedup.deduplicate_within_batch(read_table(spark, snapshot, "landed_orders"))


def dedup_metrics(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count within-batch duplicates and orders seen in earlier batches, per landed batch."""
    return dedup.duplicate_counts(read_table(spark, snapshot, "landed_orders"))


def duplicate_conflicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return duplicated raw orders and any fields with conflicting values."""
    return dedup.find_conflicting_duplicates(read_table(spark, snapshot, "raw_orders"))


def normalise_text(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the normalised restaurant name, food item and status of each raw order."""
    normalised_df = curation.normalise_text(read_table(spark, snapshot, "raw_orders"))
    return normalised_df.select(
        "arrival_seq", "restaurant_name", "food_item", "order_status"
    )


def mask_pii(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the masked name, phone token and city of each raw order."""
    masked_df = curation.pseudonymise(read_table(spark, snapshot, "raw_orders"))
    return masked_df.select("arrival_seq", "order_id", "customer_name", "phone", "city")


def derive_columns(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the parsed timestamp, calendar columns and price bucket of each raw order."""
    return curation.enrich(read_table(spark, snapshot, "raw_orders")).select(
        "arrival_seq",
        "order_timestamp",
        "time_unreadable",
        "order_hour",
        "order_date",
        "is_weekend",
        "price_bucket",
    )


def impute_median(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return ratings of deduplicated landed orders, imputing missing ones with the batch median."""
    imputed_df = curation.deduplicate_and_impute_ratings(
        read_table(spark, snapshot, "landed_orders")
    )
    return imputed_df.select(
        "arrival_seq", "batch_id", "order_id", "rating", "batch_median", "was_filled"
    )


def imputation_impact(spark: SparkSession, snapshot: str) -> DataFrame:
    """Measure how imputing missing ratings changes each restaurant's mean rating."""
    return curation.imputation_effect(read_table(spark, snapshot, "landed_orders"))
