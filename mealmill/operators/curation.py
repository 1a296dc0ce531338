"""Transformations from validated orders to curated orders."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmill.functions import privacy, text, times
from mealmill.functions.amounts import price_bucket, sum_cents, without_nan
from mealmill.functions.times import STANDARD_FORMATS
from mealmill.operators.dedup import deduplicate_within_batch
from mealmill.operators.ranking import compute_medians
from mealmill.operators.skew import Lookup
from mealmill.operators.tallies import filter_completed
from mealmill.schemas import CURATED_ORDERS, LANDED_ORDERS, NUMBER_FIELDS
from mealmill.sources.scratch import materialise

# Number of curated orders from one batch that are grouped into a single output file.
MAX_ROWS_PER_FILE = 2_000_000


class CurationResult(NamedTuple):
    """Curated orders, plus one row per batch with its ``batch_statistics`` and ``failed`` flag."""

    orders: DataFrame
    batches: DataFrame


def replace_nan_with_null(orders: DataFrame) -> DataFrame:
    """Replace NaN prices and ratings with null."""
    return orders.withColumns(
        {name: without_nan(F.col(name)) for name in NUMBER_FIELDS}
    )


def normalise_text(orders: DataFrame) -> DataFrame:
    """Normalise case and trim whitespace so that variants of a value group together."""
    return orders.withColumns(
        {
            "restaurant_name": text.title_case(F.col("restaurant_name")),
            "food_item": text.title_case(F.col("food_item")),
            "order_status": text.lower_case(F.col("order_status")),
        }
    )


def pseudonymise(orders: DataFrame, token_key: str | None = None) -> DataFrame:
    """Mask the name, replace the phone with its token and the address with its ``city``."""
    return orders.withColumns(
        {
            "customer_name": privacy.masked_name(F.col("customer_name")),
            "phone": privacy.phone_token(F.col("phone"), token_key),
            "city": privacy.city_of(F.col("address")),
        }
    ).drop("address")


def enrich(
    orders: DataFrame, time_formats: Sequence[str] = STANDARD_FORMATS
) -> DataFrame:
    """Parse the order timestamp, flag parse failures and derive the reporting dimensions."""
    timestamp = F.col("order_timestamp")
    return orders.withColumns(
        {
            "time_unreadable": times.is_unreadable_time(timestamp, time_formats),
            "order_timestamp": times.parse_time(timestamp, time_formats),
        }
    ).withColumns(
        {
            "order_hour": F.hour(timestamp),
            "order_date": timestamp.cast("date"),
            "is_weekend": times.is_weekend(timestamp),
            "price_bucket": price_bucket(F.col("price")),
        }
    )


def apply_row_transforms(
    orders: DataFrame,
    time_formats: Sequence[str] = STANDARD_FORMATS,
    token_key: str | None = None,
) -> DataFrame:
    """Apply all stateless row-level transformations. Also works on streaming DataFrames."""
    return enrich(
        pseudonymise(normalise_text(replace_nan_with_null(orders)), token_key),
        time_formats,
    )


def batch_statistics(orders: DataFrame, **extra_aggs: Column) -> Lookup:
    """Compute the exact ``batch_median`` rating and ``extra_aggs`` for each deduplicated batch.

    Spark's median keeps one counter per distinct value, so its input is rounded to two decimals
    (at most 401 values). Batches with higher-precision ratings fall back to ``compute_medians``.
    """
    orders = orders.withColumn("rating", without_nan(F.col("rating")))
    rounded_rating = F.rint(F.col("rating") * 100) / 100
    initial_stats = orders.groupBy("batch_id").agg(
        F.median(rounded_rating).alias("batch_median"),
        F.bool_or(F.col("rating") != rounded_rating).alias("_is_finer"),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )
    stats = Lookup(initial_stats, ["batch_id"])
    high_precision = stats.with_rows(stats.rows.filter("_is_finer"))
    if high_precision.rows.isEmpty():
        return stats.with_rows(stats.rows.drop("_is_finer"))
    exact_medians = compute_medians(
        high_precision.attach(orders, "left_semi"), ["batch_id"], "rating"
    )
    corrected_stats = stats.rows.join(exact_medians, "batch_id", "left").withColumn(
        "batch_median", F.coalesce("median", "batch_median")
    )
    return Lookup(
        corrected_stats.select("batch_id", "batch_median", *extra_aggs), ["batch_id"]
    )


def impute_ratings(orders: DataFrame) -> DataFrame:
    """Impute missing ratings with ``batch_median`` and flag them in ``was_filled``."""
    rating = without_nan(F.col("rating"))
    median = F.col("batch_median")
    return orders.withColumns(
        {
            "was_filled": rating.isNull() & median.isNotNull(),
            "rating": F.coalesce(rating, median),
        }
    )


def deduplicate_and_impute_ratings(landed: DataFrame) -> DataFrame:
    """Keep the first record of each order within its batch and impute missing ratings."""
    first_rating = F.min_by("rating", "arrival_seq").alias("rating")
    stats = batch_statistics(landed.groupBy("order_id", "batch_id").agg(first_rating))
    return impute_ratings(deduplicate_within_batch(stats.attach(landed)))


def imputation_effect(landed: DataFrame) -> DataFrame:
    """Compare each restaurant's mean rating before and after imputation.

    Imputation biases the reported mean towards the batch median when many orders are unrated.
    """
    rating = F.col("rating")
    observed = F.when(~F.col("was_filled"), rating)
    return (
        filter_completed(deduplicate_and_impute_ratings(landed), "rating")
        .groupBy(text.title_case(F.col("restaurant_name")).alias("restaurant_name"))
        .agg(
            F.count(observed).alias("given_ratings"),
            F.count_if("was_filled").alias("filled_ratings"),
            F.try_divide(sum_cents(observed), F.count(observed) * 100).alias(
                "given_avg_rating"
            ),
            (sum_cents(rating) / (F.count("*") * 100)).alias("reported_avg_rating"),
        )
    )


def curate(
    landed: DataFrame,
    strict_times: bool = True,
    time_formats: Sequence[str] = STANDARD_FORMATS,
    token_key: str | None = None,
) -> CurationResult:
    """Deduplicate, normalise, mask, enrich and impute any number of batches independently.

    With ``strict_times``, a batch fails and yields no orders if any deduplicated order has a
    timestamp that matches none of the formats. Otherwise such timestamps are treated as missing.

    Deduplication takes one shuffle, and the statistics come from its masked, materialised output.
    The orders are rebalanced into per-batch buckets sized by ``MAX_ROWS_PER_FILE``.
    """
    deduplicated = deduplicate_within_batch(landed.select(*LANDED_ORDERS.names))
    cleaned = materialise(
        apply_row_transforms(deduplicated, time_formats, token_key).drop("arrival_seq")
    )
    unparseable_count = F.count_if("time_unreadable")
    stats = batch_statistics(
        cleaned,
        remaining_rows=F.count("*"),
        unreadable_times=unparseable_count,
        failed=(unparseable_count > 0) & F.lit(strict_times),
    )
    bucket = F.pmod(
        F.xxhash64("order_id"), F.ceil(F.col("remaining_rows") / MAX_ROWS_PER_FILE)
    )
    imputed = impute_ratings(
        stats.with_rows(stats.rows.filter("not failed")).attach(cleaned)
    )
    bucketed = imputed.select(*CURATED_ORDERS.names, bucket.alias("_piece"))
    return CurationResult(
        bucketed.hint("rebalance", "batch_id", "_piece").drop("_piece"), stats.rows
    )
