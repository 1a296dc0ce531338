"""Data quality analyses of the raw feed: rejections, column profiles, latency and drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealmill.functions.amounts import price_bucket, without_nan
from mealmill.functions.text import is_blank
from mealmill.functions.times import parse_time, seconds_between
from mealmill.operators import validation
from mealmill.operators.ranking import (
    quantile_position,
    top_n_per_group,
    get_values_at_positions,
)
from mealmill.schemas import NUMBER_FIELDS, ORDER_FIELDS
from mealmill.sources.scratch import materialise

SAMPLE_ROWS = 20


def rejection_reasons(raw: DataFrame) -> DataFrame:
    """Count rejected rows per batch and failed validation rule.

    ``sole_reason_rows`` failed only that rule; ``covered_rows`` share an order id with a valid row.
    """
    clean, quarantined = validation.split(raw)
    valid_ids = clean.select("order_id").distinct().withColumn("covered", F.lit(True))
    batch_sizes = raw.groupBy("batch_id").agg(F.count("*").alias("batch_rows"))

    # Pre-aggregate duplicates so that a heavily repeated order id does not skew the join.
    return (
        quarantined.groupBy("order_id", "batch_id", "reasons")
        .count()
        .join(valid_ids, "order_id", "left")
        .withColumn("reason", F.explode(F.split("reasons", ",")))
        .groupBy("batch_id", "reason")
        .agg(
            F.sum("count").alias("rejected_rows"),
            _sum_counts_where(F.col("reason") == F.col("reasons")).alias(
                "sole_reason_rows"
            ),
            _sum_counts_where(F.col("covered")).alias("covered_rows"),
        )
        .join(batch_sizes, "batch_id")
        .withColumn("batch_share", F.col("rejected_rows") / F.col("batch_rows"))
        .drop("batch_rows")
    )


def rejection_sample(raw: DataFrame, rows_per_stratum: int = SAMPLE_ROWS) -> DataFrame:
    """Return a deterministic sample of rejected rows, stratified by batch and set of reasons.

    ``weight`` is the number of rejected rows that each sampled row represents.
    """
    stratum_keys = ["batch_id", "reasons"]
    rejected = validation.split(raw).quarantined
    stratum_sizes = rejected.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_rows")
    )
    sampling_hash = F.sha2(F.col("arrival_seq").cast("string"), 256)
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(rows_per_stratum))
    return (
        top_n_per_group(rejected, stratum_keys, [sampling_hash], rows_per_stratum)
        .join(stratum_sizes, stratum_keys)
        .withColumn("weight", weight)
        .select(
            "arrival_seq",
            *stratum_keys,
            "order_id",
            "order_status",
            "stratum_rows",
            "weight"
        )
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile each order field per batch: null, blank and distinct counts, and max text length."""
    # Adding zero normalises -0.0 to 0.0, so both cast to the same string.
    numbers_as_strings = {
        name: (without_nan(F.col(name)) + 0.0).cast("string") for name in NUMBER_FIELDS
    }
    value = F.col("value")
    is_text = ~F.col("column_name").isin(*NUMBER_FIELDS)
    return (
        raw.withColumns(numbers_as_strings)
        .unpivot("batch_id", list(ORDER_FIELDS), "column_name", "value")
        .groupBy("batch_id", "column_name", "value")
        .count()
        .groupBy("batch_id", "column_name")
        .agg(
            F.sum("count").alias("total_rows"),
            _sum_counts_where(value.isNull()).alias("missing_rows"),
            _sum_counts_where(is_blank(value)).alias("blank_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.when(is_text, F.length(value))).alias("max_length"),
        )
    )


def arrival_latency(raw: DataFrame) -> DataFrame:
    """Compute per-batch arrival lag in seconds and count orders received after their order date."""
    ordered_at = F.col("ordered_at")
    received_at = F.col("received_at")
    lag = F.col("lag")
    lag_histogram = materialise(
        raw.withColumn("ordered_at", parse_time(F.col("order_timestamp")))
        .groupBy(
            "batch_id",
            seconds_between(ordered_at, received_at).alias("lag"),
            (ordered_at.cast("date") < received_at.cast("date")).alias("is_late"),
        )
        .count()
    )
    counts = lag_histogram.groupBy("batch_id").agg(
        _sum_counts_where(lag.isNotNull()).alias("timed_rows"),
        _sum_counts_where(lag.isNull()).alias("untimed_rows"),
        _sum_counts_where(F.col("is_late")).alias("late_rows"),
        _sum_counts_where(lag < 0).alias("future_rows"),
    )
    positions = {
        "p50_lag_seconds": quantile_position(50, 100),
        "p95_lag_seconds": quantile_position(95, 100),
        "max_lag_seconds": quantile_position(1, 1),
    }
    quantiles = get_values_at_positions(
        lag_histogram, ["batch_id"], "lag", positions, copies="count"
    )
    return counts.join(quantiles.drop("group_rows"), "batch_id", "left")


def feature_drift(raw: DataFrame) -> DataFrame:
    """Measure per-feature drift between each batch's valid orders and those of all prior batches.

    Validation cannot detect plausible but wrong values, such as prices in another unit or
    timestamps in another time zone. ``shift`` is the total variation distance from the baseline
    distribution, and ``most_grown`` is the feature level whose share increased most.
    """
    features = {
        "order_status": F.col("order_status"),
        "price_bucket": price_bucket(F.col("price")),
        "order_hour": F.hour(parse_time(F.col("order_timestamp"))),
        "rating": F.floor(without_nan(F.col("rating"))),
    }
    string_features = {
        name: F.nvl(feature.cast("string"), F.lit("missing"))
        for name, feature in features.items()
    }
    row_count = F.sum("count")
    batch_rows = row_count.over(Window.partitionBy("feature", "batch_id"))

    # The windows run over aggregated counts: a few dozen rows per batch, regardless of its size.
    def cumulative_count(*keys: str) -> Column:
        return row_count.over(Window.partitionBy(*keys).orderBy("batch_id"))

    share_delta = F.col("count") / F.col("batch_rows") - F.try_divide(
        "usual", "baseline_rows"
    )
    return (
        validation.split(raw)
        .clean.withColumns(string_features)
        .unpivot("batch_id", list(features), "feature", "level")
        .groupBy("batch_id", "feature", "level")
        .count()
        .withColumns(
            {
                "batch_rows": batch_rows,
                "baseline_rows": cumulative_count("feature") - batch_rows,
                "usual": cumulative_count("feature", "level") - F.col("count"),
            }
        )
        .filter(F.col("baseline_rows") > 0)
        .groupBy("batch_id", "feature", "batch_rows", "baseline_rows")
        .agg(
            F.sum(F.greatest(share_delta, F.lit(0.0))).alias("shift"),
            F.min_by("level", F.struct(-share_delta, "level")).alias("most_grown"),
        )
    )


def _sum_counts_where(condition: Column) -> Column:
    """Sum the ``count`` column over the pre-aggregated rows that match ``condition``."""
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
