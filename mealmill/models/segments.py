"""Segment customers by ordering behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmill.functions.amounts import sum_cents
from mealmill.operators.tallies import filter_completed
from mealmill.sources.scratch import materialise

# K-means has converged once no centroid moves further than this, in standard deviations.
_CONVERGENCE_TOLERANCE = 0.02
_MAX_ITERATIONS = 60


def segment_customers(
    orders: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster customers with k-means on order frequency, value and timing."""
    customer_stats = materialise(
        filter_completed(orders, "order_hour")
        .filter(F.col("price") > 0)
        .groupBy("phone")
        .agg(
            F.count("*").alias("total_orders"),
            (sum_cents(F.col("price")) / (F.count("*") * 100)).alias("avg_order_value"),
            F.avg("is_weekend").alias("weekend_share"),
            F.avg("order_hour").alias("avg_hour"),
        )
    )
    features = [
        F.log("total_orders"),
        F.log1p("avg_order_value"),
        F.col("weekend_share"),
        F.col("avg_hour"),
    ]
    moments = [
        F.array(*map(aggregate, features)) for aggregate in (F.avg, F.stddev_pop)
    ]
    means, stds = customer_stats.agg(*moments).first()
    if not any(stds):
        return customer_stats.withColumn("segment", F.lit(0))

    standardised = [
        (feature - mean) / std
        for feature, mean, std in zip(features, means, stds)
        if std
    ]
    vectors = customer_stats.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, tol=_CONVERGENCE_TOLERANCE, maxIter=_MAX_ITERATIONS
    )
    return (
        kmeans.setPredictionCol("segment")
        .fit(vectors)
        .transform(vectors)
        .drop("features")
    )
