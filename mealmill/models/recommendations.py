"""Recommend restaurants that a customer has not yet ordered from.

Food delivery is local, so popularity in a customer's home city is the best predictor of their next
restaurant. A restaurant's score is the share of that city's customers who have ordered from it,
with its share of all customers as a prior.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmill.analytics.warehouse import last_load_date
from mealmill.functions.text import lower_case
from mealmill.operators.ranking import top_n_per_group, with_row_number
from mealmill.operators.skew import Lookup
from mealmill.operators.tallies import filter_completed
from mealmill.sources.scratch import materialise

_SLOTS_PER_CHUNK = 10_000


def recommend_before_holdout(
    orders: DataFrame, days: int = 14, limit: int = 5
) -> DataFrame:
    """Generate recommendations, holding out the last ``days`` days of orders for evaluation."""
    is_training = F.col("order_date") <= F.date_sub(last_load_date(orders), days)
    return recommend(orders.filter(is_training), limit)


def recommend(orders: DataFrame, limit: int = 5) -> DataFrame:
    """Return up to ``limit`` top-scoring restaurants that each customer has not ordered from."""
    city_key = F.when(F.isnotnull("city"), F.xxhash64(lower_case(F.col("city"))))
    interactions = materialise(
        filter_completed(orders, "restaurant_name")
        .groupBy("phone", "restaurant_name")
        .agg(F.max(city_key).alias("city"), F.count("*").alias("orders"))
    )
    # The home city is null only if none of the customer's orders has a city.
    home_city = F.max_by("city", F.struct(F.isnotnull("city"), "orders", "city"))
    customers = Lookup(
        interactions.groupBy("phone", "city")
        .agg(F.sum("orders").alias("orders"), F.count("*").alias("tried"))
        .groupBy("phone")
        .agg(F.zeroifnull(home_city).alias("area"), F.sum("tried").alias("tried")),
        ["phone"],
    )
    seen = interactions.select("phone", "restaurant_name")
    prior = F.count("*") / (customers.rows.count() + 1)
    priors = seen.groupBy("restaurant_name").agg(prior.alias("prior"))
    prior_lookup = Lookup(priors, ["restaurant_name"])
    local_counts = prior_lookup.attach(
        customers.attach(seen).groupBy("area", "restaurant_name").count()
    )
    local_ranking = _build_ranking(local_counts, F.col("count") + F.col("prior"))

    areas = (
        local_ranking.rows.groupBy("area")
        .agg(F.min("slot").alias("first"), F.max("slot").alias("last"))
        .join(
            customers.rows.groupBy("area").agg(F.count("*").alias("neighbours")), "area"
        )
    )
    slot_ranges = Lookup(areas, ["area"]).attach(customers.rows)
    local_candidates = _select_candidates(slot_ranges, local_ranking, limit)

    # Add candidates from the global ranking for customers who may have too few local ones.
    fallback_customers = slot_ranges.filter(
        F.col("last") - F.col("first") + 1 < F.col("tried") + limit
    )
    global_ranking = _build_ranking(
        prior_lookup.rows.withColumn("area", F.lit(0)), F.col("prior")
    )
    fallback_ranges = fallback_customers.withColumns(
        {"first": F.lit(1), "last": F.col("tried") + limit}
    )
    scored = (
        local_candidates.unionByName(
            _select_candidates(fallback_ranges, global_ranking, limit)
        )
        .groupBy("phone", "restaurant_name")
        .agg(F.max("score").alias("score"))
        .join(seen, ["phone", "restaurant_name"], "left_anti")
    )
    top_n = top_n_per_group(
        scored, ["phone"], [F.desc("score"), "restaurant_name"], limit
    )
    return top_n.select("phone", "position", "restaurant_name", "score")


def _build_ranking(restaurants: DataFrame, popularity: Column) -> Lookup:
    """Assign consecutive ``slot`` numbers to each area's restaurants by descending popularity."""
    scored = restaurants.select("area", "restaurant_name", popularity.alias("appeal"))
    order_by = ["area", F.desc("appeal"), "restaurant_name"]
    return Lookup(with_row_number(scored, order_by, "slot"), ["slot"])


def _select_candidates(
    slot_ranges: DataFrame, ranking: Lookup, limit: int
) -> DataFrame:
    """Select each customer's candidates from slots ``first`` to ``last`` of a ranking.

    For a customer who has ordered from n restaurants, the best new ones are in the top
    n + ``limit`` slots, so the candidate count scales with interactions rather than with customers
    times restaurants. Long ranges are split into chunks to spread them across tasks.
    """
    end = F.least("last", F.col("first") + F.col("tried") + (limit - 1))
    chunk = F.sequence("start", F.least("end", F.col("start") + (_SLOTS_PER_CHUNK - 1)))
    slots = (
        slot_ranges.select("phone", "neighbours", "first", end.alias("end"))
        .withColumn(
            "start", F.explode(F.sequence("first", "end", F.lit(_SLOTS_PER_CHUNK)))
        )
        .repartition("phone", "start")
        .select("phone", "neighbours", F.explode(chunk).alias("slot"))
    )
    score = F.col("appeal") / (F.col("neighbours") + 1)
    return ranking.attach(slots).select(
        "phone", "restaurant_name", score.alias("score")
    )
