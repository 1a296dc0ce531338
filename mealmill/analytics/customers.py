"""Customer analytics. Customers are identified only by their tokenised phone number."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealmill.analytics.warehouse import last_load_date
from mealmill.functions.amounts import sum_cents_or_zero
from mealmill.functions.privacy import phone_token
from mealmill.functions.text import is_blank, lower_case
from mealmill.functions.times import week_start
from mealmill.operators.components import build_edges_by_key, with_component
from mealmill.operators.ranking import quantile_position, get_values_at_positions
from mealmill.operators.skew import Lookup
from mealmill.operators.tallies import filter_completed, filter_not_null
from mealmill.sources.scratch import materialise


def customer_value(orders: DataFrame) -> DataFrame:
    """Compute each customer's RFM metrics, favourite restaurant and spend decile (1 is highest)."""
    restaurant = F.col("restaurant_name")
    favourite_sort_key = F.when(
        restaurant.isNotNull(), F.struct(-F.col("visits"), restaurant)
    )
    customers = materialise(
        filter_completed(orders)
        .groupBy("phone", restaurant)
        .agg(
            F.count("*").alias("visits"),
            sum_cents_or_zero(F.col("price")).alias("cents"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
        .groupBy("phone")
        .agg(
            F.sum("visits").alias("total_orders"),
            (F.sum("cents") / 100).alias("total_spend"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.datediff(last_load_date(orders), F.max("last_date")).alias(
                "days_since_last"
            ),
            F.min(favourite_sort_key)["restaurant_name"].alias("favourite_restaurant"),
        )
    )
    return customers.withColumn("spend_decile", _spend_decile(customers))


def _spend_decile(customers: DataFrame) -> Column:
    """Derive the spend decile from nine exact boundaries, avoiding a global rank of customers."""
    decile_positions = {
        f"tenth_{decile}": quantile_position(decile, 10) for decile in range(1, 10)
    }
    negated_spend = customers.select((-F.col("total_spend")).alias("place"))
    boundaries = get_values_at_positions(
        negated_spend, [], "place", decile_positions
    ).first()
    boundary_flags = [
        (-F.col("total_spend") > F.lit(boundaries[name])).cast("int")
        for name in decile_positions
    ]
    return sum(boundary_flags, F.lit(1))


def weekly_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts based on the week of their first order.

    Both windows run over weekly aggregates, so a customer or cohort has at most one row per week.
    """
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        filter_completed(orders, "order_date")
        .groupBy("phone", week_start(F.col("order_date")).alias("week"))
        .agg(sum_cents_or_zero(F.col("price")).alias("cents"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("phone")))
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active_customers"), F.sum("cents").alias("cents"))
        .select(
            "cohort_week",
            "week_offset",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (F.col("active_customers") / cohort_size).alias("retention"),
            (F.col("cents") / 100).alias("total_revenue"),
        )
    )


def group_households(unmasked_orders: DataFrame) -> DataFrame:
    """Group phones into households using connected components over shared addresses.

    Phones and addresses are hashed up front, so raw values are never stored or returned.
    Placeholder phones (no non-zero digit) are excluded, and blank addresses create no edges.
    """
    address = F.col("address")
    address_hash = F.when(~is_blank(address), F.unhex(F.sha2(lower_case(address), 256)))
    phone_addresses = materialise(
        unmasked_orders.filter(F.col("phone").rlike("[1-9]"))
        .select("phone", "address")
        .distinct()
        .select(phone_token(F.col("phone")).alias("phone"), address_hash.alias("home"))
    )
    # Assign each address to a single phone so that it is counted once per household.
    assigned_addresses = (
        filter_not_null(phone_addresses, "home")
        .groupBy("home")
        .agg(F.min("phone").alias("phone"))
    )
    phones = (
        phone_addresses.select("phone")
        .unionByName(assigned_addresses, allowMissingColumns=True)
        .groupBy("phone")
        .agg(F.count("home").alias("homes"))
    )
    members = materialise(
        with_component(
            phones, "phone", build_edges_by_key(phone_addresses, "phone", "home")
        )
    )
    households = members.groupBy("component").agg(
        F.min("phone").alias("household_id"),
        F.count("*").alias("household_phones"),
        F.sum("homes").alias("household_addresses"),
    )
    return Lookup(households, ["component"]).attach(members).drop("component", "homes")
