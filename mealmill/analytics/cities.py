"""Analyses of demand and revenue by city, for dashboards."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealmill.analytics.reports import TOP_N, report_sort_keys
from mealmill.functions.amounts import sum_cents
from mealmill.operators import tallies
from mealmill.operators.ranking import top_n_per_group
from mealmill.operators.skew import HotKeys
from mealmill.operators.tallies import aggregate_measures, filter_completed
from mealmill.session import core_count

ACTIVE_PERIODS = (1, 7, 28)
CUBE_ORDERS_PER_TASK = 100_000


def rank_restaurants_daily(orders: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the top ``limit`` restaurants by revenue for each day and city."""
    group_keys = ["order_date", "city"]
    sales = aggregate_measures(
        filter_completed(orders, "order_date"), *group_keys, "restaurant_name"
    ).select(*group_keys, "restaurant_name", *tallies.sales_measures())
    ranked = top_n_per_group(
        sales, group_keys, report_sort_keys("total_revenue", "restaurant_name"), limit
    )
    return ranked.select(*group_keys, "position", *sales.columns[len(group_keys) :])


def revenue_cube(orders: DataFrame) -> DataFrame:
    """Cube completed orders, customers and revenue by month, city, day type and price bucket.

    ``rolled_up`` is a bitmask of the dimensions aggregated away: 8, 4, 2 and 1 respectively.

    ``cube`` with a distinct count would shuffle every customer's rows sixteen times. Instead, rows
    are repartitioned by customer, then expanded and deduplicated within each partition. Only hot
    keys (phone tokens too frequent for one task) go through the regular shuffle.

    The partition count is derived from the order count. Spark would size partitions by shuffle
    bytes, which greatly underestimates their size once the subtotal rows are added.
    """
    dimensions = ["order_month", "city", "is_weekend", "price_bucket"]
    group_keys = ["rolled_up", *dimensions]
    completed = filter_completed(orders).withColumn(
        "order_month", F.trunc("order_date", "month")
    )
    customer_orders = completed.select(*dimensions, "phone")
    hot_keys = HotKeys.of(completed, ["phone"])
    num_partitions = max(
        core_count(orders.sparkSession),
        math.ceil(hot_keys.row_count / CUBE_ORDERS_PER_TASK),
    )

    def count_customers(df: DataFrame) -> DataFrame:
        return (
            _with_subtotals(df.distinct(), dimensions)
            .distinct()
            .groupBy(*group_keys)
            .count()
        )

    customer_counts = count_customers(
        customer_orders.filter(~hot_keys.is_hot()).repartition(num_partitions, "phone")
    )
    if hot_keys.lanes:
        customer_counts = customer_counts.union(
            count_customers(customer_orders.filter(hot_keys.is_hot()))
        )
    return (
        _with_subtotals(aggregate_measures(completed, *dimensions), dimensions)
        .unionByName(customer_counts, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("customers"), *tallies.measure_sums())
        .select(
            *group_keys,
            "total_orders",
            "customers",
            tallies.total_revenue(),
            tallies.avg_order_value(),
        )
    )


def _with_subtotals(df: DataFrame, dimensions: list[str]) -> DataFrame:
    """Repeat each row per grouping set, nulling the dimensions set in the ``rolled_up`` bitmask."""
    grouping_ids = F.explode(F.lit(list(range(2 ** len(dimensions)))))
    return df.withColumn("rolled_up", grouping_ids).withColumns(
        {
            name: F.when(F.bit_get("rolled_up", F.lit(bit)) == 0, F.col(name))
            for bit, name in enumerate(reversed(dimensions))
        }
    )


def demand_heatmap(orders: DataFrame) -> DataFrame:
    """Aggregate completed orders by city, weekday (1 is Monday) and hour, flagging city peaks."""
    city_window = Window.partitionBy("city")
    total_orders = F.col("total_orders")
    return (
        filter_completed(orders, "order_date", "order_hour")
        .groupBy("city", (F.weekday("order_date") + 1).alias("weekday"), "order_hour")
        .agg(
            F.count("*").alias("total_orders"),
            (sum_cents(F.col("price")) / 100).alias("total_revenue"),
        )
        .withColumns(
            {
                "city_share": total_orders / F.sum(total_orders).over(city_window),
                "is_peak": total_orders == F.max(total_orders).over(city_window),
            }
        )
    )


def active_customers(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate distinct customers per city and day over trailing 1-, 7- and 28-day windows.

    Orders are aggregated into one HyperLogLog sketch per city and day, then merged over each
    window. With ``lg_config_k=14``, a sketch takes at most 16 KB and has a 0.8% standard error.
    """

    def estimate_customers(days: int) -> Column:
        trailing_window = (
            Window.partitionBy("city").orderBy("day").rangeBetween(1 - days, 0)
        )
        merged_sketch = F.hll_union_agg("sketch").over(trailing_window)
        return F.hll_sketch_estimate(merged_sketch).alias(f"customers_{days}d")

    return (
        filter_completed(orders, "order_date")
        .groupBy("city", "order_date")
        .agg(
            F.count("*").alias("total_orders"),
            F.hll_sketch_agg(F.xxhash64("phone"), lg_config_k).alias("sketch"),
        )
        .withColumn("day", F.unix_date("order_date"))
        .select(
            "city",
            "order_date",
            "total_orders",
            *map(estimate_customers, ACTIVE_PERIODS),
        )
    )
