"""Additive measures underlying every revenue and order metric.

A single order is the finest grain. Measures at any grain roll up to a coarser grain, so the same
report can run on orders, on a stored summary or on the running totals of a stream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmill.functions import amounts
from mealmill.schemas import CANCELLED, COMPLETED

MEASURE_TYPES = {
    "row_count": "long",
    "total_orders": "long",
    "cancelled_orders": "long",
    "price_count": "long",
    "price_cents": "long",
    "price_rest": "double",
    "rating_count": "long",
    "rating_cents": "long",
    "rating_rest": "double",
}
MEASURE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in MEASURE_TYPES.items())


def has_status(*statuses: str) -> Column:
    """Return whether an order has one of the given statuses."""
    return F.col("order_status").isin(*statuses)


def filter_completed(orders: DataFrame, *non_null_cols: str) -> DataFrame:
    """Return the completed orders with no nulls in the given columns."""
    return filter_not_null(orders.filter(has_status(COMPLETED)), *non_null_cols)


def filter_not_null(df: DataFrame, *non_null_cols: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this filter is pushed down."""
    for name in non_null_cols:
        df = df.filter(F.col(name).isNotNull())
    return df


def with_measures(orders: DataFrame) -> DataFrame:
    """Add the measure columns to orders. Input that already has them is returned unchanged.

    ``total_orders`` counts order ids, so a row with a null id contributes to every other measure.
    """
    if set(MEASURE_TYPES) <= set(orders.columns):
        return orders
    measures = {
        "row_count": F.lit(1),
        "total_orders": F.col("order_id").isNotNull(),
        "cancelled_orders": F.col("order_status").eqNullSafe(CANCELLED),
    }
    for name in ("price", "rating"):
        measures[f"{name}_count"] = F.col(name).isNotNull()
        measures[f"{name}_cents"], measures[f"{name}_rest"] = amounts.split_amount(
            F.col(name)
        )
    typed_measures = {
        name: measures[name].cast(dtype) for name, dtype in MEASURE_TYPES.items()
    }
    return orders.withColumns(typed_measures)


def measure_sums() -> list[Column]:
    """Return a sum aggregate for each measure. Spark prunes those that a report does not use."""
    return [F.sum(name).alias(name) for name in MEASURE_TYPES]


def aggregate_measures(orders: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the measures per key, from orders or from finer-grained aggregates."""
    return with_measures(orders).groupBy(*keys).agg(*measure_sums())


def negate_measures(df: DataFrame) -> DataFrame:
    """Negate every measure, so that adding the result retracts the original rows."""
    return df.withColumns({name: -F.col(name) for name in MEASURE_TYPES})


def total_cents(amount_col: str) -> Column:
    """Return the total of ``price`` or ``rating`` in hundredths, or null if there are no values."""
    total = amounts.join_amount(
        F.col(f"{amount_col}_cents"), F.col(f"{amount_col}_rest")
    )
    return F.when(F.col(f"{amount_col}_count") > 0, total)


def total_revenue() -> Column:
    """Return the sum of the prices, rounded to two decimals."""
    return amounts.rounded_amount(total_cents("price")).alias("total_revenue")


def avg_order_value() -> Column:
    """Return the mean price, rounded to two decimals."""
    return _rounded_mean("price").alias("avg_order_value")


def avg_rating() -> Column:
    """Return the mean rating, rounded to two decimals."""
    return _rounded_mean("rating").alias("avg_rating")


def cancellation_rate_pct() -> Column:
    """Return the percentage of orders that were cancelled, rounded to two decimals."""
    rate = amounts.rounded_percentage(F.col("cancelled_orders"), F.col("total_orders"))
    return rate.alias("cancellation_rate_pct")


def sales_measures() -> list[Column]:
    """Return the four metrics used to compare restaurants."""
    return [F.col("total_orders"), total_revenue(), avg_order_value(), avg_rating()]


def _rounded_mean(amount_col: str) -> Column:
    return amounts.rounded_amount(
        F.try_divide(total_cents(amount_col), F.col(f"{amount_col}_count"))
    )
