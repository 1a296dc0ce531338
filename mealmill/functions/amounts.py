"""Exact arithmetic on prices and ratings.

Amounts are stored as doubles but represent decimal values. Summing the doubles would make reports
depend on row order, and casting each to a decimal costs several times as much as the scan. Each
amount is therefore split into whole cents, summed as integers, and a remainder in billionths.
The remainder is zero for typical amounts. It preserves sub-cent precision, and it holds the full
value of extreme outliers so that a single one cannot overflow the integer sum.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price buckets with inclusive upper bounds. Non-positive prices have no bucket.
PRICE_BUCKETS = (
    ("budget", 200.0),
    ("mid", 500.0),
    ("premium", 800.0),
    ("luxury", float("inf")),
)

_MAX_SPLIT_AMOUNT = 1e12
_REMAINDER_UNITS_PER_CENT = 1e7


def without_nan(number: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every other value."""
    return F.when(~F.isnan(number), number)


def split_amount(amount: Column) -> tuple[Column, Column]:
    """Split an amount into whole cents and a remainder; a null amount has a null remainder."""
    cents = F.when(F.abs(amount) < _MAX_SPLIT_AMOUNT, F.rint(amount * 100)).otherwise(
        0.0
    )
    return cents.cast("long"), F.rint(
        (amount - cents / 100) * (100 * _REMAINDER_UNITS_PER_CENT)
    )


def join_amount(cents: Column, remainder: Column) -> Column:
    """Combine the two parts from ``split_amount``, or their sums, into a value in cents."""
    return cents + remainder / _REMAINDER_UNITS_PER_CENT


def to_cents(amount: Column) -> Column:
    """Convert to cents without floating-point error: 1.15 gives 115, not 114.99999999999999."""
    return join_amount(*split_amount(amount))


def sum_cents(amount: Column) -> Column:
    """Aggregate amounts into an exact sum in cents, or null if there are no values."""
    cents, remainder = split_amount(amount)
    return join_amount(F.sum(cents), F.sum(remainder))


def sum_cents_or_zero(amount: Column) -> Column:
    """Aggregate amounts into an exact sum in cents, or 0 if there are no values."""
    return F.coalesce(sum_cents(amount), F.lit(0.0))


def rounded_amount(cents: Column) -> Column:
    """Convert cents to an amount rounded half up to two decimal places."""
    return F.round(cents) / 100


def rounded_percentage(count: Column, total: Column, decimals: int = 2) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up; null if the total is 0."""
    scale = 10**decimals
    return F.round(F.try_divide(count * (100.0 * scale), total)) / scale


def price_bucket(
    price: Column, buckets: Sequence[tuple[str, float]] = PRICE_BUCKETS
) -> Column:
    """Assign a positive price to the first bucket whose upper bound it does not exceed."""
    return F.when(
        price > 0,
        F.coalesce(*[F.when(price <= upper, name) for name, upper in buckets]),
    )
