"""Synthetic orders for load tests, and injected defects to exercise validation.

Every random value is derived from a hash of the seed and the row key. Unlike ``rand``, this does
not depend on partitioning, and a retried task produces the same rows.
"""

from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmill.operators.ranking import with_row_number
from mealmill.schemas import CANCELLED, COMPLETED, REFUNDED
from mealmill.sources.zones import CSV

# Fictional sample values.
GIVEN_NAMES = (
    "Alvo",
    "Brenna",
    "Corvin",
    "Dessa",
    "Elrik",
    "Fenna",
    "Garrel",
    "Hestia",
    "Ilmar",
    "Jorra",
)
FAMILY_NAMES = (
    "Ashvale",
    "Birchmoor",
    "Coldwick",
    "Dunhallow",
    "Emberly",
    "Farrowick",
    "Greymantle",
    "Hollowell",
    "Ironmere",
    "Juniperry",
)
STREETS = ("Lantern Row", "Millpond Way", "Orchard Rise", "Weavers Yard")
CITIES = ("Amberlyn", "Brackwater", "Cindermoor", "Dovrenth", "Elmsgarde")
RESTAURANTS = (
    "Basil Barrow",
    "Copper Ladle",
    "Ember 9",
    "Fenna's Pantry",
    "Golden Griddle",
    "Noodle Nook",
    "O'Dalley's Oven",
    "Pepper Post",
    "Saffron Shed",
    "Tandoor Trail",
)
DISHES = (
    "Bean Burrito",
    "Chickpea Curry",
    "Egg Fried Rice",
    "Falafel Plate",
    "Garlic Flatbread",
    "Lentil Soup",
    "Mushroom Pie",
    "Prawn Noodles",
    "Spinach Wrap",
    "Tofu Bowl",
)

# The probability of each status, and the invalid values injected as defects.
STATUS_PROBABILITIES = {COMPLETED: 0.75, CANCELLED: 0.15, REFUNDED: 0.10}
UNKNOWN_STATUS = "lost_in_transit"
OUT_OF_RANGE_RATINGS = (0.0, 6.5, 99.0)

_START_TIMESTAMP = "2024-01-01 00:00:00"
_MINUTES_PER_YEAR = 365 * 24 * 60
_BAND_BITS = 12


def generate_orders(spark: SparkSession, num_orders: int, seed: int = 42) -> DataFrame:
    """Generate ``num_orders`` valid raw orders with independent, uniformly sampled fields."""

    def random_int(field: str, low: int, high: int) -> Column:
        return F.pmod(_seeded_hash(seed, field, "id"), F.lit(high - low + 1)) + low

    def random_float(field: str, low: float, high: float) -> Column:
        return (
            F.shiftrightunsigned(_seeded_hash(seed, field, "id"), 11)
            / 2.0**53
            * (high - low)
            + low
        )

    def random_choice(field: str, values: Sequence[str]) -> Column:
        return _choose_by_hash(_seeded_hash(seed, field, "id"), values)

    status_thresholds = zip(
        STATUS_PROBABILITIES, accumulate(STATUS_PROBABILITIES.values())
    )
    minute_offset = random_int("time", 0, _MINUTES_PER_YEAR - 1).cast("int")
    timestamp = F.lit(_START_TIMESTAMP).cast("timestamp_ntz") + F.make_dt_interval(
        mins=minute_offset
    )
    address_parts = [
        random_int("house", 1, 999),
        random_choice("street", STREETS),
        random_choice("city", CITIES),
    ]
    name_parts = [
        random_choice("given", GIVEN_NAMES),
        random_choice("family", FAMILY_NAMES),
    ]
    fields = {
        "order_id": F.format_string("ORD%05d", "id"),
        "customer_name": F.concat_ws(" ", *name_parts),
        "phone": random_int("phone", 9_100_000_000, 9_999_999_999).cast("string"),
        "address": F.concat_ws(", ", *address_parts),
        "restaurant_name": random_choice("restaurant", RESTAURANTS),
        "food_item": random_choice("dish", DISHES),
        "price": F.rint(random_float("price", 150, 1200) * 100) / 100,
        "order_status": F.coalesce(
            *[
                F.when(random_float("status", 0, 1) < threshold, status)
                for status, threshold in status_thresholds
            ]
        ),
        "order_timestamp": timestamp.cast("string"),
        "rating": F.rint(random_float("rating", 1, 5) * 10) / 10,
    }
    return spark.range(1, num_orders + 1).withColumns(fields).drop("id")


def inject_defects(
    orders: DataFrame, key: str, defect_rate: Fraction = Fraction(1, 10), seed: int = 42
) -> DataFrame:
    """Inject one defect each into exactly ``defect_rate`` of the orders, rounded down.

    ``key`` must be unique. The rows with the lowest hashes are assigned the six defect types
    round-robin, recorded in ``defect_kind``. A histogram of the hashes gives the cutoff bucket, so
    the rows above it pass through without being sorted or shuffled.
    """
    row_hash = _seeded_hash(seed, "victim", key)
    bucket = F.shiftright(row_hash, 64 - _BAND_BITS)
    histogram = sorted(orders.groupBy(bucket).count().collect())
    cumulative_counts = list(accumulate(count for _, count in histogram))
    num_defects = int(cumulative_counts[-1] * defect_rate) if histogram else 0
    cutoff_bucket = (
        histogram[bisect_left(cumulative_counts, num_defects)][0] if histogram else 0
    )

    price = F.col("price")
    defects = {
        "customer_name": F.lit(None),
        "phone": F.lit(None),
        "price": F.when(~F.isnan(price) & (price > 0), -price).otherwise(-1.0),
        "order_status": F.lit(UNKNOWN_STATUS),
        "rating": _choose_by_hash(
            _seeded_hash(seed, "rating", key), OUT_OF_RANGE_RATINGS
        ),
        "address": F.lit(None),
    }
    rank = F.col("_turn")
    candidates = (
        with_row_number(
            orders.filter(bucket <= cutoff_bucket), [row_hash, key], "_turn"
        )
        .withColumn(
            "defect_kind",
            F.when(rank <= num_defects, (rank - 1) % len(defects)).cast("int"),
        )
        .withColumns(
            {
                name: F.when(F.col("defect_kind") == kind, value).otherwise(F.col(name))
                for kind, (name, value) in enumerate(defects.items())
            }
        )
        .drop("_turn")
    )
    return candidates.unionByName(
        orders.filter(bucket > cutoff_bucket), allowMissingColumns=True
    )


def write_synthetic_batch(
    spark: SparkSession,
    output_path: str,
    num_orders: int,
    defect_rate: Fraction = Fraction(1, 10),
    seed: int = 42,
) -> None:
    """Write synthetic orders, some with defects, to a new directory of CSV files with headers."""
    orders = inject_defects(
        generate_orders(spark, num_orders, seed), "order_id", defect_rate, seed
    )
    CSV.writer(orders.drop("defect_kind")).save(output_path)


def _seeded_hash(seed: int, salt: str, key: str) -> Column:
    return F.xxhash64(F.lit(f"{seed}:{salt}"), key)


def _choose_by_hash(row_hash: Column, values: Sequence) -> Column:
    return F.get(F.lit(list(values)), F.pmod(row_hash, F.lit(len(values))).cast("int"))
