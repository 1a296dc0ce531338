"""Check that joins, ranks and medians stay exact and distribute work when keys are skewed."""

import random
import statistics
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from mealmill.analytics import cities
from mealmill.operators import ranking
from mealmill.operators.skew import HotKeys, Lookup
from mealmill.session import settings, create_small_df
from tests.support import physical_plan, collect_rows, stored_orders

pytestmark = pytest.mark.usefixtures("as_if_huge")

_draws = random.Random(4)
ROWS = [
    (
        number,
        "hot" if number % 3 == 0 else f"key {_draws.randrange(150)}",
        _draws.choice([0.0, -5.0, 1e15, _draws.randrange(-1000, 1000) / 4]),
    )
    for number in range(900)
]

GROUPS = defaultdict(list)
for row in ROWS:
    GROUPS[row[1]].append(row)


@pytest.fixture
def rows(spark):
    return create_small_df(
        spark, ROWS, "number long, key string, value double"
    ).repartition(8)


def test_only_hot_key_is_split_across_partitions(rows):
    hot_keys = HotKeys.of(rows, ["key"])
    assert collect_rows(rows.filter(hot_keys.is_hot()).select("key").distinct()) == [
        ("hot",)
    ]
    partitioned_rows = (
        hot_keys.lay_out(rows, 16).withColumn("task", F.spark_partition_id()).collect()
    )
    assert len({row.task for row in partitioned_rows if row.key == "hot"}) > 2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_is_joined_without_broadcast(spark, rows, how):
    labels = create_small_df(
        spark, [("hot", 1), ("hot", 2), ("key 7", 3)], "key string, label long"
    )
    joined_df = Lookup(labels, ["key"]).attach(rows, how)
    assert "Broadcast" not in physical_plan(joined_df)
    assert collect_rows(joined_df) == collect_rows(rows.join(labels, "key", how))


def test_revenue_cube_counts_distinct_customers_across_tasks_under_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(cities, "CUBE_ORDERS_PER_TASK", 25)
    dimensions = {
        "order_date": [date(2024, 1, 1), date(2024, 2, 1), None],
        "city": ["Easton", "Weston", None],
        "is_weekend": [0, 1],
        "price_bucket": ["budget", "mid", None],
    }
    rng = random.Random(5)
    overrides = [
        {"phone": key}
        | {name: rng.choice(values) for name, values in dimensions.items()}
        for _, key, _ in ROWS
    ]
    orders = stored_orders(spark, *overrides)
    expected_df = orders.cube(*dimensions).agg(
        F.grouping_id(), F.count("*"), F.count_distinct("phone")
    )
    group_cols = ["order_month", "city", "is_weekend", "price_bucket", "rolled_up"]
    actual_df = cities.revenue_cube(orders)
    assert collect_rows(
        actual_df, *group_cols, "total_orders", "customers"
    ) == collect_rows(expected_df)


def test_group_medians_are_exact(rows):
    actual_df = ranking.with_median(rows, ["key"], "value")
    assert collect_rows(actual_df, "number", "median", "group_rows") == [
        (number, statistics.median(row[2] for row in GROUPS[key]), len(GROUPS[key]))
        for number, key, _ in ROWS
    ]


def test_group_quantiles_are_exact(rows):
    actual_df = ranking.get_values_at_positions(
        rows, ["key"], "value", {"p95": ranking.quantile_position(95, 100)}
    )
    assert collect_rows(actual_df, "key", "p95") == [
        (key, sorted(row[2] for row in group)[(95 * len(group) + 99) // 100 - 1])
        for key, group in sorted(GROUPS.items())
    ]


def test_ties_share_a_rank_and_leave_gaps(rows):
    assert collect_rows(ranking.with_rank(rows, "value", "rank"), "number", "rank") == [
        (number, 1 + sum(other[2] > value for other in ROWS))
        for number, _, value in ROWS
    ]


def test_row_numbers_are_consecutive_across_tasks_and_files(spark, rows):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        numbered_df = ranking.with_row_number(
            rows, [F.desc("value"), "number"], "place"
        )
    sorted_rows = sorted(ROWS, key=lambda row: (-row[2], row[0]))
    assert collect_rows(numbered_df, "place", "number") == [
        (row_number, row[0]) for row_number, row in enumerate(sorted_rows, start=1)
    ]


def test_with_previous_crosses_partition_boundaries_of_hot_key(rows):
    expected = {}
    for group in GROUPS.values():
        numbers = [row[0] for row in group]
        expected.update(zip(numbers, [None, *numbers]))
    actual_df = ranking.with_previous(rows, ["key"], ["number"])
    assert dict(collect_rows(actual_df, "number", "previous.number")) == expected
