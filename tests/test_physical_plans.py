"""Tests for physical plan properties that affect performance at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from mealmill.analytics import cities, reports
from mealmill.queries import ingestion, insights, reporting, transformation
from mealmill.session import settings
from tests.support import physical_plan, stored_orders


@pytest.fixture
def plan_of(spark, snapshot):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda query: physical_plan(query(spark, snapshot))


def shuffle_keys(plan):
    shuffles = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", keys) for keys in shuffles]


@pytest.mark.parametrize(
    "query",
    [
        ingestion.scan_csv,
        ingestion.route_records,
        transformation.normalise_text,
        transformation.mask_pii,
        transformation.derive_columns,
    ],
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(plan_of, query):
    assert not re.search(r"\bExchange|Python|Arrow", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [reporting.top_restaurants, reporting.peak_hours, reporting.cancellation_rate],
)
def test_top_n_reports_use_partial_aggregation_one_shuffle_and_no_global_sort(
    plan_of, query
):
    plan = plan_of(query)
    assert len(shuffle_keys(plan)) == 1
    assert "TakeOrderedAndProject(limit=5" in plan and "partial_sum" in plan


def test_report_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(reporting.peak_hours)
    assert re.search(r"PushedFilters: .*EqualTo\(order_status,completed\)", plan)
    assert (
        "struct<order_id:string,price:double,order_status:string,order_hour:int>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        transformation.dedup_first,
        transformation.impute_median,
        ingestion.quarantine_sample,
        insights.daily_city_leaders,
        insights.top_dishes,
    ],
)
def test_partial_window_group_limit_runs_before_shuffle(plan_of, query):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan_of(query)
    )


def test_revenue_cube_does_not_shuffle_customers_per_grouping_set(plan_of):
    keys = shuffle_keys(plan_of(insights.revenue_cube))
    assert "phone" in keys
    assert not any("rolled_up" in shuffle and "phone" in shuffle for shuffle in keys)


@pytest.mark.parametrize("size", [2_000_000, 8_000_000])
def test_revenue_cube_partition_count_scales_with_input_size(spark, size):
    phones = spark.range(size).select(F.hex("id").alias("phone"))
    orders = phones.crossJoin(stored_orders(spark, {}).drop("phone"))
    plan = physical_plan(cities.revenue_cube(orders))
    [(num_partitions, shuffle_origin)] = re.findall(
        r"hashpartitioning\(phone#\d+, (\d+)\), (\w+)", plan
    )
    assert size / int(num_partitions) <= 100_000
    assert (
        shuffle_origin == "REPARTITION_BY_NUM"
    ), "adaptive execution may merge the tasks again"


def test_daily_report_uses_partition_pruning(spark, lake):
    day = date(2024, 1, 1)
    lake.orders.rebuild(
        stored_orders(spark, {"order_date": day}, {}, {"order_date": None})
    )
    files = reports.top_restaurants(lake.orders.read_day(day)).inputFiles()
    assert files and all("order_date=2024-01-01" in file for file in files)
