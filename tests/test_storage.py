"""Tests for lake zones, date-partitioned tables and the shared scratch directory."""

import math
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from mealmill.errors import (
    MissingBatchError,
    NoSharedFolderError,
    SchemaError,
    TableNameError,
)
from mealmill.functions.csv_fields import NULL_MARKERS
from mealmill.plans.load import append_new_orders, remove_load
from mealmill.schemas import LANDED_ORDERS
from mealmill.sources import scratch
from mealmill.sources.order_table import OrderTable
from mealmill.sources.tables import DatePartitionedTable
from mealmill.sources.zones import CSV, Zone
from tests.support import (
    curated_orders,
    landed_orders,
    collect_rows,
    stored_orders,
    collect_values,
)

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def test_empty_zone_or_unknown_batch_raises_missing_batch_error(spark, lake):
    with pytest.raises(MissingBatchError, match="no batch"):
        lake.curated.read_latest()
    lake.curated.replace(curated_orders(spark, {}))
    with pytest.raises(MissingBatchError, match="b9"):
        lake.curated.batch_ids(["b1", "b9"])


def test_read_latest_scans_only_latest_batch_even_if_empty(spark, lake):
    lake.curated.replace(
        curated_orders(spark, {"batch_id": "b2: late/7"}, {"batch_id": "b1"})
    )
    latest_batch = lake.curated.read_latest()
    assert collect_values(latest_batch, "batch_id") == ["b2: late/7"]
    assert not any("batch_id=b1" in file for file in latest_batch.inputFiles())

    lake.curated.replace(curated_orders(spark), ["b3"])
    assert (lake.curated.latest_batch_id(), lake.curated.read_latest().count()) == (
        "b3",
        0,
    )


def test_replace_with_empty_input_clears_only_target_batch(spark, lake):
    lake.curated.replace(
        curated_orders(spark, {"batch_id": "007"}, {"batch_id": "b:2"})
    )
    lake.curated.replace(curated_orders(spark), ["b:2"])
    assert lake.curated.batch_ids() == ["007", "b:2"]
    assert collect_values(lake.curated.read(), "batch_id") == ["007"]


def test_csv_zone_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(8)
    fragments = [
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "\n",
        "\r",
        "\r\n",
        "#",
        "0",
        "é",
        "😀",
        "NA",
        "\ufeff",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(1500)]
    overrides = [
        {"address": text, "food_item": text[::-1], "price": math.nan} for text in texts
    ]
    zone = Zone(spark, str(tmp_path), LANDED_ORDERS, CSV)
    zone.replace(landed_orders(spark, *overrides))

    def normalise_null(text):
        return None if text in NULL_MARKERS else text

    assert collect_rows(
        zone.read(), "arrival_seq", "address", "food_item", "price"
    ) == [
        (arrival_seq, normalise_null(text), normalise_null(text[::-1]), None)
        for arrival_seq, text in enumerate(texts, start=1)
    ]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("rewritten", [False, True])
def test_files_are_sorted_by_restaurant_and_large_partitions_are_split(
    spark, lake, rewritten
):
    rng = random.Random(9)
    overrides = [
        {"order_date": day, "restaurant_name": rng.choice("ABCDÉ")}
        for day in [MONDAY] * 200 + [TUESDAY, None] * 10
    ]
    lake.orders.rebuild(stored_orders(spark, *overrides))
    if rewritten:
        lake.orders.rewrite(lake.orders.read(), [MONDAY, TUESDAY, None])

    assert lake.orders.partitions() == [str(MONDAY), str(TUESDAY), None]
    assert len(lake.orders.read_day(MONDAY).inputFiles()) > 1
    for file in Path(lake.orders.path).glob("order_date=*/*.parquet"):
        names = pq.ParquetFile(file).read(["restaurant_name"])[0].to_pylist()
        assert names == sorted(names)


def test_rebuild_overwrites_all_existing_rows(spark, lake):
    lake.orders.rebuild(
        stored_orders(spark, {"order_date": MONDAY}, {"order_date": None})
    )
    orders = stored_orders(spark, {"order_date": TUESDAY})
    lake.orders.rebuild(orders)
    assert collect_rows(lake.orders.read()) == collect_rows(orders)


def test_prepare_rejects_existing_table_with_different_schema(spark, lake):
    lake.orders.prepare()
    with pytest.raises(SchemaError):
        DatePartitionedTable(
            spark, lake.orders.path, "order_date date, note string", []
        ).prepare()


def test_registered_table_can_be_queried_by_name(spark, lake):
    lake.orders.register("registered_orders")
    lake.orders.append(
        stored_orders(spark, {"order_date": MONDAY}, {"order_date": None})
    )
    lake.orders.register("registered_orders")
    assert collect_values(spark.table("registered_orders"), "order_date") == [
        None,
        MONDAY,
    ]


def test_catalog_table_reflects_loads_and_lists_only_non_empty_partitions(
    spark, lake, tmp_path
):
    lake.orders.rebuild(stored_orders(spark, {"order_id": "old", "order_date": MONDAY}))
    lake.orders.register("named_orders")
    assert spark.table("named_orders").count() == 1

    table = OrderTable.named(spark, "named_orders")
    curated = curated_orders(
        spark, *[{"order_date": day} for day in (MONDAY, TUESDAY, None)]
    )
    load_result = append_new_orders(table, curated)
    assert collect_rows(
        spark.table("named_orders"), *table.schema.names
    ) == collect_rows(table.read())
    remove_load(table, load_result.loaded_at)

    assert table.listed_dates() == [MONDAY]
    with pytest.raises(TableNameError):
        OrderTable(spark, str(tmp_path / "another")).register("named_orders")


def test_materialise_in_parent_scope_keeps_files_until_parent_exits(spark):
    with scratch.scratch_scope(spark):
        with scratch.scratch_scope(spark):
            df = scratch.materialise_in_parent_scope(spark.range(3))
        assert df.count() == 3
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = scratch.materialise(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope(spark):
        inner_df = scratch.materialise(spark.range(5))
        assert all(str(checkpoint_dir) in file for file in inner_df.inputFiles())
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(NoSharedFolderError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
