"""Test warehouse loads (strict, append and upsert), the daily summary and table maintenance."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mealmill.analytics import exposure, reports, warehouse
from mealmill.errors import LoadVerificationError, MissingBatchError
from mealmill.operators import keys
from mealmill.plans import maintenance
from mealmill.plans.load import append_new_orders, load_batches, upsert_orders
from mealmill.plans.recovery import rollback_load
from mealmill.plans.summary import DailySummary
from mealmill.sources.partitions import PartitionedFolder
from tests.support import (
    SimulatedCrash,
    with_scan_counter,
    crash,
    crashing_after_append,
    crashing_while_swapping,
    curated_orders,
    collect_batch_ids,
    collect_rows,
    stored_orders,
    collect_values,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))
LOAD_METRIC_COLUMNS = ("batch_id", "batch_rows", "inserted", "skipped")


@pytest.fixture
def table(spark, lake):
    """Return the orders table seeded with order A on Monday and order B on Tuesday."""
    seed_rows = [
        {"order_id": "A", "order_date": MONDAY},
        {"order_id": "B", "order_date": TUESDAY},
    ]
    lake.orders.rebuild(stored_orders(spark, *seed_rows))
    return lake.orders


def batches(spark, **ids_by_batch):
    overrides = [
        {"batch_id": batch_id, "order_id": order_id}
        for batch_id, ids in ids_by_batch.items()
        for order_id in ids
    ]
    return curated_orders(spark, *overrides)


def test_loading_an_empty_zone_fails(lake):
    with pytest.raises(MissingBatchError):
        load_batches(lake)


def test_batch_violating_unique_key_is_rejected_without_blocking_others(
    spark, lake, table
):
    curated_df = batches(
        spark, b1=["A", "C"], b2=["C", None], b3=["C", "D"], b4=[None], b5=["E", "E"]
    )
    lake.curated.replace(curated_df)

    assert collect_rows(load_batches(lake).batches) == [
        ("b1", "rejected", 2, 1, 2, 0, 2),
        ("b2", "loaded", 2, 0, 2, 2, 4),
        ("b3", "rejected", 2, 1, 4, 0, 4),
        ("b4", "loaded", 1, 0, 4, 1, 5),
        ("b5", "rejected", 2, 1, 5, 0, 5),
    ]
    assert collect_values(table.read(), "order_id") == [None, None, "A", "B", "C"]


def test_partial_strict_load_is_rolled_back_by_next_load(
    spark, lake, table, monkeypatch
):
    monday_order = {"order_date": MONDAY}
    lake.curated.replace(
        curated_orders(spark, monday_order, {"order_id": None}, {"order_id": "last"})
    )
    with crashing_after_append(monkeypatch, table, "order_id is distinct from 'last'"):
        load_batches(lake)
    assert table.read().count() == 4

    result = load_batches(lake)

    assert collect_rows(result.batches) == [("b1", "loaded", 3, 0, 2, 3, 5)]
    assert result.profile.total_orders == 5
    assert collect_batch_ids(load_batches(lake).stopped) == ["b1"]
    assert collect_values(table.read(), "order_id") == [None, "A", "B", "ORD1", "last"]


@pytest.mark.parametrize(
    "order_id", ["format_string('ORD%06d', id)", "md5(string(id))"]
)
@pytest.mark.parametrize(("sieve_words", "most_remaining"), [(1000, 55), (1, 5000)])
def test_prefilter_prunes_stored_ids_without_dropping_matches(
    spark, monkeypatch, order_id, sieve_words, most_remaining
):
    def make_ids(start, end):
        return spark.range(start, end).selectExpr(
            f"if(id = 5999, NULL, {order_id}) AS order_id"
        )

    monkeypatch.setattr(keys, "SIEVE_WORDS", sieve_words)
    stored_df = make_ids(1000, 6000)
    incoming_df = make_ids(5950, 6400)

    candidates = collect_values(
        keys.prefilter_by_incoming_ids(stored_df, incoming_df), "order_id"
    )

    assert len(candidates) <= most_remaining and None not in candidates
    assert set(
        collect_values(stored_df.join(incoming_df, "order_id"), "order_id")
    ) <= set(candidates)


def test_small_load_does_not_read_unaffected_partitions(spark, table):
    for file in Path(table.path, f"order_date={TUESDAY}").glob("*.parquet"):
        file.write_text("deliberately corrupted, so that reading it would fail")

    result = append_new_orders(table, batches(spark, b1=["A", "C", None]))
    upsert_orders(table, batches(spark, b2=["A"]))

    assert collect_rows(result.batches, *LOAD_METRIC_COLUMNS) == [("b1", 3, 2, 1)]
    assert table.totals()[:2] == (4, 1)


def test_keys_stay_unique_after_crash_between_index_and_table_writes(
    spark, table, monkeypatch
):
    curated_df = batches(spark, b1=["C", "D"])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(table, "clustered", crash)
        append_new_orders(table, curated_df)

    assert collect_rows(
        append_new_orders(table, curated_df).batches, *LOAD_METRIC_COLUMNS
    ) == [("b1", 2, 2, 0)]
    table.index.ledger.begin()
    assert collect_rows(
        append_new_orders(table, curated_df).batches, *LOAD_METRIC_COLUMNS
    ) == [("b1", 2, 0, 2)]
    assert collect_values(table.read(), "order_id") == ["A", "B", "C", "D"]


def test_multi_batch_load_performs_single_table_lookup(spark, lake, table, monkeypatch):
    overlapping_batches = {f"b{i:02d}": [f"N{i}", f"N{i + 1}"] for i in range(31)}
    lake.curated.replace(batches(spark, **overlapping_batches))
    calls, original_near = [], table.near
    monkeypatch.setattr(
        table, "near", lambda incoming: calls.append(1) or original_near(incoming)
    )

    assert (
        collect_batch_ids(load_batches(lake).passed) == list(overlapping_batches)[::2]
    )
    assert len(calls) == 1


def test_append_is_idempotent(spark, table):
    curated_df = batches(spark, b1=["A", "C", None, ""], b2=["C", "D", None])
    first = append_new_orders(table, curated_df)
    second = append_new_orders(table, curated_df)
    assert collect_rows(first.batches, *LOAD_METRIC_COLUMNS) == [
        ("b1", 4, 3, 1),
        ("b2", 3, 1, 2),
    ]
    assert collect_rows(second.batches, *LOAD_METRIC_COLUMNS) == [
        ("b1", 4, 0, 4),
        ("b2", 3, 0, 3),
    ]
    assert collect_values(table.read(), "order_id") == [None, "", "A", "B", "C", "D"]


def test_append_deduplicates_orders_within_batch(spark, table):
    result = append_new_orders(
        table, batches(spark, b1=["C"], b2=["A", "A", "C", "D", "D"])
    )
    assert collect_rows(result.batches, *LOAD_METRIC_COLUMNS) == [
        ("b1", 1, 1, 0),
        ("b2", 5, 1, 4),
    ]
    assert collect_values(table.read(), "order_id") == ["A", "B", "C", "D"]


def test_append_avoids_redundant_input_scans(spark, table):
    curated_df, get_scan_count = with_scan_counter(
        batches(spark, b1=["A", "C"], b2=["C", "D"])
    )
    append_new_orders(table, curated_df)
    # One scan each for buckets, prefilter, key check, counts, index, range bounds and the write.
    assert get_scan_count() <= 7
    assert collect_values(table.read(), "order_id") == ["A", "B", "C", "D"]


@pytest.mark.parametrize("copies", [1, 2])
def test_load_reports_only_dates_with_inserted_orders(spark, table, copies):
    overrides = [
        {"order_id": "A", "order_date": TUESDAY},
        {"order_id": "A", "order_date": MONDAY},
        *[{"order_id": None, "order_date": None}] * copies,
        {"batch_id": "b2", "order_id": None, "order_date": TUESDAY},
        {"batch_id": None, "order_id": "C", "order_date": WEDNESDAY},
    ]
    result = append_new_orders(table, curated_orders(spark, *overrides))

    assert result.dates == [WEDNESDAY, None]
    assert collect_rows(result.batches, *LOAD_METRIC_COLUMNS) == [
        (None, 1, 1, 0),
        ("b1", 2 + copies, 1, 1 + copies),
        ("b2", 1, 0, 1),
    ]


@pytest.mark.parametrize("ids", [[], ["A", "B"]])
def test_load_without_new_orders_reports_no_dates(spark, table, ids):
    assert append_new_orders(table, batches(spark, b1=ids)).dates == []
    assert collect_values(table.read(), "order_id") == ["A", "B"]


def test_load_timestamps_are_whole_seconds_and_increase_with_frozen_clock(spark, lake):
    def frozen_clock():
        return datetime(2024, 3, 10, 2, 30, 0, 999)

    append_new_orders(lake.orders, batches(spark, b1=["A"]), frozen_clock)
    append_new_orders(lake.orders, batches(spark, b2=["B"]), frozen_clock)
    assert collect_rows(lake.orders.read(), "order_id", "is_weekend", "loaded_at") == [
        ("A", 0, datetime(2024, 3, 10, 2, 30, 0)),
        ("B", 0, datetime(2024, 3, 10, 2, 30, 1)),
    ]


def test_load_verification_fails_when_write_drops_rows(spark, table, monkeypatch):
    original_append = table.append
    monkeypatch.setattr(
        table, "append", lambda df: original_append(df.filter("order_id = 'C'"))
    )
    with pytest.raises(LoadVerificationError, match="3 rows after a load, not 4"):
        append_new_orders(table, batches(spark, b1=["C", "D"]))


def test_upsert_moves_order_without_rewriting_unaffected_partitions(spark, table):
    tuesday_files = table.read_day(TUESDAY).inputFiles()
    curated_df = curated_orders(
        spark,
        {"batch_id": "b2", "order_id": "A", "order_date": WEDNESDAY, "price": None},
        {"batch_id": "b1", "order_id": "A", "order_date": MONDAY},
        {"order_id": "C", "order_date": None},
        {"order_id": None},
    )
    result = upsert_orders(table, curated_df)

    assert (result.inserted, result.replaced, result.dates) == (
        1,
        1,
        [MONDAY, WEDNESDAY, None],
    )
    assert collect_rows(table.read(), "order_id", "order_date", "price") == [
        ("A", WEDNESDAY, None),
        ("B", TUESDAY, 300.0),
        ("C", None, 300.0),
    ]
    assert table.read_day(TUESDAY).inputFiles() == tuesday_files


def test_upsert_interrupted_during_partition_swap_loses_no_orders(
    spark, table, monkeypatch
):
    original_replace = PartitionedFolder.replace

    def clear_then_crash(folder, df, dates):
        original_replace(folder, df.limit(0), dates)
        raise SimulatedCrash

    curated_df = curated_orders(spark, {"order_id": "C", "order_date": MONDAY})
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedFolder, "replace", clear_then_crash)
        upsert_orders(table, curated_df)

    upsert_orders(table, curated_df)
    assert collect_values(table.read(), "order_id") == ["A", "B", "C"]


def test_summary_refreshes_incrementally_after_loads_and_upserts(spark, lake, table):
    summary = DailySummary(lake)
    summary.rebuild()
    tuesday_files = summary.table.read_day(TUESDAY).inputFiles()
    undated = {"order_date": None}
    cancelled = {"order_date": TUESDAY, "order_status": "cancelled"}
    append_new_orders(table, curated_orders(spark, undated, cancelled))
    upsert_orders(
        table, curated_orders(spark, {"order_id": "A", "order_date": WEDNESDAY})
    )

    assert summary.refresh() == {None, MONDAY, WEDNESDAY}
    assert summary.refresh() == set()
    assert summary.table.read_day(TUESDAY).inputFiles() == tuesday_files
    assert collect_values(summary.figures(), "order_date") == [None, TUESDAY, WEDNESDAY]
    assert (
        summary.top_restaurants().collect()
        == reports.top_restaurants(table.read()).collect()
    )
    assert collect_values(
        summary.top_restaurants(TUESDAY, TUESDAY), "total_orders"
    ) == [1]


def test_refresh_interrupted_after_write_does_not_double_count(
    lake, table, monkeypatch
):
    summary = DailySummary(lake)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(summary, "_note_covered", crash)
        summary.refresh()
    assert summary.refresh() == {MONDAY, TUESDAY}
    assert collect_values(summary.figures(), "total_orders") == [1, 1]


def test_compaction_merges_small_files_and_preserves_rows(spark, table):
    for i in range(4):
        table.append(stored_orders(spark, {"order_id": f"N{i}", "order_date": MONDAY}))
    rows_before = collect_rows(table.read())

    assert maintenance.compact(table) == [MONDAY]
    assert len(table.read_day(MONDAY).inputFiles()) == 1
    assert collect_rows(table.read()) == rows_before
    assert maintenance.compact(table) == []


def test_interrupted_compaction_recovers_with_merged_sorted_files(
    spark, table, monkeypatch
):
    for name in "ZYXWVU":
        order = {"order_id": name, "restaurant_name": name, "order_date": MONDAY}
        table.append(stored_orders(spark, order))
    rows_before = collect_rows(table.read())
    with crashing_while_swapping(monkeypatch, table):
        maintenance.compact(table, file_rows=3)

    assert maintenance.compact(table, file_rows=3) == []
    assert collect_rows(table.read()) == rows_before
    assert maintenance.get_partition_stats(table)[MONDAY].files <= 3
    for file in Path(table.path).glob("order_date=*/*.parquet"):
        names = pq.ParquetFile(file).read()["restaurant_name"].to_pylist()
        assert names == sorted(names)


def test_batch_can_be_reloaded_after_rollback(spark, lake, table, monkeypatch):
    summary = DailySummary(lake)
    rows_before = collect_rows(table.read())
    lake.curated.replace(
        curated_orders(spark, {"order_date": MONDAY}, {"order_date": None})
    )
    loaded_at = load_batches(lake).loaded_at
    summary.rebuild()
    with crashing_while_swapping(monkeypatch, table):
        rollback_load(lake, loaded_at)

    rollback_load(lake, loaded_at)

    assert collect_rows(table.read()) == rows_before
    assert collect_rows(summary.figures(), "order_date", "total_orders") == [
        (MONDAY, 1),
        (TUESDAY, 1),
    ]
    assert collect_rows(load_batches(lake, clock=lambda: loaded_at).batches) == [
        ("b1", "loaded", 2, 0, 2, 2, 4)
    ]
    assert summary.refresh() == {MONDAY, None}


def test_masking_audit_finds_no_pii_after_remasking(spark, table):
    leaks = [
        {"customer_name": "Ann Lee", "phone": "9000000001"},
        {"customer_name": "ann@example.test ***", "city": "1 Mill Lane Easton"},
    ]
    table.append(
        stored_orders(spark, *[leak | {"order_date": MONDAY} for leak in leaks])
    )

    assert maintenance.remask_leaks(table) == {MONDAY: 2}
    remasked_df = table.read().filter("order_id like 'ORD%'")
    assert collect_rows(remasked_df, "customer_name", "phone", "city") == [
        (" ***", "5d1ce093d11f0937", "Unknown"),
        ("Ann ***", "5d1ce093d11f0937", "Easton"),
    ]
    assert collect_rows(
        exposure.masking_audit(table.read()), "total_rows", "leaking_rows"
    ) == [(4, 0)]


def test_integrity_audit_attributes_duplicate_id_to_later_load(spark):
    duplicate = {"order_id": "ORD1", "loaded_at": datetime(2024, 2, 1), "order_hour": 3}
    audit_df = warehouse.integrity_audit(stored_orders(spark, {}, duplicate))
    assert collect_rows(audit_df, "loaded_at", "repeated_ids", "wrong_calendar") == [
        (datetime(2024, 1, 6, 23), 0, 0),
        (datetime(2024, 2, 1), 1, 1),
    ]


def test_integrity_audit_counts_infinite_price_as_invalid(spark):
    audit_df = warehouse.integrity_audit(
        stored_orders(spark, {}, {"price": float("inf")})
    )
    assert collect_values(audit_df, "invalid_values") == [1]
