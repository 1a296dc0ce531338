"""Test that the nightly run and recovery job produce the same result after any interruption."""

from datetime import date
from pathlib import Path

import pytest

from mealmill.errors import MissingBatchError, StageOrderError
from mealmill.plans import nightly
from mealmill.plans.ingest import ingest_orders
from mealmill.plans.nightly import FileFeed, NightlyRun, OrderFeed
from mealmill.plans.recovery import reprocess_landing
from mealmill.queries.upkeep import job_release_batches
from mealmill.sources import journal
from mealmill.sources.snapshot import table_path
from tests.support import (
    HEADER,
    crash,
    crashing_after_append,
    csv_line,
    write_inbox_files,
    collect_batch_ids,
    raw_orders,
    record_reads,
    collect_rows,
    stored_orders,
    collect_values,
)

FEED = [
    {"order_id": "A", "rating": 2.0},
    {"order_id": "A"},
    {"order_id": "B", "rating": None},
    {"order_id": "X", "phone": None},
    {"batch_id": "b2", "order_id": "C", "order_timestamp": "soon"},
    {"batch_id": "b3", "order_id": "B"},
    {"batch_id": "b3", "order_id": "D"},
]

EXPECTED_RECONCILIATION = [
    ("b1", "loaded", 4, 1, 1, 0, 0, 2),
    ("b2", "failed", 1, 0, 0, 1, 0, 0),
    ("b3", "loaded", 2, 0, 0, 0, 1, 1),
]


@pytest.fixture
def feed(spark):
    return OrderFeed(raw_orders(spark, *FEED))


def test_run_resumes_after_load_failure_without_rerunning_stages(
    lake, feed, monkeypatch
):
    with crashing_after_append(monkeypatch, lake.orders, "order_id = 'A'"):
        NightlyRun(lake, feed).run()
    monkeypatch.setattr(nightly, "ingest_orders", crash)
    monkeypatch.setattr(nightly, "transform_batches", crash)

    restarted = NightlyRun(lake, feed)
    assert collect_values(restarted.accounts().batches, "outcome") == [
        "failed",
        "pending",
        "pending",
    ]
    restarted.run()
    NightlyRun(lake, feed).run()

    assert collect_rows(restarted.accounts().batches) == EXPECTED_RECONCILIATION
    assert collect_batch_ids(restarted.accounts().stopped) == ["b2"]
    assert collect_values(lake.orders.read(), "order_id") == ["A", "B", "D"]
    assert len(list(Path(lake.path("reports/all")).glob("*/*"))) == 7


def test_run_reads_journal_and_landing_zone_once(lake, feed, monkeypatch):
    run = NightlyRun(lake, feed)
    journal_reads = []
    original_latest = run.journal.latest
    monkeypatch.setattr(
        run.journal, "latest", lambda: journal_reads.append(1) or original_latest()
    )
    landing_reads = record_reads(monkeypatch, lake.landing)

    run.run(through=nightly.LOAD)

    assert (len(journal_reads), len(landing_reads)) == (1, 1)
    assert collect_rows(run.accounts().batches) == EXPECTED_RECONCILIATION


def test_pending_batches_are_processed_with_newly_ingested_batches(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(journal, "FULL_PAGE_EVERY", 2)
    edge_cases = [{"batch_id": None}, {"batch_id": "b4", "phone": None}]
    null_id_orders = [{"batch_id": "b5", "order_id": None}] * 2
    assert NightlyRun(lake, OrderFeed(raw_orders(spark))).run() == {}
    run = NightlyRun(
        lake, OrderFeed(raw_orders(spark, *FEED, *edge_cases, *null_id_orders))
    )
    run.run_stage(nightly.INGEST, "b3")

    stage_results = run.run(through=nightly.LOAD)

    assert collect_rows(
        stage_results[nightly.TRANSFORM].batches, "batch_id", "input_rows"
    ) == [
        ("b1", 3),
        ("b2", 1),
        ("b3", 2),
        ("b4", 0),
        ("b5", 2),
    ]
    assert collect_rows(run.accounts().batches) == [
        *EXPECTED_RECONCILIATION,
        ("b4", "loaded", 1, 1, 0, 0, 0, 0),
        ("b5", "loaded", 2, 0, 1, 0, 0, 1),
    ]


def test_repaired_batch_loads_after_ingest_retry(spark, lake, feed):
    NightlyRun(lake, feed).run(through=nightly.LOAD)
    repaired = [order | {"order_timestamp": None} for order in FEED]
    run = NightlyRun(lake, OrderFeed(raw_orders(spark, *repaired)))
    run.run_stage(nightly.INGEST, "b2")
    run.run(through=nightly.LOAD)

    assert collect_batch_ids(run.accounts().stopped) == []
    assert collect_values(lake.orders.read(), "order_id") == ["A", "B", "C", "D"]


def test_run_ingests_only_new_inbox_files(lake, inbox):
    write_inbox_files(inbox, b1=[HEADER, csv_line()], b2=["order_id", "ORD2"])
    NightlyRun(lake, FileFeed(inbox)).run(through=nightly.INGEST)
    write_inbox_files(
        inbox, b1=[HEADER], b3=[HEADER, csv_line(), csv_line(order_id="B")]
    )

    run = NightlyRun(lake, FileFeed(inbox))
    run.run(through=nightly.LOAD)

    assert collect_rows(run.accounts().batches) == [
        ("b1", "loaded", 1, 0, 0, 0, 0, 1),
        ("b2", "failed", 0, 0, 0, 0, 0, 0),
        ("b3", "loaded", 2, 0, 0, 0, 1, 1),
    ]


def test_run_stage_defaults_to_latest_batch_and_requires_upstream_stages(lake, feed):
    run = NightlyRun(lake, feed)
    run.run_stage(nightly.INGEST)
    assert lake.landing.batch_ids() == ["b3"]
    with pytest.raises(StageOrderError):
        run.run_stage(nightly.LOAD)
    with pytest.raises(MissingBatchError):
        run.run_stage(nightly.INGEST, "b9")


def test_reprocessing_completes_partial_load(lake, feed, monkeypatch):
    ingest_orders(lake, feed.orders)
    with crashing_after_append(monkeypatch, lake.orders, "order_id = 'A'"):
        reprocess_landing(lake)

    result = reprocess_landing(lake)

    assert collect_batch_ids(result.transformed.stopped) == ["b2"]
    assert collect_rows(lake.orders.read(), "order_id", "rating") == [
        ("A", 2),
        ("B", 2),
        ("D", 4),
    ]


def test_failed_batch_is_released_once_with_extra_timestamp_formats(spark, lake):
    timestamps = ["05/01/2024 18:30", "2024-01-05 12:00:00", "soon"]
    run = NightlyRun(
        lake,
        OrderFeed(raw_orders(spark, *[{"order_timestamp": t} for t in timestamps])),
    )
    run.run()
    landing_files = lake.landing.read().inputFiles()

    first_release = run.release(["yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm"])

    assert collect_rows(first_release.batches) == [("b1", "loaded", 3, 3, 0)]
    assert run.release().batches.isEmpty()
    assert collect_values(lake.orders.read(), "order_hour") == [None, 12, 18]
    assert collect_rows(run.accounts().batches) == [("b1", "loaded", 3, 0, 0, 0, 0, 3)]
    assert lake.landing.read().inputFiles() == landing_files


FAILED_BATCH_ORDERS = [
    {"order_id": "A", "order_timestamp": "01/01/2024 18:30"},
    {"order_id": "B", "order_timestamp": "2024-01-05T12:00:00"},
    {"order_id": "B"},
    {"order_id": None, "order_timestamp": None},
    {"batch_id": "b2", "order_id": None, "order_timestamp": "soon"},
]


@pytest.mark.parametrize(
    ("orders", "outcomes"),
    [
        (
            FAILED_BATCH_ORDERS,
            [(1, "skipped"), (2, "inserted"), (4, "inserted"), (5, "skipped")],
        ),
        ([], []),
    ],
)
def test_released_order_lookup_prunes_date_partitions(
    spark, tmp_path, orders, outcomes
):
    existing_orders = stored_orders(
        spark, {"order_id": "A", "order_date": date(2024, 1, 1)}
    )
    existing_orders.write.parquet(table_path(tmp_path, "warehouse_orders"))
    raw_orders(spark, *orders).write.parquet(table_path(tmp_path, "raw_orders"))

    released = job_release_batches(spark, str(tmp_path))

    assert collect_rows(released, "arrival_seq", "outcome") == outcomes
    assert not any("order_date=2024-01-01" in file for file in released.inputFiles())
