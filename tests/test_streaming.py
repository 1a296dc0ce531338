"""Streaming results are independent of micro-batch boundaries, restarts and micro-batch retries."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from mealmill import schemas
from mealmill.plans.recovery import replay_quarantine
from mealmill.queries import streams, streams_sql
from mealmill.session import create_small_df
from mealmill.sources import storage
from mealmill.sources.snapshot import read_table, table_path
from mealmill.streaming import copies, monitors, sales, sinks, stages
from mealmill.streaming.queue import process_closed_batches
from mealmill.streaming.replay import backfill, replay
from tests.support import (
    ORDER,
    SimulatedCrash,
    assert_matches_sql,
    with_scan_counter,
    crash,
    raw_orders,
    record_reads,
    collect_rows,
    stored_orders,
    collect_values,
)


def with_lost_commits(job):
    """Patch the job to delete its latest commit after each run and reprocess that micro-batch."""
    original_start = job.start

    def start_twice(stream, **options):
        original_start(stream, **options).awaitTermination()
        commits_dir = Path(job.path("checkpoint/commits"))
        latest_id = max(
            int(file.name) for file in commits_dir.glob("[0-9]*") if file.name.isdigit()
        )
        for file in [
            *commits_dir.glob(f"{latest_id}"),
            *commits_dir.glob(f".{latest_id}.crc"),
        ]:
            file.unlink()
        return original_start(stream, **options)

    job.start = start_twice
    return job


def feed_and_process(job, df):
    df.write.mode("append").parquet(job.path("feed"))
    job.catch_up(job.file_source(job.path("feed")), state_partitions=1)


def message(spark, message_id, published, **overrides):
    row = (message_id, datetime(2024, 1, 6, published), json.dumps(ORDER | overrides))
    return create_small_df(spark, [row], schemas.MESSAGES)


@pytest.mark.parametrize(
    ("job_class", "statement"),
    [
        pytest.param(stages.IngestStream, streams_sql.ROUTED_MESSAGES, id="ingest"),
        pytest.param(stages.CurationStream, streams_sql.CURATED_MESSAGES, id="curate"),
        pytest.param(
            sales.DailyRevenueStream, streams_sql.DAILY_REVENUE, id="daily_revenue"
        ),
        pytest.param(monitors.QualityMonitor, streams_sql.HOURLY_QUALITY, id="quality"),
        pytest.param(
            monitors.DeliveryMonitor, streams_sql.HOURLY_DELIVERIES, id="delivery"
        ),
    ],
)
def test_results_are_independent_of_message_order(
    spark, lake, odd_snapshot, job_class, statement
):
    messages = read_table(spark, odd_snapshot, "order_messages")
    shuffled = messages.withColumn("turn", F.xxhash64("_metadata.row_index"))
    result = replay(
        with_lost_commits(job_class(lake)), shuffled, "turn", 3, state_partitions=2
    )
    assert_matches_sql(result.drop("publish_time", "payload"), odd_snapshot, statement)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("job_class", "export", "statement"),
    [
        (stages.DedupStream, "raw_orders", streams_sql.FIRST_DELIVERIES),
        (sales.DayCloseStream, "raw_orders", streams_sql.CLOSED_DAYS),
        (
            sales.CancellationRateStream,
            "landed_orders",
            streams_sql.LIVE_CANCELLATION_RATES,
        ),
    ],
    ids=["dedup", "day_close", "cancellation_rate"],
)
def test_large_export_is_backfilled_in_order(
    spark, lake, odd_snapshot, job_class, export, statement
):
    job = with_lost_commits(job_class(lake))
    path = table_path(odd_snapshot, export)
    result = backfill(job, path, max_bytes=storage.size_in_bytes(spark, path) // 3 + 1)
    assert storage.exists(spark, job.path("checkpoint/commits/2"))
    assert_matches_sql(result, odd_snapshot, statement)


def test_load_is_independent_of_batch_grouping(spark, lake, odd_snapshot):
    existing = read_table(spark, odd_snapshot, "warehouse_orders")
    lake.orders.rebuild(existing)
    raw = read_table(spark, odd_snapshot, "raw_orders")
    job = with_lost_commits(stages.LoadStream(lake))

    table = replay(job, raw, "batch_id", 2)

    inserted = table.exceptAll(existing).drop("loaded_at")
    assert_matches_sql(inserted, odd_snapshot, streams_sql.STREAMED_ORDERS)
    rejected = collect_values(lake.quarantine.read(), "arrival_seq")
    assert rejected and len(rejected) == len(set(rejected))


def test_interrupted_replay_resumes_without_duplicates(
    spark, lake, odd_snapshot, monkeypatch
):
    messages = read_table(spark, odd_snapshot, "order_messages")
    job = stages.IngestStream(lake)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(job, "catch_up", crash)
        replay(job, messages, "message_id", 2)

    routed = replay(job, messages, "message_id", 2)

    assert collect_values(routed, "message_id") == collect_values(
        messages, "message_id"
    )


def test_late_arriving_earlier_message_supersedes_counted_order(spark, lake):
    job = sales.DailyRevenueStream(lake)
    feed_and_process(job, message(spark, 3, published=12, restaurant_name="third"))
    assert collect_values(job.result(), "restaurant_name") == ["Third"]
    feed_and_process(job, message(spark, 2, published=11, order_status="cancelled"))
    assert collect_values(job.result(), "restaurant_name") == []
    feed_and_process(job, message(spark, 1, published=10, price=10))
    assert collect_rows(job.result()) == [
        (date(2024, 1, 5), "Tea House", 1, 10.0, 10.0, 4.0)
    ]


def test_dedup_state_expires_after_horizon(spark, lake):
    job = stages.CurationStream(lake, horizon="1 millisecond")
    first = message(spark, 1, published=10)
    feed_and_process(job, first.union(first))
    feed_and_process(job, message(spark, 2, published=10))
    feed_and_process(job, first)
    assert collect_values(job.result(), "message_id") == [1, 1, 2]


def test_monitor_counts_late_messages_and_redeliveries_within_horizon(spark, lake):
    job = monitors.DeliveryMonitor(lake, horizon="1 day")
    first = message(spark, 1, published=10)
    feed_and_process(job, first)
    feed_and_process(job, first.union(message(spark, 2, published=9)))
    assert collect_rows(
        job.result(), F.hour("window_start"), "messages", "redeliveries"
    ) == [
        (9, 1, 0),
        (10, 1, 1),
    ]


def test_day_is_published_once_and_late_orders_are_stored_separately(spark, lake):
    cutoff = datetime(2024, 1, 6, 2)
    job = sales.DayCloseStream(lake, grace=timedelta(hours=2))

    feed_and_process(
        job, raw_orders(spark, {"received_at": cutoff - timedelta(microseconds=1)})
    )
    assert job.result().count() == 0
    feed_and_process(
        job, raw_orders(spark, {"arrival_seq": 2, "received_at": cutoff, "phone": None})
    )
    published_files = job.result().inputFiles()
    late_order = {
        "arrival_seq": 3,
        "order_id": "late",
        "received_at": cutoff + timedelta(days=3),
    }
    feed_and_process(job, raw_orders(spark, late_order))

    assert collect_rows(job.result()) == [(date(2024, 1, 5), "Tea House", 1, 300.0)]
    assert job.result().inputFiles() == published_files
    assert collect_values(job.late_orders.read(), "order_id") == ["late"]


def test_hourly_quality_alert_does_not_stop_stream(spark, lake, caplog):
    job = monitors.QualityMonitor(lake)
    feed_and_process(job, message(spark, 1, published=10, price=-1))
    feed_and_process(job, message(spark, 2, published=11))
    alerts = [
        record.getMessage()
        for record in caplog.records
        if record.name == "mealmill.alerts"
    ]
    assert alerts == [
        "window_start 2024-01-06 10:00:00: 100.0% of the records are dirty"
    ]
    assert collect_values(job.result(), "alert") == [False, True]


def test_upsert_table_reads_only_changes_since_last_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 2)
    schema = "name string, value long"
    table = sinks.create_upsert_table(spark, str(tmp_path), schema, ["name"])
    for micro_batch_id, name in [(0, "a"), (1, "b"), (1, "b"), (2, "a")]:
        table.update(
            create_small_df(spark, [(name, micro_batch_id)], schema), micro_batch_id
        )

    assert collect_rows(table.read()) == [("a", 2), ("b", 1)]
    assert not any("changes/slot=0" in file for file in table.read().inputFiles())

    for micro_batch_id in range(3, 9):
        changes = [("c", micro_batch_id)] * (micro_batch_id != 8)
        table.update(create_small_df(spark, changes, schema), micro_batch_id)
    assert collect_rows(table.read()) == [("a", 2), ("b", 1), ("c", 7)]
    assert len(list(tmp_path.glob("*/slot=*"))) == 6


def test_superseding_message_reads_only_its_order_partition(spark, lake):
    job = sales.DailyRevenueStream(lake)
    feed_and_process(job, message(spark, 2, published=12))
    feed_and_process(job, message(spark, 3, published=12, order_id="other", price=1))
    for file in max(Path(job.counted.path).glob("key_seen_at=*")).rglob("*.parquet"):
        file.write_text("deliberately corrupted, so that reading it would fail")
    feed_and_process(job, message(spark, 1, published=10, price=10))
    assert collect_values(job.result(), "total_revenue") == [11.0]


def test_message_id_is_stored_once_after_local_state_expires(spark, lake, monkeypatch):
    monkeypatch.setattr(copies, "LOCAL_MEMORY", "1 millisecond")
    job = stages.CurationStream(lake)
    for message_id in 1, 2, 1:
        feed_and_process(job, message(spark, message_id, published=10))

    reader = spark.read.format("statestore").option("path", job.path("checkpoint"))
    state_dfs = [
        reader.option("operatorId", op_id).load().select("key.message_id")
        for op_id in (0, 1)
    ]
    assert collect_values(state_dfs[0].union(state_dfs[1]), "message_id").count(2) == 1
    assert collect_values(job.result(), "message_id") == [1, 2]


def test_small_ordered_backfill_resumes_from_checkpoint(spark, lake, tmp_path):
    raw_orders(spark, {}, {}, {}, {"order_id": "ORD1"}).write.parquet(
        str(tmp_path / "export")
    )
    job = stages.DedupStream(lake)
    assert collect_values(backfill(job, str(tmp_path / "export")), "arrival_seq") == [
        1,
        2,
        3,
    ]
    assert storage.exists(spark, job.path("checkpoint/commits/1"))


def test_dedup_stream_fails_on_out_of_order_duplicate(spark, lake):
    job = stages.DedupStream(lake)
    feed_and_process(job, raw_orders(spark, {"arrival_seq": 5}))
    with pytest.raises(StreamingQueryException, match="earlier copy"):
        feed_and_process(job, raw_orders(spark, {"arrival_seq": 4}))


def test_load_stream_alerts_and_allows_redelivery_but_rejects_split_batch(
    spark, lake, caplog
):
    job = stages.LoadStream(lake)
    batch = raw_orders(spark, {}, {"price": -1.0})
    feed_and_process(job, batch)
    feed_and_process(job, batch)
    with pytest.raises(StreamingQueryException, match="b1 was loaded from a part"):
        feed_and_process(
            job,
            raw_orders(spark, {"arrival_seq": 3, "order_id": "rest", "rating": None}),
        )

    assert collect_values(job.result(), "order_id") == ["ORD1"]
    assert collect_values(lake.landing.read(), "order_id") == ["ORD1"]
    assert "b1: 50.0% of the records are dirty" in caplog.text


def test_micro_batch_load_avoids_redundant_scans(spark, lake, monkeypatch):
    orders, scan_count = with_scan_counter(
        raw_orders(spark, {}, {"order_id": None}, {"phone": None})
    )
    landing_reads = record_reads(monkeypatch, lake.landing)

    stages.LoadStream(lake)._load(orders, 0)

    assert (scan_count(), len(landing_reads)) == (2, 1)
    assert collect_values(lake.orders.read(), "order_id") == [None, "ORD1"]


def test_stream_load_reads_back_only_affected_date_partitions(spark, tmp_path):
    # This date does not exist in Java's legacy hybrid Julian/Gregorian calendar.
    calendar_gap_order = {"batch_id": "b2", "order_timestamp": "1582-10-10 12:00:00"}
    raw = raw_orders(spark, {}, {"order_timestamp": None}, calendar_gap_order)
    raw.write.parquet(table_path(tmp_path, "raw_orders"))
    existing = stored_orders(
        spark, {"order_id": "A"}, {"order_id": "B", "order_date": date.max}
    )
    existing.write.parquet(table_path(tmp_path, "warehouse_orders"))

    inserted = streams.stream_load(spark, str(tmp_path))

    assert collect_values(inserted, "order_id") == ["ORD1", "ORD2", "ORD3"]
    assert not any(f"order_date={date.max}" in file for file in inserted.inputFiles())


def test_reports_include_queue_messages_only_from_closed_batches(spark, lake, caplog):
    stream = with_lost_commits(stages.IngestStream(lake))
    unrated = message(spark, 5, published=22, order_id="unrated", rating=None)
    feed_and_process(stream, unrated.union(message(spark, 4, published=12, rating=5.0)))
    feed_and_process(
        stream, unrated.union(message(spark, 6, published=23, order_id="next day"))
    )
    feed_and_process(stream, message(spark, 9, published=11, rating=1.0))
    for message_id in 7, 8:
        feed_and_process(
            stream,
            message(spark, message_id, 9, order_id="shouted", order_status="COMPLETED"),
        )

    edition = process_closed_batches(stream, closed_by=datetime(2024, 1, 6, 23))

    assert collect_rows(lake.orders.read(), "order_id", "rating") == [
        ("ORD1", 1.0),
        ("unrated", 1.0),
    ]
    assert collect_values(edition.reports()["top_restaurants"], "total_orders") == [2]
    assert "20240106_230000: 40.0% of the records are dirty" in caplog.text
    assert all(
        "shouted" in text
        for text in collect_values(lake.quarantine.read(), "original_text")
    )

    feed_and_process(stream, message(spark, 1, published=8, order_id="days late"))
    process_closed_batches(stages.IngestStream(lake))
    assert collect_values(lake.orders.read(), "order_id") == [
        "ORD1",
        "days late",
        "next day",
        "unrated",
    ]
    assert collect_values(replay_quarantine(lake, "again"), "disposition") == [
        "recovered",
        "superseded",
    ]
