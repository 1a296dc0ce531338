"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from mealmill import cli
from mealmill.cli import BATCH_STOPPED, COULD_NOT_RUN, SUCCEEDED, main
from mealmill.streaming.sales import DayCloseStream
from mealmill.streaming.stages import DedupStream
from tests.support import (
    HEADER,
    csv_line,
    write_inbox_files,
    raw_orders,
    collect_rows,
    collect_values,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def files(inbox):
    """Return the path of an inbox with one valid order and one with a wrongly cased status."""
    lines = [
        HEADER,
        csv_line(),
        csv_line(order_id="ORD2", order_status="Completed", price=900),
    ]
    write_inbox_files(inbox, **{"20240105_230000": lines})
    return inbox.path


def test_generated_batch_has_1800_valid_and_200_quarantined_orders(lake, tmp_path):
    assert main(["generate", str(tmp_path / "inbox")]) == SUCCEEDED
    assert main(["ingest", str(tmp_path / "inbox"), lake.root]) == SUCCEEDED
    assert (lake.landing.read().count(), lake.quarantine.read().count()) == (1800, 200)


def test_run_is_idempotent(lake, files, capsys):
    assert main(["run", files, lake.root]) == SUCCEEDED
    loaded = collect_rows(lake.orders.read())
    assert main(["run", files, lake.root]) == SUCCEEDED
    assert len(loaded) == 1 and collect_rows(lake.orders.read()) == loaded
    assert capsys.readouterr().out.count("|Tea House") == 2


def test_stages_run_individually_on_latest_batch(spark, lake, files, tmp_path):
    assert main(["ingest", files, lake.root]) == SUCCEEDED
    for command in (
        "replay-quarantine",
        "transform",
        "load",
        "summarise",
        "remask",
        "compact",
    ):
        assert main([command, lake.root]) == SUCCEEDED
    assert collect_values(lake.orders.read(), "order_id") == ["ORD2"]
    assert main(["load", lake.root]) == BATCH_STOPPED
    assert main(["load", lake.root, "--on-conflict", "skip"]) == SUCCEEDED
    assert main(["reprocess", lake.root]) == SUCCEEDED

    query = "SELECT order_id FROM warehouse_orders WHERE price < :most AND city = :city"
    parameter_args = ["--parameter", "most=500", "--parameter", "city=Easton"]
    output_path = str(tmp_path / "cheap")
    assert (
        main(["sql", lake.root, query, *parameter_args, "--output", output_path])
        == SUCCEEDED
    )
    assert collect_values(spark.read.parquet(output_path), "order_id") == ["ORD1"]


def test_stage_reports_missing_input(lake, caplog):
    assert main(["transform", lake.root]) == COULD_NOT_RUN
    assert "there is no batch" in caplog.text


def test_nightly_exit_code_reports_failed_batch(spark, lake, tmp_path):
    raw_orders(spark, {"order_timestamp": "soon"}).write.parquet(str(tmp_path / "feed"))
    args = ["nightly", str(tmp_path / "feed"), lake.root, "--feed-format", "parquet"]
    assert main(args) == BATCH_STOPPED


def test_stream_processes_available_data_and_stops(spark, lake, tmp_path):
    raw_orders(spark, {}, {"order_id": "ORD1"}).write.parquet(str(tmp_path / "feed"))
    assert main(["stream", "dedup", str(tmp_path / "feed"), lake.root]) == SUCCEEDED
    assert collect_values(DedupStream(lake).result(), "arrival_seq") == [1]


def test_runs_query_by_name(snapshot, capsys):
    assert main(["query", "status_distribution", snapshot]) == SUCCEEDED
    assert "refunded" in capsys.readouterr().out


def test_report_shows_latest_batches_and_persists_all(
    spark, lake, inbox, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "SHOWN_ROWS", 1)
    write_inbox_files(inbox, oldest=[HEADER], tonight=[HEADER])
    assert main(["ingest", inbox.path, lake.root]) == SUCCEEDED
    assert "|tonight" in capsys.readouterr().out
    report_df = spark.read.parquet(lake.path("runs/*/ingested"))
    assert collect_values(report_df, "batch_id") == ["oldest", "tonight"]


def test_commands_leave_no_files_in_checkpoint_dir(spark, lake, files, snapshot):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(checkpoint_dir.iterdir())
    assert main(["ingest", files, lake.root]) == SUCCEEDED
    assert main(["replay-quarantine", lake.root]) == SUCCEEDED
    assert main(["query", "scan_latest_batch", snapshot]) == SUCCEEDED
    assert set(checkpoint_dir.iterdir()) == entries_before


def test_stream_accepts_only_supported_options(spark, lake, tmp_path):
    raw_orders(spark, {}).write.parquet(source := str(tmp_path / "feed"))
    assert main(["stream", "dedup", source, lake.root, "--grace", "0"]) == COULD_NOT_RUN
    assert main(["stream", "day_close", source, lake.root, "--grace", "0"]) == SUCCEEDED
    assert collect_values(DayCloseStream(lake).late_orders.read(), "order_id") == [
        "ORD1"
    ]


def test_catalog_table_supports_load_rekey_erase_and_rollback(
    spark, lake, inbox, monkeypatch
):
    write_inbox_files(
        inbox, b1=[HEADER, csv_line(order_timestamp="2024-01-05T12:00:00")]
    )
    raw_orders(spark, {}).write.parquet(requests_path := lake.path("requests"))
    table_args = [lake.root, "--table-name", "orders_from_commands"]

    assert main(["nightly", inbox.path, *table_args]) == BATCH_STOPPED
    assert (
        main(["release", *table_args, "--time-format", "yyyy-MM-dd'T'HH:mm:ss"])
        == SUCCEEDED
    )
    monkeypatch.setenv(cli.TOKEN_KEY_ENV_VAR, "made up for the test")
    assert (
        main(["rekey", *table_args])
        == main(["erase", *table_args, requests_path])
        == SUCCEEDED
    )

    [order] = spark.table("orders_from_commands").collect()
    assert (order.order_hour, order.phone) == (12, None)
    assert main(["rollback", *table_args, str(order.loaded_at)]) == SUCCEEDED
    assert spark.table("orders_from_commands").isEmpty()
