"""Shared fixtures for the Spark session and test data directories."""

import os
import threading

import pytest

from mealmill.operators import keys, skew
from mealmill.session import build_session, settings
from mealmill.sources import zones
from mealmill.sources.inbox import Inbox
from mealmill.sources.lake import Lake
from tests.odd_snapshot import write_edge_case_snapshot

# The tests run thousands of tiny jobs, so startup time matters more than peak throughput.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=1g",
    "-XX:+UseParallelGC",
)

MAX_LOSSES = 25
SECONDS_BETWEEN_LOSSES = 0.2


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session in a time zone with DST; results must not depend on the zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.sql.shuffle.partitions": "8",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def snapshots():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def snapshot(snapshots):
    return os.path.join(snapshots, "sf0.01")


@pytest.fixture(scope="session")
def large_snapshot(snapshots):
    """Return the path to a snapshot large enough to evaluate models and estimates."""
    return os.path.join(snapshots, "sf0.1")


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory):
    return write_edge_case_snapshot(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def inbox(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return Inbox(spark, str(tmp_path / "inbox"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force large-scale query plans on small data: disable broadcasts and split hot keys."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(keys, "SIEVE_WORDS", 8)
    monkeypatch.setattr(zones, "MOST_NAMED_BATCHES", 2)
    monkeypatch.setattr(skew, "SMALLEST_LANE_ROWS", 10)
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def losing_shuffle_output(spark):
    """Simulate executor loss by repeatedly unregistering shuffle output."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    executor_id = spark.conf.get("spark.executor.id")
    stop_event = threading.Event()

    def drop_shuffle_output():
        for _ in range(MAX_LOSSES):
            if not stop_event.wait(SECONDS_BETWEEN_LOSSES):
                tracker.removeOutputsOnExecutor(executor_id)

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()
