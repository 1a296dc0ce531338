"""SparkSession configuration and helpers that depend only on a session."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Jobs run many small query plans. These settings cut per-plan overhead by avoiding Python call
# site capture, verbose plan descriptions, per-session class loaders and repeated code compilation.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}

# For each overridden setting: the original session value, then each active context's override.
_active_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_settings_lock = Lock()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or the overrides."""
    options = SESSION_DEFAULTS | dict(overrides or {})
    return SparkSession.builder.appName("mealmill").config(map=options).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    Contexts in different threads may overlap; the original value is restored when the last exits.
    """
    context_id = object()
    with _settings_lock:
        for key, value in values.items():
            _active_overrides.setdefault(
                (spark, key), {None: spark.conf.get(key, None)}
            )[context_id] = value
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        with _settings_lock:
            for key in values:
                _restore_setting(spark, key, context_id)


def _restore_setting(spark: SparkSession, key: str, context_id: object) -> None:
    values_by_context = _active_overrides[spark, key]
    del values_by_context[context_id]
    if len(values_by_context) == 1:
        del _active_overrides[spark, key]
    if (value := [*values_by_context.values()][-1]) is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to improve cluster utilisation and return the results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run at once, based on default parallelism."""
    return spark.sparkContext.defaultParallelism


def as_schema(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as empty."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in as_schema(schema)
    ]
    return spark.range(1).select(*columns).limit(0)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as per-batch metadata, using Arrow to avoid Python workers."""
    schema = as_schema(schema)
    columns = [list(values) for values in zip(*rows)]
    if not columns:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(pa.table(columns, names=schema.names), schema)
