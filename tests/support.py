"""Test data builders and assertion helpers.

All names, phone numbers and addresses in the tests are synthetic.
"""

import math
import os
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mealmill import schemas
from mealmill.session import create_small_df
from mealmill.sources.partitions import PartitionedFolder
from mealmill.sources.snapshot import TABLE_SCHEMAS, table_path

HEADER = ",".join(schemas.ORDER_FIELDS)

ORDER = {
    "order_id": "ORD1",
    "customer_name": "Ann Lee",
    "phone": "9000000001",
    "address": "1, Mill Lane, Easton",
    "restaurant_name": "tea house",
    "food_item": "veg roll",
    "price": 300.0,
    "order_status": "completed",
    "order_timestamp": "2024-01-05 23:59:00",
    "rating": 4.0,
}

CURATED_ORDER = {
    "batch_id": "b1",
    "order_id": "ORD1",
    "customer_name": "Ann ***",
    "phone": "5d1ce093d11f0937",
    "restaurant_name": "Tea House",
    "food_item": "Veg Roll",
    "price": 300.0,
    "order_status": "completed",
    "order_timestamp": datetime(2024, 1, 5, 23, 59),
    "rating": 4.0,
    "city": "Easton",
    "order_hour": 23,
    "order_date": date(2024, 1, 5),
    "is_weekend": False,
    "price_bucket": "mid",
}

STORED_ORDER = CURATED_ORDER | {"is_weekend": 0, "loaded_at": datetime(2024, 1, 6, 23)}


class SimulatedCrash(Exception):
    """Raised to simulate a process crash in the middle of a job."""


def crash(*arguments, **options):
    raise SimulatedCrash


@contextmanager
def crashing_after_append(monkeypatch, table, condition):
    """Make the first append in the block write only rows matching ``condition``, then crash."""
    original_append = table.append

    def partial_append(df):
        original_append(df.filter(condition))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(table, "append", partial_append)
        yield


@contextmanager
def crashing_while_swapping(monkeypatch, folder):
    """Make the first overwrite of ``folder`` in the block write only one row, then crash."""
    original_replace = PartitionedFolder.replace

    def partial_replace(target, df, values=()):
        original_replace(target, df.limit(1) if target is folder else df, values)
        if target is folder:
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedFolder, "replace", partial_replace)
        yield


def with_scan_counter(df):
    """Return an instrumented copy of ``df`` and a function that reports its scan count."""
    row_count = df.count()
    rows_scanned = df.sparkSession.sparkContext.accumulator(0)
    counter_udf = F.udf(
        lambda: rows_scanned.add(1) or True, "boolean"
    ).asNondeterministic()
    return df.filter(counter_udf()), lambda: rows_scanned.value / row_count


def record_reads(monkeypatch, folder):
    """Spy on ``folder.read`` and return a list that records the path on each call."""
    reads, original_read = [], PartitionedFolder.read

    def read_spy(target, values=None):
        if target is folder:
            reads.append(target.path)
        return original_read(target, values)

    monkeypatch.setattr(PartitionedFolder, "read", read_spy)
    return reads


def read_all_files(root):
    """Return the contents of all non-hidden files under ``root`` as a single string."""

    def read_file(file):
        if file.suffix == ".parquet":
            return str(pq.ParquetFile(file).read().to_pylist())
        return file.read_text()

    return " ".join(
        read_file(file) for file in Path(root).rglob("[!.]*") if file.is_file()
    )


def _make_dataframe(spark, schema, defaults, changes):
    rows = [
        defaults | {"arrival_seq": seq, "order_id": f"ORD{seq}"} | overrides
        for seq, overrides in enumerate(changes, start=1)
    ]
    return create_small_df(
        spark, [[row[name] for name in schema.names] for row in rows], schema
    )


def raw_orders(spark, *changes):
    """Build one raw order from valid defaults per dict of field overrides, numbered from 1."""
    defaults = ORDER | {"batch_id": "b1", "received_at": datetime(2024, 1, 6)}
    return _make_dataframe(spark, schemas.RAW_ORDERS, defaults, changes)


def landed_orders(spark, *changes):
    return raw_orders(spark, *changes).drop("received_at")


def curated_orders(spark, *changes):
    return _make_dataframe(spark, schemas.CURATED_ORDERS, CURATED_ORDER, changes)


def stored_orders(spark, *changes):
    return _make_dataframe(spark, schemas.WAREHOUSE_ORDERS, STORED_ORDER, changes)


def csv_line(**changes):
    """Format the default order, with any overrides, as a CSV line matching ``HEADER``."""
    return ",".join(f'"{value}"' for value in (ORDER | changes).values())


def write_inbox_files(inbox, **lines_by_batch):
    """Write one CSV file per batch to the inbox."""
    for batch_id, lines in lines_by_batch.items():
        Path(inbox.path, f"{batch_id}.csv").write_text("\n".join(lines))


def evaluate(spark, column_func, inputs, data_type="string"):
    """Apply a column function to each input and return the results in input order."""
    df = create_small_df(spark, enumerate(inputs), f"number long, value {data_type}")
    return [
        value
        for _, value in sorted(df.select("number", column_func(df.value)).collect())
    ]


def collect_rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.select(*columns or df.columns).collect()), key=_sort_key
    )


def collect_values(df, column):
    return [value for value, in collect_rows(df, column)]


def collect_batch_ids(batches_df):
    return collect_values(batches_df, "batch_id")


def run_in_duckdb(snapshot, query):
    """Run a SQL query on the snapshot tables in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = table_path(snapshot, name)
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, snapshot, query):
    """Assert that ``df`` has the same columns and rows as the SQL result, ignoring row order."""
    columns, expected = run_in_duckdb(snapshot, query)
    assert df.columns == columns
    actual = collect_rows(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, sorted(expected, key=_sort_key)):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approximately, expected_row)
        )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _approximately(value):
    return (
        pytest.approx(value, rel=1e-11, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _sort_key(row):
    def value_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 6))
        return (0, 0) if value is None else (1, value)

    return tuple(map(value_key, row))
