"""The warehouse orders table, with a key index and cached totals to avoid full scans on load."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmill.errors import TableNameError
from mealmill.operators.keys import id_prefix, prefilter_by_incoming_ids
from mealmill.operators.tallies import filter_not_null
from mealmill.schemas import WAREHOUSE_ORDERS
from mealmill.session import run_concurrently
from mealmill.sources import storage
from mealmill.sources.journal import DatasetMetadata
from mealmill.sources.partitions import PartitionedFolder
from mealmill.sources.scratch import materialise
from mealmill.sources.tables import DatePartitionedTable, order_date_in

INDEX_BUCKETS = 1024


class Totals(NamedTuple):
    """The table's row count, null ID count, and the latest load timestamp ever assigned."""

    rows: int
    rows_without_id: int
    last_stamp: datetime

    @classmethod
    def of(cls, orders_df: DataFrame) -> "Totals":
        """Compute the totals for a DataFrame of warehouse orders."""
        totals_df = orders_df.agg(F.count("*"), F.count("order_id"), F.max("loaded_at"))
        row_count, rows_with_id, max_loaded_at = totals_df.first()
        return cls(row_count, row_count - rows_with_id, max_loaded_at or datetime.min)


class KeyIndex:
    """Maps each order ID to the date partitions that may contain it.

    IDs with the same prefix share a bucket, so writes and lookups of consecutive IDs touch only a
    few buckets. IDs are indexed before their orders are written and remain after they are deleted.
    The index can therefore return false positives (e.g. after a crash), but never false negatives.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "order_id string, order_date date, bucket int"
        self.entries = PartitionedFolder(spark, f"{path}/entries", schema, "bucket")
        self.ledger = DatasetMetadata(spark, f"{path}/ledger")

    def add(self, orders_df: DataFrame) -> None:
        """Append index entries for the given orders."""
        self.entries.append(self._laid_out(orders_df))

    def rebuild(self, orders_df: DataFrame) -> None:
        """Rebuild and compact the index. The caller must then call ``ledger.finish``."""
        self.entries.replace(self._laid_out(orders_df))

    def dates_of(self, incoming_df: DataFrame) -> DataFrame:
        """Return the incoming IDs found in the index, and possibly others, with candidate dates."""
        if not self.entries.partitions():
            return self.entries.read([]).drop("bucket")
        buckets = (
            filter_not_null(incoming_df, "order_id")
            .select(_index_bucket())
            .distinct()
            .collect()
        )
        candidates_df = prefilter_by_incoming_ids(
            self.entries.read(bucket for bucket, in buckets), incoming_df
        )
        return materialise(candidates_df.drop("bucket"))

    @staticmethod
    def _laid_out(orders_df: DataFrame) -> DataFrame:
        entries_df = filter_not_null(orders_df, "order_id").select(
            "order_id", "order_date", _index_bucket()
        )
        return entries_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", "order_id"
        )


class OrderTable(DatePartitionedTable):
    """The orders table, keyed by ``order_id`` across all date partitions.

    Once the table has a ``name``, every write through this object also updates the catalog. A
    ``rewrite`` that adds new IDs or moves orders to other dates must add them to ``index`` first.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, WAREHOUSE_ORDERS, ("restaurant_name", "order_id"))
        self.index = KeyIndex(spark, f"{path}/_keys")
        self.name: str | None = None
        self._totals = DatasetMetadata(spark, f"{path}/_totals")

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> "OrderTable":
        """Look up the table by name in the session catalog."""
        if not spark.catalog.tableExists(_quote_identifier(name)):
            raise TableNameError(f"the catalog has no table {name}")
        table = cls(spark, _get_table_location(spark, _quote_identifier(name)))
        table.name = _quote_identifier(name)
        return table

    def register(self, name: str) -> None:
        """Register the directory as an external table in the session catalog. No data is copied."""
        self.prepare()
        location = storage.qualify_path(self.spark, self.path)
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote_identifier(name)} ({self.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({self.column}) LOCATION '{escaped_location}'"
        )
        if (
            registered_location := _get_table_location(
                self.spark, _quote_identifier(name)
            )
        ) != location:
            raise TableNameError(
                f"{name} already names the table in {registered_location}"
            )
        self.name = _quote_identifier(name)
        self._update_catalog(self.dates())

    def listed_dates(self) -> list[date | None]:
        """Return the table's date partitions as registered in the catalog."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        days = [self._value_of(partition) for partition, in partitions]
        return [day and date.fromisoformat(day) for day in days]

    def as_seen(self, dates: Collection[date | None]) -> DataFrame:
        """Read the given dates as consumers do: through the catalog if the table is registered."""
        return (
            self.spark.table(self.name).filter(order_date_in(dates))
            if self.name
            else self.read(dates)
        )

    def near(self, incoming_df: DataFrame) -> DataFrame:
        """Return the stored orders matching the incoming IDs, possibly with false positives.

        Only the date partitions found in the key index are scanned.
        """
        if not self.index.ledger.is_settled():
            self.reindex()
        # The index covers every stored ID, so prefilter the table by its hits (usually few).
        index_hits_df = self.index.dates_of(incoming_df)
        dates = [
            day for day, in index_hits_df.select("order_date").distinct().collect()
        ]
        return (
            prefilter_by_incoming_ids(self.read(dates), index_hits_df)
            if dates
            else self.read([])
        )

    def reindex(self) -> None:
        """Rebuild the key index from the table, compacting its files and dropping stale IDs."""
        self.index.ledger.begin()
        if self.partitions():
            self.index.rebuild(self.read())
        self.index.ledger.finish()

    def totals(self) -> Totals:
        """Return the last load's cached totals, recomputing after any other write or a failure."""
        metadata = self._totals.facts()
        cached_timestamp = (
            datetime.fromisoformat(metadata["last_stamp"]) if metadata else datetime.min
        )
        if self._totals.is_settled():
            return Totals(
                metadata["rows"], metadata["rows_without_id"], cached_timestamp
            )
        recomputed = Totals.of(self.read())
        recomputed = recomputed._replace(
            last_stamp=max(recomputed.last_stamp, cached_timestamp)
        )
        self.note_totals(recomputed)
        return recomputed

    def note_totals(self, totals: Totals) -> None:
        """Record verified totals for the next load."""
        self._totals.finish(
            **totals._asdict() | {"last_stamp": totals.last_stamp.isoformat()}
        )

    def append(self, df: DataFrame) -> None:
        """Index and append the rows, resolving columns by name."""
        self.index.add(df)
        super().append(df)

    def replace(
        self, df: DataFrame, partition_values: Collection[date | None] = ()
    ) -> None:
        """Overwrite the date partitions in ``df`` and truncate any others in ``partition_values``."""
        self.index.add(df)
        super().replace(df, partition_values)

    def rebuild(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``, which must not read from this table."""
        self.prepare()
        self.index.ledger.begin()
        *_, totals = run_concurrently(
            self.spark,
            lambda: DatePartitionedTable.replace(self, df, self.dates()),
            lambda: self.index.rebuild(df),
            lambda: Totals.of(df),
        )
        self.index.ledger.finish()
        self.note_totals(totals)

    @contextmanager
    def _changing(self, dates: Collection[date | None]) -> Iterator[None]:
        self._totals.begin()
        yield
        if self.name:
            self._update_catalog(dates)

    def _update_catalog(self, replaced_dates: Collection[date | None]) -> None:
        """Add new date partitions to the catalog and drop those that are now empty."""
        dates_to_check = ({*self.dates()} - {*self.listed_dates()}) | {*replaced_dates}
        non_empty_dates = {
            day
            for day, in self.read(dates_to_check)
            .select(self.column)
            .distinct()
            .collect()
        }
        changes = ("ADD IF NOT", " ", non_empty_dates), (
            "DROP IF",
            ", ",
            dates_to_check - non_empty_dates,
        )
        for action, separator, dates in changes:
            date_literals = [f"'{day}'" if day else "NULL" for day in dates]
            if partition_specs := separator.join(
                f"PARTITION ({self.column} = {day})" for day in date_literals
            ):
                self.spark.sql(
                    f"ALTER TABLE {self.name} {action} EXISTS {partition_specs}"
                )
        self.spark.catalog.refreshTable(self.name)


def _index_bucket() -> Column:
    return F.pmod(F.hash(id_prefix()), F.lit(INDEX_BUCKETS)).alias("bucket")


def _quote_identifier(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _get_table_location(spark: SparkSession, table_name: str) -> str:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}").collect()
    location = next(value for name, value, _ in details if name == "Location")
    return storage.qualify_path(spark, location)
