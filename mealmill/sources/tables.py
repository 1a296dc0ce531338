"""Tables partitioned by order date and clustered by restaurant.

Plain Parquet has no transactions, so a table must have one writer at a time.
"""

from collections.abc import Collection, Iterable, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mealmill.errors import SchemaError
from mealmill.sources import storage
from mealmill.sources.partitions import PartitionedFolder
from mealmill.sources.rewrites import RewriteManager

# Optional column in a rewrite. Rows with the same date and file number are written to one file.
FILE_NUMBER = "_file_number"


def sort_dates(dates: Iterable[date | None]) -> list[date | None]:
    """Sort dates in ascending order, nulls last."""
    return sorted(dates, key=lambda day: day or date.max)


def order_date_in(dates: Collection[date | None]) -> Column:
    """Build a null-safe predicate for ``order_date`` being in ``dates``, which may include None."""
    day = F.col("order_date")
    return (day.isNotNull() & day.isin(list({*dates} - {None}))) | (
        day.isNull() & (None in dates)
    )


def _parse_dates(date_strings: Iterable[str | None]) -> list[date | None]:
    return [day and date.fromisoformat(day) for day in date_strings]


class DatePartitionedTable(PartitionedFolder):
    """A Parquet table with one partition per ``order_date``, including null."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        cluster_by: Sequence[str],
    ):
        super().__init__(spark, path, schema, "order_date")
        self._order = [self.column, *cluster_by]
        self._definition = f"{path}/_schema"
        self.rewrites = RewriteManager(spark, f"{path}/_rewrites", self._publish)

    def prepare(self) -> None:
        """Create the table or validate its schema, then complete any interrupted rewrite."""
        expected_schema = self.schema.simpleString()
        if not storage.exists(self.spark, self._definition):
            storage.create_text_file_atomically(
                self.spark, self._definition, expected_schema
            )
        elif (
            stored_schema := storage.read_text(self.spark, self._definition)
        ) != expected_schema:
            raise SchemaError(
                f"{self.path} holds a table of {stored_schema}, not of {expected_schema}"
            )
        self.rewrites.finish()

    def dates(self) -> list[date | None]:
        """Return the dates that have a partition directory, including empty partitions."""
        return _parse_dates(self.partitions())

    def clustered(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort the rows, so a skewed date or restaurant spans many files."""
        projected = df.select(*self.schema.names)
        return projected.repartitionByRange(*self._order).sortWithinPartitions(
            *self._order
        )

    def append(self, df: DataFrame) -> None:
        """Append the rows, matching columns by name."""
        with self._changing(()):
            super().append(self.clustered(df))

    def replace(self, df: DataFrame, values: Collection[date | None] = ()) -> None:
        """Overwrite the date partitions present in ``df`` and clear any others in ``values``."""
        with self._changing(values):
            super().replace(self.clustered(df), values)

    def rebuild(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``, which must not read from this table."""
        self.prepare()
        self.replace(df, self.dates())

    def rewrite(
        self, df: DataFrame, dates: Sequence[date | None], purpose: str | None = None
    ) -> None:
        """Overwrite the given dates with clustered rows, which may come from the table itself.

        If the rewrite is interrupted, ``prepare`` completes it.
        """
        columns = [
            name for name in (*self.schema.names, FILE_NUMBER) if name in df.columns
        ]
        date_strings = [day and str(day) for day in dates]
        self.rewrites.apply(df.select(*columns), dates=date_strings, purpose=purpose)

    def rewritten_dates(self, rewrite_id: str) -> list[date | None]:
        """Return the dates replaced by a rewrite, for use by downstream tables."""
        return _parse_dates(self.rewrites.notes(rewrite_id)["dates"])

    def read_day(self, day: date) -> DataFrame:
        """Read the rows for one date, scanning only its partition."""
        return self.read([day]).filter(F.col(self.column) == F.lit(day))

    def _publish(self, df: DataFrame, metadata: dict) -> None:
        if FILE_NUMBER in df.columns:
            df = df.repartition(self.column, FILE_NUMBER)
        dates = _parse_dates(metadata["dates"])
        with self._changing(dates):
            super().replace(df.sortWithinPartitions(*self._order), dates)

    def _changing(self, dates: Collection[date | None]) -> AbstractContextManager:
        """Return the context that wraps each write; the write may leave ``dates`` empty."""
        return nullcontext()
