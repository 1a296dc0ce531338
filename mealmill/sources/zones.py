"""Data lake zones: batch-partitioned directories that hold orders between pipeline stages."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mealmill.errors import MissingBatchError
from mealmill.functions.amounts import without_nan
from mealmill.functions.csv_fields import unless_missing
from mealmill.operators.skew import Lookup
from mealmill.schemas import LANDED_ORDERS, LANDING, QUARANTINE, ROUTED_ORDERS
from mealmill.session import run_concurrently, create_small_df
from mealmill.sources import storage
from mealmill.sources.journal import Journal
from mealmill.sources.partitions import PARQUET, FileFormat, PartitionedFolder
from mealmill.sources.rewrites import RewriteManager
from mealmill.sources.scratch import materialise, scratch_scope

# A batch selection: batch ids, a DataFrame with one ``batch_id`` per batch, or None for all.
Batches = Iterable[str] | DataFrame | None

# Spark's CSV defaults trim whitespace, treat backslashes as escapes and split values at line
# breaks. Multiline CSV files are not splittable across tasks, so their size is capped.
_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}
CSV = FileFormat(
    "csv",
    read_options=_CSV_DIALECT
    | {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"},
    write_options=_CSV_DIALECT
    | {
        "quoteAll": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": 500_000,
    },
)

FILE_FORMATS = {file_format.name: file_format for file_format in (PARQUET, CSV)}

# A DataFrame selecting up to this many batches is read by partition path; larger ones use a join.
MOST_NAMED_BATCHES = 1000

_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def make_batch_id(created_at: datetime) -> str:
    """Format a creation time as a batch id."""
    return f"{created_at:%Y%m%d_%H%M%S}"


def pack_extra_fields(names: Sequence[str]) -> Column:
    """Serialise the named columns to JSON, so that a zone's schema is the same for every feed."""
    columns = [F.col(f"`{name.replace('`', '``')}`") for name in names]
    return (
        F.to_json(F.struct(*columns), _LOSSLESS_JSON_OPTIONS)
        if names
        else F.lit(None).cast("string")
    )


def unpack_extra_fields(df: DataFrame, schema: str) -> DataFrame:
    """Parse ``extra_fields`` into the columns in ``schema``; missing fields become null."""
    unpacked = F.from_json("extra_fields", schema, _LOSSLESS_JSON_OPTIONS).alias(
        "_extra"
    )
    return df.select("*", unpacked).select(*df.columns, "_extra.*")


class Zone(PartitionedFolder):
    """A directory partitioned by ``batch_id``. Ids sort chronologically; batches may be empty.

    A manifest tracks stored batches, including empty ones, and removed batches. Dynamic partition
    overwrite only replaces partitions that receive rows, so a batch is cleared by writing a null
    placeholder row, which reads filter out. No operation needs a call or a Spark job per batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: FileFormat = PARQUET,
        served_columns: Sequence[str] | None = None,
        manifest: str | None = None,
    ):
        super().__init__(spark, path, schema, "batch_id", file_format)
        self.served_columns = served_columns or schema.names
        self.manifest = Journal(
            spark, manifest or f"{path}/_manifest", "is_present boolean"
        )
        self.rewrites = RewriteManager(
            spark, f"{path}/_rewrites", lambda df, _: self._overwrite(df)
        )
        self._never_null = (
            "arrival_seq" if "arrival_seq" in schema.names else "is_weekend"
        )

    def batch_ids(self, requested_ids: Iterable[str] | None = None) -> list[str]:
        """Return the requested batch ids (default: all), oldest first.

        Raises ``MissingBatchError`` if the zone is empty or a requested batch is missing.
        """
        return sorted(batch_id for batch_id, _ in self.sizes(requested_ids).collect())

    def latest_batch_id(self) -> str:
        """Return the latest batch id without reading any batch data."""
        latest_id = self._listed().agg(F.max("batch_id")).first()[0]
        if latest_id is None:
            raise MissingBatchError(f"there is no batch in {self.path}")
        return latest_id

    def sizes(
        self, batches: Batches = None, counted_in: str | None = None
    ) -> DataFrame:
        """Return the row count of each selected batch as ``batch_rows``.

        Raises ``MissingBatchError`` if the zone is empty or a requested id is missing. If
        ``batches`` is a DataFrame with the counts recorded at write time, pass that column's name
        as ``counted_in`` to avoid scanning the zone.
        """
        if counted_in:
            return batches.select("batch_id", F.col(counted_in).alias("batch_rows"))
        if batches is None:
            self.latest_batch_id()
            selected_batches = self._listed()
        elif isinstance(batches, DataFrame):
            selected_batches = batches.select("batch_id")
        else:
            selected_batches = self._frame_of(batches := list(batches))
            missing_batches = selected_batches.subtract(self._listed()).collect()
            if missing_ids := sorted(batch_id for batch_id, in missing_batches):
                raise MissingBatchError(
                    f"{self.path} has no batch {', '.join(missing_ids)}"
                )
        df = self.stored(batches).select("batch_id", self._never_null)
        with_empty_batches = df.unionByName(selected_batches, allowMissingColumns=True)
        return with_empty_batches.groupBy("batch_id").agg(
            F.count(self._never_null).alias("batch_rows")
        )

    def stored(self, batches: Batches = None) -> DataFrame:
        """Read the selected batches with all columns as written, excluding placeholder rows."""
        if not isinstance(batches, DataFrame):
            return super().read(batches).filter(F.col(self._never_null).isNotNull())
        id_rows = batches.select("batch_id").take(MOST_NAMED_BATCHES + 1)
        if len(id_rows) <= MOST_NAMED_BATCHES:
            return self.stored(batch_id for batch_id, in id_rows)
        batch_lookup = Lookup(batches.select("batch_id"), ["batch_id"])
        return batch_lookup.attach(self.stored(), "left_semi").select(
            *self.schema.names
        )

    def read(self, values: Batches = None) -> DataFrame:
        """Read the orders in the selected batches. CSV missing-value markers become null."""
        df = self.stored(values).select(*self.served_columns)
        if self.file_format is not CSV:
            return df
        converters = {"string": unless_missing, "double": without_nan}
        return df.withColumns(
            {
                name: converters[dtype](F.col(name))
                for name, dtype in df.dtypes
                if dtype in converters and name != self.column
            }
        )

    def read_latest(self) -> DataFrame:
        """Read the latest batch without listing or reading the files of older ones."""
        return self.read([self.latest_batch_id()])

    def replace(self, df: DataFrame, values: Iterable[str] = ()) -> None:
        """Overwrite the batches present in ``df`` and clear any others in ``values``."""
        batches = df.select("batch_id").union(self._frame_of(values)).distinct()
        self.store(df, batches.withColumn("is_present", F.lit(True)))

    def store(self, df: DataFrame, batches: DataFrame) -> None:
        """Overwrite the batches with ``df``; those with ``is_present`` false are marked removed."""
        self.blank(batches)
        self._overwrite(df)
        self.manifest.record(batches)

    def withdraw(self, batches: DataFrame) -> None:
        """Clear the batches and mark them removed, hiding them from downstream stages."""
        if storage.exists(self.spark, self.path) and not batches.isEmpty():
            self.blank(batches)
            self.manifest.record(batches.withColumn("is_present", F.lit(False)))

    def blank(self, batches: DataFrame) -> None:
        """Clear the batches by overwriting each non-empty one with a placeholder row."""
        if not storage.exists(self.spark, self.path):
            return
        self.rewrites.finish()
        non_empty_ids = self.stored(batches).select("batch_id")
        if not non_empty_ids.isEmpty():
            with scratch_scope(self.spark):
                placeholders = materialise(non_empty_ids.distinct())
                self._overwrite(
                    placeholders.unionByName(self.stored([]), allowMissingColumns=True)
                )

    def _overwrite(self, df: DataFrame) -> None:
        super().replace(df)

    def _listed(self) -> DataFrame:
        """List the batches marked present in the manifest, plus untracked batch directories."""
        encoded_id = F.regexp_extract("path", "/batch_id=([^/]+)$", 1)
        batch_id = F.url_decode(F.replace(encoded_id, F.lit("+"), F.lit("%2B"))).alias(
            "batch_id"
        )
        return (
            storage.list_children(self.spark, self.path)
            .filter(encoded_id != "")
            .select(batch_id, F.lit(True).alias("is_present"))
            .union(self.manifest.latest())
            .groupBy("batch_id")
            .agg(F.every("is_present").alias("is_present"))
            .filter("is_present")
            .select("batch_id")
        )

    def _frame_of(self, batch_ids: Iterable[str]) -> DataFrame:
        return create_small_df(
            self.spark, [[batch_id] for batch_id in batch_ids], "batch_id string"
        )


class IngestionZones:
    """The landing and quarantine zones, which share a single write and manifest."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: FileFormat = PARQUET
    ):
        def create_zone(name: str, columns: Sequence[str]) -> Zone:
            manifest_path = f"{path}/_manifest"
            return Zone(
                spark,
                f"{path}/zone={name}",
                ROUTED_ORDERS,
                file_format,
                columns,
                manifest_path,
            )

        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.landing = create_zone(LANDING, LANDED_ORDERS.names)
        self.quarantine = create_zone(QUARANTINE, ROUTED_ORDERS.names)

    def store(self, routed_orders: DataFrame, batches: DataFrame) -> None:
        """Store batches as ``Zone.store`` does, routing each row by its ``zone`` column.

        Every batch is registered in both zones, even if one receives no rows.
        """
        self.landing.blank(batches)
        self.quarantine.blank(batches)
        df = routed_orders.select("zone", *ROUTED_ORDERS.names)
        self.file_format.replace_partitions(df, self.path, "zone", "batch_id")
        self.landing.manifest.record(batches)

    def read(self, batches: Batches = None) -> DataFrame:
        """Read both zones, adding a ``zone`` column that identifies each row's source."""
        landed, quarantined = run_concurrently(
            self.spark,
            lambda: self.landing.read(batches).withColumn("zone", F.lit(LANDING)),
            lambda: self.quarantine.read(batches).withColumn("zone", F.lit(QUARANTINE)),
        )
        return landed.unionByName(quarantined, allowMissingColumns=True)
