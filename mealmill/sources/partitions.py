"""Hive-style partitioned datasets with partition-level overwrites."""

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from mealmill.session import as_schema, core_count, create_empty_df, settings
from mealmill.sources import storage

# Spark's name for the null partition, and the characters it escapes in other partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def load_paths(
    spark: SparkSession, reader: DataFrameReader, paths: list[str]
) -> DataFrame:
    """Load the paths with one listing task per core instead of Spark's one per directory."""
    with settings(spark, {_LISTING_PARALLELISM_SETTING: str(core_count(spark))}):
        return reader.load(paths)


def _scale_write_partition_size(spark: SparkSession) -> AbstractContextManager:
    """Scale the minimum AQE partition size for writes with the core count, up to 64 MB.

    With Spark's fixed 1 MB default, a large cluster produces many small files, while a small
    cluster writes a hundred table partitions sequentially.
    """
    return settings(
        spark, {_MIN_PARTITION_SIZE_SETTING: f"{min(16 * core_count(spark), 65536)}k"}
    )


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with the read and write options needed to round-trip data."""

    name: str
    read_options: Mapping[str, object] = field(default_factory=dict)
    write_options: Mapping[str, object] = field(default_factory=dict)

    def reader(self, spark: SparkSession, schema: StructType) -> DataFrameReader:
        """Return a reader for files written in this format with the given schema."""
        return spark.read.format(self.name).schema(schema).options(**self.read_options)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` in this format."""
        return df.write.format(self.name).options(**self.write_options)

    def replace_partitions(
        self, df: DataFrame, path: str, *partition_columns: str
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = (
            self.writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy(*partition_columns).save(path)


PARQUET = FileFormat("parquet")


class PartitionedFolder:
    """A dataset with a declared schema, stored as ``<path>/<column>=<value>/``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        column: str,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.path = path
        self.schema = as_schema(schema)
        self.column = column
        self.file_format = file_format

    def partitions(self) -> list[str | None]:
        """Return the partition values as strings, including those of empty partitions."""
        return [self._value_of(name) for name in self._folder_names()]

    def read(self, partition_values: Iterable | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in other partitions."""
        paths = self._paths_of(partition_values)
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.file_format.reader(self.spark, self.schema).option(
            "basePath", self.path
        )
        return load_paths(self.spark, reader, paths).select(*self.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append the rows, resolving columns by name."""
        writer = self.file_format.writer(df.select(*self.schema.names))
        with _scale_write_partition_size(self.spark):
            writer.mode("append").partitionBy(self.column).save(self.path)

    def replace(self, df: DataFrame, partition_values: Iterable = ()) -> None:
        """Overwrite the partitions in ``df`` and truncate any others in ``partition_values``."""
        with self._replacing(partition_values), _scale_write_partition_size(self.spark):
            aligned_df = df.select(*self.schema.names)
            self.file_format.replace_partitions(aligned_df, self.path, self.column)

    @contextmanager
    def _replacing(self, partition_values: Iterable) -> Iterator[None]:
        """On exit, truncate any of the given partitions that the block did not overwrite.

        Dynamic partition overwrite replaces only partitions that receive rows, so a partition that
        should become empty would otherwise keep its old files.
        """
        partition_values = list(partition_values)
        old_files = self._files(partition_values) if partition_values else set()
        yield
        stale_files = old_files & self._files(partition_values) if old_files else set()
        for dir_name in {unquote(file.split("/")[-2]) for file in stale_files}:
            empty_df = create_empty_df(self.spark, self.schema).drop(self.column)
            self.file_format.writer(empty_df).mode("overwrite").save(
                f"{self.path}/{dir_name}"
            )

    def _paths_of(self, partition_values: Iterable | None) -> list[str]:
        if partition_values is None:
            return [self.path] if storage.exists(self.spark, self.path) else []
        requested_dirs = {*map(self._name_of, partition_values)}
        existing_dirs = self._folder_names() if requested_dirs else []
        if existing_dirs and requested_dirs.issuperset(existing_dirs):
            return [self.path]
        return [
            f"{self.path}/{name}" for name in existing_dirs if name in requested_dirs
        ]

    def _files(self, partition_values: list) -> set[str]:
        return set(PartitionedFolder.read(self, partition_values).inputFiles())

    def _folder_names(self) -> list[str]:
        names = storage.child_names(self.spark, self.path)
        return [name for name in names if name.startswith(f"{self.column}=")]

    def _name_of(self, value: object) -> str:
        text = _NULL_PARTITION if value is None else str(value)
        return f"{self.column}=" + _ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", text
        )

    def _value_of(self, dir_name: str) -> str | None:
        escaped_value = dir_name.removeprefix(f"{self.column}=")
        return None if escaped_value == _NULL_PARTITION else unquote(escaped_value)
