"""Read and write the inbox, the directory where order CSV files are delivered.

Each inbox entry is either a file, such as ``20240101_230000.csv`` (or ``.csv.gz``), or a directory
of such files. The entry name up to ``.csv`` is the batch ID. Files within a batch are ordered by
path, and each starts with its own header row.
"""

import re
from collections.abc import Collection
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealmill.errors import MissingBatchError
from mealmill.operators.skew import Lookup
from mealmill.session import core_count, settings, shuffle_partitions
from mealmill.sources import storage
from mealmill.sources.partitions import load_paths

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_MIN_LINES_PER_FILE = 5_000
_BATCH_ID_AFFIX_PATTERN = r"^batch_id=|\.csv(\.\w+)?$"


class InboxContents(NamedTuple):
    """An inbox's files (including empty ones), all of their lines, and each file's first line."""

    files: DataFrame
    lines: DataFrame
    first_lines: DataFrame


@dataclass(frozen=True)
class Inbox:
    """Reader for an inbox directory or a single file.

    By default each line is one record, so a file can be split across tasks and an unclosed quote
    corrupts only one line. With ``multiline``, quoted fields may contain line breaks, but each
    file is read by a single task.
    """

    spark: SparkSession
    path: str
    multiline: bool = False

    def files(self) -> DataFrame:
        """Return the ``file_id`` and ``batch_id`` of each delivered file without reading it."""
        return self._identified(
            storage.list_input_files(self._scan(self._paths_of(None)))
        )

    def read(self, batch_ids: Collection[str] | None = None) -> InboxContents:
        """Read and number the lines of the given batches (all batches by default).

        ``file_id`` is the file path, ``line_no`` is the line's position in its file and
        ``arrival_seq`` is its position in its batch. A task sees only its own file split, so a
        first pass counts the lines per split. The lines are not materialised: consume them inside
        ``pin_file_splits``, because the read fails if Spark splits the files differently later.
        """
        text_df = self._scan(self._paths_of(batch_ids))
        scanned_df = text_df.select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
            "line_text",
        )
        split_stats_df = scanned_df.groupBy("path", "_block").agg(
            F.min("_row").alias("_first_row"),
            F.count("*").alias("_lines"),
            F.min_by("line_text", "_row").alias("_first_line"),
        )
        offsets = {
            "_in_file": _line_offset("batch_id", "path"),
            "_in_batch": _line_offset("batch_id"),
        }
        split_lookup = Lookup(
            self._identified(split_stats_df).withColumns(offsets), ["path", "_block"]
        )

        index_in_split = F.col("_row") - F.col("_first_row")
        row_id = F.when(
            index_in_split.between(0, F.col("_lines") - 1), F.col("_row")
        ).otherwise(
            F.raise_error(
                F.concat(F.lit("the blocks have changed since counting: "), "path")
            )
        )
        lines_df = split_lookup.attach(scanned_df, "left").select(
            "batch_id",
            (row_id + F.col("_in_batch")).alias("arrival_seq"),
            F.when(row_id.isNotNull(), F.col("file_id")).alias("file_id"),
            (row_id + F.col("_in_file")).alias("line_no"),
            "line_text",
        )
        first_lines_df = split_lookup.rows.filter("_block = 0").selectExpr(
            "file_id", "1 AS line_no", "_first_line AS line_text"
        )
        return InboxContents(
            self._identified(storage.list_input_files(text_df)),
            lines_df,
            first_lines_df,
        )

    def _identified(self, paths_df: DataFrame) -> DataFrame:
        batch_id = _batch_id_from_path(
            F.col("file_id"), storage.depth(self.spark, self.path)
        )
        files_df = paths_df.withColumn("file_id", _strip_scheme(F.col("path")))
        return files_df.withColumn("batch_id", batch_id)

    def _paths_of(self, batch_ids: Collection[str] | None) -> list[str]:
        if not storage.exists(self.spark, self.path):
            raise MissingBatchError(f"there is no inbox at {self.path}")
        if batch_ids is None:
            return [self.path]
        # Skip hidden entries, as Spark does.
        batch_id_by_entry = {
            name: re.sub(_BATCH_ID_AFFIX_PATTERN, "", name)
            for name in storage.child_names(self.spark, self.path)
            if not name.startswith(("_", "."))
        }
        requested_ids = {*batch_ids}
        delivered_ids = {*batch_id_by_entry.values()}
        if missing_ids := sorted(requested_ids - delivered_ids):
            raise MissingBatchError(
                f"{self.path} has no batch {', '.join(missing_ids)}"
            )
        if requested_ids == delivered_ids:
            return [self.path]
        return [
            f"{self.path}/{name}"
            for name, batch_id in batch_id_by_entry.items()
            if batch_id in requested_ids
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        """Read each record's raw text into ``line_text``, without the line terminator."""
        line = F.col("value")
        if self.multiline:
            # The CSV reader finds the record boundaries. Records with more than one field don't
            # match the schema, so their raw text is returned in the corrupt record column.
            reader = self.spark.read.format("csv").schema(
                "only_field string, value string"
            )
            reader.options(
                multiLine=True, escape='"', columnNameOfCorruptRecord="value"
            )
            line = F.coalesce(line, "only_field", F.lit(""))
        else:
            reader = self.spark.read.format("text").option("lineSep", "\n")
        text_df = load_paths(
            self.spark, reader.option("recursiveFileLookup", True), paths
        )
        line_without_cr = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        return text_df.withColumn("line_text", line_without_cr.otherwise(line))


def pin_file_splits(spark: SparkSession) -> AbstractContextManager:
    """Keep file splits identical across passes, even if executors are added or removed."""
    min_partitions = spark.conf.get(_MIN_PARTITIONS_SETTING, None) or str(
        core_count(spark)
    )
    return settings(spark, {_MIN_PARTITIONS_SETTING: min_partitions})


def write_inbox(
    lines_df: DataFrame, inbox_path: str, lines_per_file: int | None = None
) -> None:
    """Restore archived lines (``batch_id``, ``line_no``, ``line_text``) as a new inbox.

    Large batches are split into several files, each with the header, to parallelise the write.
    """
    if lines_per_file is None:
        target_lines_per_file = lines_df.count() // (
            2 * shuffle_partitions(lines_df.sparkSession)
        )
        lines_per_file = max(target_lines_per_file, _MIN_LINES_PER_FILE)
    chunked_df = lines_df.withColumn(
        "part", F.floor(F.greatest("line_no", F.lit(0)) / lines_per_file)
    )
    is_header = F.col("line_no") == 1
    headers_df = (
        chunked_df.select("batch_id", "part")
        .distinct()
        .join(
            lines_df.filter(is_header).select("batch_id", "line_text"),
            "batch_id",
            "left",
        )
        .fillna("", ["line_text"])
    )
    (
        chunked_df.filter(~is_header)
        .unionByName(headers_df, allowMissingColumns=True)
        .withColumn("batch_id", F.format_string("%s.csv.%019d", "batch_id", "part"))
        .repartition("batch_id")
        .sortWithinPartitions("batch_id", F.col("line_no").asc_nulls_first())
        .select("batch_id", "line_text")
        .write.partitionBy("batch_id")
        .text(inbox_path, lineSep="\r\n")
    )


def _line_offset(*partition_columns: str) -> Column:
    """Return the offset that converts a split's row IDs to line numbers within a file or batch."""
    running_total = F.sum("_lines").over(
        Window.partitionBy(*partition_columns).orderBy("path", "_block")
    )
    return running_total - F.col("_lines") - F.col("_first_row") + 1


def _strip_scheme(uri: Column) -> Column:
    path = F.regexp_replace(uri, r"\A[^/]*(//[^/]*)?", "")
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _batch_id_from_path(path: Column, inbox_depth: int) -> Column:
    segments = F.split(path, "/")
    entry_name = F.coalesce(
        F.get(segments, inbox_depth + 1), F.element_at(segments, -1)
    )
    return F.regexp_replace(entry_name, _BATCH_ID_AFFIX_PATTERN, "")
