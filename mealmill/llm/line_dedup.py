"""Deduplicate repeated passages across a corpus using only built-in Spark functions.

Only hashes and line numbers are shuffled to find duplicates. However often a passage occurs,
map-side aggregation reduces it to one row per task when finding its first occurrence. The first
occurrences are materialised before they are joined back, which lets adaptive query execution (AQE)
split skewed window hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmill.llm.arrays import bind, covered_positions, merge_spans, span
from mealmill.llm.documents import join_findings, keyed_texts
from mealmill.sources.scratch import (
    materialise_in_parent_scope,
    materialise,
    scratch_scope,
)


def find_repeated_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return the merged ``spans`` of duplicate lines for each ``document`` key that has any.

    A window is ``window_lines`` consecutive lines, compared exactly; blank windows are ignored.
    The first occurrence, ordered by ``doc_id`` and then line number, is treated as the original.
    """
    with scratch_scope(documents.sparkSession):
        hashes = bind(_split_lines(), lambda lines: _window_hashes(lines, window_lines))
        windows = materialise(
            keyed_texts(documents)
            .select("document", F.posexplode_outer(hashes).alias("line", "hash"))
            .filter(F.col("hash").isNotNull())
        )
        location = F.struct("document", "line")
        originals = (
            windows.groupBy("hash")
            .agg(F.min(location).alias("original"), F.count("*").alias("occurrences"))
            .filter("occurrences > 1")
        )
        return materialise_in_parent_scope(
            windows.join(materialise(originals.drop("occurrences")), "hash")
            .filter(location != F.col("original"))
            .groupBy("document")
            .agg(
                F.collect_set(span(F.col("line"), F.col("line") + window_lines)).alias(
                    "spans"
                )
            )
            .withColumn("spans", merge_spans(F.col("spans")))
        )


def remove_repeated_lines(
    documents: DataFrame, window_lines: int = 3, name: str = "removed_lines"
) -> DataFrame:
    """Remove the lines of duplicate windows from ``text`` and record their spans in column ``name``.

    Every distinct line stays in the corpus, since its first occurrence is never in a duplicate
    window. A text that is null or shorter than a window is unchanged, and a fully duplicated text
    becomes empty. Null ids sort first. Rows with the same id and text are treated as one document
    and get the same result.
    """
    duplicates = find_repeated_lines(documents, window_lines).withColumnRenamed(
        "spans", name
    )
    removed = F.col(name)

    def rebuild_text(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), covered_positions(removed)
        )
        return F.array_join(F.transform(keep_indices, lambda i: lines[i]), "\n")

    text = F.when(removed.isNull(), F.col("text")).otherwise(
        bind(_split_lines(), rebuild_text)
    )
    return join_findings(documents.drop(name), duplicates, "left").withColumns(
        {"text": text, name: F.coalesce(removed, F.array())}
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _window_hashes(lines: Column, size: int) -> Column:
    """Hash each sliding window with MD5, since 64-bit hashes would collide at a trillion windows."""

    def hash_window(window: Column) -> Column:
        return F.when(window.rlike(r"\S"), F.unhex(F.md5(window)))

    starts = F.slice(lines, 1, F.greatest(F.size(lines) - size + 1, F.lit(0)))
    return F.transform(
        starts,
        lambda _, i: bind(F.array_join(F.slice(lines, i + 1, size), "\n"), hash_window),
    )
