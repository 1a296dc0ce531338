"""Helpers for document keys and for drawing the bounded samples used to fit models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmill.operators.skew import Lookup


def document_key() -> Column:
    """Build a compact, null-safe join key from ``doc_id`` and a hash of ``text``."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the document key as ``document``, along with ``text``."""
    return documents.select(
        document_key().alias("document"), F.col("text").alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_findings(documents: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join documents to a DataFrame with one row per ``document`` key.

    The texts are not shuffled as long as ``findings`` is small enough to broadcast.
    """
    key = unique_column_name(documents, "document")
    lookup = Lookup(findings.withColumnRenamed("document", key), [key])
    return lookup.attach(documents.withColumn(key, document_key()), how).drop(key)


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return the rows of the ``size`` keys with the smallest hashes, regardless of partitioning."""
    key_hash = F.xxhash64(key)
    # Prefilter to a small multiple of ``size`` keys to avoid sorting them all.
    fraction = 4 * (size + 8) / (df.agg(F.approx_count_distinct(key)).first()[0] + 1)
    candidates = df.filter(key_hash <= min(int(fraction * 2**64), 2**64 - 1) - 2**63)
    min_hashes = (
        candidates.select(key_hash.alias("rank")).distinct().orderBy("rank").limit(size)
    )
    return df.filter(key_hash <= F.lit(min_hashes.agg(F.max("rank")).first()[0]))
