"""Tests for the size limit on Arrow batches passed to Python workers."""

from pyspark.sql import functions as F

from mealmill.llm.tasks import BATCH_BYTES, BATCH_BYTES_SETTING, map_batches
from mealmill.session import settings

TEXT_BYTES = 100_000


def get_max_batch_size(spark):
    texts_df = spark.range(0, 300, 1, 1).select(
        F.lpad("id", TEXT_BYTES, "x").alias("text")
    )
    sizes_df = map_batches(
        texts_df, lambda batches: ([[batch.nbytes]] for batch in batches), "size long"
    )
    return sizes_df.agg(F.max("size")).first()[0]


def test_batch_size_is_bounded_for_long_texts(spark):
    assert get_max_batch_size(spark) < BATCH_BYTES + 2 * TEXT_BYTES


def test_session_config_overrides_default_batch_size(spark):
    with settings(spark, {BATCH_BYTES_SETTING: str(4 * BATCH_BYTES)}):
        assert get_max_batch_size(spark) > 3 * BATCH_BYTES
