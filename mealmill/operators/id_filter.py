"""A Bloom filter of order ids, stored as a table so it never has to fit on one machine.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each id hashes to one block (a
row) and sets one bit in each of its words. Building is an aggregation and probing is a join on the
block index. At capacity it uses under two bytes per id, with a false positive rate of about 0.35%.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmill.operators.tallies import filter_not_null
from mealmill.sources import storage

IDS_PER_BLOCK = 40

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_SCHEMA = ", ".join(f"{name} long" for name in ["block", *_WORD_COLUMNS])


class IdFilter:
    """A persisted Bloom filter, opened from its directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.blocks = int(storage.read_text(spark, f"{path}/_blocks"))

    @classmethod
    def build(
        cls, orders: DataFrame, path: str, capacity: int | None = None
    ) -> "IdFilter":
        """Write a new filter of the order ids, sized for ``capacity`` ids (default: row count)."""
        spark = orders.sparkSession
        num_blocks = max(1, math.ceil((capacity or orders.count()) / IDS_PER_BLOCK))
        if storage.exists(spark, f"{path}/_blocks"):
            raise FileExistsError(f"{path} already holds a filter")
        storage.create_text_file_atomically(spark, f"{path}/_blocks", str(num_blocks))
        id_filter = cls(spark, path)
        id_filter.add(orders)
        return id_filter

    def add(self, orders: DataFrame) -> None:
        """Add order ids to the filter. Adding an id is idempotent."""
        masks = filter_not_null(orders, "order_id").withColumns(
            {"block": self._block(), **_bit_masks()}
        )
        _merged(masks).write.mode("append").parquet(self.path)

    def screen(self, orders: DataFrame) -> DataFrame:
        """Return each id's row count (``copies``) and ``maybe_loaded``, false only for new ids."""
        blocks = _merged(self.spark.read.schema(_SCHEMA).parquet(self.path))
        all_set = reduce(
            and_,
            [F.col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks().items()],
        )
        return (
            filter_not_null(orders, "order_id")
            .groupBy("order_id")
            .agg(F.count("*").alias("copies"))
            .withColumn("block", self._block())
            .join(blocks, "block", "left")
            .select(
                "order_id",
                "copies",
                F.coalesce(all_set, F.lit(False)).alias("maybe_loaded"),
            )
        )

    def _block(self) -> Column:
        return F.pmod(F.xxhash64("order_id"), F.lit(self.blocks))


def _bit_masks() -> dict[str, Column]:
    """Return the id's single-bit mask for each word, selected by six bits of a second hash."""
    digest = F.xxhash64(F.lit("bits"), "order_id")
    one = F.lit(1).cast("long")
    shifts = [
        F.shiftright(digest, 6 * n).bitwiseAND(63).cast("int")
        for n in range(len(_WORD_COLUMNS))
    ]
    return {
        word: F.call_function("shiftleft", one, shift)
        for word, shift in zip(_WORD_COLUMNS, shifts)
    }


def _merged(masks: DataFrame) -> DataFrame:
    return masks.groupBy("block").agg(
        *[F.bit_or(word).alias(word) for word in _WORD_COLUMNS]
    )
