"""A broadcast bitmap of hash values for filtering out non-matching rows before a join."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_HASH = 1024
MAX_BITS = 1 << 27


class BitFilter:
    """A single-hash Bloom filter over a column of hashes.

    Its size is capped at ``MAX_BITS`` (16 MB). A saturated filter passes more false positives to
    the join, but never produces false negatives.
    """

    def __init__(self, df: DataFrame, hash_col: str):
        self._mask = (
            min(1 << (BITS_PER_HASH * (df.count() + 1)).bit_length(), MAX_BITS) - 1
        )
        bit_index = F.col(hash_col).bitwiseAND(self._mask).cast("int")
        bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
        nonzero_words = (
            df.groupBy(F.shiftright(bit_index, 6)).agg(F.bit_or(bit_mask)).toArrow()
        )
        words = np.zeros(self._mask // 64 + 1, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        self._words = df.sparkSession.sparkContext.broadcast(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return True for every hash present in the column, with occasional false positives."""
        bit_indices = hashes & self._mask
        return (self._words.value[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
