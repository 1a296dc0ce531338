"""Pigeonhole filter for Jaccard similarity joins (Deng, Li, Wen and Feng, 2015).

Similar sets differ in at most ``d`` shingles. Shingles are hash-partitioned into more than ``d``
segments, so similar sets match exactly in at least one. More generally, a set can allocate
``d + 1`` units, up to two per segment. Any similar set then matches it exactly in a segment
allocated one unit, or differs by at most one shingle in a segment allocated two.

The number of segments depends on the size band. Two sets are compared in the larger set's band.
"""

from bisect import bisect_left
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

from mealmill.llm.words import NON_SPACE_WORDS, TokenizedTexts, mix64

# XOR mask that tags index entries for a segment with one shingle deleted.
_SHORTENED = 0x5BD1E9955BD1E995
_LAST_RESORT = 1 << 50


@dataclass(frozen=True)
class SimilarityScheme:
    """Shingle size and Jaccard threshold, with the size bands and segments derived from them."""

    shingle_words: int
    similarity: Fraction

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "shingles need a word, and the similarity must lie in (0, 1]"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted hashes of each text's distinct shingles."""
        words = TokenizedTexts(texts, NON_SPACE_WORDS)
        return words.gram_sets(
            words.gram_hashes(self.shingle_words), self.shingle_words
        )

    def most_differences(self, size, other_size):
        """Return the maximum symmetric difference size for two similar sets of the given sizes."""
        numerator, denominator = self.similarity.as_integer_ratio()
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def partitions(self, shingles: np.ndarray) -> list["Partition"]:
        """Partition the set for its own size band, and for the next if a match could fall there."""
        size = len(shingles)
        max_match_size = self._largest_partner(size)
        upper_bounds = self._band_tops
        partitions = []
        for band in range(
            bisect_left(upper_bounds, size),
            bisect_left(upper_bounds, max_match_size) + 1,
        ):
            # Use 10% more segments than required so every set can skip its most expensive ones.
            n_segments = (
                self.most_differences(upper_bounds[band], upper_bounds[band]) * 11 // 10
                + 2
            )
            tolerance = self.most_differences(
                size, min(max_match_size, upper_bounds[band])
            )
            partitions.append(
                Partition(shingles, _segment_seeds(band, n_segments), tolerance)
            )
        return partitions

    def _largest_partner(self, size: int) -> int:
        return size * self.similarity.denominator // self.similarity.numerator

    @cached_property
    def _band_tops(self) -> list[int]:
        upper_bounds = [4]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                max(upper_bounds[-1] * 3 // 2, self._largest_partner(upper_bounds[-1]))
            )
        return upper_bounds


class Partition:
    """A shingle set partitioned into the segments of one size band.

    A segment's signature is the sum of its seed and shingle hashes, so deleting a shingle is a
    subtraction. ``tolerance`` is the maximum number of differing shingles for a match in this band.
    """

    def __init__(self, shingles: np.ndarray, seeds: np.ndarray, tolerance: int):
        self.tolerance = tolerance
        self._shingles = shingles
        self._segments = shingles % len(seeds)
        self.sizes = np.bincount(self._segments, minlength=len(seeds))
        self.signatures = seeds.copy()
        np.add.at(self.signatures, self._segments, shingles)

    def filled_signatures(self) -> np.ndarray:
        """Return the signatures of the non-empty segments."""
        return self.signatures[self.sizes > 0]

    def index_keys(self) -> np.ndarray:
        """Return the set's index keys: its segment signatures and their one-deletion neighbours."""
        return np.concatenate([self.signatures, self._deletions() ^ _SHORTENED])

    def probe_keys(self, match_counts: np.ndarray, max_differences: int) -> np.ndarray:
        """Return the lowest-cost probe keys that find every set within ``max_differences``.

        ``match_counts`` is the number of other sets sharing each segment, and is the cost of the
        segment's first unit. The second unit costs the same plus the number of keys it adds. Keys
        for empty segments are chosen last, as they match a fixed fraction of all sets in the band.
        """
        match_counts = match_counts + _LAST_RESORT * (self.sizes == 0)
        extra_costs = self.sizes + 1 + _LAST_RESORT * (self.sizes == 1)
        costs = np.concatenate([match_counts, match_counts + extra_costs])
        allocated = np.zeros(len(costs), bool)
        allocated[np.argsort(costs, kind="stable")[: max_differences + 1]] = True
        has_first_unit, has_second_unit = allocated.reshape(2, -1)
        exact_keys = self.signatures[has_first_unit & (match_counts > 0)]
        insertion_keys = self.signatures[has_second_unit] ^ _SHORTENED
        deletion_keys = self._deletions()[has_second_unit[self._segments]]
        return np.concatenate([exact_keys, insertion_keys, deletion_keys])

    def _deletions(self) -> np.ndarray:
        return self.signatures[self._segments] - self._shingles


@lru_cache(maxsize=128)
def _segment_seeds(band: int, n_segments: int) -> np.ndarray:
    return mix64(np.arange(1, n_segments + 1) + (band << 32))
