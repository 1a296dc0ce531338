"""Verify candidate pairs within a block of texts using exact Jaccard similarity."""

import numpy as np
import pyarrow as pa

from mealmill.llm.ragged import from_lists, lengths_to_offsets, concat_ranges
from mealmill.llm.segments import SimilarityScheme
from mealmill.llm.words import NON_SPACE_WORDS, TokenizedTexts


class Block:
    """Rows to compare, each with a ``text``, probe keys (``probes``) and index keys (``entries``).

    Shingles are compared by their words, not by hashes. Each set is stored as its symmetric
    difference from the shingles found in most of the block's sets. This preserves distances and
    keeps near-duplicates compact.
    """

    def __init__(self, scheme: SimilarityScheme, rows: pa.Table):
        self._scheme = scheme
        words = TokenizedTexts(rows["text"].combine_chunks(), NON_SPACE_WORDS)
        sets = words.gram_sets(
            words.gram_codes(scheme.shingle_words), scheme.shingle_words
        )
        self._sizes = np.array([len(shingles) for shingles in sets])
        frequencies = np.bincount(np.concatenate(sets))
        majority_set = np.flatnonzero(2 * frequencies > len(sets))
        self._unusual = [
            np.setxor1d(shingles, majority_set, assume_unique=True) for shingles in sets
        ]
        self._n_unusual = np.array([len(shingles) for shingles in self._unusual])
        self._marks = np.zeros(len(frequencies), bool)

        self._probe_offsets, probes = from_lists(rows["probes"].combine_chunks())
        entry_offsets, entries = from_lists(rows["entries"].combine_chunks())
        key_order = np.argsort(entries)
        self._holders = np.repeat(np.arange(len(sets)), np.diff(entry_offsets))[
            key_order
        ]
        self._first_holder = np.searchsorted(entries[key_order], probes)
        self._n_holders = (
            np.searchsorted(entries[key_order], probes, "right") - self._first_holder
        )

    def partners(self, row: int, eligible: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probe the index for a row and return its eligible verified matches and similarities."""
        probes = slice(*self._probe_offsets[row : row + 2])
        is_hit = np.zeros(len(eligible), bool)
        is_hit[
            self._holders[
                concat_ranges(self._first_holder[probes], self._n_holders[probes])
            ]
        ] = True
        candidates = np.flatnonzero(is_hit & eligible)
        if not len(candidates):
            return candidates, np.zeros(0)

        self._marks[self._unusual[row]] = True
        shared_cumsum = lengths_to_offsets(
            self._marks[np.concatenate([self._unusual[c] for c in candidates])]
        )
        self._marks[self._unusual[row]] = False
        n_shared = np.diff(
            shared_cumsum[lengths_to_offsets(self._n_unusual[candidates])]
        )
        differences = self._n_unusual[row] + self._n_unusual[candidates] - 2 * n_shared
        size = self._sizes[row]
        candidate_sizes = self._sizes[candidates]
        is_similar = differences <= self._scheme.most_differences(size, candidate_sizes)
        similarity = (size + candidate_sizes - differences) / (
            size + candidate_sizes + differences
        )
        return candidates[is_similar], similarity[is_similar]


def spanning_links(scheme: SimilarityScheme, rows: pa.Table) -> pa.Table:
    """Return spanning edges ``(a, b)`` that connect ``component`` labels as all matches would.

    Sets that are already connected are not compared, so n near-duplicates produce n - 1 edges.
    """
    block = Block(scheme, rows)
    initial_labels = rows["component"].to_numpy()
    labels = initial_labels.copy()
    for row in range(len(rows)):
        matches, _ = block.partners(row, labels != labels[row])
        if len(matches):
            labels_to_merge = labels[np.append(matches, row)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    is_relabelled = labels != initial_labels
    return pa.table({"a": labels[is_relabelled], "b": initial_labels[is_relabelled]})


def all_links(scheme: SimilarityScheme, rows: pa.Table) -> pa.Table:
    """Return all edges ``(a, b, similarity)`` between distinct ``component`` labels in the block."""
    block = Block(scheme, rows)
    labels = rows["component"].to_numpy()
    matches, similarities = zip(
        *(block.partners(row, labels != label) for row, label in enumerate(labels))
    )
    endpoints = (
        np.repeat(labels, [len(row_matches) for row_matches in matches]),
        labels[np.concatenate(matches)],
    )
    return pa.table(
        {
            "a": np.minimum(*endpoints),
            "b": np.maximum(*endpoints),
            "similarity": np.concatenate(similarities),
        }
    )
