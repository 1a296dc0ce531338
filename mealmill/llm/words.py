"""Tokenize a batch of texts and hash its k-grams using flat arrays."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from mealmill.llm.ragged import as_binary, from_binary, lengths_to_offsets

_ROLLING_BASE = np.uint64(0x9E3779B97F4A7C15)

# Byte translation tables for tokenization: lowercase A-Z and map separators to spaces.
NON_SPACE_WORDS = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
ALPHANUMERIC_WORDS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in NON_SPACE_WORDS
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> 31)).view(np.int64)


def hash_each(tokens: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    hashes = map(xxhash.xxh3_64_intdigest, tokens.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(tokens)).view(np.int64)


class TokenizedTexts:
    """Dictionary-encoded tokens of a batch of texts, in order. Text ``i`` starts at ``offsets[i]``.

    ``codes`` holds each token's index into ``vocabulary``, the array of distinct tokens.
    """

    def __init__(self, texts: pa.Array, translation: bytes):
        offsets, data = from_binary(texts)
        normalised = as_binary(offsets, data.tobytes().translate(translation)).view(
            pa.large_string()
        )
        tokens = pc.ascii_split_whitespace(normalised)
        is_non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.view(pa.large_binary()).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()[is_non_empty]
        self.offsets = lengths_to_offsets(is_non_empty)[tokens.offsets.to_numpy()]
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each token."""
        return hash_each(self.vocabulary)[self.codes]

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each token within its text."""
        return np.arange(len(self.codes)) - np.repeat(self.offsets[:-1], self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of tokens from each token to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.codes))

    def at(self, indices: np.ndarray) -> pa.Array:
        """Return the tokens at the given indices of the flat arrays."""
        return self.vocabulary.cast(pa.binary()).take(self.codes[indices])

    def ahead(self, values: np.ndarray, distance: int) -> np.ndarray:
        """Return the value ``distance`` tokens after each token, or 0 past the end of its text."""
        return np.roll(values, -distance) * (self.remaining > distance)

    def gram_hashes(self, size: int) -> np.ndarray:
        """Return a rolling hash of ``size`` tokens at each position, truncated at the text end."""
        hashes = self.hashes.view(np.uint64)
        rolling_hashes = hashes
        for distance in range(1, size):
            rolling_hashes = rolling_hashes * _ROLLING_BASE + self.ahead(
                hashes, distance
            )
        return mix64(rolling_hashes)

    def gram_codes(self, size: int) -> np.ndarray:
        """Like ``gram_hashes``, but return compact codes that are collision-free in this batch."""
        token_ids = self.codes.astype(np.int64) + 1
        codes = token_ids
        for distance in range(1, size):
            pairs = codes * (len(self.vocabulary) + 1) + self.ahead(token_ids, distance)
            codes = (
                pa.array(pairs).dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        return codes

    def gram_sets(self, grams: np.ndarray, size: int) -> list[np.ndarray]:
        """Return sorted distinct k-grams per text. A non-empty text under ``size`` yields one."""
        ends = self.offsets[:-1] + np.maximum(self.counts - size + 1, self.counts > 0)
        return [distinct(grams[start:end]) for start, end in zip(self.offsets, ends)]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` for short arrays."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
