"""Exact byte-pair encoding (BPE) in linear time, without replaying the merges.

A token sequence is the encoding of its bytes if and only if every adjacent pair is compatible,
meaning that encoding the pair's bytes yields the same pair. The encoder therefore picks the longest
token compatible with the previous one and backtracks when there is none. Every prefix has exactly
one encoding, so the encoder never advances to the same position twice.

Token ids follow merge rank here: the 256 bytes, then one per merge. All pieces in a slice advance
in lockstep, so each step takes a few vectorised operations. A long piece, such as a gene sequence,
would become a straggler, so it is split into chunks. Their encodings concatenate exactly where the
tokens at a chunk boundary are compatible; a window around each remaining boundary is re-encoded.
"""

from collections.abc import Sequence

import numpy as np

from mealmill.llm.ragged import concat_ranges

NONE = -1
STRETCH_BYTES = 512
# Tokens to re-encode on each side of an incompatible boundary before trying the whole piece.
_REPAIR_WINDOW_SIZES = (4, 32)
_BYTES = 256
_NIBBLES = 16
_PAIR_SLOT_BITS = 21


class LongestMatchAutomaton:
    """An Aho-Corasick automaton over reversed tokens.

    Scanning a piece backwards yields the longest token that starts at each byte.

    A state's transitions differ from its fallback's for only a byte or two. They are therefore
    stored in blocks of 16, one per high nibble, and the two states share all identical blocks.
    """

    def __init__(self, vocab: dict[bytes, int]):
        suffixes = {token[i:] for token in vocab for i in range(len(token) + 1)}
        suffixes = sorted(suffixes, key=len)
        state_by_suffix = {suffix: state for state, suffix in enumerate(suffixes)}
        parents = np.array([state_by_suffix[suffix[1:]] for suffix in suffixes])
        edge_bytes = np.array([suffix[0] if suffix else 0 for suffix in suffixes])
        depths = np.array([len(suffix) for suffix in suffixes])
        self._match = np.array(
            [vocab.get(suffix, NONE) for suffix in suffixes], np.int32
        )

        # Only states with children have their own transitions; leaves reuse their fallback's.
        internal_states = np.unique(parents)
        self._row = np.full(len(suffixes), NONE)
        self._row[internal_states] = np.arange(len(internal_states))
        self._block_of = np.zeros((len(internal_states), _NIBBLES), np.int32)
        self._blocks = np.zeros((1, _NIBBLES), np.int32)
        for depth in range(1, depths[-1] + 1):
            states = np.flatnonzero(depths == depth)
            fallbacks = self._follow(parents[states], edge_bytes[states])
            self._redirect(parents[states], edge_bytes[states], states)
            has_row = self._row[states] != NONE
            has_match = self._match[states] != NONE
            inherited_blocks = self._block_of[self._row[fallbacks[has_row]]]
            self._block_of[self._row[states[has_row]]] = inherited_blocks
            self._row[states[~has_row]] = self._row[fallbacks[~has_row]]
            self._match[states[~has_match]] = self._match[fallbacks[~has_match]]

    def in_spans(
        self, starts: np.ndarray, ends: np.ndarray, data: np.ndarray
    ) -> np.ndarray:
        """Return the longest token that starts at each byte of a span and ends within that span."""
        longest_matches = np.full(len(data) + 1, NONE, np.int32)
        positions = ends - 1
        states = np.zeros(len(starts), np.int32)
        while len(active := np.flatnonzero(positions >= starts)):
            starts = starts[active]
            positions = positions[active]
            states = self._follow(states[active], data[positions])
            longest_matches[positions] = self._match[states]
            positions = positions - 1
        return longest_matches

    def _follow(self, states: np.ndarray, input_bytes: np.ndarray) -> np.ndarray:
        return self._blocks[
            self._block_of[self._row[states], input_bytes >> 4], input_bytes & 15
        ]

    def _redirect(
        self, states: np.ndarray, input_bytes: np.ndarray, targets: np.ndarray
    ) -> None:
        """Update transitions, using copy-on-write for the affected blocks."""
        slots = self._row[states] * _NIBBLES + (input_bytes >> 4)
        changed = np.unique(slots)
        n_blocks = len(self._blocks)
        self._blocks = np.concatenate(
            [self._blocks, self._blocks[self._block_of.flat[changed]]]
        )
        self._block_of.flat[changed] = n_blocks + np.arange(len(changed))
        self._blocks[self._block_of.flat[slots], input_bytes & 15] = targets


class TokenPairCache:
    """Checks and caches the compatibility of adjacent tokens.

    Storing all pairs would take gigabytes, so a fixed-size hash table holds recent lookups.
    """

    def __init__(self, merges: Sequence[tuple[int, int]]):
        parts = np.array([*[(byte, byte) for byte in range(_BYTES)], *merges], np.int64)
        self._size = len(parts)
        self._left, self._right = parts.T
        keys = self._key(self._left[_BYTES:], self._right[_BYTES:])
        self._merged = np.append(np.argsort(keys) + _BYTES, self._size)
        self._merge_keys = np.append(np.sort(keys), self._size**2)
        self._slots = np.full(1 << _PAIR_SLOT_BITS, NONE, np.int64)

    def reachable(self) -> np.ndarray:
        """Return a mask of the tokens that encode to themselves; no others can be produced."""
        merged = np.arange(_BYTES, self._size)
        reachable = np.ones(self._size, bool)
        reachable[merged] = self._stay_apart(
            self._left[merged], self._right[merged], merged
        )
        while (
            pruned := reachable & ~(reachable[self._left] & reachable[self._right])
        ).any():
            reachable &= ~pruned
        return reachable

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether encoding each pair's bytes yields the same pair."""
        keys = self._key(left, right)
        slots = (keys * 0x61C8864680B583EB).view(np.uint64) >> (64 - _PAIR_SLOT_BITS)
        entries = self._slots[slots]
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            no_rank_limit = np.full(len(misses), self._size)
            is_compatible = self._stay_apart(left[misses], right[misses], no_rank_limit)
            self._slots[slots[misses]] = entries[misses] = (
                keys[misses] << 1 | is_compatible
            )
        return entries & 1 == 1

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        Merges at the boundary are undone in descending rank order. The two tokens adjacent to the
        boundary must never form a merge that would apply before the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            keys = self._key(left, right)
            indices = np.searchsorted(self._merge_keys, keys)
            crosses = (self._merge_keys[indices] == keys) & (
                self._merged[indices] < rank_limit
            )
            is_compatible[pair_indices[crosses]] = False
            active = ~crosses & (np.maximum(left, right) >= _BYTES)
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            # When two merges have the same rank, the left one is applied first.
            undo_left = left > right
            rank_limit = np.where(undo_left, left, right + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self._size + right


class BacktrackingEncoder:
    """Encodes pieces using a list of BPE merges, each of which joins two lower-ranked tokens."""

    def __init__(self, merges: Sequence[tuple[int, int]]):
        token_bytes = [bytes([byte]) for byte in range(_BYTES)]
        for left, right in merges:
            token_bytes.append(token_bytes[left] + token_bytes[right])
        self._pairs = TokenPairCache(merges)
        vocab = {
            token_bytes[rank]: rank for rank in np.flatnonzero(self._pairs.reachable())
        }
        self._matches = LongestMatchAutomaton(vocab)
        self._length = np.array([len(token) for token in token_bytes])

        def find_longest_prefix(token: bytes) -> int:
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            return next((vocab[prefix] for prefix in prefixes if prefix in vocab), NONE)

        self._shorter = np.array(
            [find_longest_prefix(token) for token in token_bytes], np.int32
        )

    def encode(
        self, offsets: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pieces delimited by ``offsets`` and return their token offsets and ids."""
        token_by_end = np.full(len(data) + 1, NONE, np.int32)
        n_splits = np.maximum(np.diff(offsets) - 1, 0) // STRETCH_BYTES
        splits = np.repeat(offsets[:-1], n_splits)
        splits += STRETCH_BYTES * concat_ranges(np.ones_like(n_splits), n_splits)
        chunk_offsets = np.insert(offsets, np.searchsorted(offsets, splits), splits)
        self._encode_spans(chunk_offsets[:-1], chunk_offsets[1:], data, token_by_end)

        for window_size in (*_REPAIR_WINDOW_SIZES, len(data)):
            if not len(splits):
                break
            starts, ends = self._around_broken(
                splits, window_size, offsets, token_by_end
            )
            token_by_end[concat_ranges(starts + 1, ends - starts)] = NONE
            self._encode_spans(starts, ends, data, token_by_end)
            splits = np.setdiff1d(np.concatenate([starts, ends]), offsets)
        token_ends = np.flatnonzero(token_by_end != NONE)
        return np.searchsorted(token_ends, offsets, "right"), token_by_end[token_ends]

    def _around_broken(
        self,
        splits: np.ndarray,
        window_size: int,
        offsets: np.ndarray,
        token_by_end: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return disjoint spans to re-encode around incompatible chunk boundaries.

        Spans cover ``window_size`` tokens on each side of a boundary, clipped to the piece.
        """
        bounds = np.append(0, np.flatnonzero(token_by_end != NONE))
        idx = np.searchsorted(bounds, splits)
        idx = idx[
            ~self._pairs.compatible(token_by_end[splits], token_by_end[bounds[idx + 1]])
        ]
        next_piece = np.searchsorted(offsets, bounds[idx])
        starts = np.maximum(
            bounds.take(idx - window_size, mode="clip"), offsets[next_piece - 1]
        )
        ends = np.minimum(
            bounds.take(idx + window_size, mode="clip"), offsets[next_piece]
        )
        overlapping = np.flatnonzero(starts[1:] < ends[:-1])
        return np.delete(starts, overlapping + 1), np.delete(ends, overlapping)

    def _encode_spans(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        data: np.ndarray,
        token_by_end: np.ndarray,
    ) -> None:
        """Encode spans independently, storing each token in ``token_by_end`` at its end offset."""
        longest_matches = self._matches.in_spans(starts, ends, data)
        positions = starts
        candidates = longest_matches[starts]
        while len(active := np.flatnonzero(positions < ends)):
            starts, ends = starts[active], ends[active]
            positions = positions[active]
            candidates = candidates[active]

            accepted = positions == starts
            inner = np.flatnonzero(~accepted)
            accepted[inner] = self._pairs.compatible(
                token_by_end[positions[inner]], candidates[inner]
            )
            positions += accepted * self._length[candidates]
            token_by_end[positions[accepted]] = candidates[accepted]
            candidates = np.where(
                accepted, longest_matches[positions], self._shorter[candidates]
            )

            while len(exhausted := np.flatnonzero((candidates == NONE) & ~accepted)):
                previous_tokens = token_by_end[positions[exhausted]]
                token_by_end[positions[exhausted]] = NONE
                positions[exhausted] -= self._length[previous_tokens]
                candidates[exhausted] = self._shorter[previous_tokens]
