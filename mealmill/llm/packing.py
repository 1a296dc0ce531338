"""Pack tokenised documents into training sequences with best-fit decreasing (Ding et al., 2024).

Only documents longer than the sequence length are split. Each task buffers its input into pools
with a bounded token count and packs them independently, which avoids a shuffle. With thousands of
sequences per pool, packing across pools would save very little padding. Spark writes the output
files, so task retries do not produce duplicates.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmill.llm.bpe import Vocabulary
from mealmill.llm.ragged import (
    as_binary,
    as_lists,
    from_binary,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
)
from mealmill.llm.tasks import map_batches, slice_batches

POOL_TOKENS = 8 * 1024 * 1024
_TOKENS_PER_BATCH = 1024 * 1024


class BinCapacityTree:
    """A max segment tree that indexes open bins by remaining capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins = defaultdict(list)

    def put(self, bin_id: int, remaining: int) -> None:
        """Add a bin with the given remaining capacity."""
        self._bins[remaining].append(bin_id)
        self._set(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin and return its id and remaining capacity, or None if no bin fits."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < size)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return bin_id, remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            value = max(value, self._most_room[node ^ 1])
            node //= 2


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> np.ndarray:
    """Return each item's bin id. Sizes must be from 1 to ``capacity``; ties keep input order."""
    bin_ids = np.zeros(len(sizes), np.int64)
    open_bins, n_bins = BinCapacityTree(capacity), 0
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_id, remaining = open_bins.take_tightest(sizes[item]) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        open_bins.put(bin_id, remaining - sizes[item])
        bin_ids[item] = bin_id
    return bin_ids


@dataclass(frozen=True)
class _Layout:
    """Packed sequence format: length, end-of-document token id (also the padding) and dtype."""

    length: int
    end_id: int
    dtype: str

    def pack(
        self, doc_ids: pa.Array, doc_lengths: np.ndarray, tokens: np.ndarray
    ) -> Iterator[list]:
        """Pack one pool of documents and yield the sequences as columnar batches."""
        n_segments = -(-doc_lengths // self.length)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), n_segments)
        doc_offsets = (
            concat_ranges(np.zeros_like(doc_lengths), n_segments) * self.length
        )
        sizes = np.minimum(doc_lengths[doc_indices] - doc_offsets, self.length)
        starts = lengths_to_offsets(doc_lengths)[doc_indices] + doc_offsets

        bin_ids = best_fit_decreasing(sizes.tolist(), self.length)
        segment_order = np.argsort(bin_ids, kind="stable")
        bin_offsets = lengths_to_offsets(np.bincount(bin_ids))
        batch_size = max(_TOKENS_PER_BATCH // self.length, 1)
        for first_bin in range(0, len(bin_offsets) - 1, batch_size):
            row_offsets = bin_offsets[first_bin : first_bin + batch_size + 1]
            segments = segment_order[row_offsets[0] : row_offsets[-1]]
            row_offsets = row_offsets - row_offsets[0]
            yield [
                *self._fill(
                    tokens[concat_ranges(starts[segments], sizes[segments])],
                    sizes[segments],
                    row_offsets,
                ),
                as_lists(row_offsets, doc_ids.take(doc_indices[segments])),
                as_lists(row_offsets, doc_offsets[segments]),
            ]

    def _fill(
        self, tokens: np.ndarray, sizes: np.ndarray, row_offsets: np.ndarray
    ) -> list:
        """Build padded rows from segments. ``row_offsets`` indexes each row's first segment."""
        offsets = lengths_to_offsets(sizes)
        n_tokens = np.diff(offsets[row_offsets])
        n_bounds = np.diff(row_offsets) + 1
        bounds = offsets[concat_ranges(row_offsets[:-1], n_bounds)] - np.repeat(
            offsets[row_offsets[:-1]], n_bounds
        )
        token_mask = np.arange(self.length) < n_tokens[:, None]

        def to_padded_binary(values: np.ndarray, pad_value: int) -> pa.Array:
            padded = np.full(token_mask.shape, pad_value, self.dtype)
            padded[token_mask] = values
            return as_binary(np.arange(len(padded) + 1) * padded[0].nbytes, padded)

        positions = concat_ranges(np.zeros_like(sizes), sizes)
        cu_seqlens = as_lists(lengths_to_offsets(n_bounds), bounds)
        return [
            n_tokens,
            to_padded_binary(tokens, self.end_id),
            to_padded_binary(positions, 0),
            cu_seqlens,
        ]


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    end_token: str = "<|endoftext|>",
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenise each text, append ``end_token``, and return one row per packed sequence.

    ``input_ids`` and ``position_ids`` each hold ``sequence_length`` little-endian unsigned integers
    of ``id_bytes`` bytes. Entries after the first ``n_tokens`` are padded with the end token and
    position 0. Positions restart at each segment boundary in ``cu_seqlens``. ``doc_ids`` and
    ``doc_offsets`` identify the source of each segment. ``(shard, sequence)`` is the unique key.

    All input rows are packed, including duplicates and rows with a null id. A null or empty text
    produces only the end token.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    id_bytes = 2 if max(len(vocabulary.spellings), sequence_length) <= 1 << 16 else 4
    layout = _Layout(
        sequence_length, vocabulary.specials[end_token.encode()], f"<u{id_bytes}"
    )
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> tuple:
        offsets, tokens = from_lists(broadcast_vocabulary.value.encode(batch[1]))
        terminated_tokens = np.insert(
            tokens.astype(layout.dtype), offsets[1:], layout.end_id
        )
        # Copy the ids so that the batch and its text buffers can be freed.
        return pa.concat_arrays([batch[0]]), np.diff(offsets) + 1, terminated_tokens

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        shard = TaskContext.get().partitionId()
        n_sequences = 0
        for pool in _pool_documents(
            map(encode_batch, slice_batches(batches, 1)), pool_tokens
        ):
            for columns in layout.pack(*pool):
                n = len(columns[0])
                yield [
                    [shard] * n,
                    n_sequences + np.arange(n),
                    [id_bytes] * n,
                    *columns,
                ]
                n_sequences += n

    texts = documents.select("doc_id", "text")
    schema = f"""
        shard int, sequence long, id_bytes int, n_tokens int, input_ids binary, position_ids binary,
        cu_seqlens array<int>, doc_ids array<{texts.dtypes[0][1]}>, doc_offsets array<long>
    """
    return map_batches(texts, pack_partition, schema)


def write_packed(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new Parquet directory and read them back."""
    options = {"compression": "zstd", "parquet.block.size": 32 * 1024 * 1024}
    sequences.write.options(**options).parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def as_matrix(sequences: pa.RecordBatch, column: str = "input_ids") -> np.ndarray:
    """Decode a batch's token ids or position ids into the matrix a training loop consumes."""
    _, data = from_binary(sequences[column])
    return data.view(f"<u{sequences['id_bytes'][0]}").reshape(len(sequences), -1)


def unpack(sequences: DataFrame) -> DataFrame:
    """Return one ``(doc_id, doc_offset, token_ids)`` row per segment.

    Concatenating a document's segments in offset order reconstructs its tokens.
    """

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches, "input_ids"):
            input_ids = as_matrix(batch)
            tokens = input_ids[
                np.arange(input_ids.shape[1]) < batch["n_tokens"].to_numpy()[:, None]
            ]
            sizes = np.diff(from_lists(batch["cu_seqlens"])[1])
            token_ids = as_lists(
                lengths_to_offsets(sizes[sizes > 0]), tokens.astype(np.int32)
            )
            yield [
                batch["doc_ids"].flatten(),
                batch["doc_offsets"].flatten(),
                token_ids,
            ]

    id_type = sequences.select(F.explode("doc_ids")).dtypes[0][1]
    schema = f"doc_id {id_type}, doc_offset long, token_ids array<int>"
    return map_batches(sequences.drop("position_ids"), unpack_partition, schema)


def _pool_documents(batches: Iterable[tuple], pool_tokens: int) -> Iterator[tuple]:
    """Concatenate ``(doc_ids, doc_lengths, tokens)`` batches until a pool reaches ``pool_tokens``."""
    batches = iter(batches)
    while True:
        pool, n_tokens = [], 0
        while n_tokens < pool_tokens and (batch := next(batches, None)):
            pool.append(batch)
            n_tokens += len(batch[2])
        if not pool:
            return
        doc_ids, doc_lengths, tokens = zip(*pool)
        yield pa.concat_arrays(doc_ids), np.concatenate(doc_lengths), np.concatenate(
            tokens
        )
