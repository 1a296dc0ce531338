"""Encode text to token ids and decode it back, using a byte-level BPE vocabulary file.

Both operations are row-wise and require no shuffle. The vocabulary is broadcast, and each Python
worker builds its lookup tables from it once.
"""

import json
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmill.llm.backtracking import BacktrackingEncoder
from mealmill.llm.pieces import find_piece_boundaries
from mealmill.llm.ragged import (
    as_binary,
    as_lists,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
)
from mealmill.llm.tasks import with_computed_columns

MAX_VOCABULARY_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary.

    ``merges`` holds pairs of token ranks (the 256 bytes first, then tokens in merge order), and
    ``ids`` maps each rank to its token id in the vocabulary file. ``spellings`` holds the bytes of
    each token id, and ``specials`` maps special tokens to their ids.
    """

    merges: list[tuple[int, int]]
    ids: np.ndarray
    spellings: list[bytes]
    specials: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, rejecting anything but a plain byte-level BPE."""
        if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        config = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        token_to_id = config["model"]["vocab"]
        byte_chars = _byte_to_unicode()
        ranks = {char: byte for byte, char in enumerate(byte_chars)}
        merges = []
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left + right in ranks or left not in ranks or right not in ranks:
                raise ValueError(
                    f"{path} has a merge that makes no new token from older ones"
                )
            merges.append((ranks[left], ranks[right]))
            ranks[left + right] = len(ranks)

        specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        to_latin = {ord(char): byte for byte, char in enumerate(byte_chars)}
        id_to_bytes = {
            token_to_id[token]: token.translate(to_latin).encode("latin-1")
            for token in ranks
        }
        id_to_bytes |= {token_id: token for token, token_id in specials.items()}
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        return cls(
            merges,
            np.array([token_to_id[t] for t in ranks], np.int32),
            token_bytes,
            specials,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct piece only once."""
        offsets, data = _valid_utf8(texts)
        starts, ends = self._find_specials(offsets, data)
        is_boundary = find_piece_boundaries(
            data, np.concatenate([offsets, starts, ends])
        )
        is_boundary[concat_ranges(starts + 1, ends - starts - 1)] = False
        bounds = np.flatnonzero(is_boundary)
        pieces = as_binary(bounds, data).dictionary_encode()

        token_offsets, tokens = self._encoder.encode(*from_binary(pieces.dictionary))
        special_ids = [
            [self.specials[data[start:end].tobytes()]]
            for start, end in zip(starts, ends)
        ]
        encodings = as_lists(token_offsets, self.ids[tokens])
        indices = pieces.indices.to_numpy().copy()
        indices[np.searchsorted(bounds, starts)] = len(encodings) + np.arange(
            len(special_ids)
        )
        encoded = pa.concat_arrays(
            [encodings, pa.array(special_ids, encodings.type)]
        ).take(indices)
        return as_lists(
            encoded.offsets.to_numpy()[bounds.searchsorted(offsets)], encoded.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, using an offset table into a single buffer."""
        unknown_id = len(self.spellings)
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._offset_table.take(
            np.where(flat_ids < 0, unknown_id, flat_ids.clip(0, unknown_id))
        )
        token_offsets, data = from_binary(tokens)
        row_offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return as_binary(token_offsets[row_offsets], data)

    @cached_property
    def _encoder(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(self.merges)

    @cached_property
    def _offset_table(self) -> pa.LargeBinaryArray:
        """Concatenated token bytes with offsets, plus a trailing empty entry for unknown ids."""
        return as_binary(
            lengths_to_offsets([*map(len, self.spellings), 0]), b"".join(self.spellings)
        )

    def _find_specials(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of special tokens. A match never spans two texts."""
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.specials, key=len)[::-1]))
        )
        spans = []
        if self.specials and pattern.search(content := data.tobytes()):
            for start, end in pairwise(offsets.tolist()):
                spans += [
                    match.span() for match in pattern.finditer(content, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2).T


def with_token_ids(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode ``text`` into ``token_ids``, matching ``tokenizers`` with no extra tokens added.

    Null or empty text yields an empty array, and nothing is truncated. Special tokens that appear
    in the text map to their reserved ids. Invalid UTF-8 is encoded as replacement characters.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)
    return with_computed_columns(
        documents,
        lambda texts: [broadcast_vocab.value.encode(texts)],
        "token_ids array<int>",
    )


def with_decoded_text(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, including special tokens.

    A null array decodes to an empty string, and null or unknown ids are skipped. An incomplete
    UTF-8 sequence decodes to a replacement character.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    binary_df = with_computed_columns(
        df,
        lambda ids: [broadcast_vocab.value.decode(ids)],
        "decoded binary",
        inputs=["token_ids"],
    )
    return _decode_utf8(binary_df)


def with_round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine ``with_token_ids`` and ``with_decoded_text`` in a single Python worker."""
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.Array) -> list:
        ids = broadcast_vocab.value.encode(texts)
        return [ids, broadcast_vocab.value.decode(ids)]

    added_schema = "token_ids array<int>, decoded binary"
    return _decode_utf8(
        with_computed_columns(documents, encode_and_decode, added_schema)
    )


def _decode_utf8(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded", F.make_valid_utf8(F.col("decoded").cast("string")))


def _valid_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        texts = pa.array([text.decode(errors="replace") for text in raw])
    return from_binary(texts)


def _byte_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 up."""
    substitutes = map(chr, range(0x100, 0x200))
    chars = map(chr, range(0x100))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = "single_word", "lstrip", "rstrip"
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )
