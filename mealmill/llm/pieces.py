r"""Pre-tokenisation for byte-level BPE: split texts into pieces that merges cannot cross.

This is a vectorised implementation of the standard byte-level pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

LETTER, NUMBER, SYMBOL, WHITE_SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def find_piece_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of piece boundaries over all byte offsets, including the end offset.

    ``data`` must be valid UTF-8. ``text_offsets`` delimits the concatenated texts and includes both
    0 and ``len(data)``.
    """
    classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before non-whitespace; a space joins the next piece.
    is_whitespace = classes == WHITE_SPACE
    whitespace_ends = 1 + np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )
    last_whitespace = whitespace_ends - 1
    while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation
    is_boundary[last_whitespace] = True
    is_boundary[whitespace_ends[data[last_whitespace] == ord(" ")]] = False

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~is_text_boundary[starts + offset]]
            starts = starts[data[starts + offset] == letter]
        is_boundary[starts + 1] = False
        is_boundary[starts + 1 + len(suffix)] = True
    return is_boundary


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the character class of the code point it belongs to."""
    ascii_lookup = bytes(_classify_code_point(byte % 128) for byte in range(256))
    classes = np.frombuffer(bytearray(data).translate(ascii_lookup), np.uint8)
    non_ascii = np.flatnonzero(data > 127)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct_points = np.flatnonzero(np.bincount(code_points))
    unicode_lookup = np.zeros(distinct_points.max(initial=0) + 1, np.uint8)
    unicode_lookup[distinct_points] = [
        _classify_code_point(point) for point in distinct_points.tolist()
    ]
    classes[non_ascii] = np.repeat(
        unicode_lookup[code_points], 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
    )
    return classes


@cache
def _classify_code_point(point: int) -> int:
    """Classify a code point by probing the ``tokenizers`` pre-tokeniser.

    Unicode versions differ between libraries, so defer to the one that defines the file format.
    """
    pre_tokeniser = ByteLevel(add_prefix_space=False)
    for char_class, sample_char in ((LETTER, "a"), (NUMBER, "1"), (SYMBOL, "!")):
        if len(pre_tokeniser.pre_tokenize_str(sample_char + chr(point))) == 1:
            return char_class
    return WHITE_SPACE
