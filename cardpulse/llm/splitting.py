"""Vectorised pre-tokenisation for byte-level BPE: find the split points for a whole batch of texts at once."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardpulse.llm import ragged

#: Pre-tokenizer regex of the 50k byte-level vocabularies. Matches a contraction, word, number, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
#: The code points with the Unicode property White_Space.
_WHITE_SPACE = np.r_[
    0x09:0x0E,
    0x20,
    0x85,
    0xA0,
    0x1680,
    0x2000:0x200B,
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_SYMBOL, _LETTER, _NUMBER, _SPACE = range(4)


def split_points(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the :data:`SPLIT_PATTERN` matches in concatenated UTF-8 texts."""
    classes = _classify_bytes(data)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[text_starts] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run if more text follows. An ASCII space joins the next pre-token.
    is_last_space = (classes == _SPACE) & is_boundary[1:] & ~is_text_start[1:]
    is_boundary[1:] &= ~(is_last_space & (data == ord(" ")))
    is_boundary[:-1] |= is_last_space & (data < 0x80)
    multibyte_ends = np.flatnonzero(is_last_space & (data >= 0x80))
    is_boundary[multibyte_ends - np.where(data[multibyte_ends - 1] >= 0xC0, 1, 2)] = (
        True
    )

    # A contraction matches only if its apostrophe starts a pre-token.
    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    remaining_bytes = (
        text_starts[np.searchsorted(text_starts, apostrophes, "right")] - apostrophes
    )
    for contraction in _CONTRACTIONS:
        matches = apostrophes[remaining_bytes >= len(contraction)]
        for offset, byte in enumerate(contraction):
            matches = matches[data[matches + offset] == byte]
        is_boundary[matches + 1], is_boundary[matches + len(contraction)] = False, True
    return np.flatnonzero(is_boundary)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character each byte belongs to. Invalid UTF-8 bytes are classified as symbols."""
    class_table = _code_point_classes()
    classes = np.frombuffer(
        bytearray(data).translate(class_table[:128].tobytes() + bytes(128)), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    characters = data[non_ascii].tobytes().decode("utf-8", "surrogateescape")
    code_points = np.frombuffer(characters.encode("utf-32-le", "surrogatepass"), "<u4")
    is_invalid_byte = code_points >> 8 == 0xDC
    classes[non_ascii] = np.repeat(
        class_table[code_points], np.where(is_invalid_byte, 1, _utf8_width(code_points))
    )
    return classes


@cache
def _code_point_classes() -> np.ndarray:
    """Build the character class lookup table. Letters and numbers newer than Arrow's Unicode tables count as symbols."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1]
    encoded = np.frombuffer(
        code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    characters = ragged.to_binary_array(
        encoded, ragged.lengths_to_offsets(_utf8_width(code_points))
    ).view(pa.large_string())
    classes = np.full(sys.maxunicode + 1, _SYMBOL, np.uint8)
    classes[
        code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]
    ] = _LETTER
    classes[
        code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
    ] = _NUMBER
    classes[_WHITE_SPACE] = _SPACE
    return classes


def _utf8_width(code_points: np.ndarray) -> np.ndarray:
    return 1 + (code_points >= 0x80) + (code_points >= 0x800) + (code_points >= 0x10000)
