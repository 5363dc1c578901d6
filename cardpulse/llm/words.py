"""Vectorized tokenization and hashing of text batches, without allocating a Python object per word."""

import copy
import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardpulse.llm import ragged


def byte_class(ascii_chars: str, beyond_ascii: bool = False) -> bytes:
    """Build a 256-byte lookup table with 1 for each byte in the class and 0 for all others."""
    return bytes(
        chr(byte) in ascii_chars if byte < 128 else beyond_ascii for byte in range(256)
    )


NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
LETTERS = byte_class(string.ascii_letters, beyond_ascii=True)
LETTERS_AND_DIGITS = byte_class(string.ascii_letters + string.digits, beyond_ascii=True)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace typographic quotes, dashes and other non-ASCII separators with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3002}]", " "
    )


class Words:
    """A batch of texts tokenized into words, the maximal runs of bytes in the ``word_bytes`` class.

    Null texts have no words, and words never contain a line feed. Word ``i`` spans ``lengths[i]`` bytes
    from ``starts[i]``, and text ``t`` has words ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NOT_SPACE):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        data, self._text_starts = ragged.flat_bytes(terminated)
        self._data = data.tobytes()
        self._inside = self._among(word_bytes)
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self.starts, self._text_starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of_texts(self, text_mask: np.ndarray) -> "Words":
        """Return the words of the texts selected by ``text_mask``, without tokenizing them again."""

        def filter_bytes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return ragged.flat_bytes(
                ragged.to_binary_array(values, self._text_starts).filter(text_mask)
            )

        words = copy.copy(self)
        counts = self.counts[text_mask]
        word_mask = np.repeat(text_mask, self.counts)
        data, words._text_starts = filter_bytes(np.frombuffer(self._data, np.uint8))
        words._data, words._inside = data.tobytes(), filter_bytes(self._inside)[0].view(
            bool
        )
        shifts = words._text_starts[:-1] - self._text_starts[:-1][text_mask]
        words.starts, words.lengths = (
            self.starts[word_mask] + np.repeat(shifts, counts),
            self.lengths[word_mask],
        )
        words.offsets = ragged.lengths_to_offsets(counts)
        return words

    def count_bytes(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to the given byte class."""
        return ragged.segment_sums(self._among(class_table), self._text_starts)

    def contain(self, class_table: bytes) -> np.ndarray:
        """Return a mask of the words that contain a byte of the given byte class."""
        return np.logical_or.reduceat(
            self._among(class_table) & self._inside, self.starts
        )

    def strings(self) -> pa.Array:
        word_data = np.frombuffer(self._data, np.uint8)[self._inside]
        return ragged.to_binary_array(
            word_data, ragged.lengths_to_offsets(self.lengths)
        ).view(pa.large_string())

    def lines(self) -> tuple[pa.Array, np.ndarray]:
        """Return the lines that contain at least one word, and each text's offset into them."""
        data = np.frombuffer(self._data, np.uint8)
        line_starts = np.r_[0, np.flatnonzero(data == ord("\n")) + 1]
        has_word = np.diff(np.searchsorted(self.starts, line_starts)) > 0
        offsets = np.searchsorted(line_starts[:-1][has_word], self._text_starts)
        return ragged.to_binary_array(data, line_starts).filter(has_word), offsets

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches and processes."""

        def hash_block(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return ragged.mix64(
                self._up_to_eight(starts, remaining)
                + remaining.view(np.uint64) * ragged.GOLDEN_GAMMA
            )

        hashes = hash_block(self.starts, self.lengths)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_blocks)
        offsets = 8 * ragged.concat_ranges(1, extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            hash_block(
                self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
            ),
        )
        return hashes

    def stem_hashes(self, sizes: Iterable[int]) -> list[np.ndarray]:
        """Hash the first ``size`` bytes of each word, for each size in ``sizes``. Sizes must be below eight."""
        prefixes = self._up_to_eight(self.starts, self.lengths)
        return [
            ragged.mix64(prefixes & _LOW_BYTE_MASKS[size] | np.uint64(size << 56))
            for size in sizes
        ]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's n-grams of ``width`` words, and each text's offset into them.

        A text with at least one word but fewer than ``width`` yields a single n-gram of all its words.
        """
        counts = self.counts
        padded_starts = self.offsets[:-1] + np.arange(len(counts)) * width
        padded = np.zeros(len(self.starts) + (len(counts) + 1) * width, np.uint64)
        padded[ragged.concat_ranges(padded_starts, counts)] = self.hashes()
        ngram_hashes = np.zeros(len(padded) - width, np.uint64)
        for step in range(width):
            ngram_hashes *= ragged.GOLDEN_GAMMA
            ngram_hashes += padded[step : step + len(ngram_hashes)]
        ngram_counts = np.maximum(counts - width + 1, counts > 0)
        return ngram_hashes[
            ragged.concat_ranges(padded_starts, ngram_counts)
        ], ragged.lengths_to_offsets(ngram_counts)

    def _among(self, class_table: bytes) -> np.ndarray:
        return np.frombuffer(self._data.translate(class_table), bool)

    def _up_to_eight(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to the first eight bytes of each span into a little-endian uint64."""
        uint64_view = np.ndarray(
            len(self._data) + 1, "<u8", self._data + bytes(8), strides=(1,)
        )
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
