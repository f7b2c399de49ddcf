"""Vectorised word tokenisation and shingling, using flat arrays of offsets and 64-bit hashes."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from cohortwatch.llm.arrays import lengths_to_offsets, ranges, splitmix64

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SPACE_AND_PUNCTUATION = WHITE_SPACE + string.punctuation.encode()

# Words up to this length use vectorised hashing, eight bytes at a time; the rare longer ones are hashed individually.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Tokenised texts. Word ``i`` is ``lengths[i]`` bytes of ``data`` from ``starts[i]``, with a space on either side.

    Text ``t`` contains the words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of all the bytes of each word."""
        hashes = splitmix64(
            self.read(self.starts, self.lengths)
            + self.lengths.view(np.uint64) * _SHINGLE_BASE
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            hashes[pending] = splitmix64(
                hashes[pending]
                ^ self.read(self.starts[pending] + offset, remaining_bytes)
            )
            pending = pending[remaining_bytes > 8]
        for word_index, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + length]
            )
        return hashes


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split non-null texts at runs of ``separators``, with A-Z lower-cased."""
    encoded = to_utf8_bytes(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2] + 1
    text_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded])
    )
    return Words(data, starts, boundaries[1::2] - boundaries[::2], text_offsets)


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle of ``shingle_size`` words, including duplicates, and each text's offsets.

    A text with fewer words produces a single shingle of all its words, and a text without words produces none.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    # Zero padding between texts fills out the short ones and keeps shingles from crossing text boundaries.
    padded_offsets = lengths_to_offsets(word_counts + shingle_size)
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded_hashes[ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= _SHINGLE_BASE
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return splitmix64(
        rolling_hashes[ranges(padded_offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)
