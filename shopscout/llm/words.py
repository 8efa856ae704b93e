"""Vectorised tokenization and shingling of text batches, using byte offsets and 64-bit hashes."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from shopscout.llm.arrays import (
    sliding_uint64_view,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from shopscout.llm.batches import TextBuffer

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def _byte_class(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# Lookup tables of the bytes allowed in a word. All non-ASCII bytes count as letters.
LETTERS_AND_DIGITS = _byte_class(rb"[0-9A-Za-z\x80-\xff]")
NON_WHITESPACE = _byte_class(rb"[^\x20\x09-\x0d]")


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words from ``offsets[t]`` to ``offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def column(self) -> pa.Array:
        """Return the words as an Arrow array."""
        if not len(self.starts):
            return pa.array([], pa.large_binary())
        bounds = np.column_stack((self.starts, self.ends)).ravel()
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(bounds), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)

    def shingle_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each ``width``-word shingle within a text, and the per-text offsets."""
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), sizes_to_offsets(counts)


def split_words(texts: TextBuffer, alphabet: bytes, lower: bool = True) -> Words:
    """Split each text into maximal runs of ``alphabet`` bytes. ``lower`` lowercases A-Z only."""
    raw = texts.data.tobytes()
    is_word_byte = np.frombuffer(raw.translate(alphabet), bool)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
    data = np.frombuffer(raw.lower(), np.uint8) if lower else texts.data
    return Words(data, starts, ends, np.searchsorted(starts, texts.offsets))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte range."""
    blocks = sliding_uint64_view(data)
    sizes = ends - starts
    hashes = (
        blocks[starts] & _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)]
        ^ sizes.astype(np.uint64) * _GOLDEN_RATIO_64
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        hashes[pending] = (
            mix64(hashes[pending])
            ^ blocks[starts[pending] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return mix64(hashes)


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each complete sliding window of ``width`` words."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:count]
    for offset in range(1, width):
        hashes = hashes * _GOLDEN_RATIO_64 + word_hashes[offset : offset + count]
    return mix64(hashes)


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes in order, and the per-text offsets into them.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    word_hashes = words.hashes()
    word_counts = np.diff(words.offsets)
    starts, offsets = words.shingle_starts(width)
    hashes = hash_ngrams(word_hashes, width)[starts]
    is_short = (word_counts > 0) & (word_counts < width)
    short_indices = np.flatnonzero(is_short)
    if not len(short_indices):
        return hashes, offsets
    short_hashes = [
        hash_ngrams(
            word_hashes[words.offsets[i] : words.offsets[i + 1]], word_counts[i]
        )
        for i in short_indices
    ]
    return np.insert(
        hashes, offsets[short_indices], np.concatenate(short_hashes)
    ), offsets + sizes_to_offsets(is_short)
