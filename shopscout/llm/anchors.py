"""Content-defined anchors for grouping identical text windows.

A window's anchor is the hash of its minimizer, the n-gram with the smallest hash. It depends only on the
window's bytes, and adjacent windows usually share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shopscout.llm.arrays import sliding_uint64_view, mix64
from shopscout.llm.batches import TextBuffer

_WINDOWS_PER_CHUNK = 1 << 16
_MULTIPLIERS = mix64(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


class AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor: text index, window offsets ``[start, end)``, anchor and minimizer count."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    grams: np.ndarray


def find_anchor_runs(
    texts: TextBuffer, window_size: int, gram_size: int
) -> Iterator[AnchorRuns]:
    """Yield runs that cover every ``window_size``-byte window within each text exactly once.

    If two windows are identical, the ``grams`` counts for their anchor sum to at least two.
    """
    text_starts = texts.offsets[:-1]
    window_ends = np.maximum(texts.offsets[1:] - window_size + 1, text_starts)
    boundaries = np.union1d(text_starts, window_ends)
    for offset in range(0, len(texts.data) - window_size + 1, _WINDOWS_PER_CHUNK):
        hashes = _gram_hashes(
            texts.data[offset : offset + _WINDOWS_PER_CHUNK + window_size - 1],
            gram_size,
        )
        minimizers, position_mask = _sliding_window_min(
            hashes, window_size - gram_size + 1
        )
        is_boundary = np.zeros(len(minimizers), bool)
        is_boundary[0] = True
        is_boundary[
            boundaries[
                slice(*boundaries.searchsorted([offset, offset + len(minimizers)]))
            ]
            - offset
        ] = True
        is_change = is_boundary.copy()
        is_change[1:] |= minimizers[1:] != minimizers[:-1]
        starts = np.flatnonzero(is_change)
        anchors = hashes[minimizers[starts] & position_mask]

        # Merge adjacent runs with the same anchor: in periodic text, one n-gram repeatedly becomes the minimizer.
        is_run_start = is_boundary[starts]
        is_run_start[1:] |= anchors[1:] != anchors[:-1]
        run_heads = np.flatnonzero(is_run_start)
        counts = np.diff(run_heads, append=len(starts))
        bounds = np.append(starts[run_heads], len(minimizers)) + offset
        text_idx = np.searchsorted(text_starts, bounds[:-1], "right") - 1
        is_valid = bounds[:-1] < window_ends[text_idx]
        start, end = (
            bounds[:-1] - text_starts[text_idx],
            bounds[1:] - text_starts[text_idx],
        )
        yield AnchorRuns(
            *(
                col[is_valid]
                for col in (
                    text_idx,
                    start,
                    end,
                    anchors[run_heads].view(np.int64),
                    counts,
                )
            )
        )


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    """Hash the ``gram_size`` bytes starting at each position, using prefix doubling."""
    width = min(gram_size, 8)
    hashes = sliding_uint64_view(data)[: len(data) - width + 1] & np.uint64(
        (1 << 8 * width) - 1
    )
    hashes *= _MULTIPLIERS[0]
    hashes ^= hashes >> np.uint64(32)
    while width < gram_size:
        step = min(width, gram_size - width)
        hashes = hashes[:-step] * _MULTIPLIERS[width.bit_length()] + hashes[step:]
        width += step
    return hashes


def _sliding_window_min(
    hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.uint64]:
    """Return each window's leftmost minimum hash with its position packed in the low bits, and the position mask."""
    # The mask must not depend on the input length, or identical windows could break ties differently.
    mask = np.uint64((1 << (_WINDOWS_PER_CHUNK + window_size).bit_length()) - 1)
    keys = hashes & ~mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width += step
    return keys, mask
