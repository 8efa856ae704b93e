"""Build Zstandard dictionaries from samples of any size."""

from __future__ import annotations

import zstandard

# Segment size (k) and d-mer size (d): the trainer selects segments by the d-mers they cover.
_SEGMENT_BYTES = 64
_SUBSTRING_BYTES = 8


def build_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    """Train a dictionary of about ``size`` bytes, falling back to raw content if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            size, samples, k=_SEGMENT_BYTES, d=_SUBSTRING_BYTES, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # The leading zeros keep the content from being mistaken for the header of a trained dictionary.
        return bytes(8) + b"".join(samples)[:size]
