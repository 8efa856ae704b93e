"""Word shingle sets and the per-document profiles needed for a prefix-filtered similarity join."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame

from shopscout.llm.arrays import sizes_to_offsets, offsets_to_segment_ids, concat_ranges
from shopscout.llm.batches import Batches, list_column, split_batches, to_text_buffer
from shopscout.llm.words import NON_WHITESPACE, hash_shingles, split_words

SIGNATURE_WORDS = 16

# The frequency sketch's cell count scales with the document count, within bounds that cap it at 32 MB.
_CELLS_PER_DOCUMENT = 64
_CELL_BITS = (16, 25)
_SLICE_CELLS = 1 << 16


def shingle_set(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    """Return the word n-grams of ASCII-lowercased text split on whitespace. Shorter texts form one shingle."""
    words = text.lower().split()
    return set(
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        )
    )


def build_shingle_profiles(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Summarize the shingle set of each row of ``texts`` (doc_id, text as bytes).

    ``size`` is the set's cardinality and ``set_key`` its 128-bit digest. ``prefix`` lists shingles rarest
    first, enough that two sets with a Jaccard similarity of at least ``threshold`` share one. Each shingle
    flips one bit of ``signature``, so Hamming distance is a lower bound on the symmetric difference size.
    """
    sketch = texts.sparkSession.sparkContext.broadcast(
        _build_frequency_sketch(texts, shingle_words)
    )

    def profile_sets(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            hashes, offsets = _deduplicate_hashes(
                *_hash_batch_shingles(batch, shingle_words)
            )
            sizes, bounds = np.diff(offsets), list(
                zip(offsets.tolist(), offsets[1:].tolist(), strict=False)
            )
            n_bits = 64 * SIGNATURE_WORDS
            flip_counts = np.bincount(
                offsets_to_segment_ids(offsets) * n_bits + (hashes >> 32) % n_bits,
                minlength=len(batch) * n_bits,
            )
            signatures = np.packbits(flip_counts.astype(np.uint8) & 1).view(np.int64)
            # Frequency goes in the high bits so rare tokens sort first. A shingle always maps to the same token.
            tokens = sketch.value[hashes & (len(sketch.value) - 1)].astype(
                np.int64
            ) << 55 | hashes & ((1 << 55) - 1)
            for start, end in bounds:
                tokens[start:end].sort()
            prefix_lengths = np.minimum(
                sizes + (-sizes * threshold.numerator) // threshold.denominator + 1,
                sizes,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "set_key": pa.array(
                        [
                            xxhash.xxh3_128_digest(hashes[start:end])
                            for start, end in bounds
                        ]
                    ),
                    "prefix": list_column(
                        tokens[concat_ranges(offsets[:-1], prefix_lengths)],
                        sizes_to_offsets(prefix_lengths),
                    ),
                    "signature": list_column(
                        signatures, SIGNATURE_WORDS * np.arange(len(offsets))
                    ),
                }
            )

    schema = "doc_id bigint, size bigint, set_key binary, prefix array<bigint>, signature array<bigint>"
    return texts.select("doc_id", "text").mapInArrow(profile_sets, schema)


def _hash_batch_shingles(
    batch: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = hash_shingles(
        split_words(to_text_buffer(batch["text"]), NON_WHITESPACE), shingle_words
    )
    return hashes.view(np.int64), offsets


def _deduplicate_hashes(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each text's hashes, returning them with updated offsets."""
    for start, end in zip(offsets.tolist(), offsets[1:].tolist(), strict=False):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def _build_frequency_sketch(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Build a hashed sketch of corpus-wide shingle counts, stored as one log-scaled byte per cell.

    The join result does not depend on shingle order, so a hash collision can at worst push a rare shingle
    out of a prefix. Counts are computed per partition and then summed slice by slice.
    """
    min_bits, max_bits = _CELL_BITS
    n_cells = 1 << min(
        max((_CELLS_PER_DOCUMENT * texts.count()).bit_length(), min_bits), max_bits
    )

    def count_cells(batches: Batches) -> Batches:
        counts = np.zeros(n_cells, np.uint32)
        for batch in split_batches(batches):
            np.add.at(
                counts,
                _hash_batch_shingles(batch, shingle_words)[0] & (n_cells - 1),
                np.uint32(1),
            )
        for slice_id, slice_counts in enumerate(counts.reshape(-1, _SLICE_CELLS)):
            if slice_counts.any():
                # Byte-shuffle before compressing: the three high-order byte planes are mostly zeros.
                compressed = zstandard.compress(
                    slice_counts.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
                )
                yield pa.record_batch({"slice": [slice_id], "counts": [compressed]})

    def sum_slices(batches: Batches) -> Batches:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for slice_id, compressed in zip(
                batch["slice"].to_pylist(), batch["counts"], strict=True
            ):
                byte_planes = np.frombuffer(
                    zstandard.decompress(compressed.as_py()), np.uint8
                ).reshape(4, -1)
                totals.setdefault(slice_id, np.zeros(_SLICE_CELLS, np.int64))[:] += (
                    byte_planes.T.copy().view(np.uint32).ravel()
                )
        for slice_id, total in totals.items():
            log_counts = np.minimum(8 * np.log2(np.maximum(total, 1)), 255).astype(
                np.uint8
            )
            yield pa.record_batch(
                {"slice": [slice_id], "levels": [log_counts.tobytes()]}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_cells, "slice bigint, counts binary"
    )
    by_slice = partial_counts.repartition(
        max(n_cells // _SLICE_CELLS // 16, 1), "slice"
    )
    sketch = np.zeros((n_cells // _SLICE_CELLS, _SLICE_CELLS), np.uint8)
    for slice_id, slice_bytes in by_slice.mapInArrow(
        sum_slices, "slice bigint, levels binary"
    ).collect():
        sketch[slice_id] = np.frombuffer(slice_bytes, np.uint8)
    return sketch.ravel()
