"""Cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt 2015).

Each hash function applies three pseudo-random rotations (random sign flips and a Hadamard transform) to a
unit vector and returns the nearest signed axis. A table's bucket id combines several such hashes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_NUM_ROTATIONS = 3


class CrossPolytopeHash(NamedTuple):
    """Sign flips indexed by (hash function, rotation, dimension, table), and the axis count of each function."""

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, dimensions: int, tables: int, bits: int, seed: int
    ) -> CrossPolytopeHash:
        """Sample a hash family with ``2 ** bits`` buckets per table.

        The last function uses only as many axes as the remaining bits require.
        """
        padded_dim = 1 << max(dimensions - 1, 1).bit_length()
        n_full_hashes, remaining_bits = divmod(bits, padded_dim.bit_length())
        axes = (padded_dim,) * n_full_hashes + (
            (1 << remaining_bits - 1,) if remaining_bits else ()
        )
        signs = np.random.default_rng(seed).choice(
            np.float32([-1, 1]), (len(axes), _NUM_ROTATIONS, padded_dim, tables, 1)
        )
        return cls(signs, axes)

    @property
    def tables(self) -> int:
        return self.signs.shape[3]

    @property
    def buckets_per_table(self) -> int:
        return int(np.prod([2 * n_axes for n_axes in self.axes]))

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the ``probes`` nearest bucket ids per vector and table, with the vector's own bucket first.

        Ids are unique across tables. Buckets are ranked by the sum of the rotated vector's coordinates
        along their axes, highest first.
        """
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self.signs.shape[2], 1, len(vectors)), np.float32)
        unit_vectors[: vectors.shape[1], 0] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        shape = (len(vectors), self.tables, -1)
        bucket_ids = np.broadcast_to(np.arange(self.tables)[:, None], (*shape[:2], 1))
        scores = np.zeros(bucket_ids.shape, np.float32)
        for signs, n_axes in zip(self.signs, self.axes, strict=True):
            rotated = unit_vectors
            for flips in signs:
                rotated = hadamard_transform(rotated * flips)
            projections = rotated[:n_axes].T
            axis, coordinate = _top_k(
                np.concatenate((projections, -projections), axis=2), probes
            )
            top_indices, scores = _top_k(
                (scores[..., None] + coordinate[:, :, None]).reshape(shape), probes
            )
            bucket_ids = np.take_along_axis(
                (bucket_ids[..., None] * 2 * n_axes + axis[:, :, None]).reshape(shape),
                top_indices,
                2,
            )
        return bucket_ids


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    size = len(values)
    current = np.multiply(values, values.dtype.type(size**-0.5), order="C")
    buffer = np.empty_like(current)
    for level in range(size.bit_length() - 1):
        halves = current.reshape(1 << level, 2, -1)
        results = buffer.reshape(1 << level, 2, -1)
        np.add(halves[:, 0], halves[:, 1], out=results[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=results[:, 1])
        current, buffer = buffer, current
    return current


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the ``k`` largest entries along the last axis, in descending order."""
    indices = (
        values.argmax(2)[..., None] if k == 1 else np.argsort(-values, axis=2)[..., :k]
    )
    return indices, np.take_along_axis(values, indices, 2)
