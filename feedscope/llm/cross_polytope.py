"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

A vector is rotated by three rounds of random sign flips and a fast Hadamard transform. Its hash is the nearest vertex
of the cross-polytope: the axis and sign of its largest coordinate. Several hashes are concatenated into a bucket id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

# Only this many rotated coordinates are used, which makes the collision probability independent of the dimension.
_AXES = 64
_TRANSFORMS_PER_ROTATION = 3
_VERTICES_PROBED = 4
_BUCKETS_PER_VECTOR = 32
_TRIAL_PAIRS = 4000


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in d log d additions. d must be a power of two."""
    size = len(columns)
    for level in range(size.bit_length() - 1):
        upper, lower = columns.reshape(2**level, 2, -1).swapaxes(0, 1)
        columns = np.stack([upper + lower, upper - lower], axis=1)
    return columns.reshape(size, -1) * size**-0.5


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH family, defined by the number of independent `tables`, `hashes` per bucket id and `probes` per table."""

    tables: int
    hashes: int
    probes: int
    seed: int

    @classmethod
    def tuned(
        cls, n_vectors: int, min_cosine: float, recall: float, probes: int, seed: int
    ) -> CrossPolytopeHash:
        """Choose enough hashes that unrelated vectors rarely collide, and enough tables for `recall` at `min_cosine`."""
        n_hashes = max(
            2, math.ceil(math.log(max(n_vectors, 1) * _BUCKETS_PER_VECTOR, 2 * _AXES))
        )
        single_table = cls(1, n_hashes, probes, seed)
        miss_rate = min(max(1 - single_table.meeting_rate(min_cosine), 0.01), 0.999)
        return replace(single_table, tables=math.ceil(math.log(1 - recall, miss_rate)))

    def meeting_rate(self, cosine: float) -> float:
        """Estimate the collision rate of random pairs at this cosine: how often one probes the other's home bucket."""
        bases, _ = np.linalg.qr(
            np.random.default_rng(self.seed).normal(size=(_TRIAL_PAIRS, _AXES, 2))
        )
        a = self.buckets(bases[..., 0])
        b = self.buckets(bases @ [cosine, math.sqrt(1 - cosine**2)])
        return ((a[..., :1] == b) | (b[..., :1] == a)).any(axis=(1, 2)).mean()

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets most likely to contain each unit vector's neighbours, per table, home bucket first."""
        n_vectors, dimensions = vectors.shape
        columns = np.zeros(
            (max(_AXES, 1 << (dimensions - 1).bit_length()), n_vectors), np.float32
        )
        columns[:dimensions] = vectors.T
        shape = (self.tables, self.hashes, _TRANSFORMS_PER_ROTATION, len(columns), 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        return np.stack(
            [self._probe(columns, rotations) for rotations in signs], axis=1
        )

    def _probe(self, columns: np.ndarray, rotations: np.ndarray) -> np.ndarray:
        """Return the lowest-cost vertex combinations. A vertex's cost is its squared score gap to the nearest one."""
        n_vectors = columns.shape[1]
        buckets = np.zeros((n_vectors, 1), np.int64)
        costs = np.zeros((n_vectors, 1), np.float32)
        for rotation in rotations:
            vertices, scores = _find_nearest_vertices(columns, rotation)
            buckets = (buckets[:, :, None] * (2 * _AXES) + vertices[:, None]).reshape(
                n_vectors, -1
            )
            costs = (
                costs[:, :, None] + np.square(scores[:, :1] - scores)[:, None]
            ).reshape(n_vectors, -1)
            best_idx = np.argsort(costs, kind="stable")[:, : self.probes]
            buckets = np.take_along_axis(buckets, best_idx, 1)
            costs = np.take_along_axis(costs, best_idx, 1)
        return buckets


def _find_nearest_vertices(
    columns: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `_VERTICES_PROBED` vertices nearest to each rotated vector, and their scores (inner products)."""
    for signs in rotation:
        columns = hadamard_transform(columns * signs)
    products = np.hstack([columns[:_AXES].T, -columns[:_AXES].T]).copy()
    rows = np.arange(len(products))
    vertices = []
    scores = []
    for _ in range(_VERTICES_PROBED):
        vertices.append(products.argmax(axis=1))
        scores.append(products[rows, vertices[-1]])
        products[rows, vertices[-1]] = -np.inf
    return np.column_stack(vertices), np.column_stack(scores)
