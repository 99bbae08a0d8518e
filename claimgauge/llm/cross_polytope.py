"""Multiprobe cross-polytope LSH, based on Andoni et al., "Practical and Optimal LSH for Angular Distance".

Each hash rotates a unit vector and returns the nearest signed axis. A table's bucket id concatenates several
such hashes. These functions operate on one block of vectors; ``neighbours`` runs them in Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROTATION_ROUNDS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Hadamard transform along the first axis, whose length must be a power of two."""
    width = len(columns)
    result = np.array(columns, order="C")
    for level in range(width.bit_length() - 1):
        pairs = result.reshape(1 << level, 2, -1)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
    return result / width**0.5


@dataclass(frozen=True)
class CrossPolytopeTables:
    """LSH tables with ``2 ** bits`` buckets each. A query searches ``probes`` buckets per table."""

    centre: np.ndarray
    radius: float
    tables: int
    bits: int
    probes: int
    seed: int = 0

    @property
    def width(self) -> int:
        """The padded dimension: the smallest power of two that fits the vectors plus one extra component."""
        return 1 << len(self.centre).bit_length()

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table. Bucket ids are numbered consecutively across tables."""
        buckets = np.tile(np.arange(self.tables), (len(vectors), 1))
        for axis_scores in self._closeness_to_axes(vectors):
            buckets = buckets * axis_scores.shape[-1] + axis_scores.argmax(axis=-1)
        return buckets

    def probed_buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe per vector and table, ranked by total axis score, the vector's own bucket first."""
        buckets = np.tile(np.arange(self.tables)[:, None], (len(vectors), 1, 1))
        scores = np.zeros(buckets.shape, np.float32)
        for axis_scores in self._closeness_to_axes(vectors):
            ranked_axes = np.argsort(-axis_scores, axis=-1, kind="stable")
            # Prune combinations: the i-th best prefix with the j-th best axis cannot rank better than i * j.
            best_possible_rank = np.outer(
                np.arange(1, buckets.shape[-1] + 1),
                np.arange(1, ranked_axes.shape[-1] + 1),
            )
            prefix_indices, axis_indices = np.nonzero(best_possible_rank <= self.probes)
            scores = (
                scores[..., prefix_indices]
                + np.take_along_axis(axis_scores, ranked_axes, -1)[..., axis_indices]
            )
            buckets = (
                buckets[..., prefix_indices] * ranked_axes.shape[-1]
                + ranked_axes[..., axis_indices]
            )
            top_indices = np.argsort(-scores, axis=-1, kind="stable")[
                ..., : self.probes
            ]
            scores = np.take_along_axis(scores, top_indices, -1)
            buckets = np.take_along_axis(buckets, top_indices, -1)
        return buckets

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        """Map vectors onto the unit sphere by inverse stereographic projection, returning one per column.

        L2 normalization would collapse vectors with the same direction but different magnitudes. This projection
        keeps vectors close on the sphere when they are close in Euclidean distance.
        """
        scaled = (vectors - self.centre) / self.radius
        projection_factor = 2 / (np.square(scaled).sum(axis=1) + 1)
        unit_vectors = np.zeros((self.width, len(vectors)), np.float32)
        unit_vectors[: len(self.centre)] = scaled.T * projection_factor
        unit_vectors[-1] = 1 - projection_factor
        return unit_vectors

    def _closeness_to_axes(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return each hash's rotated coordinates by (vector, table, signed axis). The last hash may use fewer axes."""
        unit_vectors = self._on_sphere(vectors)[:, :, None]
        rng = np.random.default_rng(self.seed)
        bits_per_hash = self.width.bit_length()
        scores_by_hash = []
        for used_bits in range(0, self.bits, bits_per_hash):
            rotated = unit_vectors
            for signs in rng.choice(
                np.float32([-1, 1]), (ROTATION_ROUNDS, self.width, 1, self.tables)
            ):
                rotated = hadamard_transform(rotated * signs)
            coordinates = np.moveaxis(
                rotated[: 1 << (min(bits_per_hash, self.bits - used_bits) - 1)], 0, -1
            )
            scores_by_hash.append(np.concatenate([coordinates, -coordinates], axis=-1))
        return scores_by_hash
