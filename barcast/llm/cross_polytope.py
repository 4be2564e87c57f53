"""Multiprobe cross-polytope LSH for unit vectors (Andoni et al., 2015).

Each vector is randomly rotated and hashed to the nearest cross-polytope vertex (a signed standard basis
vector). The rotation is approximated by three rounds of random sign flips and the fast Hadamard transform.
Each table combines several such hashes into a bucket id. Besides its primary bucket, a vector probes the
buckets obtained by using the second-nearest vertex for the hashes with the smallest margins.
"""

from dataclasses import dataclass

import numpy as np

from barcast.llm.arrays import mix64

_ROUNDS = 3
# Shorter vectors are zero-padded, since low dimensionality would yield too few buckets.
_MIN_DIMENSIONS = 64
_BATCH_ELEMENTS = 1 << 18


@dataclass(frozen=True)
class CrossPolytopeLsh:
    """Cross-polytope LSH. The defaults give about 99.99% recall for 64-dimensional pairs at cosine similarity 0.98."""

    tables: int = 10
    hashes_per_table: int = 4
    probes: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.probes <= 2**self.hashes_per_table:
            raise ValueError("probes must be from 1 to 2 ** hashes_per_table")

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit bucket ids to probe for each unit vector and table, primary bucket first."""
        padded_dim = max(_MIN_DIMENSIONS, 1 << (unit_vectors.shape[1] - 1).bit_length())
        shape = _ROUNDS, padded_dim, self.tables * self.hashes_per_table, 1
        signs = np.where(
            mix64(
                mix64(np.array([self.seed]))
                + np.arange(np.prod(shape), dtype=np.uint64)
            )
            & 1,
            1,
            -1,
        )
        signs = signs.astype(np.float32).reshape(shape)
        batch_size = max(1, _BATCH_ELEMENTS // signs[0].size)
        batches = (
            unit_vectors[start : start + batch_size]
            for start in range(0, len(unit_vectors), batch_size)
        )
        return np.concatenate([self._probe(_rotate(batch, signs)) for batch in batches])

    def _probe(self, rotated: np.ndarray) -> np.ndarray:
        rotated = rotated.reshape(len(rotated), self.tables, self.hashes_per_table, -1)
        magnitudes = np.abs(rotated)
        vertices = []
        top_magnitudes = []
        for _ in range(2):
            axis = magnitudes.argmax(axis=-1, keepdims=True)
            vertices.append(2 * axis + (np.take_along_axis(rotated, axis, -1) < 0))
            top_magnitudes.append(np.take_along_axis(magnitudes, axis, -1))
            np.put_along_axis(magnitudes, axis, -1, -1)
        # A probe is a bitmask of the hashes that use their second-nearest vertex, each costing its squared margin.
        uses_second_vertex = (
            np.arange(2**self.hashes_per_table)
            >> np.arange(self.hashes_per_table)[:, None]
            & 1
        )
        costs = ((top_magnitudes[0] - top_magnitudes[1]) ** 2 * uses_second_vertex).sum(
            axis=2
        )
        probe_masks = np.argsort(costs, axis=-1, kind="stable")[..., : self.probes]
        bucket_ids = mix64(np.arange(self.tables))[:, None]
        for hash_idx in range(self.hashes_per_table):
            vertex = np.where(
                probe_masks >> hash_idx & 1,
                vertices[1][:, :, hash_idx],
                vertices[0][:, :, hash_idx],
            )
            bucket_ids = mix64(bucket_ids + vertex.astype(np.uint64))
        return bucket_ids.view(np.int64)


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalised fast Walsh-Hadamard transform along axis 0, whose length must be a power of two."""
    shape, stride = values.shape, 1
    while stride < shape[0]:
        pairs = values.reshape(shape[0] // (2 * stride), 2, -1)
        values = np.empty_like(pairs)
        np.add(pairs[:, 0], pairs[:, 1], out=values[:, 0])
        np.subtract(pairs[:, 0], pairs[:, 1], out=values[:, 1])
        stride *= 2
    return values.reshape(shape)


def _rotate(unit_vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Apply every rotation to every vector. Uses only sums and differences, so results do not depend on batching."""
    rotated = np.zeros((signs.shape[1], 1, len(unit_vectors)), np.float32)
    rotated[: unit_vectors.shape[1], 0] = unit_vectors.T
    for round_signs in signs:
        rotated = hadamard_transform(rotated * round_signs)
    return np.ascontiguousarray(rotated.T)
