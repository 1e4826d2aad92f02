"""Cross-polytope locality-sensitive hashing (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015)."""

import math
from dataclasses import dataclass

import numpy as np

# Three passes of random sign flips and a Hadamard transform match the hash quality of a truly random rotation.
ROTATION_PASSES = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(n log n). Length must be a power of two."""
    length, num_columns = columns.shape
    result = columns / np.sqrt(length, dtype=columns.dtype)
    for level in range(length.bit_length() - 1):
        halves = result.reshape(1 << level, 2, -1)
        result = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return result.reshape(length, num_columns)


@dataclass(frozen=True)
class PolytopeHash:
    """LSH tables that bucket a unit vector by its nearest signed axis under each random rotation.

    Attributes:
        signs: Random signs, indexed by table, polytope, pass and coordinate.
        axes: Number of axes in each polytope of a table. The last may use only a subset of the coordinates.
        max_norm: Maximum norm of an indexed vector.
    """

    signs: np.ndarray
    axes: tuple[int, ...]
    max_norm: float

    @classmethod
    def sized(
        cls, dimensions: int, max_norm: float, buckets: float, tables: int, seed: int
    ) -> "PolytopeHash":
        """Create hash tables, each with about ``buckets`` buckets and at least one full polytope."""
        padded_dim = 1 << dimensions.bit_length()
        num_full, extra_bits = divmod(
            max(round(math.log2(buckets)), padded_dim.bit_length()),
            padded_dim.bit_length(),
        )
        axes = (padded_dim,) * num_full + ((1 << extra_bits - 1,) if extra_bits else ())
        shape = (tables, len(axes), ROTATION_PASSES, padded_dim)
        return cls(
            np.random.default_rng(seed).choice(np.float32([-1, 1]), shape),
            axes,
            max_norm,
        )

    @property
    def buckets_per_table(self) -> int:
        """The number of combinations of signed axes."""
        return math.prod(2 * num_axes for num_axes in self.axes)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket of each indexed vector in each table.

        An extra coordinate gives every vector unit norm, so that a larger inner product with a query corresponds
        to a smaller angle.
        """
        scaled = vectors / self.max_norm
        extra_coord = np.sqrt(np.maximum(1 - np.vecdot(scaled, scaled), 0))
        return self._nearest(np.column_stack([scaled, extra_coord]), 1)[:, :, 0]

    def probes(self, queries: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` most likely buckets for each query in each table, best first."""
        return self._nearest(
            queries / np.linalg.norm(queries, axis=1, keepdims=True), num_probes
        )

    def _nearest(self, unit_vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` buckets by total projection, per vector and table. IDs are unique across tables."""
        padded = np.zeros((self.signs.shape[-1], len(unit_vectors)), np.float32)
        padded[: unit_vectors.shape[1]] = unit_vectors.T
        buckets_by_table = []
        for table, polytopes in enumerate(self.signs):
            buckets = np.full((len(unit_vectors), 1), table)
            scores = np.zeros((len(unit_vectors), 1), np.float32)
            for passes, num_axes in zip(polytopes, self.axes):
                rotated = padded
                for signs in passes:
                    rotated = hadamard_transform(rotated * signs[:, None])
                vertices, projections = _top_k(
                    np.hstack([rotated[:num_axes].T, -rotated[:num_axes].T]), k
                )
                # Prune candidates: the i-th best partial bucket with the j-th best vertex ranks i * j at best.
                ranks = np.outer(
                    np.arange(scores.shape[1]) + 1, np.arange(vertices.shape[1]) + 1
                )
                prev_idx, vertex_idx = np.nonzero(ranks <= k)
                top, scores = _top_k(
                    scores[:, prev_idx] + projections[:, vertex_idx], k
                )
                buckets = np.take_along_axis(
                    buckets[:, prev_idx] * 2 * num_axes + vertices[:, vertex_idx],
                    top,
                    axis=1,
                )
            buckets_by_table.append(buckets)
        return np.stack(buckets_by_table, axis=1)


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the ``k`` largest entries in each row."""
    indices = (
        values.argmax(axis=1)[:, None]
        if k == 1
        else np.argsort(-values, axis=1, kind="stable")[:, :k]
    )
    return indices, np.take_along_axis(values, indices, axis=1)
