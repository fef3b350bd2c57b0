"""Cross-polytope LSH for unit vectors (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Three rounds of random sign flips and the fast Hadamard transform approximate a random rotation, and the
hash is the signed axis nearest to the rotated vector. A table's code concatenates enough of these hashes
to fill its bits, with the last one using fewer axes.
"""

import numpy as np


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The row count must be a power of two."""
    size, stride = len(columns), 1
    while stride < size:
        pairs = columns.reshape(size // (2 * stride), 2, -1)
        columns = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
        stride *= 2
    return columns.reshape(size, -1) / size**0.5


class CrossPolytopeTables:
    """LSH tables for vectors of dimension ``length``, each with 2**``bits`` buckets and at least one per signed axis."""

    def __init__(self, length: int, num_tables: int, bits: int, seed: int):
        self._axes = 1 << (length - 1).bit_length()
        bits_per_hash = self._axes.bit_length()
        bits = max(bits, bits_per_hash)
        self.tables, self.buckets = num_tables, 2**bits
        self._axis_counts = [
            2 ** (min(remaining, bits_per_hash) - 1)
            for remaining in range(bits, 0, -bits_per_hash)
        ]
        shape = (num_tables, len(self._axis_counts), 3, self._axes, 1)
        self._signs = np.random.default_rng(seed).choice(
            np.array([-1, 1], np.float32), shape
        )

    def probe(self, unit_vectors: np.ndarray, num_probes: int = 1) -> np.ndarray:
        """Return ``num_probes`` buckets per vector and table: the vector's own bucket, then the next best.

        Bucket ids are unique across tables.
        """
        batch_size = max(2**19 // (num_probes * self._axes), 1)
        results = []
        for start in range(0, len(unit_vectors), batch_size):
            columns = np.zeros(
                (self._axes, len(unit_vectors[start : start + batch_size])), np.float32
            )
            columns[: unit_vectors.shape[1]] = unit_vectors[
                start : start + batch_size
            ].T
            results.append(
                np.stack(
                    [
                        self._probe_table(columns, table, num_probes)
                        for table in range(self.tables)
                    ],
                    axis=1,
                )
            )
        return np.concatenate(results)

    def _probe_table(
        self, columns: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        """Find the lowest-cost codes by beam search. An axis costs its squared projection gap to the nearest axis."""
        num_vectors = columns.shape[1]
        codes = np.full((num_vectors, 1), table)
        costs = np.zeros((num_vectors, 1), np.float32)
        for sign_rounds, axis_count in zip(self._signs[table], self._axis_counts):
            rotated = columns
            for signs in sign_rounds:
                rotated = hadamard_transform(rotated * signs)
            projections = np.concatenate(
                [rotated[:axis_count], -rotated[:axis_count]]
            ).T
            axis_costs = (projections.max(axis=1, keepdims=True) - projections) ** 2
            costs = (costs[:, :, None] + axis_costs[:, None, :]).reshape(
                num_vectors, -1
            )
            best = (
                costs.argmin(axis=1)[:, None]
                if num_probes == 1
                else costs.argsort(axis=1, kind="stable")[:, :num_probes]
            )
            prefix_indexes, axes = np.divmod(best, 2 * axis_count)
            codes = (
                np.take_along_axis(codes, prefix_indexes, axis=1) * 2 * axis_count
                + axes
            )
            costs = np.take_along_axis(costs, best, axis=1)
        return codes
