"""Multi-probe LSH with 2-stable projections (Datar et al., 2004; Lv et al., 2007).

Each table hashes a vector with several Gaussian projections, quantized into fixed-width slots. A
query also probes the buckets that differ from its own by one slot in some projections. The closer
the query is to the slot boundaries crossed, the more likely such a bucket is to hold a neighbour.
"""

from dataclasses import dataclass
from functools import cache
from heapq import heappop, heappush

import numpy as np

from forecourt.llm.arrays import odd_multipliers, splitmix64


@dataclass(frozen=True)
class PStableLSH:
    """LSH tables for maximum inner product search over vectors with norm at most `max_norm`.

    An extra coordinate maps all vectors onto the unit sphere, where a query's nearest neighbour by
    Euclidean distance has the largest inner product. A bucket id modulo `tables` is its table
    index. With zero `projections`, each table is a single bucket.
    """

    dimensions: int
    max_norm: float
    tables: int = 1
    projections: int = 0
    width: float = 1.0
    probes: int = 1

    def lift_vectors(self, vectors: np.ndarray) -> np.ndarray:
        """Map vectors onto the unit sphere by scaling them and appending a coordinate."""
        scaled = vectors / self.max_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def lift_queries(self, queries: np.ndarray) -> np.ndarray:
        """Map queries onto the unit sphere by normalizing them and appending a zero."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        return np.pad(
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table."""
        slots = np.floor(self._positions(self.lift_vectors(vectors)))
        return self._numbered(self._signatures(slots)[:, :, None])[:, :, 0]

    def probed_buckets(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket ids to probe for each query and table, most promising first."""
        positions = self._positions(self.lift_queries(queries))
        slots = np.floor(positions)
        boundary_distances = np.concatenate(
            [positions - slots, slots + 1 - positions], axis=2
        )
        multipliers = odd_multipliers(self.projections)
        boundary_deltas = np.concatenate([-multipliers, multipliers])[
            boundary_distances.argsort(axis=2)
        ]

        # Shortlist perturbation sets by expected cost, then rank them by actual cost.
        perturbation_sets = _best_perturbation_sets(self.projections, 2 * self.probes)
        costs = np.sort(boundary_distances, axis=2) ** 2 @ perturbation_sets
        best_sets = costs.argsort(axis=2)[:, :, : self.probes]
        signature_deltas = np.take_along_axis(
            boundary_deltas @ perturbation_sets.astype(np.uint64), best_sets, axis=2
        )
        return self._numbered(self._signatures(slots)[:, :, None] + signature_deltas)

    def _positions(self, points: np.ndarray) -> np.ndarray:
        # RandomState produces the same sequence in every NumPy version.
        total_projections = self.projections * self.tables
        directions = np.random.RandomState(0).standard_normal(
            (total_projections, self.dimensions + 1)
        )
        positions = points @ directions.T / self.width + np.random.RandomState(1).rand(
            total_projections
        )
        return positions.reshape(len(points), self.projections, self.tables).swapaxes(
            1, 2
        )

    def _signatures(self, slots: np.ndarray) -> np.ndarray:
        return slots.astype(np.int64).astype(np.uint64) @ odd_multipliers(
            self.projections
        )

    def _numbered(self, signatures: np.ndarray) -> np.ndarray:
        hashes = (splitmix64(signatures) >> np.uint64(2)).astype(np.int64)
        return hashes - hashes % self.tables + np.arange(self.tables)[:, None]


@cache
def _best_perturbation_sets(num_projections: int, max_sets: int) -> np.ndarray:
    """Return the perturbation sets of lowest expected cost as columns of an indicator matrix.

    Rows are slot boundaries, ordered by distance from the query. Boundaries `j` and
    `last_index - j` belong to the same slot, so no set contains both.
    """
    ranks = np.arange(1, num_projections + 1)
    near_squares = (
        ranks * (ranks + 1) / (4 * (num_projections + 1) * (num_projections + 2))
    )
    expected_squares = [
        *near_squares,
        *(1 - ranks / (num_projections + 1) + near_squares)[::-1],
    ]
    last_index = 2 * num_projections - 1
    valid_sets: list[tuple[int, ...]] = [()]
    heap = [(expected_squares[0], (0,))] if num_projections else []
    while heap and len(valid_sets) < max_sets:
        _, boundaries = heappop(heap)
        if all(last_index - boundary not in boundaries for boundary in boundaries):
            valid_sets.append(boundaries)
        if boundaries[-1] < last_index:
            for successor in (
                (*boundaries[:-1], boundaries[-1] + 1),
                (*boundaries, boundaries[-1] + 1),
            ):
                heappush(
                    heap,
                    (
                        sum(expected_squares[boundary] for boundary in successor),
                        successor,
                    ),
                )
    indicators = np.zeros((2 * num_projections, len(valid_sets)))
    for column, boundaries in enumerate(valid_sets):
        indicators[list(boundaries), column] = 1
    return indicators
