"""Multiprobe p-stable LSH for Euclidean distance (Datar et al., 2004; Lv et al., 2007).

Each hash table bucket is a grid cell over a set of Gaussian projections. A neighbour outside the
query's cell most likely lies across the boundaries closest to the query. The query therefore also
probes perturbed buckets, ordered by the sum of squared distances to the boundaries crossed.
"""

import heapq
from dataclasses import dataclass
from functools import cache

import numpy as np

from tallymill.llm.support.hashing import splitmix64

# Beyond this index, doubles lack the precision to distinguish adjacent cells.
_MAX_CELL_INDEX = 2.0**52


@dataclass(frozen=True)
class StableHash:
    """An LSH family with ``tables`` hash tables, cell ``width`` and ``probes`` probes per query.

    Buckets are 64-bit keys that differ across tables and vector dimensions.
    """

    width: float
    tables: int = 4
    projections: int = 12
    probes: int = 1024
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in each hash table."""
        cells, _, coeffs = self._locate(vectors)
        return self._keys(cells, coeffs)

    def probe_sequences(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each vector across all tables, most likely first."""
        cells, offsets, coeffs = self._locate(vectors)
        boundary_distances = np.concatenate([offsets, 1 - offsets], axis=2)
        order = np.argsort(boundary_distances, axis=2, kind="stable")
        boundary_distances = np.take_along_axis(boundary_distances, order, axis=2)
        deltas = np.concatenate([-coeffs[:, 1:], coeffs[:, 1:]], axis=1)[None]
        deltas = np.take_along_axis(deltas, order, axis=2)

        # Generate extra candidates per table, then select by each vector's actual distances.
        perturbations = likely_crossings(
            self.projections, 2 * -(-self.probes // self.tables)
        )
        costs = (boundary_distances**2 @ perturbations.T).reshape(len(vectors), -1)
        top_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
        perturbed_keys = self._keys(
            cells, coeffs, deltas @ perturbations.T.astype(np.uint64)
        )
        return np.take_along_axis(
            perturbed_keys.reshape(len(vectors), -1), top_probes, axis=1
        )

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return cells and in-cell offsets by (vector, table, projection), and key coefficients."""
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        shape = (self.tables, self.projections)
        directions = rng.standard_normal((vectors.shape[1], *shape))
        coords = np.tensordot(vectors, directions, 1) / self.width + rng.random(shape)
        coords = np.clip(np.nan_to_num(coords), -_MAX_CELL_INDEX, _MAX_CELL_INDEX)
        cells = np.floor(coords)
        coeffs = rng.integers(
            2**64, size=(self.tables, 1 + self.projections), dtype=np.uint64
        )
        return cells.astype(np.int64).view(np.uint64), coords - cells, coeffs

    @staticmethod
    def _keys(cells: np.ndarray, coeffs: np.ndarray, deltas: np.ndarray | None = None):
        """Hash cells to bucket keys. Keys are linear before mixing, so deltas can be added."""
        sums = coeffs[:, 0] + (cells * coeffs[:, 1:]).sum(axis=2, dtype=np.uint64)
        return splitmix64(sums if deltas is None else sums[:, :, None] + deltas).view(
            np.int64
        )


# With no projections there is a single bucket, so the search is exhaustive.
EXHAUSTIVE = StableHash(width=1.0, tables=1, projections=0, probes=1)


@cache
def likely_crossings(projections: int, count: int) -> np.ndarray:
    """Return up to ``count`` perturbation sets as 0/1 rows, by ascending expected squared distance.

    Boundaries are indexed from nearest to farthest, so mirrored indices belong to the same
    projection and can't both be crossed. The empty set comes first.
    """
    num_boundaries = 2 * projections
    rank = np.arange(1, projections + 1)
    near_costs = rank * (rank + 1) / (4 * (projections + 1) * (projections + 2))
    expected_costs = np.concatenate(
        [near_costs, (1 - rank / (projections + 1) + near_costs)[::-1]]
    )
    perturbations = [()]
    heap = [(expected_costs[0], (0,))] if num_boundaries else []
    while heap and len(perturbations) < count:
        cost, crossed = heapq.heappop(heap)
        if not any(num_boundaries - 1 - boundary in crossed for boundary in crossed):
            perturbations.append(crossed)
        if (next_index := crossed[-1] + 1) < num_boundaries:
            cost += expected_costs[next_index]
            heapq.heappush(heap, (cost, (*crossed, next_index)))
            heapq.heappush(
                heap,
                (cost - expected_costs[next_index - 1], (*crossed[:-1], next_index)),
            )
    return np.array(
        [np.isin(np.arange(num_boundaries), crossed) for crossed in perturbations],
        np.float64,
    )
