"""Multi-probe locality-sensitive hashing (LSH) with p-stable projections.

The hash functions follow Datar, Immorlica, Indyk and Mirrokni (SoCG 2004); the query-directed probe
order follows Lv, Josephson, Wang, Charikar and Li, "Multi-probe LSH" (VLDB 2007).
"""

import heapq
from dataclasses import dataclass

import numpy as np

# Candidate buckets per hash table. The most promising candidates across all tables are probed.
CANDIDATE_PROBES_PER_TABLE = 128

_LARGEST_SLOT = 2.0**62


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters: slot ``width``, ``projections`` per table, ``tables`` and total ``probes``."""

    width: float
    projections: int
    tables: int
    probes: int
    seed: int = 0


class LshHasher:
    """Hash functions defined by an ``LshConfig`` for vectors of a given dimension."""

    def __init__(self, hashing: LshConfig, dimension: int):
        rng = np.random.default_rng([hashing.seed, dimension])
        self._shape = (hashing.tables, hashing.projections)
        self._directions = (
            rng.standard_normal((dimension, np.prod(self._shape))) / hashing.width
        )
        self._shifts = rng.random(self._shape)
        # A bucket key is a random linear combination of the slot indices, so moving to the next
        # slot adds one multiplier.
        self._multipliers = rng.integers(2**63, size=self._shape) | 1
        self._salts = rng.integers(2**63, size=hashing.tables)
        self._perturbations = perturbation_sets(
            hashing.projections, CANDIDATE_PROBES_PER_TABLE
        )
        self._probes = hashing.probes

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each hash table."""
        return self._keys_at(self._positions(vectors))

    def probe_sequence(self, query: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe across all tables, most likely to hold a neighbour first.

        Buckets are ranked by ascending cost: the sum of squared distances from the query to the
        slot boundaries that separate it from the bucket.
        """
        [position] = self._positions(query[None])
        slot_offsets = position - np.floor(position)
        distances = np.concatenate([slot_offsets, 1 - slot_offsets], axis=1)
        key_deltas = np.concatenate([-self._multipliers, self._multipliers], axis=1)
        order = np.argsort(distances, axis=1)
        distances, key_deltas = (
            np.take_along_axis(values, order, 1) for values in (distances, key_deltas)
        )
        costs = distances**2 @ self._perturbations.T
        keys = self._keys_at(position)[:, None] + key_deltas @ self._perturbations.T
        return keys.ravel()[np.argsort(costs, axis=None)[: self._probes]]

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        positions = (vectors @ self._directions).reshape(
            -1, *self._shape
        ) + self._shifts
        return positions.clip(-_LARGEST_SLOT, _LARGEST_SLOT, out=positions)

    def _keys_at(self, positions: np.ndarray) -> np.ndarray:
        return (np.floor(positions).astype(np.int64) * self._multipliers).sum(
            axis=-1
        ) + self._salts


def perturbation_sets(projections: int, max_sets: int) -> np.ndarray:
    """Generate perturbation sets as 0/1 masks of the boundaries to cross, ordered by expected cost.

    Boundaries are indexed nearest first, and the first row crosses none. Boundary ``j`` and the
    ``j``-th from the end are the two sides of one slot, and are never crossed together.
    """
    last_boundary = 2 * projections - 1
    ranks = np.arange(1, projections + 1)
    near_costs = ranks * (ranks + 1) / (4 * (projections + 1) * (projections + 2))
    costs = [*near_costs, *(1 - ranks / (projections + 1) + near_costs)[::-1]]
    valid_sets, heap = [()], [(costs[0], (0,))]
    while heap and len(valid_sets) < max_sets:
        cost, boundaries = heapq.heappop(heap)
        if not any(last_boundary - boundary in boundaries for boundary in boundaries):
            valid_sets.append(boundaries)
        *prefix, highest = boundaries
        if highest < last_boundary:
            heapq.heappush(
                heap,
                (cost + costs[highest + 1] - costs[highest], (*prefix, highest + 1)),
            )
            heapq.heappush(
                heap, (cost + costs[highest + 1], (*boundaries, highest + 1))
            )
    masks = np.zeros((len(valid_sets), last_boundary + 1), np.int64)
    for mask, boundaries in zip(masks, valid_sets):
        mask[list(boundaries)] = 1
    return masks
