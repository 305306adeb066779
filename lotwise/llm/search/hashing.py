"""Multiprobe p-stable LSH (Datar et al., 2004; Lv et al., 2007) for inner product search."""

import heapq
from dataclasses import dataclass, replace
from functools import cache, cached_property

import numpy as np

from lotwise.llm.support.texts import mix64

MAX_PROBES = 48


def transform_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Divide vectors by ``max_norm`` and append a dimension that gives each one unit norm.

    Distance to a transformed query then decreases as the inner product with that query increases.
    """
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def transform_queries(vectors: np.ndarray) -> np.ndarray:
    return np.pad(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), ((0, 0), (0, 1))
    )


@dataclass(frozen=True)
class HashTables:
    """LSH tables that each quantize ``n_hashes`` Gaussian projections into slots of ``width``.

    Points and ``dimension`` are in the transformed space. A table with no hashes has one bucket.
    """

    dimension: int
    n_tables: int = 1
    n_hashes: int = 0
    width: float = 1.0
    n_probes: int = 1
    seed: int = 0

    def split(self) -> list["HashTables"]:
        """Split into single-table instances, preserving each table's buckets and probes."""
        return [
            replace(self, n_tables=1, seed=self.seed + i) for i in range(self.n_tables)
        ]

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket in each table."""
        return mix64(self._keys(np.floor(self._positions(points))))

    def probes(self, points: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each point and table, most likely match first.

        A probe perturbs some slots by one. The smaller the sum of squared distances from the point
        to the crossed slot boundaries, the more likely the bucket is to contain a neighbour.
        """
        positions = self._positions(points)
        slots = np.floor(positions)
        distances = np.concatenate([positions - slots, slots + 1 - positions], axis=2)
        boundary_order = np.argsort(distances, axis=2)
        multipliers = self._random[2][:, 1:]
        boundary_deltas = np.concatenate([-multipliers, multipliers], axis=1)[None]
        perturbations = _build_perturbation_sets(self.n_hashes)
        scores = np.take_along_axis(distances, boundary_order, 2) ** 2 @ perturbations
        key_deltas = (
            np.take_along_axis(boundary_deltas, boundary_order, 2) @ perturbations
        )
        top_probes = np.argsort(scores, axis=2, kind="stable")[:, :, : self.n_probes]
        return mix64(
            self._keys(slots)[:, :, None]
            + np.take_along_axis(key_deltas, top_probes, 2)
        )

    @cached_property
    def _random(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rngs = [np.random.default_rng(table.seed) for table in self.split()]
        projections = np.hstack(
            [rng.standard_normal((self.dimension, self.n_hashes)) for rng in rngs]
        )
        offsets = np.stack([rng.random(self.n_hashes) for rng in rngs])
        multipliers = np.stack(
            [rng.integers(2**63, size=self.n_hashes + 1) for rng in rngs]
        )
        return projections, offsets, multipliers

    def _positions(self, points: np.ndarray) -> np.ndarray:
        projections, offsets, _ = self._random
        return (points @ projections).reshape(
            len(points), *offsets.shape
        ) / self.width + offsets

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        multipliers = self._random[2]
        return multipliers[:, 0] + (slots.astype(np.int64) * multipliers[:, 1:]).sum(
            axis=2
        )


@cache
def _build_perturbation_sets(n_hashes: int) -> np.ndarray:
    """Return the perturbation sets with the lowest expected scores, as a boundary rank x set matrix."""
    n_boundaries = 2 * n_hashes
    near_distances = np.arange(1, n_hashes + 1) / (2 * n_hashes + 2)
    expected_scores = np.append(near_distances, 1 - near_distances[::-1]) ** 2
    selected_sets = [()]
    heap = [(0.0, (0,))] * (n_boundaries > 0)
    while heap and len(selected_sets) < 2 * MAX_PROBES:
        _, boundaries = heapq.heappop(heap)
        if not any(
            n_boundaries - 1 - boundary in boundaries for boundary in boundaries
        ):
            selected_sets.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < n_boundaries:
            for candidate in (*boundaries[:-1], next_boundary), (
                *boundaries,
                next_boundary,
            ):
                heapq.heappush(
                    heap, (expected_scores[list(candidate)].sum(), candidate)
                )
    perturbations = np.zeros((n_boundaries, len(selected_sets)), np.int64)
    for column, boundaries in enumerate(selected_sets):
        perturbations[list(boundaries), column] = 1
    return perturbations
