"""Nearest-neighbour search against a fixed set of centres.

This is the only expression that runs outside the JVM. In SQL it would need either a cross join
with the centres, or an interpreted loop over them that is many times slower.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Switch to brute-force search once the distance matrix fits in the CPU cache.
_MAX_DISTANCES = 32_768


def nearest_centre(
    x: Column | str, y: Column | str, ids: np.ndarray, centres: np.ndarray
) -> Column:
    """Return the nearest centre's ``id`` and ``sq_distance``, both null unless x and y are finite.

    ``centres`` has one ``(x, y)`` row per entry in ``ids``. The search is exact, and ties go to the
    first centre.
    """
    search = build_centre_search(centres)

    @arrow_udf("id bigint, sq_distance double")
    def nearest(xs: pa.Array, ys: pa.Array) -> pa.Array:
        points = np.stack(
            [values.to_numpy(zero_copy_only=False) for values in (xs, ys)]
        )
        is_valid = np.isfinite(points).all(axis=0)
        labels = np.zeros(len(xs), dtype=np.int64)
        distances = np.zeros(len(xs))
        labels[is_valid], distances[is_valid] = search(
            points.compress(is_valid, axis=1)
        )
        fields = [
            pa.array(values, mask=~is_valid) for values in (ids[labels], distances)
        ]
        return pa.StructArray.from_arrays(fields, ["id", "sq_distance"])

    return nearest(x, y)


def build_centre_search(
    centres: np.ndarray,
) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Build a function that maps finite points to nearest-centre indices and squared distances.

    The search repeatedly bisects the points and prunes centres that cannot be nearest anywhere in
    a chunk's bounding box. It is a closure so it can be shipped to executors without this package.
    """
    centre_coords = np.ascontiguousarray(centres.T)

    def prune_candidates(points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        low_offset = points.min(axis=1, keepdims=True) - centre_coords[:, candidates]
        high_offset = centre_coords[:, candidates] - points.max(axis=1, keepdims=True)
        min_sq_dist = (np.maximum(low_offset, high_offset).clip(min=0) ** 2).sum(axis=0)
        max_sq_dist = (np.minimum(low_offset, high_offset) ** 2).sum(axis=0)
        return candidates[min_sq_dist <= max_sq_dist.min()]

    def search(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        labels = np.zeros(points.shape[1], dtype=np.int64)
        stack = (
            [(np.arange(len(labels)), np.arange(centre_coords.shape[1]))]
            if len(labels)
            else []
        )
        while stack:
            indices, candidates = stack.pop()
            chunk = points.take(indices, axis=1)
            candidates = prune_candidates(chunk, candidates)
            if len(indices) > 1 and len(indices) * len(candidates) > _MAX_DISTANCES:
                mid = len(indices) // 2
                indices = indices[
                    chunk[np.ptp(chunk, axis=1).argmax()].argpartition(mid)
                ]
                stack += [(indices[:mid], candidates), (indices[mid:], candidates)]
            else:
                deltas = [
                    np.subtract.outer(centre_coords[i, candidates], chunk[i])
                    for i in (0, 1)
                ]
                labels[indices] = candidates[
                    (deltas[0] ** 2 + deltas[1] ** 2).argmin(axis=0)
                ]
        return labels, ((points - centre_coords.take(labels, axis=1)) ** 2).sum(axis=0)

    return search
