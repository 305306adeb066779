"""Spatial tiling of points for repeated aggregation by nearest centre.

Each tile has few candidate centres, so a pass compares each point with a handful of centres
instead of hundreds. Points keep their exact coordinates.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotwise.functions.nearest import build_centre_search
from lotwise.runtime.limits import max_task_rows
from lotwise.runtime.scratch import stage

_POINTS_PER_TILE = 2_048
_FIELDS = ("latitude", "longitude", "weight")
_TOTALS = ("weight", "cost", "latitude", "longitude")


def tiled(places: DataFrame, n_places: int) -> DataFrame:
    """Pack distinct points into one row per ``tile``: latitudes, longitudes, weights as doubles."""

    def pack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = [np.array(batch.columns, dtype=np.float64) for batch in batches]
        stack = [np.hstack(arrays)] if arrays else []
        while stack:
            chunk = stack.pop()
            if chunk.shape[1] <= _POINTS_PER_TILE:
                yield pa.record_batch({"tile": [chunk.tobytes()]})
            else:
                mid = chunk.shape[1] // 2
                order = chunk[np.ptp(chunk[:2], axis=1).argmax()].argpartition(mid)
                stack += [chunk[:, order[:mid]], chunk[:, order[mid:]]]

    n_partitions = math.ceil(n_places / max_task_rows(places.sparkSession))
    points_df = places.select(*_FIELDS).repartitionByRange(
        n_partitions, "latitude", "longitude"
    )
    return stage(points_df.mapInArrow(pack_tiles, "tile binary"))


def compute_centre_totals(
    tiles: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the centre indices, weights, costs and mean coordinates of the non-empty clusters.

    Tiles are range-partitioned by location, so each task emits totals for nearby centres only.
    """
    search = build_centre_search(centres)
    n_centres = len(centres)

    def aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(_TOTALS), n_centres))
        for batch in batches:
            for tile in batch["tile"]:
                fields = np.frombuffer(tile.as_py()).reshape(len(_FIELDS), -1)
                points, weights = fields[:2], fields[2]
                labels, distances = search(points)
                for total, values in zip(sums, (1.0, distances, *points)):
                    total += np.bincount(labels, weights * values, n_centres)
        ids = np.flatnonzero(sums[0])
        yield pa.record_batch({"centre": ids, **dict(zip(_TOTALS, sums[:, ids]))})

    schema = ", ".join(["centre bigint", *[f"{name} double" for name in _TOTALS]])
    ids, *partials = (
        col.to_numpy() for col in tiles.mapInArrow(aggregate, schema).toArrow().columns
    )
    indices = np.unique(ids)
    weights, costs, *sums = (np.bincount(ids, col)[indices] for col in partials)
    return indices, weights, costs, np.transpose(sums / weights)
