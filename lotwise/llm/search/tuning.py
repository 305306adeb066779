"""LSH parameter tuning for a target recall, using sampled queries and ground-truth neighbours."""

import math
from dataclasses import replace

import numpy as np

from lotwise.llm.search.hashing import MAX_PROBES, HashTables

_MAX_HASHES = 24
_MIN_BUCKET_ROWS = 32
_WIDTH_PER_DISTANCE = 3


def tune(
    tables: HashTables,
    queries: np.ndarray,
    neighbours: np.ndarray,
    vector_sample: np.ndarray,
    n_rows: int,
    target_recall: float,
) -> tuple[HashTables, float]:
    """Find the most selective ``tables``, then the fewest probes, that reach ``target_recall``.

    ``queries`` and ``neighbours`` are transformed points, aligned by row into ground-truth pairs.
    ``vector_sample`` is drawn from all ``n_rows`` points. Return the tables and the achieved recall.
    """
    p90_distance = np.quantile(np.linalg.norm(queries - neighbours, axis=1), 0.9)
    tables = replace(
        tables, width=_WIDTH_PER_DISTANCE * max(p90_distance, 1e-3), n_probes=MAX_PROBES
    )

    sample_buckets = replace(tables, n_hashes=1).buckets(vector_sample)
    collision_prob = np.clip(
        (sample_buckets == np.roll(sample_buckets, 1, axis=0)).mean(), 0.01, 0.99
    )
    max_hashes = math.log(_MIN_BUCKET_ROWS / n_rows) / math.log(collision_prob)

    queries, query_idx = np.unique(queries, axis=0, return_inverse=True)
    for n_hashes in range(int(np.clip(max_hashes, 1, _MAX_HASHES)), 0, -1):
        tables = replace(tables, n_hashes=n_hashes)
        hits = (
            tables.probes(queries)[query_idx] == tables.buckets(neighbours)[:, :, None]
        )
        cumulative_recall = np.logical_or.accumulate(hits.any(axis=1), axis=1).mean(
            axis=0
        )
        if cumulative_recall[-1] >= target_recall:
            probe_idx = int(np.argmax(cumulative_recall >= target_recall))
            return replace(tables, n_probes=probe_idx + 1), float(
                cumulative_recall[probe_idx]
            )
    return HashTables(tables.dimension), 1.0
