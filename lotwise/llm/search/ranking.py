"""Exact scoring of candidates from probed buckets, and top-k selection per query."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lotwise.llm.support.arrays import (
    expand,
    to_list_array,
    run_start_mask,
    find_runs,
    stable_argsort,
    flatten_list_array,
)
from lotwise.llm.support.kernels import (
    Columns,
    stream_build_probe,
    slice_tables,
    rebatch_by_key,
)

_MAX_SCORES_PER_BATCH = 2**20
# Rounding error in a matrix product varies by position. Candidates within this tolerance of the top
# scores, relative to the norms, are rescored in a fixed order so that identical vectors tie exactly.
_ROUNDING_TOLERANCE = 1e-12


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        flatten_list_array(column)[1]
        .to_numpy()
        .astype(np.float64)
        .reshape(len(column), -1)
    )


def search_cells(tables: Iterator[pa.Table], k: int) -> Iterator[Columns]:
    """Yield the top ``k`` rows from the probed buckets for each query routed to a cell.

    Rows scoring below the query's ``floor`` are pruned because it already has ``k`` better matches.
    """
    for cell, queries in stream_build_probe(
        slice_tables(tables, "embedding"), "cell", _Cell
    ):
        yield cell.search(queries, k)


def merge_candidates(tables: Iterator[pa.Table], k: int) -> Iterator[Columns]:
    """Merge candidates from all cells into the top ``k`` per query. Input must be sorted by query."""
    for table in rebatch_by_key(tables, "query_id"):
        (offsets, ids), (_, scores) = flatten_list_array(
            table["vec_ids"]
        ), flatten_list_array(table["scores"])
        query_ids = np.repeat(table["query_id"].to_numpy(), np.diff(offsets))
        query_ids, ranks, ids, scores = _select_top_k(
            query_ids, ids.to_numpy(), scores.to_numpy(), k
        )
        yield {"query_id": query_ids, "rank": ranks + 1, "vec_id": ids, "score": scores}


class _Cell:
    """An in-memory index over a subset of one hash table's buckets."""

    def __init__(self, rows: pa.Table):
        buckets = flatten_list_array(rows["buckets"])[1].to_numpy()
        order = np.argsort(buckets)
        self._ids = rows["vec_id"].to_numpy()[order]
        self._vectors = to_matrix(rows["embedding"].take(order))
        self._starts, self._sizes = find_runs(run_start_mask(buckets[order]))
        self._buckets = buckets[order[self._starts]]
        self._max_norm = np.linalg.norm(self._vectors, axis=1).max()

    def search(self, queries: pa.Table, k: int) -> Columns:
        query_ids = queries["vec_id"].to_numpy()
        vectors = to_matrix(queries["embedding"])
        min_scores = queries["floor"].to_numpy()
        pair_queries, pair_rows = self._contenders(
            vectors, min_scores, *flatten_list_array(queries["buckets"]), k + 1
        )
        not_self_match = self._ids[pair_rows] != query_ids[pair_queries]
        pair_queries = pair_queries[not_self_match]
        pair_rows = pair_rows[not_self_match]
        scores = np.zeros(len(pair_queries))
        for query_coords, row_coords in zip(vectors.T, self._vectors.T):
            scores += query_coords[pair_queries] * row_coords[pair_rows]
        pair_queries, ranks, ids, scores = _select_top_k(
            query_ids[pair_queries], self._ids[pair_rows], scores, k
        )
        offsets = np.append(np.flatnonzero(ranks == 0), len(ranks))
        candidates = {
            "vec_ids": to_list_array(offsets, ids),
            "scores": to_list_array(offsets, scores),
        }
        return {"query_id": pair_queries[ranks == 0], **candidates}

    def _contenders(
        self,
        vectors: np.ndarray,
        min_scores: np.ndarray,
        offsets: np.ndarray,
        probes: pa.Array,
        n: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, row) index pairs covering each query's top ``n`` at or above its minimum score."""
        tolerance = (
            _ROUNDING_TOLERANCE * self._max_norm * np.linalg.norm(vectors, axis=1)
        )
        top_scores = np.repeat(min_scores[:, None], n, axis=1)
        candidates = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for query_batch, start, size in self._visits(offsets, probes.to_numpy()):
            scores = vectors[query_batch] @ self._vectors[start : start + size].T
            has_candidates = (
                scores.max(axis=1)
                >= top_scores[query_batch, 0] - tolerance[query_batch]
            )
            query_batch = query_batch[has_candidates]
            scores = scores[has_candidates]
            top_scores[query_batch] = np.partition(
                np.hstack([top_scores[query_batch], scores]), -n
            )[:, -n:]
            batch_idx, row_idx = np.nonzero(
                scores >= (top_scores[query_batch, 0] - tolerance[query_batch])[:, None]
            )
            candidates.append(
                (query_batch[batch_idx], start + row_idx, scores[batch_idx, row_idx])
            )
        query_idx, row_idx, scores = map(np.concatenate, zip(*candidates))
        meets_threshold = scores >= top_scores[query_idx, 0] - tolerance[query_idx]
        return query_idx[meets_threshold], row_idx[meets_threshold]

    def _visits(self, offsets: np.ndarray, probes: np.ndarray) -> Iterator[tuple]:
        """Yield bounded batches of the queries probing each bucket, with the bucket's row range."""
        bucket_idx = np.searchsorted(self._buckets, probes) % len(self._buckets)
        hits = np.flatnonzero(self._buckets[bucket_idx] == probes)
        hits = hits[stable_argsort(bucket_idx[hits])]
        query_idx = expand(np.diff(offsets))[0][hits]
        bucket_idx = bucket_idx[hits]
        for run_start, count in zip(*find_runs(run_start_mask(bucket_idx))):
            start = self._starts[bucket_idx[run_start]]
            size = self._sizes[bucket_idx[run_start]]
            batch_size = _MAX_SCORES_PER_BATCH // size + 1
            for batch_start in range(run_start, run_start + count, batch_size):
                yield query_idx[
                    batch_start : min(batch_start + batch_size, run_start + count)
                ], start, size


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query id, 0-based rank, id and score of each query's top ``k`` distinct ids."""
    order = np.lexsort((ids, -scores, query_ids))
    order = order[run_start_mask(query_ids[order]) | run_start_mask(ids[order])]
    _, ranks = expand(find_runs(run_start_mask(query_ids[order]))[1])
    order = order[ranks < k]
    return query_ids[order], ranks[ranks < k], ids[order], scores[order]
