"""Maximum inner product search using multiprobe p-stable LSH."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exists,
    forall,
    lit,
    row_number,
    sqrt,
    xxhash64,
    zeroifnull,
)

from lotwise.llm.search.hashing import HashTables, transform_queries, transform_vectors
from lotwise.llm.search.ranking import to_matrix, merge_candidates, search_cells
from lotwise.llm.search.tuning import tune
from lotwise.llm.support.arrays import (
    expand,
    to_list_array,
    run_start_mask,
    stable_argsort,
)
from lotwise.llm.support.kernels import Columns, map_partitions, slice_tables
from lotwise.llm.support.tables import (
    deduplicate_by_key,
    settle,
    get_task_bytes,
    workspace,
)
from lotwise.llm.support.texts import mix64
from lotwise.runtime.literals import create_literal_df

log = logging.getLogger(__name__)

# After salting this many of the largest buckets, no other holds more than 0.001% of all entries.
_SPLIT_BUCKETS = 100_000
_ENTRY_SCHEMA = "cell long, visitor boolean, vec_id long, embedding {}, buckets array<long>, floor double"
_CANDIDATE_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
_NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"


class NeighbourSearch:
    """Finds the ``k`` rows of ``vectors`` with the largest inner product with each query.

    Only ``vec_id`` and ``embedding`` are read from vectors and queries. A row is dropped if its id
    is null, or if its vector is null, is all zeros, contains a null or non-finite value, or does
    not have the most common dimension. Rows are deduplicated by id, keeping the greatest vector.

    Results have ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``, summed in
    double precision. Ties are broken by ascending id, and self-matches by id are excluded. If fewer
    than ``k`` other rows exist, all are returned. Empty input produces an empty result.
    """

    def __init__(self, vectors: DataFrame, k: int = 20):
        vectors = _filter_valid_vectors(vectors)
        squared_norm = aggregate(
            "embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        length_stats = vectors.groupBy(array_size("embedding").alias("length"))
        length_stats = length_stats.agg(
            count("*").alias("n"), sqrt(F.max(squared_norm))
        )
        most_common = length_stats.orderBy(desc("n"), "length").first()
        self._length, self._n_rows, self._max_norm = most_common or (1, 0, 1.0)
        self._k = k
        # Identical vectors tie, so only the first k + 1 duplicates can appear in a result.
        duplicate_rank = row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        ranked_df = vectors.where(array_size("embedding") == self._length).withColumn(
            "copy", duplicate_rank
        )
        self._rows = settle(ranked_df.where(col("copy") <= k + 1).drop("copy"))

    def approximate(
        self,
        queries: DataFrame,
        recall: float = 0.96,
        n_tables: int = 8,
        sample_size: int = 256,
    ) -> DataFrame:
        """Probe ``n_tables`` hash tables, merge the candidates and rank them by exact score.

        The tables are tuned to reach the target ``recall`` on ``sample_size`` queries, with ground
        truth computed by brute force over all rows. If vectors have no close neighbours, this
        requires coarse buckets and gives little speedup. Queries with fewer than ``k`` candidates
        fall back to :meth:`exact`.
        """
        queries = settle(self._usable_queries(queries))
        results = self._search(
            queries, self._tune(queries, recall, n_tables, sample_size)
        )
        complete_ids = results.where(col("rank") == self._k).select(
            col("query_id").alias("vec_id")
        )
        fallback_queries = queries.join(complete_ids, "vec_id", "left_anti")
        if fallback_queries.isEmpty():
            return results
        return results.join(complete_ids.toDF("query_id"), "query_id").unionByName(
            self.exact(fallback_queries)
        )

    def exact(self, queries: DataFrame) -> DataFrame:
        """Run a brute-force search, comparing each query with all rows in blocks."""
        return self._search(self._usable_queries(queries), HashTables(self._length + 1))

    def _usable_queries(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).where(
            array_size("embedding") == self._length
        )

    def _tune(
        self, queries: DataFrame, recall: float, n_tables: int, size: int
    ) -> HashTables:
        query_sample = queries.orderBy(xxhash64("vec_id")).limit(size)
        ground_truth = self._search(query_sample, HashTables(self._length + 1))
        ground_truth = ground_truth.join(
            broadcast(query_sample.toDF("query_id", "query")), "query_id"
        )
        pairs = (
            self._rows.join(broadcast(ground_truth), "vec_id")
            .select("query", "embedding")
            .toArrow()
        )
        if not len(pairs):
            return HashTables(self._length + 1)
        vector_sample = self._rows.orderBy(xxhash64("vec_id")).limit(size).toArrow()
        tables, sample_recall = tune(
            HashTables(self._length + 1, n_tables),
            transform_queries(to_matrix(pairs["query"])),
            transform_vectors(to_matrix(pairs["embedding"]), self._max_norm),
            transform_vectors(to_matrix(vector_sample["embedding"]), self._max_norm),
            self._n_rows,
            recall,
        )
        log.info(
            "%s find %.1f%% of the sample's true neighbours",
            tables,
            100 * sample_recall,
        )
        return tables

    def _search(self, queries: DataFrame, tables: HashTables) -> DataFrame:
        """Probe the tables sequentially, materializing the running top k after each one.

        Only one table's shuffled vectors are on disk at a time, and losing an executor recomputes
        at most that table. Each query's k-th best score is used to prune candidates in later tables.
        """
        spark = queries.sparkSession
        rows_per_cell = max(get_task_bytes(spark) // (8 * self._length), 1)
        n_cells = self._n_rows // rows_per_cell + 1
        salt_counts = self._shares(tables, rows_per_cell)
        *routers, last_router = (
            _Router(table, self._max_norm, n_cells, salt_counts)
            for table in tables.split()
        )
        results = create_literal_df(spark, [], _NEIGHBOUR_SCHEMA)
        with workspace(spark) as materialize_temp:
            for router in routers:
                results = materialize_temp(self._improved(results, queries, router))
            return settle(self._improved(results, queries, last_router))

    def _improved(
        self, results: DataFrame, queries: DataFrame, router: "_Router"
    ) -> DataFrame:
        """Merge one table's candidates into ``results`` and return the updated top k per query."""
        min_scores = results.where(col("rank") == self._k).selectExpr(
            "query_id AS vec_id", "score"
        )
        queries = queries.join(min_scores, "vec_id", "left").select(
            "vec_id", "embedding", coalesce("score", lit(-np.inf)).alias("floor")
        )
        build_df = map_partitions(
            self._rows, router.place, _ENTRY_SCHEMA.format(self._rows.dtypes[1][1])
        )
        probe_df = map_partitions(
            queries, router.visit, _ENTRY_SCHEMA.format(queries.dtypes[1][1])
        )
        cells = (
            build_df.unionByName(probe_df)
            .repartition("cell")
            .sortWithinPartitions("cell", "visitor")
        )
        candidates = map_partitions(
            cells, partial(search_cells, k=self._k), _CANDIDATE_SCHEMA
        ).union(results.select("query_id", array("vec_id"), array("score")))
        sorted_candidates = candidates.repartition("query_id").sortWithinPartitions(
            "query_id"
        )
        return map_partitions(
            sorted_candidates, partial(merge_candidates, k=self._k), _NEIGHBOUR_SCHEMA
        )

    def _shares(self, tables: HashTables, rows_per_cell: int) -> pd.Series:
        """Return the number of salt values for each skewed bucket that exceeds a cell's capacity."""
        if self._n_rows <= rows_per_cell:
            return pd.Series([], np.zeros(0, np.int64), np.int64)
        kernel = partial(_compute_bucket_sizes, tables=tables, max_norm=self._max_norm)
        bucket_sizes = map_partitions(self._rows, kernel, "bucket long, n long")
        skewed = (
            bucket_sizes.groupBy("bucket")
            .agg(F.sum("n").alias("n"))
            .where(col("n") > rows_per_cell)
        )
        skewed = skewed.orderBy(desc("n")).limit(_SPLIT_BUCKETS).toArrow()
        return pd.Series(
            skewed["n"].to_numpy() // rows_per_cell + 1, skewed["bucket"].to_numpy()
        )


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth neighbours retrieved, or 1 if the ground truth is empty."""
    hits = results.select("query_id", "vec_id", lit(1).alias("hit"))
    joined_df = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined_df.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


@dataclass(frozen=True)
class _Router:
    """Partitions one table's buckets into cells and routes a query once to each cell it probes."""

    table: HashTables
    max_norm: float
    n_cells: int
    shares: pd.Series

    def place(self, batches: Iterator[pa.Table]) -> Iterator[Columns]:
        for rows in slice_tables(batches, "embedding"):
            points = transform_vectors(to_matrix(rows["embedding"]), self.max_norm)
            buckets = self.table.buckets(points).view(np.int64).ravel()
            buckets += mix64(rows["vec_id"].to_numpy()).view(np.int64) % self._n_shares(
                buckets
            )
            bucket_lists = to_list_array(np.arange(len(rows) + 1), buckets)
            yield _build_entries(rows, buckets % self.n_cells, False, bucket_lists)

    def visit(self, batches: Iterator[pa.Table]) -> Iterator[Columns]:
        for queries in slice_tables(batches, "embedding"):
            probes = self.table.probes(
                transform_queries(to_matrix(queries["embedding"]))
            )
            buckets = probes.view(np.int64).ravel()
            probe_idx, salts = expand(self._n_shares(buckets))
            query_idx = probe_idx // probes.shape[-1]
            buckets = buckets[probe_idx] + salts
            cells = buckets % self.n_cells
            order = stable_argsort(cell_query_keys := cells * len(queries) + query_idx)
            run_starts = np.flatnonzero(run_start_mask(cell_query_keys[order]))
            bucket_lists = to_list_array(
                np.append(run_starts, len(order)), buckets[order]
            )
            yield _build_entries(
                queries.take(query_idx[order[run_starts]]),
                cells[order[run_starts]],
                True,
                bucket_lists,
            )

    def _n_shares(self, buckets: np.ndarray) -> np.ndarray:
        return self.shares.reindex(buckets, fill_value=1).to_numpy()


def _build_entries(
    rows: pa.Table, cells: np.ndarray, is_probe: bool, buckets: pa.Array
) -> Columns:
    return {
        "cell": cells,
        "visitor": np.full(len(rows), is_probe),
        "vec_id": rows["vec_id"],
        "embedding": rows["embedding"],
        "buckets": buckets,
        "floor": rows["floor"] if is_probe else pa.nulls(len(rows)),
    }


def _compute_bucket_sizes(
    batches: Iterator[pa.Table], tables: HashTables, max_norm: float
) -> Iterator[Columns]:
    for rows in batches:
        buckets = tables.buckets(
            transform_vectors(to_matrix(rows["embedding"]), max_norm)
        )
        yield dict(
            zip(("bucket", "n"), np.unique(buckets.view(np.int64), return_counts=True))
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_df = vectors.where(is_finite & exists("embedding", lambda x: x != 0))
    return deduplicate_by_key(valid_df, "vec_id", "embedding")
