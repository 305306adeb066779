"""Distributed connected components for graphs that may not fit in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from lotwise.llm.support.kernels import Columns, map_partitions
from lotwise.llm.support.tables import Materializer, settle
from lotwise.runtime.limits import max_task_rows


def connected_components(
    links: DataFrame, materialize: Materializer = settle
) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with the smallest node in its ``component``.

    The smallest node itself may be omitted. Each iteration reduces every batch of edges to a
    spanning forest and contracts nodes into a pseudo-random neighbour. This shrinks any graph,
    including long chains and large stars, by a constant factor. Once the remaining edge count is
    within the per-task row limit, a single task finishes the computation.
    """
    links = materialize(links.select("a", "b"))
    contractions = []
    while links.count() > max_task_rows(links.sparkSession):
        links = materialize(
            map_partitions(links, _build_batch_forests, "a long, b long")
        )
        endpoints = links.select(explode(array("a", "b")).alias("node"), "a", "b")
        hash_a, hash_b = (xxhash64(lit(len(contractions)), column) for column in "ab")
        min_hash_node = when(hash_a < hash_b, col("a")).otherwise(col("b"))
        target = min_by(min_hash_node, least(hash_a, hash_b)).alias("component")
        contractions.append(materialize(endpoints.groupBy("node").agg(target)))
        links = relabel(
            relabel(links, "a", contractions[-1]), "b", contractions[-1]
        ).where("a != b")
        links = materialize(
            links.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
        )

    forest = map_partitions(
        links.coalesce(1), _build_partition_forest, "a long, b long"
    )
    labels = materialize(forest.toDF("node", "component"))
    if not contractions:
        return labels
    for contraction in reversed(contractions):
        labels = materialize(relabel(contraction, "component", labels))
    min_nodes = labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
    return materialize(relabel(labels, "component", materialize(min_nodes)))


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``component`` from ``labels``, if it has one."""
    joined = df.join(labels.toDF(column, "_component"), column, "left")
    return joined.withColumn(column, coalesce("_component", column)).select(*df.columns)


def _build_batch_forests(tables: Iterator[pa.Table]) -> Iterator[Columns]:
    return map(_build_spanning_forest, tables)


def _build_partition_forest(tables: Iterator[pa.Table]) -> Iterator[Columns]:
    if tables := list(tables):
        yield _build_spanning_forest(pa.concat_tables(tables))


def _build_spanning_forest(links: pa.Table) -> Columns:
    """Return an edge from each non-root node ``a`` to the smallest node ``b`` in its component."""
    nodes, edges = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        edges = parent[edges]
    is_non_root = parent != np.arange(len(nodes))
    return {"a": nodes[is_non_root], "b": nodes[parent[is_non_root]]}
