"""Blockwise verification of similarity join candidates, without materializing a row per pair.

Documents that share signatures are grouped into a bucket (``home``) and form its build side. A
document with candidates in that bucket is sent to its probe side (``visitor``). Both sides are
split into shards of bounded size. Each block pairs one build shard with one probe shard and
compares the candidates using bitset popcounts.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from lotwise.llm.support.arrays import expand, flatten_list_array
from lotwise.llm.support.kernels import (
    Columns,
    stream_build_probe,
    map_partitions,
    slice_tables,
)
from lotwise.llm.support.tables import Materializer, get_task_bytes

# A set's weight is its token count plus this overhead, which bounds both dimensions of a block's
# bit matrix.
_SET_WEIGHT = 64
_MAX_SHARE_WEIGHT = 2**17
# A block holds two shards, and there is about one eight-byte signature per token.
_TASK_BYTES_PER_WEIGHT = 32


def verify_candidate_pairs(
    postings: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    spanning: bool,
    materialize: Materializer,
) -> DataFrame:
    """Return the component ids ``a`` and ``b`` of similar sets that share a signature.

    ``postings`` has the columns ``signature``, ``indexed``, ``doc_id``, ``n_shared`` and
    ``component``, plus the signature's ``hub`` (an arbitrary representative document) and its
    ``major`` component. Every cross-component pair has a member outside the major component, so
    only those members are shuffled to the probe side. If ``spanning`` is true, an edge is skipped
    when its block has already connected the two components.
    """
    doc_buckets = materialize(
        postings.groupBy("doc_id", "component", "n_shared").agg(
            F.min("hub").alias("home")
        )
    )
    signature_buckets = (
        postings.join(doc_buckets.select("doc_id", "home"), "doc_id")
        .groupBy("signature", "home")
        .agg(F.max("indexed").alias("indexed_there"))
    )
    columns = "doc_id", "component", "n_shared", "home"
    probes = postings.where("component != major").join(signature_buckets, "signature")
    probes = probes.where("indexed OR indexed_there").select(*columns).distinct()
    assignments = materialize(
        doc_buckets.select(*columns, lit(False).alias("visitor")).unionByName(
            probes.withColumn("visitor", lit(True))
        )
    )
    payloads = sets.where("digest IS NOT NULL").drop("n_shared")
    block_rows = _with_blocks(assignments, materialize).join(payloads, "doc_id")
    block_rows = block_rows.withColumn("block", explode("blocks"))
    block_rows = block_rows.select(
        "block", "visitor", "component", "n_shingles", "tokens", "signatures"
    )
    return map_partitions(
        block_rows.repartition("block").sortWithinPartitions("block", "visitor"),
        partial(_verify_blocks, threshold=threshold, spanning=spanning),
        "a long, b long, similarity double",
    )


def _with_blocks(assignments: DataFrame, materialize: Materializer) -> DataFrame:
    """Add ``blocks``, the block ids pairing a document's shard with each opposite-side shard."""
    limit = min(
        get_task_bytes(assignments.sparkSession) // _TASK_BYTES_PER_WEIGHT + 1,
        _MAX_SHARE_WEIGHT,
    )
    is_probe = col("visitor")
    weight = least(col("n_shared") + _SET_WEIGHT, lit(limit))
    shard_counts = assignments.groupBy("home").agg(
        ceil(F.sum(when(~is_probe, weight)) / limit).alias("n_hosting"),
        ceil(F.sum(when(is_probe, weight)) / limit).alias("n_visiting"),
    )
    build_shard, probe_shard = (
        pmod(xxhash64("doc_id"), n) + 1 for n in ("n_hosting", "n_visiting")
    )
    shard_ids = partial(sequence, lit(1))
    probe_blocks = transform(
        shard_ids("n_hosting"), lambda shard: xxhash64("home", shard, probe_shard)
    )
    build_blocks = transform(
        shard_ids("n_visiting"), lambda shard: xxhash64("home", build_shard, shard)
    )
    # Spark splits a skewed join key only if neither side is aggregated in the same stage.
    joined = assignments.join(materialize(shard_counts.where("n_visiting > 0")), "home")
    return joined.withColumn(
        "blocks", when(is_probe, probe_blocks).otherwise(build_blocks)
    )


class _BitSets:
    """Integer sets stored as the rows of a bit matrix."""

    def __init__(self, sets: pa.ChunkedArray):
        offsets, values = flatten_list_array(sets)
        self._values, column = np.unique(values.to_numpy(), return_inverse=True)
        self._bits = np.zeros((len(sets), len(self._values) // 64 + 1), np.uint64)
        row, _ = expand(np.diff(offsets))
        bit = np.uint64(1) << (column % 64).astype(np.uint64)
        np.add.at(self._bits.reshape(-1), row * self._bits.shape[1] + column // 64, bit)

    def overlaps(self, rows: np.ndarray, other: pa.ListScalar) -> np.ndarray:
        values = other.values.to_numpy()
        column = np.searchsorted(self._values, values) % len(self._values)
        present = np.zeros(64 * self._bits.shape[1], bool)
        present[column[self._values[column] == values]] = True
        mask = np.packbits(present, bitorder="little").view("<u8")
        nonzero = np.flatnonzero(mask)
        return np.bitwise_count(self._bits[np.ix_(rows, nonzero)] & mask[nonzero]).sum(
            1, np.int64
        )


class _Block:
    def __init__(self, build_rows: pa.Table):
        self.components = build_rows["component"].to_numpy().copy()
        self._merged_into: dict[int, int] = {}
        self._sizes = build_rows["n_shingles"].to_numpy()
        self._signatures = _BitSets(build_rows["signatures"])
        self._tokens = _BitSets(build_rows["tokens"])

    def similar(
        self,
        component: int,
        size: int,
        signatures: pa.ListScalar,
        tokens: pa.ListScalar,
        threshold: Fraction,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the component and Jaccard similarity of each match outside ``component``."""
        rows = np.flatnonzero(self.components != self._root(component))
        rows = rows[self._signatures.overlaps(rows, signatures) > 0]
        intersection = self._tokens.overlaps(rows, tokens)
        union = self._sizes[rows] + size - intersection
        is_similar = intersection * threshold.denominator >= union * threshold.numerator
        return (
            self.components[rows[is_similar]],
            intersection[is_similar] / union[is_similar],
        )

    def connect(self, component: int, others: np.ndarray) -> None:
        root = self._root(component)
        self.components[np.isin(self.components, others)] = root
        self._merged_into |= dict.fromkeys(others.tolist(), root)

    def _root(self, component: int) -> int:
        path = []
        while component in self._merged_into:
            path.append(component)
            component = self._merged_into[component]
        self._merged_into |= dict.fromkeys(path, component)
        return component


def _verify_blocks(
    tables: Iterator[pa.Table], threshold: Fraction, spanning: bool
) -> Iterator[Columns]:
    for block, probe_rows in stream_build_probe(
        slice_tables(tables, "tokens"), "block", _Block
    ):
        edges = []
        components, sizes = (
            probe_rows[name].to_pylist() for name in ("component", "n_shingles")
        )
        for probe in zip(
            components, sizes, probe_rows["signatures"], probe_rows["tokens"]
        ):
            matches, similarity = block.similar(*probe, threshold)
            if spanning and len(matches):
                matches, first_idx = np.unique(matches, return_index=True)
                similarity = similarity[first_idx]
                block.connect(probe[0], matches)
            if len(matches):
                edges.append((np.full(len(matches), probe[0]), matches, similarity))
        if edges:
            yield dict(zip(("a", "b", "similarity"), map(np.concatenate, zip(*edges))))
