"""Count hashed keys across a corpus and look up the global counts of each document's keys.

A corpus has about one shingle per word, too many to shuffle as rows, so documents are sharded by
id. Each shard pre-aggregates its keys and sends each counting task one packed row, holding a 4-byte
slot and a count per distinct key. Totals are returned only for keys that occur at least twice.
Hot keys cause no skew: a counting task receives at most one entry per key from each shard.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, octet_length, pmod

from lotwise.llm.support.arrays import to_binary_array, run_start_mask, find_runs
from lotwise.llm.support.kernels import (
    SLICE_BYTES,
    Columns,
    map_partitions,
    slice_tables,
)
from lotwise.llm.support.tables import (
    Materializer,
    select_texts_with_id,
    get_task_bytes,
)
from lotwise.llm.support.texts import Texts

# Returns uniformly hashed 64-bit keys for a batch of texts, and a mask of the indexed occurrences.
KeyExtractor = Callable[[Texts], tuple[np.ndarray, np.ndarray | bool]]

_MAX_COUNT = 2**31 - 1


class GlobalKeyCounts:
    """Corpus-wide occurrence counts for the keys of one shard.

    A key that occurs only once or is never indexed has a count of 0. Hash collisions occasionally
    cause overcounting, but never undercounting. Counts are consistent across shards.
    """

    def __init__(self, replies: pa.Table, n_tasks: int):
        slots, sizes = _unpack_uint32(replies["slots"])
        task_ids = np.repeat(replies["task"].to_numpy().astype(np.int64), sizes)
        self._counters = pd.Index(task_ids << 32 | slots)
        self._totals = np.append(_unpack_uint32(replies["counts"])[0], 0)
        self._n_tasks = n_tasks

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self._totals[self._counters.get_indexer(_counters(keys, self._n_tasks))]


@dataclass(frozen=True)
class KeyCounts:
    """Sharded documents with the global counts of each shard's repeated keys."""

    documents: DataFrame
    replies: DataFrame
    n_shards: int

    @classmethod
    def of(
        cls, documents: DataFrame, keys_of: KeyExtractor, materialize: Materializer
    ) -> "KeyCounts":
        spark = documents.sparkSession
        documents = select_texts_with_id(documents)
        total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
        min_shards = min(
            spark.sparkContext.defaultParallelism, total_bytes // SLICE_BYTES
        )
        n_shards = max(total_bytes // get_task_bytes(spark) + 1, min_shards)
        documents = documents.withColumn("shard", pmod(F.hash("doc_id"), lit(n_shards)))
        requests = map_partitions(
            documents.select("shard", "text").repartitionById(n_shards, "shard"),
            partial(_count_shard, keys_of=keys_of, n_tasks=n_shards),
            "shard int, task int, slots binary, counts binary",
        )
        replies = map_partitions(
            requests.repartitionById(n_shards, "task"),
            _sum_shard_counts,
            "shard int, task int, slots binary, counts binary",
        )
        return cls(documents, materialize(replies), n_shards)

    def revisit(
        self,
        kernel: Callable[[Iterator[pa.Table], GlobalKeyCounts], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Apply ``kernel`` to each shard's documents, sorted by id, and its global key counts.

        Documents are first deduplicated by id, keeping the lexicographically greatest text.
        """
        n_shards = self.n_shards

        def process_shard(tables: Iterator[pa.Table]) -> Iterable[Columns]:
            replies = []
            for table in tables:
                n_replies = table["doc_id"].null_count
                replies.append(table.slice(0, n_replies))
                if n_replies < len(table):
                    documents = _deduplicate_sorted_ids(
                        itertools.chain([table.slice(n_replies)], tables)
                    )
                    return kernel(
                        slice_tables(documents, "text"),
                        GlobalKeyCounts(pa.concat_tables(replies), n_shards),
                    )
            return ()

        combined_df = self.documents.unionByName(self.replies, allowMissingColumns=True)
        partitioned_df = combined_df.repartitionById(n_shards, "shard")
        sorted_df = partitioned_df.sortWithinPartitions("doc_id", desc("text"), "task")
        return map_partitions(sorted_df, process_shard, schema)


def _counters(keys: np.ndarray, n_tasks: int) -> np.ndarray:
    """Map each key to a counter id: its counting task in the high 32 bits, its slot in the low 32."""
    keys = keys.view(np.uint64)
    task_ids = (keys >> 32) * np.uint64(n_tasks) >> 32
    return (task_ids << 32 | keys & 0xFFFFFFFF).view(np.int64)


def _count_shard(
    tables: Iterator[pa.Table], keys_of: KeyExtractor, n_tasks: int
) -> Iterator[Columns]:
    entries = []
    for table in slice_tables(tables, "text"):
        shard = table["shard"][0].as_py()
        keys, is_indexed = keys_of(Texts.of(table["text"]))
        entries.append(_counters(keys, n_tasks) << 1 | is_indexed)
    if not entries:
        return
    entries = np.concatenate(entries)
    entries.sort()
    starts, counts = find_runs(run_start_mask(entries >> 1))
    entries = entries[starts + counts - 1]
    task_ids = entries >> 33
    task_starts = np.flatnonzero(run_start_mask(task_ids))
    offsets = np.append(task_starts, len(task_ids))
    yield {
        "shard": np.full(len(task_starts), shard),
        "task": task_ids[task_starts],
        "slots": _pack_uint32(offsets, entries >> 1),
        "counts": _pack_uint32(
            offsets, np.minimum(counts, _MAX_COUNT) << 1 | entries & 1
        ),
    }


def _sum_shard_counts(tables: Iterator[pa.Table]) -> Iterator[Columns]:
    if not (tables := list(tables)):
        return
    requests = pa.concat_tables(tables)
    slots, sizes = _unpack_uint32(requests["slots"])
    entries = slots.astype(np.uint64) << 32 | _unpack_uint32(requests["counts"])[0]
    entries.sort()
    starts = np.flatnonzero(run_start_mask(entries >> 32))
    totals = np.add.reduceat(entries >> 1 & _MAX_COUNT, starts)
    is_indexed_repeat = (totals > 1) & (
        np.bitwise_or.reduceat(entries, starts) & 1 == 1
    )
    total_indices = pd.Index(
        (entries[starts[is_indexed_repeat]] >> 32).astype(np.uint32)
    ).get_indexer(slots)
    matched = np.flatnonzero(total_indices >= 0)
    offsets = np.searchsorted(matched, np.append(0, np.cumsum(sizes)))
    replies = {
        "shard": requests["shard"],
        "task": requests["task"],
        "slots": _pack_uint32(offsets, slots[matched]),
        "counts": _pack_uint32(
            offsets,
            np.minimum(totals[is_indexed_repeat], _MAX_COUNT)[total_indices[matched]],
        ),
    }
    yield pa.table(replies).filter(np.diff(offsets) > 0)


def _pack_uint32(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return to_binary_array(4 * offsets, values.astype("<u4"))


def _unpack_uint32(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    packed = Texts.of(column)
    return packed.codes.view("<u4"), np.diff(packed.offsets) // 4


def _deduplicate_sorted_ids(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    previous_id = None
    for table in tables:
        ids = table["doc_id"].to_numpy()
        is_first = run_start_mask(ids)
        is_first[0], previous_id = ids[0] != previous_id, ids[-1]
        yield table if is_first.all() else table.filter(is_first)
