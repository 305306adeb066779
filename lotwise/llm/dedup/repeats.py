"""Shuffle-based detection of repeated windows, shared by both passage deduplication methods.

1. Count anchors across the corpus. A window with a unique anchor cannot be a duplicate, so most
   of the text is filtered out here.
2. Shuffle the text around each remaining anchor (an *excerpt*) by anchor key. Identical excerpts
   within a shard are sent once. Excerpts of a skewed anchor, whose count exceeds the per-task
   ``crowded`` threshold, are split into single windows and shuffled by full content instead.
3. Compare the actual text of the now co-located windows. Hashes are only used for partitioning.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from lotwise.llm.support.arrays import to_list_array, run_start_mask, find_runs
from lotwise.llm.support.kernels import (
    Columns,
    map_partitions,
    slice_tables,
    rebatch_by_key,
)
from lotwise.llm.support.key_counts import KeyCounts, GlobalKeyCounts
from lotwise.llm.support.tables import (
    deduplicate_by_key,
    settle,
    get_task_bytes,
    workspace,
)
from lotwise.llm.support.texts import Texts, mix64

SPANS = "array<struct<start: int, end: int>>"

# An excerpt spans units start to end of its document, and lead is the anchor's offset within it.
# A null text marks an excerpt that is already known to be a duplicate.
_EXCERPTS = "key long, doc_id long, start int, end int, lead int, text binary"
_BYTES_PER_EXCERPT = 256
_REMEMBERED_EXCERPTS = 2**19
_EXCERPTS_AT_ONCE = 2**15

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


class AnchorStrategy(Protocol):
    """Defines how windows are anchored and compared, in the strategy's units (bytes or words)."""

    def anchors(self, texts: Texts) -> tuple[np.ndarray, np.ndarray | bool]:
        """Return each anchor's key and whether it is indexed."""

    def excerpts(
        self, doc_ids: np.ndarray, texts: Texts, totals: GlobalKeyCounts
    ) -> Iterator[pa.Table]:
        """Yield batches with one excerpt per repeated anchor, in corpus order."""

    def windows(self, excerpts: pa.Table) -> pa.Table:
        """Split excerpts into one row per window, keyed by the window's full content."""

    def repeats(self, excerpts: pa.Table) -> Spans:
        """Return (doc_id, start, end) of text seen in earlier excerpts. Expects corpus order."""


def build_excerpt_table(
    key: np.ndarray,
    doc_id: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    text: list[bytes] | None,
    anchor_offset: np.ndarray | None = None,
) -> pa.Table:
    columns = {"key": key.view(np.int64), "doc_id": doc_id, "start": start, "end": end}
    columns["lead"] = (
        np.zeros(len(key), np.int64) if anchor_offset is None else anchor_offset
    )
    columns["text"] = pa.array(
        [None] * len(key) if text is None else text, pa.large_binary()
    )
    return pa.table(columns)


def iter_repeated_anchors(
    keys: np.ndarray, totals: GlobalKeyCounts
) -> Iterator[np.ndarray]:
    """Yield the indices of repeated ``keys`` in bounded batches.

    A run of one character or word has an anchor at every position, so its excerpts can be many
    times larger than the input.
    """
    for batch_start in range(0, len(keys), _EXCERPTS_AT_ONCE):
        if len(
            hits := np.flatnonzero(
                totals.of(keys[batch_start : batch_start + _EXCERPTS_AT_ONCE])
            )
        ):
            yield batch_start + hits


def with_repeated_spans(documents: DataFrame, method: AnchorStrategy) -> DataFrame:
    """Return one row per id with ``spans``, the sorted, merged ranges of its repeated windows."""
    spark = documents.sparkSession
    skew_threshold = get_task_bytes(spark) // _BYTES_PER_EXCERPT
    with workspace(spark) as materialize_temp:
        counts = KeyCounts.of(documents, method.anchors, materialize_temp)
        excerpts = counts.revisit(
            partial(_extract_excerpts, method=method, crowded=skew_threshold), _EXCERPTS
        )
        by_key = excerpts.repartition(counts.n_shards, "key")
        repeats = map_partitions(
            by_key.sortWithinPartitions("key", "doc_id", "start", "lead"),
            partial(_find_repeats, method=method),
            "doc_id long, start int, end int",
        )
        by_document = repeats.repartition("doc_id").sortWithinPartitions("doc_id")
        spans = settle(
            map_partitions(
                by_document, _group_spans_by_document, f"doc_id long, spans {SPANS}"
            )
        )
    documents = deduplicate_by_key(documents).drop("spans")
    joined = documents.join(spans, documents["doc_id"] == spans["doc_id"], "left")
    return joined.drop(spans["doc_id"]).withColumn("spans", coalesce("spans", array()))


def _extract_excerpts(
    tables: Iterator[pa.Table],
    totals: GlobalKeyCounts,
    method: AnchorStrategy,
    crowded: int,
) -> Iterator[Columns]:
    seen_excerpts, seen_windows = set(), set()
    excerpt_batches = (
        method.excerpts(t["doc_id"].to_numpy(), Texts.of(t["text"]), totals)
        for t in tables
    )
    for excerpts in chain.from_iterable(excerpt_batches):
        excerpts, duplicates = _split_duplicate_excerpts(excerpts, seen_excerpts)
        is_skewed = totals.of(excerpts["key"].to_numpy()) > crowded
        yield pa.concat_tables([duplicates, excerpts.filter(~is_skewed)])
        for batch in slice_tables([excerpts.filter(is_skewed)], "text", 2**16):
            yield pa.concat_tables(
                _split_duplicate_excerpts(method.windows(batch), seen_windows)
            )


def _split_duplicate_excerpts(
    excerpts: pa.Table, seen: set
) -> tuple[pa.Table, pa.Table]:
    """Return the excerpts not yet ``seen`` in this shard, and the spans of the duplicates."""
    if len(seen) > _REMEMBERED_EXCERPTS:
        seen.clear()
    is_duplicate = np.zeros(len(excerpts), bool)
    texts = Texts.of(excerpts["text"])
    contents = texts.cut(texts.offsets[:-1], texts.offsets[1:])
    for row, dedup_key in enumerate(
        zip(excerpts["lead"].to_numpy().tolist(), contents)
    ):
        if dedup_key in seen:
            is_duplicate[row] = True
        else:
            seen.add(dedup_key)
    doc_id, start, end = _merge_spans(*_extract_spans(excerpts.filter(is_duplicate)))
    shuffle_keys = mix64(mix64(doc_id) + start.astype(np.uint64))
    return excerpts.filter(~is_duplicate), build_excerpt_table(
        shuffle_keys, doc_id, start, end, None
    )


def _find_repeats(
    tables: Iterator[pa.Table], method: AnchorStrategy
) -> Iterator[Columns]:
    for excerpts in rebatch_by_key(tables, "key"):
        is_known_duplicate = excerpts["text"].is_null().to_numpy()
        yield excerpts.filter(is_known_duplicate)
        if not is_known_duplicate.all():
            yield dict(
                zip(
                    ("doc_id", "start", "end"),
                    method.repeats(excerpts.filter(~is_known_duplicate)),
                )
            )


def _group_spans_by_document(tables: Iterator[pa.Table]) -> Iterator[Columns]:
    for repeats in rebatch_by_key(tables, "doc_id"):
        doc_id, start, end = _merge_spans(*_extract_spans(repeats))
        doc_offsets = np.flatnonzero(run_start_mask(doc_id))
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        yield {
            "doc_id": doc_id[doc_offsets],
            "spans": to_list_array(np.append(doc_offsets, len(doc_id)), spans),
        }


def _extract_spans(table: pa.Table) -> Spans:
    return tuple(
        table[name].to_numpy().astype(np.int64) for name in ("doc_id", "start", "end")
    )


def _merge_spans(doc_id: np.ndarray, start: np.ndarray, end: np.ndarray) -> Spans:
    """Merge overlapping or adjacent spans per document. Rows with equal ids must be contiguous."""
    base = np.cumsum(run_start_mask(doc_id)) << 32
    start = np.sort(base + start)
    end = np.sort(base + end)
    is_span_start = np.ones(len(start), bool)
    is_span_start[1:] = start[1:] > end[:-1]
    first, size = find_runs(is_span_start)
    return (
        doc_id[first],
        start[first] - base[first],
        end[first + size - 1] - base[first],
    )
