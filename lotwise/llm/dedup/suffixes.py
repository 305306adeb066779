"""Byte-level substring deduplication using adjacent entries of a suffix array."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotwise.llm.dedup.difference_cover import PERIOD, iter_sorted_buckets
from lotwise.llm.dedup.repeats import (
    Spans,
    build_excerpt_table,
    iter_repeated_anchors,
    with_repeated_spans,
)
from lotwise.llm.support.arrays import (
    expand,
    run_start_mask,
    find_runs,
    flatten_list_array,
)
from lotwise.llm.support.kernels import Columns, add_columns
from lotwise.llm.support.key_counts import GlobalKeyCounts
from lotwise.llm.support.tables import text_column
from lotwise.llm.support.texts import GOLDEN_RATIO_64, Texts

_STRETCH = 2**15
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


def remove_repeated_bytes(documents: DataFrame, window: int = 100) -> DataFrame:
    """Remove every UTF-8 byte covered by a sequence of ``window`` bytes with an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller ``doc_id``, or starts at a lower
    position in the same document. Sequences may overlap but never cross document boundaries.
    Duplicates are detected on the original input.

    Adds or overwrites ``spans`` (the maximal removed ranges, as byte positions), ``n_bytes`` (the
    input length) and ``kept`` (the remaining bytes). ``text`` is replaced by the decoded remaining
    bytes, dropping any partial character left at a span boundary. A null text has zero bytes and
    stays null. Rows with a null id are dropped, and for duplicate ids the row with the greatest
    text is kept. Task memory is proportional to the longest text. Empty input returns an empty
    DataFrame.
    """
    if window < PERIOD:
        raise ValueError(f"A window has at least {PERIOD} bytes")
    with_spans = with_repeated_spans(documents, SuffixBuckets(window))
    schema = "text string, n_bytes long, kept binary"
    return add_columns(
        with_spans, _remove_byte_spans, schema, text=text_column(), spans=col("spans")
    )


@dataclass(frozen=True)
class SuffixBuckets:
    """Partitions suffixes by the minimizer of their first window and sorts within each partition.

    The minimizer is the substring, a third of the window long, with the smallest hash. Identical
    windows share a minimizer, as do most consecutive suffixes, which are shuffled as one excerpt.
    """

    window: int

    def anchors(self, texts: Texts) -> tuple[np.ndarray, bool]:
        return self._runs(texts)[0], True

    def excerpts(
        self, doc_ids: np.ndarray, texts: Texts, key_counts: GlobalKeyCounts
    ) -> Iterator[pa.Table]:
        runs = self._runs(texts)
        for hits in iter_repeated_anchors(runs[0], key_counts):
            keys, text_idx, start, end = (values[hits] for values in runs)
            base = texts.offsets[text_idx]
            content = texts.cut(start, end)
            yield build_excerpt_table(
                keys, doc_ids[text_idx], start - base, end - base, content
            )

    def windows(self, excerpts: pa.Table) -> pa.Table:
        texts = Texts.of(excerpts["text"])
        row, shift = expand(np.diff(texts.offsets) - self.window + 1)
        pos = texts.offsets[row] + shift
        start = excerpts["start"].to_numpy()[row] + shift
        keys = texts.hashes(pos, pos + self.window)
        content = texts.cut(pos, pos + self.window)
        doc_id = excerpts["doc_id"].to_numpy()[row]
        return build_excerpt_table(keys, doc_id, start, start + self.window, content)

    def repeats(self, excerpts: pa.Table) -> Spans:
        """Return duplicate spans: all but the earliest of the suffixes sharing a first window."""
        texts = Texts.of(excerpts["text"])
        row, shift = expand(np.diff(texts.offsets) - self.window + 1)
        is_duplicate = np.zeros(len(texts.data), bool)
        for suffixes, is_group_start in iter_sorted_buckets(
            texts, texts.offsets[row] + shift, self.window
        ):
            is_duplicate[suffixes] = True
            is_duplicate[
                np.minimum.reduceat(suffixes, np.flatnonzero(is_group_start))
            ] = False
        start, end = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        row = np.searchsorted(texts.offsets, start, "right") - 1
        delta = excerpts["start"].to_numpy()[row] - texts.offsets[row]
        return (
            excerpts["doc_id"].to_numpy()[row],
            start + delta,
            end + delta + self.window - 1,
        )

    def _runs(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """Return the key, text index and byte range of each run of windows sharing a minimizer."""
        length = 8 * max(self.window // 24, 1)
        n_windows = max(int(texts.offsets[-1]) - self.window + 1, 0)
        minimizers = np.empty(n_windows, np.uint32)
        for chunk_start in range(0, n_windows, _STRETCH):
            chunk = minimizers[chunk_start : chunk_start + _STRETCH]
            chunk[:] = self._minimizers(texts, chunk_start, len(chunk), length)

        is_run_start = run_start_mask(minimizers)
        boundaries = np.concatenate([texts.offsets, texts.offsets - self.window + 1])
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < n_windows)]] = True
        start, size = find_runs(is_run_start)
        text_idx = np.searchsorted(texts.offsets, start, "right") - 1
        end = start + size + self.window - 1
        in_bounds = end <= texts.offsets[text_idx + 1]
        positions = minimizers[start[in_bounds]].astype(np.int64)
        position_chunks = np.array_split(positions, len(positions) // _STRETCH + 1)
        keys = np.concatenate(
            [texts.hashes(pos, pos + length) for pos in position_chunks]
        )
        return keys, text_idx[in_bounds], start[in_bounds], end[in_bounds]

    def _minimizers(
        self, texts: Texts, start: int, n_windows: int, length: int
    ) -> np.ndarray:
        """Return the leftmost minimizer's offset for each of ``n_windows`` consecutive windows."""
        n_candidates = self.window - length + 1
        n = n_windows + n_candidates - 1
        octets = texts.octets[start : start + n + length - 8] * GOLDEN_RATIO_64
        octets ^= octets >> 32
        hashes = octets[:n] * GOLDEN_RATIO_64
        for offset in range(8, length, 8):
            hashes += octets[offset : offset + n]
            hashes *= GOLDEN_RATIO_64
        hashes &= _HIGH_32_BITS_MASK
        hashes |= np.arange(start, start + n, dtype=np.uint64)
        hashes, width = hashes.view(np.int64), 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        return hashes.astype(np.uint32)


def _remove_byte_spans(table: pa.Table) -> Columns:
    texts = Texts.of(table["text"])
    offsets, spans = flatten_list_array(table["spans"])
    base = np.repeat(texts.offsets[:-1], np.diff(offsets))
    remaining = texts.without(
        *(base + spans.field(name).to_numpy() for name in ("start", "end"))
    )
    has_spans = pa.array(np.diff(offsets) > 0)
    original = table["text"].combine_chunks()
    decoded = [
        raw.decode(errors="ignore") for raw in remaining.filter(has_spans).to_pylist()
    ]
    text = pc.replace_with_mask(original, has_spans, pa.array(decoded, original.type))
    return {"text": text, "n_bytes": np.diff(texts.offsets), "kept": remaining}
