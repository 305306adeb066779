"""Word-level substring deduplication using fixed-block anchors (Bentley and McIlroy)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotwise.llm.dedup.repeats import (
    Spans,
    build_excerpt_table,
    iter_repeated_anchors,
    with_repeated_spans,
)
from lotwise.llm.support.arrays import (
    to_binary_array,
    expand,
    sizes_to_offsets,
    flatten_list_array,
)
from lotwise.llm.support.kernels import Columns, add_columns
from lotwise.llm.support.key_counts import GlobalKeyCounts
from lotwise.llm.support.tables import text_column
from lotwise.llm.support.texts import Texts, Words, is_white_space, mix64


def remove_repeated_words(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller ``doc_id``, or starts at a lower
    position in the same document. Duplicates are detected on the original input. Words are split
    on ASCII whitespace and compared byte for byte.

    ``text`` is replaced by the remaining text, with its formatting preserved. Adds or overwrites
    ``spans`` (the maximal removed ranges, as word positions), ``n_words`` (the input word count)
    and ``n_removed``. A null text has zero words and stays null. Rows with a null id are dropped,
    and for duplicate ids the row with the greatest text is kept. Task memory is proportional to
    the longest text. Empty input returns an empty DataFrame.
    """
    if window < 2:
        raise ValueError("A window has at least two words")
    with_spans = with_repeated_spans(documents, BlockAnchors(window))
    schema = "text string, n_words long, n_removed long"
    return add_columns(
        with_spans, _remove_word_spans, schema, text=text_column(), spans=col("spans")
    )


@dataclass(frozen=True)
class BlockAnchors:
    """Finds duplicates by indexing non-overlapping blocks and probing at every word position.

    Blocks are half a window long, so the first occurrence of any window contains a complete indexed
    block that every later occurrence matches. Each match is extended in both directions as far as
    the adjacent blocks. Their matches continue from there, and the union is the maximal duplicate.
    """

    window: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def anchors(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        _, start, keys = Words.of(texts).windows(self.block)
        return keys, start % self.block == 0

    def excerpts(
        self, doc_ids: np.ndarray, texts: Texts, key_counts: GlobalKeyCounts
    ) -> Iterator[pa.Table]:
        words = Words.of(texts)
        text_idx, pos, keys = words.windows(self.block)
        for hits in iter_repeated_anchors(keys, key_counts):
            start = np.maximum(pos[hits] - self.block + 1, 0)
            end = np.minimum(pos[hits] + self.window, words.counts[text_idx[hits]])
            has_full_window = end - start >= self.window
            hits = hits[has_full_window]
            start = start[has_full_window]
            end = end[has_full_window]
            content = words.cut(text_idx[hits], start, end)
            lead = pos[hits] - start
            yield build_excerpt_table(
                keys[hits], doc_ids[text_idx[hits]], start, end, content, lead
            )

    def windows(self, excerpts: pa.Table) -> pa.Table:
        words = Words.of(Texts.of(excerpts["text"]))
        row, shift, hashes = words.windows(self.window)
        doc_id, start, lead = (
            excerpts[c].to_numpy()[row] for c in ("doc_id", "start", "lead")
        )
        start, lead = start + shift, lead - shift
        content = words.cut(row, shift, shift + self.window)
        keys = mix64(hashes + lead.astype(np.uint64))
        return build_excerpt_table(
            keys, doc_id, start, start + self.window, content, lead
        )

    def repeats(self, excerpts: pa.Table) -> Spans:
        """Return duplicate spans, extending all matches at once by refining equivalence classes."""
        lead = excerpts["lead"].to_numpy()
        pos = excerpts["start"].to_numpy() + lead
        word_ids = self._aligned_words(Texts.of(excerpts["text"]), lead)
        hits = np.arange(len(pos))
        indexed = hits[pos % self.block == 0]

        right_classes = _extend_matches(
            np.zeros(len(pos), np.int64), word_ids[self.block - 1 :]
        )
        left_classes = _extend_matches(
            right_classes[self.block], word_ids[: self.block - 1][::-1]
        )
        start, end = pos.copy(), pos.copy()
        for left in range(self.block):
            right = self.window - left
            classes = _refine_classes(left_classes[left], right_classes[right])
            first_indexed = np.full(len(pos), len(pos))
            np.minimum.at(first_indexed, classes[indexed], indexed)
            in_bounds = (word_ids[self.block - 1 - left] > 0) & (
                word_ids[self.block - 2 + right] > 0
            )
            is_duplicate = in_bounds & (first_indexed[classes] < hits)
            start[is_duplicate] = pos[is_duplicate] - left
            end[is_duplicate] = np.maximum(end[is_duplicate], pos[is_duplicate] + right)
        has_span = end > start
        return excerpts["doc_id"].to_numpy()[has_span], start[has_span], end[has_span]

    def _aligned_words(self, texts: Texts, lead: np.ndarray) -> np.ndarray:
        """Return a zero-padded word id matrix, one column per match, aligned on the anchors."""
        words = Words.of(texts)
        word_bytes = texts.codes[~is_white_space(texts.codes)]
        tokens = to_binary_array(
            sizes_to_offsets(words.ends - words.starts), word_bytes
        )
        hit, pos = expand(words.counts)
        aligned = np.zeros((self.block - 1 + self.window, len(texts)), np.int32)
        word_ids = pc.dictionary_encode(tokens).indices.to_numpy()
        aligned[pos - lead[hit] + self.block - 1, hit] = word_ids + 1
        return aligned


def _refine_classes(classes: np.ndarray, values: np.ndarray) -> np.ndarray:
    return pd.factorize(classes << 32 | values)[0]


def _extend_matches(classes: np.ndarray, word_ids: np.ndarray) -> list[np.ndarray]:
    """Return the equivalence classes of the matches after 0, 1, 2, ... rows of ``word_ids``."""
    refinements = [classes]
    for row in word_ids:
        refinements.append(_refine_classes(refinements[-1], row))
    return refinements


def _remove_word_spans(table: pa.Table) -> Columns:
    """Remove each span and its trailing whitespace, plus leading whitespace if it ends the text."""
    texts = Texts.of(table["text"])
    words = Words.of(texts)
    offsets, spans = flatten_list_array(table["spans"])
    text_idx, _ = expand(np.diff(offsets))
    start, end = (spans.field(name).to_numpy() for name in ("start", "end"))
    word_start = words.offsets[text_idx] + start
    word_end = words.offsets[text_idx] + end
    ends_text = end == words.counts[text_idx]
    byte_start = np.where(
        ends_text, words.ends[word_start - 1], words.starts[word_start]
    )
    byte_start = np.where(ends_text & (start == 0), texts.offsets[text_idx], byte_start)
    byte_end = np.where(
        ends_text, texts.offsets[text_idx + 1], words.starts[word_end - ends_text]
    )
    remaining = texts.without(byte_start, byte_end)
    return {
        "text": pc.if_else(table["text"].is_valid(), remaining, None),
        "n_words": words.counts,
        "n_removed": np.diff(sizes_to_offsets(end - start)[offsets]),
    }
