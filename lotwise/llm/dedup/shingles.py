"""Build per-document word shingle sets and signatures for the similarity join."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from lotwise.llm.dedup.prefixes import CombinationPrefixes
from lotwise.llm.support.arrays import to_list_array, sizes_to_offsets, run_start_mask
from lotwise.llm.support.kernels import Columns
from lotwise.llm.support.key_counts import KeyCounts, GlobalKeyCounts
from lotwise.llm.support.tables import settle, workspace
from lotwise.llm.support.texts import Texts, Words

# digest, tokens (hashes of shared shingles) and signatures are only populated for sets that could
# match another document. The first n_indexed signatures are indexed.
_SHINGLE_SET_SCHEMA = (
    "doc_id long, n_shingles long, n_shared long, digest binary,"
    " tokens array<long>, signatures array<long>, n_indexed int"
)


def build_shingle_sets(
    documents: DataFrame, width: int, prefixes: CombinationPrefixes
) -> DataFrame:
    """Materialize one row per document, with its tokens sorted by document frequency."""
    with workspace(documents.sparkSession) as materialize_temp:
        counts = KeyCounts.of(documents, partial(_keys, width=width), materialize_temp)
        return settle(
            counts.revisit(
                partial(_describe, width=width, prefixes=prefixes), _SHINGLE_SET_SCHEMA
            )
        )


def _distinct_shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and the sorted, distinct 64-bit shingle hashes of each text."""
    words = Words.of(texts.lower())
    text_indices, _, hashes = words.windows(width)
    short_indices = np.flatnonzero((words.counts > 0) & (words.counts < width))
    short_texts = [
        b" ".join(text.split())
        for text in words.cut(short_indices, 0, words.counts[short_indices])
    ]
    short_hashes = np.array(
        [xxhash.xxh3_64_intdigest(text) for text in short_texts], np.uint64
    )
    hashes = np.insert(
        hashes, np.searchsorted(text_indices, short_indices), short_hashes
    )

    offsets = sizes_to_offsets(np.maximum(words.counts - width + 1, words.counts > 0))
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_run_start = np.append(run_start_mask(hashes), True)
    is_run_start[offsets] = True
    distinct_indices = np.flatnonzero(is_run_start[:-1])
    return np.searchsorted(distinct_indices, offsets), hashes[distinct_indices]


def _keys(texts: Texts, width: int) -> tuple[np.ndarray, bool]:
    return _distinct_shingles(texts, width)[1], True


def _describe(
    tables: Iterator[pa.Table],
    totals: GlobalKeyCounts,
    width: int,
    prefixes: CombinationPrefixes,
) -> Iterator[Columns]:
    for table in tables:
        offsets, hashes = _distinct_shingles(Texts.of(table["text"]), width)
        counts = totals.of(hashes)
        sizes = np.diff(offsets)
        n_shared = np.diff(np.searchsorted(np.flatnonzero(counts), offsets))
        digests = [None] * len(table)
        n_indexed = [0] * len(table)
        tokens = [hashes[:0]] * len(table)
        signatures = [hashes[:0]] * len(table)
        for row in np.flatnonzero(prefixes.can_link(n_shared, sizes)):
            doc_slice = slice(offsets[row], offsets[row + 1])
            shared_indices = (
                offsets[row]
                + np.argsort(counts[doc_slice], kind="stable")[-n_shared[row] :]
            )
            keys, is_indexed = prefixes.signatures(
                hashes[shared_indices], counts[shared_indices], int(sizes[row])
            )
            digests[row] = xxhash.xxh3_128_digest(hashes[doc_slice].tobytes())
            tokens[row], n_indexed[row] = hashes[shared_indices], int(is_indexed.sum())
            signatures[row] = np.concatenate([keys[is_indexed], keys[~is_indexed]])
        yield {
            "doc_id": table["doc_id"],
            "n_shingles": sizes,
            "n_shared": n_shared,
            "digest": digests,
            "tokens": _to_hash_list_array(tokens),
            "signatures": _to_hash_list_array(signatures),
            "n_indexed": n_indexed,
        }


def _to_hash_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        sizes_to_offsets([len(row) for row in rows]),
        np.concatenate(rows).view(np.int64),
    )
