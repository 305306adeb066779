"""Lempel-Ziv Jaccard (LZJD) fingerprints for text similarity (Raff and Nicholas, 2017)."""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    sort_array,
    when,
)

from lotwise.llm.support.arrays import to_list_array, sizes_to_offsets, run_start_mask
from lotwise.llm.support.kernels import Columns, add_columns
from lotwise.llm.support.tables import text_column

SIGNATURE_SIZE = 128


def extract_lz_phrases(text: str) -> set[str]:
    """Build the Lempel-Ziv dictionary by adding each shortest unseen phrase, left to right."""
    _parse_lz_phrases(text, dictionary := set(), "")
    return dictionary


def with_fingerprints(
    documents: DataFrame,
    columns: dict[str, str] | None = None,
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add the ``size`` smallest 32-bit phrase hashes of each full text, in ascending order.

    ``columns`` maps each output column (new or replaced) to its source text column; by default
    ``fingerprint`` is computed from ``text``. Null or empty text gets an empty fingerprint. Rows
    are processed independently, so duplicates are preserved and empty input gives empty output.
    Task memory is proportional to the longest text.
    """
    columns = columns or {"fingerprint": "text"}
    schema = ", ".join(f"`{name}` array<int>" for name in columns)
    texts = {name: text_column(source) for name, source in columns.items()}
    return add_columns(
        documents, partial(_compute_fingerprints, size=size), schema, **texts
    )


def estimate_jaccard_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two phrase sets from fingerprints of the given ``size``.

    The estimate is the fraction of the union's bottom-k hashes found in both fingerprints.
    Returns 1 if both are empty, and null if either is null.
    """
    bottom_k = F.slice(sort_array(array_union(left, right)), 1, size)
    shared = array_intersect(bottom_k, array_intersect(left, right))
    both_empty = array_size(left) + array_size(right) == 0
    return when(both_empty, 1.0).otherwise(array_size(shared) / array_size(bottom_k))


def _compute_fingerprints(table: pa.Table, size: int) -> Columns:
    columns = {
        name: table[name].fill_null("").to_pylist() for name in table.column_names
    }
    distinct_texts = sorted(set().union(*columns.values()))
    fingerprints = {
        t: _bottom_k_hashes(d, size)
        for t, d in zip(distinct_texts, _build_lz_dictionaries(distinct_texts))
    }

    def lookup_fingerprints(texts: list[str]) -> pa.ListArray:
        rows = [fingerprints[text] for text in texts]
        return to_list_array(
            sizes_to_offsets([len(row) for row in rows]), np.concatenate(rows)
        )

    return {name: lookup_fingerprints(texts) for name, texts in columns.items()}


def _build_lz_dictionaries(texts: list[str]) -> Iterator[set[str]]:
    """Yield the phrase set of each sorted text, reusing parser state for common prefixes."""
    offset, dictionary, phrase = 0, set(), ""
    for text, next_text in zip(texts, [*texts[1:], ""]):
        prefix_len = bisect_left(
            range(1, len(text) + 1), True, key=lambda n: text[:n] != next_text[:n]
        )
        next_state = 0, set(), ""
        if prefix_len >= offset:
            offset, phrase = prefix_len, _parse_lz_phrases(
                text[offset:prefix_len], dictionary, phrase
            )
            next_state = offset, dictionary.copy(), phrase
        _parse_lz_phrases(text[offset:], dictionary, phrase)
        yield dictionary
        offset, dictionary, phrase = next_state


def _parse_lz_phrases(text: str, dictionary: set[str], phrase: str) -> str:
    """Resume from a partial ``phrase``, update ``dictionary`` and return the new partial phrase."""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return phrase


def _bottom_k_hashes(dictionary: set[str], size: int) -> np.ndarray:
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, map(str.encode, dictionary)), np.uint32
    )
    hashes = np.sort(hashes.view(np.int32))
    return hashes[run_start_mask(hashes)][:size]
