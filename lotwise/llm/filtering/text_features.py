"""Feature hashing of the words, stems and word shapes in a document."""

import string

import numpy as np

from lotwise.llm.filtering.ordinal import SparseRows
from lotwise.llm.support.arrays import run_start_mask, find_runs
from lotwise.llm.support.texts import Texts, Words, mix64

FEATURE_BITS = 18

# Smoothing term added to the word count so that words in short texts are not overweighted.
_LENGTH_PRIOR = 20

# Truncating words to a prefix acts as a stemmer for any language that inflects with suffixes.
_STEM_BYTES = 5

# Word-shape character classes: lowercase letters (and non-ASCII bytes), uppercase letters, digits.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[128:] = _SHAPE[list(string.ascii_lowercase.encode())] = ord("a")
_SHAPE[list(string.ascii_uppercase.encode())] = ord("A")
_SHAPE[list(string.digits.encode())] = ord("0")
_IS_ALPHANUMERIC = np.isin(_SHAPE, list(b"0Aa")).tobytes()


def extract_hashed_features(texts: Texts) -> SparseRows:
    """Return sparse hashed features, each the square root of its count normalized by word count.

    Features are normalized words (lowercased, without punctuation), their stems, and the shapes of
    the raw words. Stems let weights generalize to word forms unseen in training. A shape encodes
    the classes of the first byte and last two bytes, and whether the word repeats the previous one.
    """
    raw_words = Words.of(texts)
    text_idx = np.repeat(np.arange(len(texts)), raw_words.counts)
    shapes = (~run_start_mask(raw_words.hashes) & ~run_start_mask(text_idx)).astype(
        np.uint32
    )
    for positions in (
        raw_words.starts,
        np.maximum(raw_words.ends - 2, raw_words.starts),
        raw_words.ends - 1,
    ):
        shapes = shapes << 8 | _SHAPE.take(texts.codes.take(positions))

    is_alphanumeric = np.frombuffer(
        texts.data.translate(_IS_ALPHANUMERIC), bool, len(texts.codes)
    )
    terms = Words.of(texts.lower(), is_alphanumeric)
    term_text_idx = np.repeat(np.arange(len(texts)), terms.counts)
    has_stem = terms.ends - terms.starts >= _STEM_BYTES
    stems = terms.texts.read(terms.starts[has_stem], _STEM_BYTES)
    text_idx = np.concatenate([text_idx, term_text_idx, term_text_idx[has_stem]])
    columns = (
        np.concatenate([mix64(shapes), terms.hashes, mix64(stems)]) >> 64 - FEATURE_BITS
    )

    entries = np.sort(text_idx << FEATURE_BITS | columns.view(np.int64))
    run_starts, counts = find_runs(run_start_mask(entries))
    rows = entries[run_starts] >> FEATURE_BITS
    columns = entries[run_starts] & 2**FEATURE_BITS - 1
    values = np.sqrt(
        counts / (raw_words.counts + _LENGTH_PRIOR)[rows], dtype=np.float32
    )
    return SparseRows(len(texts), rows, columns, values)
