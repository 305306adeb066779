"""Cache the token ids of short chunks so that each worker runs BPE only once per frequent word."""

import numpy as np

from lotwise.llm.support.arrays import gather_ranges
from lotwise.llm.support.texts import GOLDEN_RATIO_64, Texts

CACHE_MISS = -1

_SLOT_BITS = 20
_KEY_WORDS = 3
_MAX_CHUNK_BYTES = 8 * _KEY_WORDS - 1
_MAX_IDS = 2**23


class ChunkCache:
    """A direct-mapped cache keyed by chunk bytes and length, so there are no false hits.

    An *entry* locates a chunk's cached ids: their offset in the high 32 bits, count in the low 32.
    """

    def __init__(self):
        self._rows = np.zeros((2**_SLOT_BITS, _KEY_WORDS + 1), np.int64)
        self._ids = np.zeros(0, np.int32)

    def make_room(self) -> None:
        """Clear the cache if it exceeds its size limit, invalidating all existing entries."""
        if len(self._ids) > _MAX_IDS:
            self._rows.fill(0)
            self._ids = np.zeros(0, np.int32)

    def find(self, chunks: Texts) -> np.ndarray:
        """Return the cache entry for each chunk, or ``CACHE_MISS``."""
        slots, keys = _compute_slots_and_keys(chunks)
        *stored_keys, entries = self._rows.take(slots, axis=0).T
        hits = np.logical_and.reduce(
            [key == stored_key for key, stored_key in zip(keys, stored_keys)]
        )
        return np.where(hits, entries, CACHE_MISS)

    def add(self, chunks: Texts, offsets: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Store the chunks' ids and return their entries. Only short chunks are indexed for lookup."""
        entries = (offsets[:-1] + len(self._ids)) << 32 | np.diff(offsets)
        self._ids = np.append(self._ids, ids)
        slots, keys = _compute_slots_and_keys(chunks)
        is_cacheable = np.diff(chunks.offsets) <= _MAX_CHUNK_BYTES
        self._rows[slots[is_cacheable]] = np.column_stack([*keys, entries])[
            is_cacheable
        ]
        return entries

    def spell(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and token ids for the given cache entries."""
        return gather_ranges(self._ids, entries >> 32, entries & 0xFFFFFFFF)


def _compute_slots_and_keys(chunks: Texts) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each chunk's slot and its key as 64-bit words. The key's last byte is the length."""
    starts = chunks.offsets[:-1]
    lengths = np.diff(chunks.offsets)
    keys = [chunks.read(starts, lengths)]
    for offset in range(8, _MAX_CHUNK_BYTES, 8):
        long_chunks = np.flatnonzero(lengths > offset)
        keys.append(np.zeros(len(starts), np.uint64))
        keys[-1][long_chunks] = chunks.read(
            starts.take(long_chunks) + offset, lengths.take(long_chunks) - offset
        )
    keys[-1] |= np.where(lengths > _MAX_CHUNK_BYTES, 255, lengths).view(np.uint64) << 56
    hashes = np.zeros(len(starts), np.uint64)
    for key in keys:
        hashes += key
        hashes *= GOLDEN_RATIO_64
    return (hashes >> 64 - _SLOT_BITS).view(np.int64), [
        key.view(np.int64) for key in keys
    ]
