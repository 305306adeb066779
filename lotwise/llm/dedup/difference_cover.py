"""Blockwise suffix sorting with a difference-cover sample (Kärkkäinen, 2007)."""

from collections.abc import Iterator

import numpy as np

from lotwise.llm.support.arrays import run_start_mask, find_runs, stable_argsort
from lotwise.llm.support.texts import Texts

# Every residue modulo the period is the difference of two members of the cover. So for any two
# positions there is a shift below the period that moves both of them into the cover.
PERIOD = 16
COVER = (0, 1, 2, 5, 8)

_IN_COVER = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
_SHIFT_IN_COVER = np.array(
    [_IN_COVER[residue : residue + PERIOD] for residue in range(PERIOD)]
)
_SHIFT = np.argmax(_SHIFT_IN_COVER[:, None] & _SHIFT_IN_COVER[None, :], axis=2)


def iter_sorted_buckets(
    texts: Texts, suffixes: np.ndarray, depth: int, bucket_size: int = 2**16
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array for the ascending positions in ``suffixes``, one bucket at a time.

    Suffixes are sorted by their first ``depth`` bytes and must be at least that long. Each bucket
    is paired with a mask of the suffixes that differ from their predecessor. Besides the text, only
    the cover sample's ranks and one bucket's sort keys are held in memory at a time.
    """
    sample = _CoverSample(texts, suffixes, depth)
    sampled_keys = np.sort(
        _read_uint64_keys(texts, suffixes[:: max(bucket_size // 64, 1)])
    )
    splitters = np.unique(sampled_keys[min(bucket_size, 64) :: min(bucket_size, 64)])
    bucket_ids = np.searchsorted(splitters, _read_uint64_keys(texts, suffixes)).astype(
        np.int32
    )
    for bucket_id in range(len(splitters) + 1):
        if len(members := suffixes[bucket_ids == bucket_id]):
            members, is_group_start = _sort_by_prefix(texts, members, PERIOD)
            sample.resolve_ties(members, is_group_start)
            yield members, is_group_start


class _CoverSample:
    """Ranks of the suffixes that start in the cover, used to break ties in constant time."""

    def __init__(self, texts: Texts, suffixes: np.ndarray, depth: int):
        self._texts, self._depth = texts, depth
        reachable = np.zeros(-(-len(texts.data) // PERIOD) * PERIOD, bool)
        reachable[suffixes] = True
        for step in 1 << np.arange(PERIOD.bit_length() - 1):
            reachable[step:] = reachable[step:] | reachable[:-step]
        sample = np.flatnonzero(reachable.reshape(-1, PERIOD) & _IN_COVER[:PERIOD])
        sample, is_group_start = _sort_by_prefix(texts, sample, depth - PERIOD)
        self._ranks = np.zeros(len(reachable), np.int32)
        self._ranks[sample] = np.cumsum(is_group_start)

    def resolve_ties(self, suffixes: np.ndarray, is_group_start: np.ndarray) -> None:
        """Run a vectorized in-place quicksort on groups tied on their first ``PERIOD`` bytes."""
        pending = np.flatnonzero(_is_tied(is_group_start))
        while len(pending):
            members = suffixes[pending]
            starts, sizes = find_runs(is_group_start[pending])
            signs = self._compare(
                members, np.repeat(members[starts + sizes // 2], sizes)
            )
            needs_sort = np.repeat(np.logical_or.reduceat(signs, starts), sizes)
            pending = pending[needs_sort]
            members = members[needs_sort]
            signs = signs[needs_sort]
            partition_ids = 3 * np.cumsum(is_group_start[pending]) + signs
            order = stable_argsort(partition_ids)
            suffixes[pending] = members[order]
            is_group_start[pending] = run_start_mask(partition_ids[order])
            pending = pending[(signs[order] != 0) & _is_tied(is_group_start[pending])]

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return -1, 0 or 1 per pair. Ranks omit part of the last period, so ties read it."""
        shift = _SHIFT[left & PERIOD - 1, right & PERIOD - 1]
        signs = np.sign(self._ranks[left + shift] - self._ranks[right + shift])
        for offset in range(self._depth - PERIOD, self._depth, 8):
            tied = np.flatnonzero((signs == 0) & (left != right))
            a, b = (
                _read_uint64_keys(self._texts, starts[tied] + offset)
                for starts in (left, right)
            )
            signs[tied] = (a > b).astype(np.int32) - (a < b)
        return signs


def _sort_by_prefix(
    texts: Texts, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort by ``depth`` bytes, eight at a time. Return positions and a group-start mask."""
    is_group_start = np.arange(len(starts)) == 0
    tied = np.arange(len(starts))
    for offset in range(0, depth, 8):
        keys = _read_uint64_keys(texts, starts[tied] + offset) >> 8 * max(
            offset + 8 - depth, 0
        )
        is_tie_start = is_group_start[tied]
        group_starts, sizes = find_runs(is_tie_start)
        key_changed = run_start_mask(keys) & ~is_tie_start
        to_sort = np.flatnonzero(
            np.repeat(np.logical_or.reduceat(key_changed, group_starts), sizes)
        )
        indices, keys = tied[to_sort], keys[to_sort]
        order = np.argsort(keys)
        if len(group_starts) > 1:
            order = order[stable_argsort(np.cumsum(is_tie_start[to_sort])[order])]
        starts[indices] = starts[indices[order]]
        is_group_start[indices] |= run_start_mask(keys[order])
        tied = tied[_is_tied(is_group_start[tied])]
    return starts, is_group_start


def _is_tied(is_group_start: np.ndarray) -> np.ndarray:
    is_singleton = is_group_start.copy()
    is_singleton[:-1] &= is_group_start[1:]
    return ~is_singleton


def _read_uint64_keys(texts: Texts, starts: np.ndarray) -> np.ndarray:
    """Read eight bytes at each position as a big-endian integer, preserving lexicographic order."""
    return texts.octets_at(starts).view(">u8").astype(np.uint64)
