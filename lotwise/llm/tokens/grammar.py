"""Re-Pair grammar compression of a sequence of token ids (Larsson and Moffat, 2000)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from lotwise.llm.support.arrays import (
    expand,
    gather,
    sizes_to_offsets,
    run_start_mask,
    find_runs,
    stable_argsort,
)
from lotwise.llm.support.texts import GOLDEN_RATIO_64

# A rule takes three integers to store, and each use saves one.
MIN_USES = 4


@dataclass(frozen=True)
class Grammar:
    """A sequence compressed into ``symbols``. Those below ``first_rule`` are terminals (token ids).

    Nonterminal ``first_rule + i`` expands to the pair ``rules[i]`` and covers ``lengths[i]`` ids.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "Grammar":
        """Build a grammar by replacing frequent pairs with new symbols until none remain.

        Each pass replaces all pairs that are more frequent than both of the pairs they overlap.
        """
        first_rule = n_symbols = int(ids.max(initial=0)) + 1
        rules = [np.empty((0, 2), np.int64)]
        lengths = np.ones(n_symbols + len(ids) // MIN_USES, np.int32)
        sequence = _Sequence(ids)
        while len(pairs := sequence.replace_frequent_pairs(n_symbols)):
            rules.append(pairs)
            lengths[n_symbols : n_symbols + len(pairs)] = (
                lengths[pairs[:, 0]] + lengths[pairs[:, 1]]
            )
            n_symbols += len(pairs)
        return cls(
            first_rule,
            np.concatenate(rules),
            lengths[first_rule:n_symbols],
            sequence.symbols(),
        )

    def expand(self, start: int, end: int) -> np.ndarray:
        """Decompress the ids in ``[start, end)``. Symbols outside that range are not expanded."""
        first, last = np.searchsorted(self._starts, [start + 1, end])
        symbols = self.symbols[first - 1 : last]
        offset = start - self._starts[first - 1]
        is_used = np.zeros(len(self._all_lengths), bool)
        is_used[symbols] = True
        return gather(*self._spell(is_used), symbols)[1][offset : offset + end - start]

    def _spell(self, is_used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand each symbol marked in ``is_used`` once, breadth-first. Return offsets and ids."""
        offsets = sizes_to_offsets(self._all_lengths * is_used)
        symbols = np.flatnonzero(is_used)
        ids = np.empty(offsets[-1], "<u4")
        positions = offsets[symbols]
        while len(symbols):
            is_terminal = symbols < self.first_rule
            ids[positions[is_terminal]] = symbols[is_terminal]
            left, right = self.rules[symbols[~is_terminal] - self.first_rule].T
            symbols = np.concatenate([left, right])
            positions = positions[~is_terminal]
            positions = np.concatenate([positions, positions + self._all_lengths[left]])
        return offsets, ids

    @cached_property
    def _all_lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(self.first_rule, np.int32), self.lengths.astype(np.int32)]
        )

    @cached_property
    def _starts(self) -> np.ndarray:
        return sizes_to_offsets(self._all_lengths[self.symbols])


class _Sequence:
    """Compression state: symbols stored at their first id's position, and ordered candidate pairs.

    A pair with a new symbol is never more frequent than the previous pair at that boundary. An
    infrequent pair thus stays infrequent when either side is replaced, and is never recounted.
    """

    def __init__(self, ids: np.ndarray):
        self._symbols = ids.astype(np.int32)
        self._left_at = np.arange(len(ids) - 1)
        self._right_at = np.arange(1, len(ids))
        self._left, self._right = self._symbols[:-1], self._symbols[1:]

    def symbols(self) -> np.ndarray:
        return self._symbols.compress(self._symbols >= 0)

    def replace_frequent_pairs(self, n_symbols: int) -> np.ndarray:
        """Run one pass and return the replaced pairs, whose new symbols start at ``n_symbols``."""
        symbols = self._symbols
        left_positions = self._left_at
        right_positions = self._right_at
        overlaps_next = right_positions[:-1] == left_positions[1:]
        ranked_pairs, ranks, skipped = _rank_pairs(
            self._left, self._right, overlaps_next, n_symbols
        )

        is_candidate = ranks >= 0
        ranks[skipped] = -1
        is_local_max = ranks >= 0
        outranks_next = ranks[:-1] > ranks[1:]
        is_local_max[:-1] &= outranks_next | ~overlaps_next
        is_local_max[1:] &= ~(outranks_next & overlaps_next)
        selected = is_local_max.nonzero()[0]
        selected_ranks = ranks.take(selected)
        meets_min_uses = (
            np.bincount(selected_ranks, minlength=len(ranked_pairs)) >= MIN_USES
        )
        selected = selected[replace_mask := meets_min_uses.take(selected_ranks)]

        positions = left_positions.take(selected)
        symbols[positions] = (
            meets_min_uses.cumsum(dtype=np.int32) + (n_symbols - 1)
        ).take(selected_ranks[replace_mask])
        symbols[right_positions.take(selected)] = -1
        is_candidate[selected] = False
        overlapping = np.append(overlaps_next, False).take(selected).nonzero()[0]
        left_positions[1:][selected.take(overlapping)] = positions.take(overlapping)
        remaining = is_candidate.nonzero()[0]
        self._left_at, self._right_at = left_positions.take(
            remaining
        ), right_positions.take(remaining)
        self._left, self._right = symbols.take(self._left_at), symbols.take(
            self._right_at
        )
        return np.column_stack(
            np.divmod(ranked_pairs[meets_min_uses].astype(np.int64), n_symbols)
        )


def _rank_pairs(
    left: np.ndarray, right: np.ndarray, overlaps_next: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the frequent pairs, each encoded as one integer, in ascending order of frequency.

    Also return each occurrence's rank (-1 if infrequent) and the indices of uncounted occurrences.
    """
    pair_dtype = np.uint32 if n_symbols <= 2**16 else np.uint64
    pairs = left.view(np.uint32) * pair_dtype(n_symbols) + right.view(np.uint32)

    # In a run of one symbol only every other pair can be replaced, so only those are counted.
    counted = pairs
    skipped = ((pairs[1:] == pairs[:-1]) & overlaps_next).nonzero()[0] + 1
    if len(skipped):
        _, index_in_run = expand(
            find_runs(run_start_mask(skipped - np.arange(len(skipped))))[1]
        )
        counted = np.delete(pairs, skipped := skipped[index_in_run % 2 == 0])

    sorted_pairs = np.sort(counted)
    meets_min_uses = np.concatenate(
        [[False], sorted_pairs[MIN_USES - 1 :] == sorted_pairs[: 1 - MIN_USES], [False]]
    )
    run_starts, run_ends = (
        (meets_min_uses[1:] != meets_min_uses[:-1]).nonzero()[0].reshape(-1, 2).T
    )
    frequent_pairs = sorted_pairs.take(run_starts)
    # Break ties by hash so that a long repeat shrinks by a constant factor in each pass.
    tie_break = (frequent_pairs * GOLDEN_RATIO_64 >> 44).view(np.int64)
    ranked_pairs = frequent_pairs[
        stable_argsort((run_ends - run_starts) << 20 | tie_break)
    ]
    return ranked_pairs, pd.Index(ranked_pairs).get_indexer(pairs), skipped
