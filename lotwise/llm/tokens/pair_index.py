"""Vectorized byte-pair encoding (BPE) merges, using an inverted index of pair positions."""

import heapq

import numpy as np
import pandas as pd

from lotwise.llm.support.arrays import expand, run_start_mask, find_runs

# Sentinel that terminates each word and fills the interior bytes of a merged token.
GAP = -1


class Merges:
    """BPE merge table with (left id, right id, merged id) rows in ascending rank order."""

    def __init__(self, table: np.ndarray):
        creation_rank = np.full(table.max(initial=0) + 1, -1)
        creation_rank[table[:, 2]] = ranks = np.arange(len(table))
        if (creation_rank[table[:, :2]] >= ranks[:, None]).any():
            raise ValueError("A merge must rank after those that make its two parts")
        self.table = table
        self.first_use = np.full(len(creation_rank), len(table))
        np.minimum.at(self.first_use, table[:, :2], ranks[:, None])
        self.n_bytes = [1] * len(creation_rank)
        for left, right, merged in table.tolist():
            self.n_bytes[merged] = self.n_bytes[left] + self.n_bytes[right]
        self._pairs = pd.Index(table[:, 0] << 32 | table[:, 1])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if it has no merge rule."""
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right)


class PairIndex:
    """Index of mergeable pairs to their positions in concatenated words, one symbol per byte.

    A merge only creates pairs of a later rank. Applying merges in ascending rank order, each at
    all of its positions at once, is therefore equivalent to tokenizing each word separately.

    A token's id is stored at its first and last byte. A pair's position is the start offset of its
    right token, so the two ids are adjacent at that position.
    """

    def __init__(self, symbols: np.ndarray, merges: Merges):
        self._symbols = symbols.astype(np.int32)
        self._merges = merges
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._file(np.arange(len(symbols)))

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the start offset and id of each resulting token."""
        symbols, merges = self._symbols, self._merges
        is_token_start = symbols != GAP
        while self._active:
            # Defer index updates until the first rank that consumes a newly merged token.
            changed_positions = []
            reindex_rank = len(merges.table)
            while self._active and self._active[0] < reindex_rank:
                rank = heapq.heappop(self._active)
                left, right, merged = merges.table[rank].tolist()
                positions = self._occurrences(rank, left, right)
                start = positions - merges.n_bytes[left]
                end = positions + merges.n_bytes[right]
                is_token_start[positions] = False
                symbols[positions - 1] = symbols[positions] = GAP
                symbols[start] = symbols[end - 1] = merged
                changed_positions += start, end
                reindex_rank = min(reindex_rank, merges.first_use[merged])
            self._file(np.concatenate(changed_positions))
        starts = np.flatnonzero(is_token_start)
        return starts, symbols.take(starts)

    def _occurrences(self, rank: int, left: int, right: int) -> np.ndarray:
        """Pop the pair's positions, skipping stale entries and every second overlapping match."""
        positions = np.concatenate(self._positions.pop(rank))
        positions = positions.compress(
            (self._symbols.take(positions - 1) == left)
            & (self._symbols.take(positions) == right)
        )
        if left != right:
            return positions
        positions = np.unique(positions)
        run_keys = positions - self._merges.n_bytes[left] * np.arange(len(positions))
        return positions[expand(find_runs(run_start_mask(run_keys))[1])[1] % 2 == 0]

    def _file(self, positions: np.ndarray) -> None:
        ranks = self._merges.ranks(
            self._symbols.take(positions - 1), self._symbols.take(positions)
        )
        entries = np.sort((ranks << 32 | positions).compress(ranks >= 0))
        entries = entries.compress(run_start_mask(entries))
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        starts = np.flatnonzero(run_start_mask(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:end])
