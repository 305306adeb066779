"""Prefix-filter signatures based on the partitioned k-wise scheme of Wang et al. (2016).

Tokens are sorted by ascending frequency and partitioned into groups, each with an arity k. If two
sets share fewer than k tokens of a group, all but at most k - 1 of one set's tokens in that group
are mismatches. The prefix is extended until the mismatches exceed what the threshold allows, so
similar sets must share a k-token combination from some group within their prefixes. Rare tokens
are selective enough to use arity 1. Frequent tokens only generate candidates in pairs or triples.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from lotwise.llm.support.arrays import expand, run_start_mask, find_runs
from lotwise.llm.support.texts import GOLDEN_RATIO_64, mix64


@dataclass(frozen=True)
class CombinationPrefixes:
    """Prefix filter. A token's arity is 1 plus the number of ``class_limits`` its count exceeds."""

    threshold: Fraction
    class_limits: tuple[int, ...]

    def can_link(self, n_shared: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Return whether each set has enough shared tokens to reach the similarity threshold."""
        meets_threshold = (
            n_shared * self.threshold.denominator >= size * self.threshold.numerator
        )
        return meets_threshold & (size > 0)

    def signatures(
        self, tokens: np.ndarray, counts: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's signatures and a mask of those that are indexed.

        ``size`` is the full set size. ``tokens`` holds only tokens shared with other documents,
        sorted by ``counts`` and then by value. For two similar sets, an indexed signature of the
        smaller also occurs in the larger. The smaller set allows fewer mismatches, so the index
        prefix is shorter than the probe prefix.
        """
        min_overlap = math.ceil(self.threshold * size)
        probe_len = len(tokens) - min_overlap + 1
        index_len = (
            len(tokens)
            - math.ceil(2 * self.threshold * size / (1 + self.threshold))
            + 1
        )
        arity = 1 + np.searchsorted(self.class_limits, counts)
        n_single = min(int(np.searchsorted(arity, 2)), probe_len)
        parts = [(tokens[:n_single], np.arange(n_single) < index_len)]
        if n_single < probe_len:
            # Two sets are matched at the size level of the smaller one.
            for level in range(min_overlap.bit_length(), size.bit_length() + 1):
                keys, mismatches = self._combinations(
                    tokens[n_single:], arity[n_single:], level, probe_len - n_single
                )
                parts.append(
                    (
                        keys,
                        (n_single + mismatches <= index_len)
                        & (level == size.bit_length()),
                    )
                )
        return tuple(np.concatenate(values) for values in zip(*parts))

    def _combinations(
        self,
        tokens: np.ndarray,
        arity: np.ndarray,
        level: int,
        required_mismatches: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each prefix combination's hash and the mismatch lower bound at its last token.

        Larger sets use more groups, which keeps the number of combinations linear. The group count
        is capped so that the k - 1 uncounted tokens per group never cover an entire set.
        """
        uncounted_per_group = sum(range(len(self.class_limits) + 1))
        n_groups = (
            math.ceil(self.threshold * 2 ** (level - 1)) - 1
        ) // uncounted_per_group
        if not n_groups:
            return tokens[:required_mismatches], np.arange(1, required_mismatches + 1)

        group_ids = arity * n_groups + (tokens % np.uint64(n_groups)).astype(np.int64)
        order = np.argsort(group_ids, kind="stable")
        _, rank_in_group = expand(find_runs(run_start_mask(group_ids[order]))[1])
        adds_mismatch = np.empty(len(tokens), bool)
        adds_mismatch[order] = rank_in_group >= arity[order] - 1
        tokens = tokens[order]
        arity = arity[order]
        mismatches = np.cumsum(adds_mismatch)[order]

        # Build each combination from its last token, adding one earlier token of the group per step.
        indices = np.flatnonzero(
            adds_mismatch[order] & (mismatches <= required_mismatches)
        )
        keys = mix64(tokens[indices] + np.uint64(level))
        mismatches = mismatches[indices]
        remaining = arity[indices] - 1
        completed = []
        while len(indices):
            parent, offset = expand(rank_in_group[indices] * (remaining > 0))
            indices = indices[parent] - offset - 1
            keys = mix64(keys[parent] * GOLDEN_RATIO_64 + tokens[indices])
            mismatches = mismatches[parent]
            remaining = remaining[parent] - 1
            completed.append((keys[remaining == 0], mismatches[remaining == 0]))
        return tuple(np.concatenate(values) for values in zip(*completed))
