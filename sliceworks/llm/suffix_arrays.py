"""Suffix, LCP and longest-previous-factor arrays over a single task's byte buffer."""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """Suffix array of ``data``, built by prefix doubling. ``order`` sorts by at least the first ``depth`` bytes.

    Ranks from every doubling step are retained, since any common prefix length is a sum of the step widths
    (Manber and Myers, 1993).
    """

    def __init__(self, data: np.ndarray, depth: int):
        size = len(data)
        # Rank 0 is the end-of-data sentinel, which sorts before every byte.
        ranks = np.zeros(size + 4 * depth, np.int32)
        ranks[:size] = data
        ranks[:size] += 1
        self._ranks, width = [ranks], 1
        while True:
            keys = ranks[:size].astype(np.int64) << 32 | ranks[width : size + width]
            self.order = np.argsort(keys)
            ranks = np.zeros_like(ranks)
            ranks[self.order] = np.cumsum(
                np.diff(keys[self.order], prepend=-1) != 0, dtype=np.int32
            )
            self._ranks.append(ranks)
            width *= 2
            if width >= depth:
                break

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the common prefix length in bytes for each pair of suffixes, capped at the sorted depth."""
        *earlier_ranks, final_ranks = self._ranks
        lengths = np.full(len(left), 1 << len(earlier_ranks))
        mismatches = np.flatnonzero(final_ranks[left] != final_ranks[right])
        left = left[mismatches]
        right = right[mismatches]
        lcp = np.zeros(len(mismatches), np.int64)
        for level, ranks in reversed(list(enumerate(earlier_ranks))):
            lcp += (ranks[left + lcp] == ranks[right + lcp]) * (1 << level)
        lengths[mismatches] = lcp
        return lengths


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each suffix's longest prefix that also occurs at an earlier position, in suffix order.

    ``lcp`` holds the common prefix lengths of adjacent suffixes. The best match is with the previous or next
    smaller position in suffix order (Crochemore and Ilie, 2008). Lengths below ``min_length`` are returned as 0.
    """
    previous_lengths = _match_with_previous_smaller(positions, lcp, min_length)
    next_lengths = _match_with_previous_smaller(positions[::-1], lcp[::-1], min_length)[
        ::-1
    ]
    return np.maximum(previous_lengths, next_lengths)


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with the nearest preceding suffix that has a smaller position, by pointer jumping."""
    pointers = np.arange(-1, len(positions) - 1)
    lengths = np.concatenate([[0], lcp])[: len(positions)]
    active = np.flatnonzero(lengths >= min_length)
    while len(active := active[positions[pointers[active]] > positions[active]]):
        skipped = pointers[active]
        lengths[active] = np.minimum(lengths[active], lengths[skipped])
        pointers[active] = pointers[skipped]
        active = active[lengths[active] >= min_length]
    return np.where(lengths >= min_length, lengths, 0)
