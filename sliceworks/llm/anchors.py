"""Anchors (minimizers), used as partition keys to co-locate all copies of a byte string.

A window is a fixed-length substring at a given position. Its anchor is the minimum hash of its shorter
substrings, also known as its minimizer (Roberts et al., 2004). Equal windows have equal anchors regardless
of position, and adjacent windows usually share an anchor, so a text has far fewer anchors than bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Small enough for the intermediate arrays to fit in the CPU cache.
_WINDOWS_PER_CHUNK = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an ``anchor``. ``recurs`` flags runs that may hold duplicate windows."""

    first: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(
    data: np.ndarray, boundaries: np.ndarray, window_length: int, anchor_length: int
) -> AnchorRuns:
    """Group the windows of ``data`` into runs by anchor, also starting a run at each position in ``boundaries``."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    chunk_runs = [
        AnchorRuns(
            *(np.empty(0, dtype) for dtype in (np.int64, np.int64, np.uint64, bool))
        )
    ]
    for offset in range(0, len(data) - window_length + 1, _WINDOWS_PER_CHUNK):
        hashes = _sliding_reduce(
            _combine_hashes,
            data[offset : offset + _WINDOWS_PER_CHUNK + window_length - 1].astype(
                np.uint64
            ),
            anchor_length,
        )
        anchors = _sliding_reduce(np.minimum, hashes, window_length - anchor_length + 1)
        continues_run = (anchors[1:] == anchors[:-1]) & ~is_boundary[
            offset + 1 : offset + len(anchors)
        ]
        run_starts = np.concatenate([[0], np.flatnonzero(~continues_run) + 1])
        # If a window starts with its anchor and the next window has the same anchor, that anchor occurs twice.
        repeat_positions = np.flatnonzero(
            continues_run & (hashes[: len(continues_run)] == anchors[:-1])
        )
        has_repeat = np.zeros(len(run_starts), bool)
        has_repeat[np.searchsorted(run_starts, repeat_positions, "right") - 1] = True
        chunk_runs.append(
            AnchorRuns(
                offset + run_starts,
                np.diff(run_starts, append=len(anchors)),
                anchors[run_starts],
                has_repeat,
            )
        )
    return AnchorRuns(*map(np.concatenate, zip(*chunk_runs)))


def _sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    length: int,
) -> np.ndarray:
    """Reduce every sliding window of ``length`` values by repeatedly doubling the window width."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= _HASH_MULTIPLIER
    return mixed
