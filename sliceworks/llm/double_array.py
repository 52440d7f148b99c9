"""A byte-level double-array trie (Aoe, 1989) with vectorized search from many start positions."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np

_FREE_SLOT = -1
_ALPHABET_SIZE = 256


class DoubleArrayTrie:
    """A trie where ``state`` transitions on ``byte`` to ``child = base[state] + byte`` if ``check[child] == state``."""

    def __init__(self, values_by_key: Mapping[bytes, int]):
        size = sum(map(len, values_by_key)) + _ALPHABET_SIZE * (len(values_by_key) + 2)
        is_occupied = bytearray(size)
        bases, checks, terminal_values = {}, {}, {}
        queue = deque([(0, 0, sorted(key for key in values_by_key if key))])
        search_start_by_fanout = {}
        while queue:
            state, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                terminal_values[state] = values_by_key[keys.pop(0)]
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, key=lambda key: key[depth])
            }
            if not children:
                continue
            # Skip slots already rejected for a node with the same number of children.
            min_byte = min(children)
            slot = is_occupied.find(
                0, search_start_by_fanout.get(len(children), _ALPHABET_SIZE)
            )
            while any(is_occupied[slot - min_byte + byte] for byte in children):
                slot = is_occupied.find(0, slot + 1)
            search_start_by_fanout[len(children)], bases[state] = slot, slot - min_byte
            for byte, child_keys in children.items():
                child = bases[state] + byte
                is_occupied[child], checks[child] = 1, state
                queue.append((child, depth + 1, child_keys))
        size = max(checks, default=0) + _ALPHABET_SIZE
        self._base = _as_array(bases, size, 0)
        self._check = _as_array(checks, size, _FREE_SLOT)
        self._value = _as_array(terminal_values, size, _FREE_SLOT)

    def occurrences(
        self, data: np.ndarray, end_offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, starts, values)`` for the keys found in ``data``, by increasing length from 1.

        A match that starts at position ``i`` cannot extend past ``end_offsets[i]``.
        """
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            children = self._base.take(states) + data.take(starts + length)
            valid_idx = np.flatnonzero(self._check.take(children) == states)
            starts = starts.take(valid_idx)
            states = children.take(valid_idx)
            length = length + 1
            values = self._value.take(states)
            match_idx = np.flatnonzero(values != _FREE_SLOT)
            yield length, starts.take(match_idx), values.take(match_idx)
            in_bounds_idx = np.flatnonzero(starts + length < end_offsets.take(starts))
            starts = starts.take(in_bounds_idx)
            states = states.take(in_bounds_idx)


def _as_array(entries: Mapping[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
