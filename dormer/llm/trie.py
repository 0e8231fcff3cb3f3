"""Double-array trie (Aoe, 1989) with vectorised prefix search from many start positions."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np

from dormer.llm.buffers import Strings

_ALPHABET_SIZE = 256


class DoubleArrayTrie:
    """Maps byte-string keys to integer values.

    The transition from `node` to `base[node] + byte` is valid if `check` at that slot is `node`.
    """

    def __init__(self, mapping: Mapping[bytes, int]) -> None:
        # Reserve the first slots so that leaf nodes can use base 0.
        occupied = bytearray(b"\1" * _ALPHABET_SIZE)
        slots = []
        stack = [(0, -1, 0, sorted(mapping))]
        while stack:
            node, parent, depth, keys = stack.pop()
            value = mapping[keys.pop(0)] if keys and len(keys[0]) == depth else -1
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, itemgetter(depth))
            }
            base = _allocate_slots(occupied, list(children)) if children else 0
            slots.append((node, base, parent, value))
            stack += [
                (base + byte, node, depth + 1, child_keys)
                for byte, child_keys in children.items()
            ]

        nodes, *columns = np.transpose(slots)
        table = np.full((3, len(occupied) + _ALPHABET_SIZE), -1, np.int32)
        table[:, nodes] = columns
        self.base, self.check, self.number = table

    def matches(self, strings: Strings, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Find all keys that begin at any of `starts` without crossing a string boundary.

        Yields one array per key length, shortest first, with three rows: starts, ends and values.
        """
        is_boundary = np.zeros(len(strings.data) + 1, bool)
        is_boundary[strings.offsets] = True
        position = starts.astype(np.int32)
        node = np.zeros(len(starts), np.int32)
        length = 0
        while len(position):
            child = self.base[node] + strings.data[position]
            has_transition = self.check[child] == node
            position, length = position + 1, length + 1
            is_match = has_transition & (self.number[child] >= 0)
            yield np.stack(
                [
                    position[is_match] - length,
                    position[is_match],
                    self.number[child[is_match]],
                ]
            )
            is_active = has_transition & ~is_boundary[position]
            position = position[is_active]
            node = child[is_active]


def _allocate_slots(occupied: bytearray, labels: Sequence[int]) -> int:
    """Reserve slots for `labels` (sorted ascending) at the first base that fits and return it."""
    slot = 0
    while True:
        slot = (
            free_slot
            if (free_slot := occupied.find(0, slot + 1)) >= 0
            else len(occupied)
        )
        occupied.extend(bytes(max(0, slot + _ALPHABET_SIZE - len(occupied))))
        base = slot - labels[0]
        if not any(occupied[base + label] for label in labels):
            for label in labels:
                occupied[base + label] = 1
            return base
