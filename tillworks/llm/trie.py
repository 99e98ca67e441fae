"""A double-array trie over bytes (Aoe, 1989) with vectorized prefix search."""

from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np


class DoubleArrayTrie(NamedTuple):
    """Node n transitions on byte b to ``base[n] + b`` if ``check`` there is n. The root is 0."""

    base: np.ndarray
    check: np.ndarray
    value: (
        np.ndarray
    )  # value of the key that ends at each node, or -1 for non-terminal nodes

    @classmethod
    def of(cls, values: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build a trie, giving each node the lowest base at which all its child slots are free."""
        # Bit i of ``free_slots`` is set if slot i is free; a negative int makes the mask unbounded.
        free_slots = ~1
        nodes = []
        stack = [(0, -1, 0, sorted(values))]
        while stack:
            node, parent, depth, keys = stack.pop()
            value = values[keys.pop(0)] if keys and len(keys[0]) == depth else -1
            children = {
                byte: list(group) for byte, group in groupby(keys, itemgetter(depth))
            }
            valid_bases = -1
            for byte in children:
                valid_bases &= free_slots >> byte
            base = (valid_bases & -valid_bases).bit_length() - 1
            free_slots ^= sum(1 << byte for byte in children) << base
            nodes.append((node, base, parent, value))
            stack += [
                (base + byte, node, depth + 1, group)
                for byte, group in children.items()
            ]
        slots, *columns = np.array(nodes).T
        arrays = np.full((3, slots.max() + 256), -1, np.int32)
        arrays[:, slots] = columns
        return cls(*arrays)

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """For each key length, yield the matching start positions, the length and the keys' values.

        ``data`` must end in a sentinel byte that occurs in no key.
        """
        nodes, length = np.zeros(len(starts), np.int32), 0
        while len(starts):
            children = self.base[nodes] + data[starts + length]
            active = np.flatnonzero(self.check[children] == nodes)
            starts = starts[active]
            nodes = children[active]
            length = length + 1
            values = self.value[nodes]
            matches = np.flatnonzero(values >= 0)
            yield starts[matches], length, values[matches]
