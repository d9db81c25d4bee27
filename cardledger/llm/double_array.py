"""A double-array trie of byte strings, based on Aoe, "An Efficient Digital Search Algorithm by
Using a Double-Array Structure" (1989).

The child of node ``s`` for byte ``b`` is ``t = base[s] + b`` if ``check[t] == s``. Each transition
therefore takes two array lookups, which can be vectorized over all positions in a text.
"""

import itertools
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

# For nodes with multiple children, search for free slots only this far from the end of the arrays.
_SEARCH_SPAN = 512


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where ``value`` holds the ID of the key ending at each node, or -1 if none does."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, key_to_id: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build a trie from a mapping of byte strings to integer IDs."""
        occupied = bytearray(b"\1" + bytes(512))
        first_free = 1
        base, check, value = {}, {}, {}
        queue = deque([(0, 0, sorted(key_to_id))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node], keys = key_to_id[keys[0]], keys[1:]
            children = {
                b: list(group)
                for b, group in itertools.groupby(keys, lambda k: k[depth])
            }
            if not children:
                continue
            min_byte, first_free = min(children), occupied.find(0, first_free)
            search_start = (
                len(occupied) - 512 - _SEARCH_SPAN if len(children) > 1 else 0
            )
            slot = occupied.find(0, max(min_byte, first_free, search_start))
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.find(0, slot + 1)
            base[node] = slot - min_byte
            for byte, group in children.items():
                child = base[node] + byte
                occupied[child], check[child] = 1, node
                queue.append((child, depth + 1, group))
            # Keep 512 free slots at the end so that any node fits and transitions stay in bounds.
            occupied.extend(bytes(max(0, child + 513 - len(occupied))))

        def to_array(entries: Mapping[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        return cls(to_array(base, 0), to_array(check, -1), to_array(value, -1))

    def matches(
        self, data: np.ndarray, starts: np.ndarray, is_end: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield ``(starts, length, key_ids)`` for the keys matching at ``starts``, shortest first.

        Matches never cross a position flagged in ``is_end``, which must flag the end of ``data``.
        """
        nodes, length = np.zeros(len(starts), np.int32), 0
        while len(starts):
            children = self.base[nodes] + data[starts + length]
            has_child = self.check[children] == nodes
            starts = starts[has_child]
            nodes = children[has_child]
            length = length + 1
            key_ids = self.value[nodes]
            is_key = key_ids >= 0
            yield starts[is_key], length, key_ids[is_key]
            has_more = ~is_end[starts + length]
            starts, nodes = starts[has_more], nodes[has_more]
