"""A double-array trie of byte strings (Aoe, 1989) with lookups vectorized over start positions."""

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_ROOT = 0
_NONE = -1


@dataclass(frozen=True)
class DoubleArray:
    """A trie in which node s transitions to ``t = base[s] + byte`` if ``check[t] == s``.

    ``value[t]`` is the id of the key that ends at node t, or -1 if there is none.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, key_to_id: Mapping[bytes, int]) -> "DoubleArray":
        """Build a trie from a mapping of non-empty keys to non-negative ids."""
        base, check, value = {}, {}, {}
        occupied = bytearray([1]) + bytearray(512)
        search_from = 1
        queue = deque([(_ROOT, 0, sorted(key_to_id))])
        while queue:
            node, depth, subtree_keys = queue.popleft()
            if subtree_keys and len(subtree_keys[0]) == depth:
                value[node] = key_to_id[subtree_keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(subtree_keys, lambda key: key[depth])
            }
            if not children:
                continue

            min_byte, collisions = min(children), 0
            slot = occupied.index(0, max(min_byte, search_from))
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot, collisions = occupied.index(0, slot + 1), collisions + 1
            # A region with many collisions is nearly full, so skip it in later searches.
            search_from = slot if collisions > 64 else search_from
            base[node] = slot - min_byte
            for byte, group in children.items():
                occupied[base[node] + byte], check[base[node] + byte] = 1, node
                queue.append((base[node] + byte, depth + 1, group))
            occupied.extend(bytes(max(0, slot + 768 - len(occupied))))

        def to_dense_array(entries: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        return cls(
            to_dense_array(base, 0),
            to_dense_array(check, _NONE),
            to_dense_array(value, _NONE),
        )

    def matches(
        self, content: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (start offsets, key ids) of the matches in ``content`` for each key length from 1 up.

        A match starting at position p is limited to ``max_lengths[p]`` bytes.
        """
        starts = np.flatnonzero(max_lengths > 0)
        nodes = np.full(len(starts), _ROOT, np.int32)
        length = 0
        while len(starts):
            next_nodes = self.base.take(nodes) + content[length:].take(starts)
            has_transition = self.check.take(next_nodes) == nodes
            length = length + 1
            key_ids = self.value.take(next_nodes)
            matched = np.flatnonzero(has_transition & (key_ids != _NONE))
            yield starts[matched], key_ids[matched]
            active = np.flatnonzero(has_transition & (max_lengths[starts] > length))
            starts, nodes = starts[active], next_nodes[active]
