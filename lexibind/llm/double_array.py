"""A double-array trie, based on Aoe, "An Efficient Digital Search Algorithm by Using a Double-Array
Structure" (1989).

Each node is an array index. Its child for a given code is at ``base[node] + code``, and ``check`` stores each
slot's parent.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np

ROOT = 0
NO_PARENT = -1


@dataclass(frozen=True)
class DoubleArray:
    """A trie over sequences of small integers."""

    base: np.ndarray
    check: np.ndarray

    @classmethod
    def pack(cls, sequences: Sequence[Sequence[int]]) -> "DoubleArray":
        """Build the trie breadth-first. Sequences with a common prefix must be adjacent.

        A single child takes the first free slot. Siblings are placed by probing from a forward-only cursor, which
        keeps the total search time linear in the array length.
        """
        bases, parents = {}, {ROOT: NO_PARENT}
        first_free = cursor = 1
        queue = deque([(ROOT, 0, sequences)])
        while queue:
            node, depth, node_sequences = queue.popleft()
            remaining = (
                sequence for sequence in node_sequences if len(sequence) > depth
            )
            branches = {
                code: list(group)
                for code, group in groupby(remaining, lambda sequence: sequence[depth])
            }
            if not branches:
                continue
            while first_free in parents:
                first_free += 1
            min_code, start = min(branches), first_free
            if len(branches) > 1:
                cursor = max(cursor, first_free)
                while any(cursor - min_code + code in parents for code in branches):
                    cursor += 1
                start = cursor
            bases[node] = start - min_code
            for code, group in branches.items():
                parents[bases[node] + code] = node
                queue.append((bases[node] + code, depth + 1, group))
        base = np.zeros(max(parents) + 1, np.int64)
        check = np.full(max(parents) + 1, NO_PARENT)
        base[list(bases)], check[list(parents)] = list(bases.values()), list(
            parents.values()
        )
        return cls(base, check)

    def walk(
        self, codes: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse the trie for a batch of sequences, concatenated in ``codes`` with the given ``lengths``.

        For each depth from 1, yields the indices of the active sequences, their offsets in ``codes``, and their nodes.
        """
        active = np.arange(len(lengths))
        offsets = np.cumsum(lengths) - lengths - 1
        nodes = np.full(len(lengths), ROOT)
        for depth in range(lengths.max(initial=0)):
            has_next = lengths[active] > depth
            active = active[has_next]
            offsets = offsets[has_next] + 1
            parents = nodes[has_next]
            nodes = self.base[parents] + codes[offsets]
            if (
                nodes.min() < 0
                or nodes.max() >= len(self.check)
                or (self.check[nodes] != parents).any()
            ):
                raise KeyError("A sequence is not in the trie.")
            yield active, offsets, nodes
