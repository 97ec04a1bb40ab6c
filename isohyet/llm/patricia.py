"""A compressed radix trie over byte strings (Morrison, "PATRICIA", 1968) that tracks each string's smallest id."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Memory overhead per string, excluding its bytes: its own node and at most one branching node.
_NODE_BYTES = 512


class DedupEntry(NamedTuple):
    """A string, the smallest id seen with it (None if it had no id) and its occurrence count."""

    string: bytes
    owner: int | None
    copies: int


class _Node:
    """A trie node for the prefix ``sample[:depth]``. Edges have no labels, so no byte is stored twice."""

    __slots__ = ("sample", "depth", "children", "terminal")

    def __init__(self, sample: bytes, depth: int):
        self.sample, self.depth = sample, depth
        self.children: dict[int, _Node] = {}
        self.terminal: DedupEntry | None = None

    def towards(self, key: bytes) -> "_Node | None":
        return self.children.get(key[self.depth]) if self.depth < len(key) else None

    def terminals(self) -> list[DedupEntry]:
        nodes = [self]
        for node in nodes:
            nodes.extend(node.children.values())
        return [node.terminal for node in nodes if node.terminal]


class PatriciaTrie:
    """A trie that deduplicates strings by exact byte equality. ``size`` is the estimated memory usage in bytes."""

    def __init__(self) -> None:
        self._root, self.size = _Node(b"", 0), 0

    def insert(self, entry: DedupEntry) -> None:
        """Insert an entry, or merge it into the existing one by keeping the smallest id and summing the counts."""
        node = self._node_for(entry.string)
        if existing := node.terminal:
            owners = [
                owner for owner in (existing.owner, entry.owner) if owner is not None
            ]
            node.terminal = DedupEntry(
                existing.string,
                min(owners, default=None),
                existing.copies + entry.copies,
            )
        else:
            node.terminal = entry
            self.size += len(entry.string) + _NODE_BYTES

    def spill(self, keep: bytes | None = None) -> Iterator[list[DedupEntry]]:
        """Evict and yield entries one subtree at a time, retaining only the string ``keep``."""
        node, self._root, self.size = self._root, _Node(b"", 0), 0
        while node:
            next_node = node.towards(keep or b"")
            while node.children:
                _, subtree = node.children.popitem()
                if subtree is not next_node:
                    yield subtree.terminals()
            if node.terminal and node.terminal.string == keep:
                self.insert(node.terminal)
            elif node.terminal:
                yield [node.terminal]
            node = next_node

    def _node_for(self, key: bytes) -> _Node:
        """Find or create the node for ``key``, descending by branching bytes only and then comparing in full once."""
        path = [self._root]
        while next_node := path[-1].towards(key):
            path.append(next_node)
        prefix_length = _common_prefix_length(key, path[-1].sample)
        child = None
        while path[-1].depth > prefix_length:
            child = path.pop()
        node = path[-1]
        if node.depth < prefix_length:
            branch = node.children[key[node.depth]] = _Node(key, prefix_length)
            branch.children[child.sample[prefix_length]] = child
            node = branch
        if prefix_length < len(key):
            node = node.children.setdefault(key[prefix_length], _Node(key, len(key)))
        return node


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    if left.startswith(right) or right.startswith(left):
        return length
    return int(
        np.argmax(
            np.frombuffer(left, np.uint8, length)
            != np.frombuffer(right, np.uint8, length)
        )
    )
