"""A memory-bounded radix trie that deduplicates byte strings, keeping one representative each."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Self

import numpy as np

# Approximate memory overhead of a key's nodes and representative, excluding the key bytes.
ENTRY_BYTES = 1000


@dataclass(slots=True)
class Representative:
    """The row with the smallest identifier for a key; ``copies`` counts the key's occurrences."""

    identifier: list[int]
    row: dict
    copies: int


@dataclass(slots=True)
class _Node:
    label: bytes
    children: dict[int, Self] = field(default_factory=dict)
    owner: Representative | None = None
    spilled: bool = False
    weight: int = 0


class PatriciaTrie:
    """A compressed trie that spills whole subtrees to the caller when it exceeds ``max_bytes``.

    If ``final`` is set, later keys that belong in a spilled subtree are spilled too. Every retained
    key is then fully deduplicated, and at least one key is always retained. Otherwise a spilled
    subtree may grow again, so that frequent keys continue to be merged.
    """

    def __init__(self, max_bytes: int, final: bool):
        self._root = _Node(b"")
        self._max_bytes = max_bytes
        self._final = final

    def insert(
        self, key: bytes, representative: Representative
    ) -> list[tuple[bytes, Representative]]:
        """Insert a key, or merge it with an existing duplicate. Return any spilled entries."""
        path, offset, added_bytes = [self._root], 0, 0
        while offset < len(key) and not path[-1].spilled:
            child = path[-1].children.get(key[offset])
            if child is None:
                child = path[-1].children[key[offset]] = _Node(key[offset:])
                added_bytes = len(child.label)
            elif not key.startswith(child.label, offset):
                _split_node(child, _common_prefix_length(child.label, key, offset))
            path.append(child)
            offset += len(child.label)

        terminal = path[-1]
        if terminal.spilled:
            return [(key, representative)]
        if terminal.owner:
            first, duplicate = sorted(
                (terminal.owner, representative), key=lambda rep: rep.identifier
            )
            terminal.owner = Representative(
                first.identifier, first.row, first.copies + duplicate.copies
            )
            return []
        terminal.owner = representative
        for node in path:
            node.weight += added_bytes + ENTRY_BYTES
        spilled_entries = []
        while self._root.weight > self._max_bytes and (
            subtree_entries := self._spill()
        ):
            spilled_entries += subtree_entries
        return spilled_entries

    def entries(self) -> Iterator[tuple[bytes, Representative]]:
        """Iterate over the stored keys and their representatives."""
        return _entries(self._root, b"")

    def _spill(self) -> list[tuple[bytes, Representative]]:
        """Evict the largest subtree of the shallowest node that has another entry to retain."""
        path = [self._root]
        while branches := [
            child for child in path[-1].children.values() if not child.spilled
        ]:
            largest = max(branches, key=lambda child: child.weight)
            if len(branches) == 1 and not path[-1].owner:
                path.append(largest)
                continue
            del path[-1].children[largest.label[0]]
            if self._final:
                path[-1].children[largest.label[0]] = _Node(
                    largest.label[:1], spilled=True
                )
            for node in path:
                node.weight -= largest.weight
            return list(_entries(largest, b"".join(node.label for node in path)))
        return []


def _common_prefix_length(label: bytes, key: bytes, offset: int) -> int:
    length = min(len(label), len(key) - offset)
    mismatches = np.frombuffer(label, np.uint8, length) != np.frombuffer(
        key, np.uint8, length, offset
    )
    return int(mismatches.argmax()) if mismatches.any() else length


def _split_node(node: _Node, length: int) -> None:
    """Split a node's label at ``length``, moving the suffix and its contents to a new child."""
    child = _Node(
        node.label[length:], node.children, node.owner, weight=node.weight - length
    )
    node.label, node.children, node.owner = (
        node.label[:length],
        {child.label[0]: child},
        None,
    )


def _entries(root: _Node, prefix: bytes) -> Iterator[tuple[bytes, Representative]]:
    stack = [(root, prefix)]
    while stack:
        node, parent_key = stack.pop()
        key = parent_key + node.label
        if node.owner:
            yield key, node.owner
        stack += [(child, key) for child in node.children.values()]
