"""An append-only Merkle tree that builds inclusion proofs incrementally.

Only pending subtrees are kept: on each level, those whose sibling group is incomplete. Each holds
the partial proofs of the nodes below it. When the last sibling of a group is added, each of those
proofs is extended by one step, and the group is merged into a pending subtree on the next level.
"""

from hashlib import sha256
from typing import NamedTuple

# One entry per level, bottom-up: the concatenated hex digests of the left and right siblings.
MerkleProof = list[tuple[str, str]]


class _Subtree(NamedTuple):
    digest: str
    witnesses: list[MerkleProof]


class MerkleAccumulator:
    """A Merkle tree where each parent is the SHA-256 of up to ``fan_out`` child hex digests."""

    def __init__(self, fan_out: int):
        self._fan_out = fan_out
        self._open: list[list[_Subtree]] = [[]]

    def append(self, digest: str) -> MerkleProof:
        """Add a leaf or block root and return its proof, which grows in place until ``close``."""
        proof = []
        self._push(0, _Subtree(digest, [proof]))
        return proof

    def close(self, min_height: int = 0) -> str:
        """Merge the remaining siblings on every level, even partial groups, and return the root.

        A tree shorter than ``min_height`` is padded by repeatedly hashing its root as an only child.
        """
        level = 0
        while (
            level < max(min_height, len(self._open) - 1) or len(self._open[level]) > 1
        ):
            if self._open[level]:
                self._complete(level)
            level += 1
        return self._open[level][0].digest

    def _push(self, level: int, subtree: _Subtree) -> None:
        if level == len(self._open):
            self._open.append([])
        self._open[level].append(subtree)
        if len(self._open[level]) == self._fan_out:
            self._complete(level)

    def _complete(self, level: int) -> None:
        siblings, self._open[level] = self._open[level], []
        digests = [subtree.digest for subtree in siblings]
        proofs = []
        for i, subtree in enumerate(siblings):
            proof_step = "".join(digests[:i]), "".join(digests[i + 1 :])
            for proof in subtree.witnesses:
                proof.append(proof_step)
            proofs += subtree.witnesses
        self._push(
            level + 1, _Subtree(sha256("".join(digests).encode()).hexdigest(), proofs)
        )
