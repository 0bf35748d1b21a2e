"""A Merkle subtree stored as a flat array of digests in van Emde Boas order.

The tree is split at half its height. The top half is stored first, followed by each subtree below
it, all laid out recursively. A path and its siblings therefore occupy few contiguous ranges of the
array, regardless of cache line or page size, and nodes need no pointers.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np

DIGEST_BYTES = 32


def node_address(arity: int, levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Map node indices at ``depth`` to array addresses in a full tree with ``levels`` levels."""
    if levels == 1:
        return np.zeros_like(index)
    top_levels = levels // 2
    if depth < top_levels:
        return node_address(arity, top_levels, depth, index)
    subtree, local_idx = np.divmod(index, arity ** (depth - top_levels))
    start = node_count(arity, top_levels) + subtree * node_count(
        arity, levels - top_levels
    )
    return start + node_address(
        arity, levels - top_levels, depth - top_levels, local_idx
    )


def node_count(arity: int, levels: int) -> int:
    """Return the number of nodes in a full tree with ``levels`` levels."""
    return (arity**levels - 1) // (arity - 1)


def tree_height(arity: int, width: int) -> int:
    """Return the number of hashing rounds needed to reduce ``width`` nodes to a single root."""
    return 0 if width <= 1 else 1 + tree_height(arity, -(-width // arity))


@dataclass(frozen=True)
class Block:
    """A tree of a given ``height`` over ``width`` digests. ``nodes`` has one byte row per address.

    A parent is the SHA-256 of its children's lowercase hex digests. The last sibling group of a
    level may be incomplete, and is hashed even if it has a single node. Unused addresses are zero.
    """

    arity: int
    height: int
    width: int
    nodes: np.ndarray

    @staticmethod
    def over(leaves: np.ndarray, arity: int, height: int) -> Block:
        """Build the tree in place, reading and writing every level at its final addresses."""
        nodes = np.zeros((node_count(arity, height + 1), DIGEST_BYTES), np.uint8)
        block = Block(arity, height, len(leaves), nodes)
        nodes[block._level(height)] = leaves
        stride = 2 * DIGEST_BYTES * arity
        for depth in reversed(range(height)):
            encoded = nodes[block._level(depth + 1)].tobytes().hex().encode()
            parents = b"".join(
                sha256(encoded[i : i + stride]).digest()
                for i in range(0, len(encoded), stride)
            )
            nodes[block._level(depth)] = as_digests(parents)
        return block

    @property
    def root(self) -> bytes:
        return self.nodes[0].tobytes()

    def siblings(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sibling digests and counts along the paths from the given leaves to the root.

        Digests are ordered by path, then bottom-up, then left to right. The counts have shape
        (path, level, 2), giving the number of siblings to the left and right of the path.
        """
        shape = (len(offsets), self.height, self.arity)
        addresses = np.zeros(shape, np.int64)
        sides = np.zeros(shape, np.int64)
        for level in range(self.height):
            depth = self.height - level
            path_idx = offsets[:, None] // self.arity**level
            sibling_idx = path_idx - path_idx % self.arity + np.arange(self.arity)
            addresses[:, level] = node_address(
                self.arity, self.height + 1, depth, sibling_idx
            )
            sides[:, level] = np.sign(sibling_idx - path_idx) * (
                sibling_idx < self._width_at(depth)
            )
        counts = np.stack([(sides < 0).sum(axis=2), (sides > 0).sum(axis=2)], axis=2)
        return self.nodes[addresses[sides != 0]], counts

    def _width_at(self, depth: int) -> int:
        return -(-self.width // self.arity ** (self.height - depth))

    def _level(self, depth: int) -> np.ndarray:
        return node_address(
            self.arity, self.height + 1, depth, np.arange(self._width_at(depth))
        )


def as_digests(buffer: bytes | np.ndarray) -> np.ndarray:
    """View a byte buffer as a 2D array with one row per digest."""
    return np.frombuffer(buffer, np.uint8).reshape(-1, DIGEST_BYTES)
