"""In-memory LSH forest over a single task's vectors (Bawa, Condie and Ganesan, 2005).

Each tree is a sorted array of hashes, with one bit per random hyperplane. The longer the hash
prefix that a vector shares with a query, the smaller the angle between them is likely to be.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from offerscope.llm.batches import concat_ranges

HASH_BITS = 32


def augment_to_equal_norm(vectors: np.ndarray) -> np.ndarray:
    """Append a coordinate that gives all vectors the same norm.

    Ranking by angle to a query whose extra coordinate is 0 then matches ranking by inner product.
    """
    scaled = vectors / np.abs(vectors).max()
    squared_norms = np.einsum("ij,ij->i", scaled, scaled)
    return np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)])


def compute_hyperplane_margins(
    vectors: np.ndarray, num_trees: int, seed: Sequence[int]
) -> np.ndarray:
    """Compute the signed hyperplane margin for each vector, tree and bit.

    A missing last coordinate is treated as 0, so queries and augmented vectors use the same planes.
    """
    planes = np.random.default_rng(seed).standard_normal(
        (vectors.shape[1], num_trees * HASH_BITS)
    )
    # Only directions matter, so single precision is enough after rescaling.
    directions = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(
        np.float32
    )
    return (directions @ planes.astype(np.float32)).reshape(
        len(vectors), num_trees, HASH_BITS
    )


def packed(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis of ``HASH_BITS`` booleans into an integer, preserving sort order."""
    return np.packbits(bits, axis=-1).view(">u4")[..., 0].astype(np.int64)


def generate_multiprobe_hashes(
    margins: np.ndarray, prefix_bits: int, num_flips: int
) -> np.ndarray:
    """Expand each hash into all combinations of its ``num_flips`` lowest-margin prefix bits.

    A near neighbour is most likely to differ where the vector lies close to a hyperplane.
    """
    low_margin_bits = np.argsort(np.abs(margins[..., :prefix_bits]), axis=-1)[
        ..., :num_flips
    ]
    hashes = packed(margins > 0)[..., None]
    for bit in np.moveaxis(low_margin_bits, -1, 0):
        hashes = np.concatenate(
            [hashes, hashes ^ 1 << HASH_BITS - 1 - bit[..., None]], axis=-1
        )
    return hashes


class PrefixForest:
    """An LSH forest stored as one sorted array, with each hash prefixed by its tree index."""

    def __init__(
        self, vectors: np.ndarray, num_trees: int, seed: Sequence[int]
    ) -> None:
        self._trees, self._seed = num_trees, seed
        keys = self._keys(augment_to_equal_norm(vectors)).ravel()
        order = np.argsort(keys)
        self._sorted = keys[order]
        self._rows = order // num_trees
        self._size = len(vectors)

    def candidates(self, queries: np.ndarray, per_tree: int) -> Iterator[np.ndarray]:
        """Yield each query's candidates from the longest prefixes averaging ``per_tree`` rows.

        The search descends to the longest match in any tree. It then ascends all trees together,
        halving the stride each step, so dense regions use long prefixes and sparse ones use short.
        """
        keys = self._keys(queries)
        suffix_bits = self._unmatched_bits(keys).min(axis=1)
        for stride in 1 << np.arange(HASH_BITS.bit_length())[::-1]:
            _, counts = self._under_prefix(keys, suffix_bits + stride - 1)
            suffix_bits += stride * (counts.mean(axis=1) < per_tree)

        for starts, lengths in zip(*self._under_prefix(keys, suffix_bits)):
            is_candidate = np.zeros(self._size, bool)
            is_candidate[self._rows[concat_ranges(starts, lengths)]] = True
            yield np.flatnonzero(is_candidate)

    def _keys(self, vectors: np.ndarray) -> np.ndarray:
        hashes = packed(
            compute_hyperplane_margins(vectors, self._trees, self._seed) > 0
        )
        return np.arange(self._trees) << HASH_BITS | hashes

    def _under_prefix(
        self, keys: np.ndarray, suffix_bits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each key's matching range, ignoring its ``suffix_bits``."""
        suffix_mask = (1 << np.minimum(suffix_bits, HASH_BITS)[:, None]) - 1
        starts = np.searchsorted(self._sorted, keys & ~suffix_mask)
        return (
            starts,
            np.searchsorted(self._sorted, keys | suffix_mask, side="right") - starts,
        )

    def _unmatched_bits(self, keys: np.ndarray) -> np.ndarray:
        """Count the bits after the longest prefix match in each tree, using both adjacent keys."""
        positions = np.searchsorted(self._sorted, keys)
        adjacent_keys = self._sorted[
            np.clip([positions - 1, positions], 0, len(self._sorted) - 1)
        ]
        return np.frexp((adjacent_keys ^ keys).min(axis=0))[1].astype(np.int64)
