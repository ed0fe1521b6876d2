"""Min-max hashing of word shingles (Ji, Li, Yan, Tian and Zhang, 2013).

Under a random permutation, two sets share their minimum with a probability equal to their Jaccard
similarity, and the same holds for their maximum. Keeping both gives a signature from half as many
permutations, with an unbiased estimate of slightly lower variance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offerscope.llm.batches import lengths_to_offsets, hash_strings, split_words

# The multipliers of the SplitMix64 finaliser.
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class MinMaxHasher:
    """Compute min-max hash signatures and locality-sensitive hashing (LSH) bucket keys.

    The band count is chosen so that pairs with Jaccard similarity ``threshold`` have a false
    negative rate of at most ``miss_chance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_size: int = 5
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1.")

    @property
    def bands(self) -> int:
        """The number of LSH bands. Always even: half hold minima and half hold maxima."""
        min_bands = math.log(self.miss_chance) / math.log1p(
            -(self.threshold**self.band_size)
        )
        return 2 * math.ceil(min_bands / 2)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. Only ASCII is lower-cased.

        A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
        """
        words = split_words(pc.ascii_lower(texts))
        pad_width = self.shingle_words - 1
        # Zero-pad each text so that shingles never cross document boundaries.
        bounds = words.bounds + pad_width * np.arange(len(texts) + 1)
        padded_hashes = np.zeros(bounds[-1] + pad_width, np.uint64)
        positions = np.arange(len(words.codes)) + pad_width * words.owners()
        padded_hashes[positions] = hash_strings(words.vocabulary)[words.codes]
        shingles = np.zeros(bounds[-1], np.uint64)
        for offset in range(self.shingle_words):
            shingles = _mix64(shingles + padded_hashes[offset : offset + len(shingles)])

        sets = []
        for start, end in pairwise(bounds.tolist()):
            n_words = end - start - pad_width
            hashes = np.sort(
                shingles[start : start + max(n_words - pad_width, min(n_words, 1))]
            )
            sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
        return sets

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one signature row per set: all minima, then all maxima. Sets must be non-empty."""
        n_permutations = self.bands * self.band_size // 2
        coefficients = np.random.default_rng(self.seed).integers(
            2**32, size=(n_permutations, 2)
        )
        hashes = np.concatenate([np.zeros(0, np.uint64), *sets]).astype(np.uint32)
        starts = lengths_to_offsets([len(shingles) for shingles in sets])[:-1]
        signatures = np.empty((2, n_permutations, len(sets)), np.uint32)
        for i, (multiplier, increment) in enumerate(coefficients.astype(np.uint32)):
            # An odd multiplier makes this a permutation of the 32-bit integers.
            permuted = hashes * (multiplier | np.uint32(1)) + increment
            signatures[0, i] = np.minimum.reduceat(permuted, starts)
            signatures[1, i] = np.maximum.reduceat(permuted, starts)
        return signatures.reshape(2 * n_permutations, len(sets)).T

    def buckets(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return LSH bucket keys, with one row per set and one hash per band.

        No band contains both the minimum and the maximum of the same permutation.
        """
        bands = self.signatures(sets).reshape(len(sets), self.bands, self.band_size)
        keys = _mix64(np.arange(self.bands, dtype=np.uint64))
        for i in range(self.band_size):
            keys = _mix64(keys + bands[:, :, i])
        return keys.astype(np.int64)


def _mix64(values: np.ndarray) -> np.ndarray:
    for multiplier in _SPLITMIX_MULTIPLIERS:
        values = (values ^ (values >> np.uint64(30))) * multiplier
    return values ^ (values >> np.uint64(31))
