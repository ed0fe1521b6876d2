"""Find high-scoring segments in a score sequence and estimate their statistical significance."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Bounds on the fitted decay, in case the sample is too small or too uniform to estimate it.
_DECAY_RANGE = (0.1, 4.0)
_TAIL_FRACTION = 0.1


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class _CandidateSegment(NamedTuple):
    """A segment that may still be extended, with the prefix sums at its boundaries."""

    start: int
    end: int
    low: float
    high: float
    nearest_lower: int


def max_segment_score(scores: np.ndarray) -> float:
    """Return the maximum subarray sum, or 0 if no score is positive."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    return float((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments in order, in linear time (Ruzzo and Tompa, 1999).

    These are the highest-scoring segment and, recursively, the maximal segments on either side.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)]).tolist()
    candidates: list[_CandidateSegment] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start = i
        high = prefix_sums[i + 1]
        prev_index = len(candidates) - 1
        while prev_index >= 0:
            prev = candidates[prev_index]
            if prev.low < prefix_sums[start]:
                if prev.high >= high:
                    break
                start = prev.start
                del candidates[prev_index:]
            prev_index = prev.nearest_lower
        candidates.append(
            _CandidateSegment(start, i + 1, prefix_sums[start], high, prev_index)
        )
    return [Segment(c.start, c.end, c.high - c.low) for c in candidates]


@dataclass(frozen=True)
class GumbelModel:
    """Gumbel null distribution of the maximum segment score (Karlin and Altschul, 1990).

    For a sequence of length ``n``, the expected number of segments scoring at least ``s`` is
    ``n * exp(log_rate - decay * s)``.
    """

    decay: float = 1.0
    log_rate: float = -5.0

    @classmethod
    def fit(cls, max_scores: np.ndarray, lengths: np.ndarray) -> GumbelModel:
        """Fit by maximum likelihood, given each sequence's maximum segment score and length.

        Only the upper tail matters, so scores below the tail threshold are left-censored.
        """
        threshold = np.quantile(max_scores, 1 - _TAIL_FRACTION)
        lengths = np.maximum(lengths, 1)
        excess = np.maximum(max_scores - threshold, 0)
        if not excess.any():
            return cls()
        low, high = _DECAY_RANGE
        while high - low > 1e-9:
            decay = (low + high) / 2
            weights = lengths * np.exp(-decay * excess)
            scale = excess[excess > 0].mean() - np.average(excess, weights=weights)
            low, high = (decay, high) if decay * scale < 1 else (low, decay)
        return cls(
            decay,
            float(np.log(np.count_nonzero(excess) / weights.sum()) + decay * threshold),
        )

    def surprise(self, score: float, length: int) -> float:
        """Return the negative log of the E-value (segments expected to reach ``score`` by chance)."""
        return self.decay * score - self.log_rate - math.log(max(length, 1))
