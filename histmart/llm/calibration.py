"""Isotonic calibration: map raw scores to the observed rate of positive labels."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear curve through (``scores``, ``chances``), constant outside that range."""

    scores: Sequence[float] = (0.0,)
    chances: Sequence[float] = (0.5,)

    @classmethod
    def fit(cls, histogram: Sequence[tuple[float, float, float]]) -> "Calibration":
        """Fit (score, count, positives) rows with the pool adjacent violators algorithm.

        Empty input yields a constant 0.5.
        """
        pools: list[tuple[float, float, float, float]] = []
        for score, count, positives in sorted(histogram):
            min_score = score
            while pools and pools[-1][3] * count >= positives * pools[-1][2]:
                min_score, _, prev_count, prev_positives = pools.pop()
                count, positives = count + prev_count, positives + prev_positives
            pools.append((min_score, score, count, positives))
        points = {
            score: positives / count
            for *endpoints, count, positives in pools
            for score in endpoints
        }
        return cls(tuple(points), tuple(points.values())) if points else cls()

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.chances)
