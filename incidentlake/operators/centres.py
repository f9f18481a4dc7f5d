"""Steps of k-means on a block of points, for many runs at once.

Kept apart from the MLlib code: each Python worker imports this module before
its first pass, and MLlib's own modules would take it a second.
"""

from __future__ import annotations

import numpy as np


def far_apart(points: np.ndarray, k: int, draw: np.random.Generator) -> np.ndarray:
    """``k`` of the points that lie far apart (greedy k-means++); fewer if fewer differ."""
    centres = points[[draw.integers(len(points))]]
    apart = ((points - centres[0]) ** 2).sum(1)
    while len(centres) < k and apart.sum() > 0:
        tried = draw.choice(len(points), 2 + int(np.log(k)), p=apart / apart.sum())
        left = [np.minimum(apart, ((points - points[i]) ** 2).sum(1)) for i in tried]
        best = min(range(len(tried)), key=lambda i: left[i].sum())
        centres, apart = np.vstack([centres, points[tried[best]]]), left[best]
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each point from each centre."""
    return sum(np.subtract.outer(points[:, f], centres[:, f]) ** 2 for f in range(points.shape[1]))


def nearest_sums(points: np.ndarray, runs: list[np.ndarray]) -> np.ndarray:
    """Feature sums, number and squared distances of the points nearest to each centre of each run."""
    apart, sums, at = distances(points, np.concatenate(runs)), [], 0
    for centres in runs:
        own = apart[:, at:at + len(centres)]
        member = np.equal.outer(np.arange(len(centres)), own.argmin(1)).astype(float)
        sums.append(member @ np.column_stack([points, np.ones(len(points)), own.min(1)]))
        at += len(centres)
    return np.concatenate(sums)
