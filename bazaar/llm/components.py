"""Connected components of links held in arrays."""

from __future__ import annotations

import numpy as np


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add links to ``labels``, where each node names the smallest node of its component so far."""
    left, right = labels[left], labels[right]
    roots = np.arange(len(labels))
    while True:
        least = np.minimum(roots[left], roots[right])
        new = roots.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        np.minimum.at(new, roots[left], least)
        np.minimum.at(new, roots[right], least)
        new = new[new]
        if np.array_equal(new, roots):
            return roots[labels]
        roots = new
