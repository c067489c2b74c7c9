"""Connected components of links that fit in memory; those of a whole graph are in ``flashframe.operators.components``."""

from __future__ import annotations

import numpy as np


def joined_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position reachable from each of ``count`` positions by the links ``a, b``."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if np.array_equal(root, before):
            return root
