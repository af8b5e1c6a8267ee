"""Connected components of links inside a task."""

from __future__ import annotations

import numpy as np


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``size`` indices reaches over the links left-right.

    Every index takes the smallest label among its neighbours and then the label of
    that label, until nothing changes.
    """
    root = np.arange(size)
    while len(left):
        before = root.copy()
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        if np.array_equal(root, before):
            break
    return root
