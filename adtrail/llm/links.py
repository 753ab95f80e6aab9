"""Joining linked rows into groups inside a task, without building pairs."""

from __future__ import annotations

import numpy as np


def connect(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of positions ``a`` and ``b``, pairwise, in place.

    ``roots`` gives each position the least position of its group.
    """
    while True:
        left, right = roots[a], roots[b]
        apart = left != right
        if not apart.any():
            return
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((higher := roots[roots]) != roots).any():
            roots[:] = higher
