"""Array helpers for tasks that look for links inside bounded groups."""

from __future__ import annotations

import numpy as np


def expand_ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges [start, stop): the range each element is from, and the elements, range by range."""
    sizes = np.maximum(stop - start, 0)
    owner = np.repeat(np.arange(len(start)), sizes)
    first = np.repeat(start - np.concatenate(([0], np.cumsum(sizes)[:-1])) if len(start) else start, sizes)
    return owner, np.arange(len(owner)) + first


def merge_labels(labels: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Join the groups of ``labels`` that the links u-v connect.

    ``labels[i]`` is the smallest index of i's group; it stays so. The links
    can then be forgotten: i-labels[i] connects the same items with fewer
    links than items.
    """
    while True:
        a, b = labels[u], labels[v]
        open_links = a != b
        if not open_links.any():
            return labels
        u, v, a, b = u[open_links], v[open_links], a[open_links], b[open_links]
        low = np.minimum(a, b)
        np.minimum.at(labels, np.maximum(a, b), low)
        while True:
            up = labels[labels]
            if (up == labels).all():
                break
            labels = up
