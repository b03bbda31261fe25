"""Links among numbered nodes, reduced to as few as join the same groups."""

from __future__ import annotations

import numpy as np


def spanning_links(left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As few links as join what the given links join, among nodes 0 to ``size`` - 1: each to its group's smallest."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        for end in (left, right):
            np.minimum.at(new, label[end], low)
            np.minimum.at(new, end, low)
        while (new[new] != new).any():
            new = new[new]
        if (new == label).all():
            node = np.flatnonzero(label != np.arange(size))
            return node, label[node]
        label = new
