"""Helpers for comparing vectors or fingerprints tile against tile inside a task."""

from __future__ import annotations

import numpy as np


class Forest:
    """Joins items 0 to n - 1 by links and names each group by its smallest item."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            la, lb = self.label[a], self.label[b]
            apart = la != lb
            a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
            np.minimum.at(self.label, np.maximum(la, lb), np.minimum(la, lb))
            while not np.array_equal(further := self.label[self.label], self.label):
                self.label = further
