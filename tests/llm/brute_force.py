"""Brute-force reference implementations shared by several tests."""

from collections.abc import Sequence

import numpy as np


def find_min_reachable_ids(
    ids: Sequence[int | None], adjacency: np.ndarray
) -> list[int | None]:
    """Return the smallest ID in each node's connected component, given a symmetric Boolean adjacency matrix."""
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    while (
        expanded := reachable.astype(np.float32) @ reachable > 0
    ).sum() > reachable.sum():
        reachable = expanded
    return [
        min((ids[j] for j in np.flatnonzero(row) if ids[j] is not None), default=None)
        for row in reachable
    ]
