"""Groups of things that are close on average."""

from __future__ import annotations

import numpy as np


def average_linkage(distances: np.ndarray, groups: int) -> list[list[int]]:
    """Join the two groups with the smallest mean distance between their members until ``groups`` are left.

    Things and groups are ordered by their first members; of equally close pairs,
    the one whose groups come first is joined.
    """
    members = [[at] for at in range(len(distances))]
    sums = distances.astype(float)
    while len(members) > max(groups, 1):
        sizes = np.array(list(map(len, members)))
        # Sums can differ in their last digits although the means are equal.
        means = np.round(sums / np.outer(sizes, sizes), 12)
        means[np.tril_indices(len(members))] = np.inf
        a, b = np.unravel_index(np.argmin(means), means.shape)
        members[a] = sorted(members[a] + members[b])
        sums[a] += sums[b]
        sums[:, a] += sums[:, b]
        sums = np.delete(np.delete(sums, b, 0), b, 1)
        del members[b]
    return members
