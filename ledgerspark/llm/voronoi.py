"""Jaccard similarity join within one partition of documents, using Voronoi partitioning.

A partition has inner members, whose edges it must find, and outer members, replicated only as
candidate neighbours. Pivots split it into Voronoi cells. A document is an inner member of its
nearest pivot's cell, and an outer member of every cell whose pivot is at most twice the radius
further away: by the triangle inequality, no other cell can own a neighbour. Cells split recursively.

Only connected components are needed. Members already known to be connected are never compared,
which avoids quadratic cost on large clusters of near-duplicates.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from ledgerspark.llm.arrays import argsort_hashes, lengths_to_row_indices, concat_ranges

NUM_PIVOTS = 8

# Unrelated texts are all at distance 1 and would be replicated to every cell. A virtual pivot at
# this distance from every document collects those that are not near any real pivot.
_OUTER_DISTANCE = 0.5
_EPSILON = 1e-9


class ShingleSets:
    """Indexed shingle sets with cardinalities ``sizes``. Shingles unique to a set may be omitted."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray, sizes: np.ndarray):
        self.sizes = sizes.astype(np.int64)
        self._shingles, self._offsets = shingles, offsets
        order = argsort_hashes(shingles)
        self._sorted = shingles[order]
        self._holders = lengths_to_row_indices(np.diff(offsets))[order]

    def __getitem__(self, index: int) -> np.ndarray:
        return self._shingles[self._offsets[index] : self._offsets[index + 1]]

    def measure(
        self, shingles: np.ndarray, size: int, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Jaccard distances to a given set, and an exact mask of the similar sets."""
        starts, ends = (
            np.searchsorted(self._sorted, shingles, side) for side in ("left", "right")
        )
        intersection = np.bincount(
            self._holders[concat_ranges(starts, ends - starts)],
            minlength=len(self.sizes),
        )
        union = self.sizes + size - intersection
        return (
            1 - intersection / union,
            intersection * threshold.denominator >= union * threshold.numerator,
        )


def assign_voronoi_partitions(
    distances: list[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return each member's nearest cell, and a mask of each cell's inner and outer members."""
    distances = np.vstack([*distances, np.full(len(distances[0]), _OUTER_DISTANCE)])
    max_distance = distances.min(axis=0) + 2 * float(1 - threshold) + _EPSILON
    return distances.argmin(axis=0), distances <= max_distance


def find_spanning_edges(
    sets: ShingleSets, is_inner: np.ndarray, components: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield similar pairs that, with the known ``components``, link inner members to neighbours."""
    _, components = np.unique(components, return_inverse=True)
    partitions = [(np.arange(len(is_inner)), is_inner)]
    while partitions:
        members, is_inner = partitions.pop()
        pivots = np.flatnonzero(is_inner)[:NUM_PIVOTS]
        distances = []
        for pivot in members[pivots]:
            if (components[members] == components[pivot]).all():
                break
            distance, is_similar = sets.measure(
                sets[pivot], sets.sizes[pivot], threshold
            )
            neighbours = np.flatnonzero(is_similar & (components != components[pivot]))
            merged_components, first_indices = np.unique(
                components[neighbours], return_index=True
            )
            yield from ((pivot, neighbour) for neighbour in neighbours[first_indices])
            components[np.isin(components, merged_components)] = components[pivot]
            distances.append(distance[members])
        else:
            if len(pivots) < is_inner.sum():
                partitions += _divide(
                    members, is_inner, pivots, components[members], distances, threshold
                )


def _divide(
    members: np.ndarray,
    is_inner: np.ndarray,
    pivots: np.ndarray,
    components: np.ndarray,
    distances: list[np.ndarray],
    threshold: Fraction,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split a partition into cells, excluding the pivots, which were compared with all members."""
    # Every missing edge has an endpoint outside the largest component. If there are fewer such
    # members than inner members, it is enough to search for their neighbours instead.
    outside_largest = components != np.bincount(components).argmax()
    is_inner = (
        outside_largest
        if outside_largest.sum() < is_inner.sum() - len(pivots)
        else is_inner
    )
    cells, cell_masks = assign_voronoi_partitions(distances, threshold)
    cell_masks[:, pivots] = False
    return [
        (members[mask], (is_inner & (cells == cell))[mask])
        for cell, mask in enumerate(cell_masks)
    ]
