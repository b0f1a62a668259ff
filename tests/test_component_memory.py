"""Tests for Python worker memory usage when contracting one graph partition."""

import tracemalloc

import numpy as np

from ledgerspark.operators import graphs


def test_contraction_peak_memory_is_below_three_times_partition_size(monkeypatch):
    edges = np.random.default_rng(1).integers(2**40, 2**40 + 300_000, (2, 1_000_000))
    monkeypatch.setattr(
        graphs, "map_slices", lambda partition, func, _: func(*partition)
    )
    tracemalloc.start()
    try:
        nodes, roots = graphs._find_local_roots(edges, seed=0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    order = np.argsort(nodes)
    assert np.array_equal(nodes[order], np.unique(edges))
    assert np.array_equal(*roots[order][np.searchsorted(nodes[order], edges)])
    assert peak_bytes < 3 * edges.nbytes
