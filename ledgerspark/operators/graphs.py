"""Graph algorithms that support paths of arbitrary length.

Each task fully traverses its own slice of the edges, and Spark shuffles only the connections
between slices. This takes far fewer jobs than running one per edge of the longest path.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.skew import skew_join
from ledgerspark.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_measured,
)

# Bounds on the number of edges a task holds in memory. Traversal needs several times the memory
# of the edges themselves, and an executor runs one Python worker per core.
MIN_SLICE_LINKS = 20_000
MAX_SLICE_LINKS = 1_000_000

# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def map_slices(edges: DataFrame, func: Callable[..., tuple], schema: str) -> DataFrame:
    """Apply ``func``, which takes and returns NumPy arrays, to bounded slices of each partition."""
    column_names = [column.split()[0] for column in schema.split(",")]
    max_rows = MAX_SLICE_LINKS

    def flush_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = [
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        ]
        buffer.clear()
        return pa.record_batch(list(func(*columns)), names=column_names)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += batch.num_rows
            if row_count >= max_rows:
                yield flush_buffer(buffer)
                row_count = 0
        if buffer:
            yield flush_buffer(buffer)

    return edges.mapInArrow(process_partition, schema)


def repartition_edges(
    edges: DataFrame, count: int, initial_count: int, *order: str
) -> DataFrame:
    """Range-partition edges at the initial slice size, using fewer partitions as edges decrease."""
    edges_per_task = initial_count / edges.sparkSession.sparkContext.defaultParallelism
    slice_size = min(max(edges_per_task, MIN_SLICE_LINKS), MAX_SLICE_LINKS)
    # Sort so that a retried task splits its partition into the same slices.
    return edges.repartitionByRange(
        ceil(count / slice_size), *order
    ).sortWithinPartitions(*order)


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return the ``root`` of each node's connected component within each slice."""

    def find_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Sort in place and use 32-bit endpoint indices to save several copies of the edges.
        nodes = np.concatenate([src, dst])
        nodes.sort()
        nodes = nodes[np.append(True, nodes[1:] != nodes[:-1])]
        # Rank nodes by hash so that all slices prefer the same roots, and even a path of
        # ascending keys shrinks by a constant fraction in every iteration.
        hashes = (nodes.astype(np.uint64) + np.uint64(seed)) * _GOLDEN_RATIO
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _GOLDEN_RATIO
        hash_order = np.argsort(hashes)
        rank = np.argsort(hash_order).astype(np.int32)
        endpoints = np.stack(
            [rank[np.searchsorted(nodes, node_ids)] for node_ids in (src, dst)]
        )
        parent = np.arange(len(nodes), dtype=np.int32)
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        nodes = nodes[hash_order]
        return nodes, nodes[parent]

    return map_slices(edges, find_roots, "node bigint, root bigint")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with ``component`` (min node) and ``size``.

    Each slice is contracted to its roots. A node with different roots in different slices connects
    those roots in the next, smaller graph. A node has one row per slice regardless of its degree.
    """
    levels: list[tuple[DataFrame, int]] = []
    while True:
        roots = _find_local_roots(edges, seed=len(levels))
        label = F.min("root").over(Window.partitionBy("node"))
        level, stats = checkpoint_measured(
            roots.withColumn("label", label).distinct(),
            crossing=F.expr("count_if(root != label)"),
        )
        levels.append((level.filter("root = label").drop("root"), stats["rows"]))
        if not stats["crossing"]:
            break
        edges, edge_count = checkpoint_with_count(
            level.filter("root != label").select("root", "label").distinct()
        )
        edges = repartition_edges(edges, edge_count, levels[0][1], "root", "label")

    labels, label_count = levels.pop()
    for members, member_count in reversed(levels):
        label_mapping = labels.toDF("label", "merged_into")
        labels = skew_join(members, label_mapping, ["label"], label_count).selectExpr(
            "node", "coalesce(merged_into, label) as label"
        )
        labels = checkpoint(labels)
        label_count = member_count

    components, component_count = checkpoint_with_count(
        labels.groupBy("label").agg(
            F.min("node").alias("component"), F.expr("count(1) as size")
        )
    )
    return skew_join(labels, components, ["label"], component_count, "inner").drop(
        "label"
    )
