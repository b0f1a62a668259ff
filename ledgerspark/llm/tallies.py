"""Aggregate and look up counts by hash when key cardinality is as high as the token count.

One Spark row per key would cost ten times the size of the key. Instead, each row packs all entries
for one text block and one ``shard`` (a hash range) into arrays. A block emits each key only once,
so frequent keys cause no skew. The shard count scales with the corpus, so each shard fits in a task.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.arrays import argsort_hashes, lengths_to_row_indices, run_offsets
from ledgerspark.llm.cells import BLOB_DDL, decode_blobs, encode_blobs
from ledgerspark.llm.tasks import (
    Columns,
    map_cogroups,
    map_partitions,
    slice_batches,
    compute_task_count,
)

# Limits in bytes of text: the minimum that justifies a task, and the maximum per block and shard.
MIN_TASK_BYTES = 512 << 10
BLOCK_BYTES = 12 << 20
SHARD_BYTES = 16 << 20

# Sorted keys, each with a row of values. ``column`` is the values' column offset in the full table.
COUNTS_DDL = f"level int, shard int, column int, keys {BLOB_DDL}, numbers {BLOB_DDL}"
REQUESTS_DDL = f"block bigint, level int, shard int, keys {BLOB_DDL}"
RESPONSES_DDL = f"block bigint, level int, shard int, numbers {BLOB_DDL}"

_KEY_BYTES = 8


class Layout(NamedTuple):
    """Partitioning of a corpus into roughly ``blocks`` blocks and exactly ``shards`` shards."""

    blocks: int
    block_bytes: int
    shards: int

    @classmethod
    def of(cls, texts: DataFrame, weight: int = 1) -> "Layout":
        """Compute the layout for a workload that needs ``weight`` times the usual memory."""
        total_bytes = (
            texts.agg(F.expr("sum(nvl(octet_length(text), 0) + 8)")).first()[0] or 1
        )
        num_blocks = compute_task_count(
            texts.sparkSession, total_bytes, MIN_TASK_BYTES, BLOCK_BYTES // weight
        )
        num_shards = compute_task_count(
            texts.sparkSession, total_bytes, MIN_TASK_BYTES, SHARD_BYTES // weight
        )
        return cls(num_blocks, -(-total_bytes // num_blocks), num_shards)


def pack_blocks(rows: DataFrame, layout: Layout) -> DataFrame:
    """Pack rows with a ``text`` column into one compressed row per ``block``.

    Block assignment depends on how the input is read, so save the blocks before using them.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for index, batch in enumerate(
            slice_batches(batches, "text", layout.block_bytes)
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield {
                "block": partition_id << 32 | index,
                "rows": [sink.getvalue().to_pybytes()],
            }

    return map_partitions(rows, pack_partition, "block bigint, rows binary")


def unpack_blocks(
    batches: Iterable[pa.RecordBatch | pa.Table],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the ID and decoded rows of each block."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for block_id, payload in zip(
            batch["block"].to_pylist(), batch["rows"], strict=True
        ):
            yield block_id, pa.ipc.open_stream(
                payload.as_buffer(), options=options
            ).read_next_batch()


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def partition_by_shard(
    keys: np.ndarray, num_shards: int, numbers: np.ndarray | None = None
) -> Columns:
    """Encode sorted keys, with an optional scalar or vector per key, as one row per shard."""
    shard_ids = get_shard_ids(keys, num_shards)
    offsets = run_offsets(shard_ids)
    columns = {
        "shard": shard_ids[offsets[:-1]],
        "keys": encode_blobs(keys, offsets, _KEY_BYTES),
    }
    if numbers is not None:
        columns["numbers"] = encode_blobs(numbers, offsets)
    return columns


def decode_keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode the keys written by ``partition_by_shard`` into a flat array and row offsets."""
    return decode_blobs(rows["keys"], np.uint64, _KEY_BYTES)


def filter_rows(rows: pa.Table, column: str, value: int) -> pa.Table:
    return rows.filter(pa.array(rows[column].to_numpy() == value))


class PartialCounts(NamedTuple):
    """Partial counts, one row per key, to add to the columns starting at index ``column``."""

    keys: np.ndarray
    column: int
    numbers: np.ndarray


def decode_partial_counts(counts: pa.Table, level: int) -> list[PartialCounts]:
    """Decode the rows of one level into one ``PartialCounts`` per column offset."""
    counts = filter_rows(counts, "level", level)
    partials = []
    for column in np.unique(counts["column"]).tolist():
        rows = filter_rows(counts, "column", column)
        (keys, _), (values, _) = decode_keys(rows), decode_blobs(
            rows["numbers"], np.float64
        )
        partials.append(PartialCounts(keys, column, values.reshape(len(keys), -1)))
    return partials


def sum_by_key(
    partials: list[PartialCounts], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the per-key sums of ``width`` columns."""
    keys = np.concatenate([partial.keys for partial in partials])
    order = argsort_hashes(keys)
    runs = run_offsets(keys[order])
    distinct_keys = keys[order[runs[:-1]]]
    inverse_indices = np.empty(len(keys), np.int64)
    inverse_indices[order] = lengths_to_row_indices(np.diff(runs))
    sums = np.zeros((width, len(distinct_keys)))
    offset = 0
    for partial in partials:
        key_indices = inverse_indices[offset : offset + len(partial.keys)]
        for column, values in enumerate(partial.numbers.T, partial.column):
            sums[column] += np.bincount(key_indices, values, len(distinct_keys))
        offset += len(partial.keys)
    return distinct_keys, sums.T


def look_up_counts(
    requests: DataFrame, table: DataFrame, num_shards: int, widths: list[int]
) -> DataFrame:
    """Look up the requested keys in ``table``, returning zeros for missing keys.

    ``requests`` has schema ``REQUESTS_DDL`` and the result has schema ``RESPONSES_DDL``. ``table``
    must have at most one ``COUNTS_DDL`` row per level and shard, with ``widths[level]`` values per
    key.
    """

    def look_up_shard(
        shard_requests: pa.Table, shard_counts: pa.Table
    ) -> Iterator[Columns]:
        for level in np.unique(shard_requests["level"]).tolist():
            rows = filter_rows(shard_requests, "level", level)
            keys, offsets = decode_keys(rows)
            values = np.zeros((len(keys), widths[level]))
            for partial in decode_partial_counts(shard_counts, level):
                indices = np.searchsorted(partial.keys, keys)
                partial.numbers.take(indices, axis=0, out=values, mode="clip")
                values[partial.keys.take(indices, mode="clip") != keys] = 0
            responses = encode_blobs(values, offsets)
            yield {name: rows[name] for name in ("block", "level", "shard")} | {
                "numbers": responses
            }

    return map_cogroups(
        requests, table, "shard", num_shards, look_up_shard, RESPONSES_DDL
    )


def decode_responses(responses: pa.Table, kind: type) -> np.ndarray:
    """Decode a block's response values in the order of its sorted request keys."""
    sorted_blobs = responses["numbers"].take(np.argsort(responses["shard"].to_numpy()))
    return decode_blobs(sorted_blobs, kind)[0]
