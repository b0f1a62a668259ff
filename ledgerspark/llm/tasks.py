"""Run NumPy and Arrow code in Spark tasks on batches of bounded size."""

import io
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructType

import ledgerspark
from ledgerspark.sources import files
from ledgerspark.sources.scratch import scratch_root

type Columns = dict[str, object]

# Bytes of text a task processes at once. Its words and hashes need about ten times as much memory.
SLICE_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 32

_TASKS_PER_SPARSE_GROUP = 3

_sessions_with_library = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so tasks can import it without installing it."""
    sc = spark.sparkContext
    if sc in _sessions_with_library:
        return
    package_dir = Path(ledgerspark.__file__).parent
    archive = io.BytesIO()
    # If the package was imported from an archive, it was already submitted with the job.
    if package_dir.is_dir():
        with ZipFile(archive, "w") as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        scratch_dir = scratch_root(spark)
        filename = f"ledgerspark-{uuid4().hex}.zip"
        files.write_new_file(spark, scratch_dir, filename, archive.getvalue())
        sc.addPyFile(files.qualify_path(spark, f"{scratch_dir}/{filename}"))
    _sessions_with_library.add(sc)


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a batch from a column dict, repeating scalars and filling missing columns with null."""
    num_rows = next(
        len(column) for column in columns.values() if not np.isscalar(column)
    )
    arrays = []
    for field in schema:
        column = columns.get(field.name)
        if column is None:
            column = pa.nulls(num_rows, field.type)
        elif np.isscalar(column):
            column = pa.repeat(column, num_rows)
        elif isinstance(column, np.ndarray) and column.dtype == np.uint64:
            column = column.view(np.int64)
        elif isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        is_arrow = isinstance(column, pa.Array)
        arrays.append(
            column.cast(field.type) if is_arrow else pa.array(column, field.type)
        )
    return pa.record_batch(arrays, schema=schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_col: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about ``limit`` bytes of ``text_col`` per batch, without splitting a row."""
    pending, remaining_bytes = [], limit
    for batch in batches:
        sizes = pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
        end_offsets = np.cumsum(sizes + _ROW_OVERHEAD_BYTES, dtype=np.int64)
        start, consumed_bytes = 0, 0
        while start < len(end_offsets):
            stop = min(
                int(np.searchsorted(end_offsets, consumed_bytes + remaining_bytes)) + 1,
                len(end_offsets),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= end_offsets[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = end_offsets[stop - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], limit
                # Otherwise a reused worker would retain its peak allocation for all later jobs.
                pa.default_memory_pool().release_unused()
    if pending:
        yield pa.concat_batches(pending)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Wrap ``mapInArrow`` for a function that yields column dicts."""
    ship_library(df.sparkSession)
    schema = _arrow_schema(ddl)
    return df.mapInArrow(
        lambda batches: (_to_batch(out, schema) for out in func(batches)), ddl
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    text_col: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a function to slices of about ``limit`` bytes of text."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, text_col, limit)), ddl
    )


def _group_evenly(df: DataFrame, key: str, num_groups: int) -> GroupedData:
    """Spread task-sized groups evenly; default hash partitioning would give some tasks several."""
    # Both sides of a cogroup may share lineage. Re-alias the columns to avoid ambiguous references.
    df = df.toDF(*df.columns)
    if df.schema[key].dataType == IntegerType():
        return df.repartitionById(num_groups, key).groupBy(key)
    return df.repartition(_TASKS_PER_SPARSE_GROUP * num_groups, key).groupBy(key)


def map_groups(
    df: DataFrame,
    key: str,
    num_groups: int,
    func: Callable[[pa.Table], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply a function to each of about ``num_groups`` groups, sized by the caller to fit a task.

    Keys of type int are assumed to be consecutive group IDs, starting at any value. Other key types
    are hash-partitioned.
    """
    ship_library(df.sparkSession)
    schema = _arrow_schema(ddl)

    def process_group(group):
        return pa.Table.from_batches(
            [_to_batch(out, schema) for out in func(group)], schema
        )

    return _group_evenly(df, key, num_groups).applyInArrow(process_group, ddl)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    num_groups: int,
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Like ``map_groups``, but also pass the matching rows of ``right`` as a second table."""
    ship_library(left.sparkSession)
    schema = _arrow_schema(ddl)

    def process_cogroup(left_group, right_group):
        results = func(left_group, right_group) if left_group.num_rows else ()
        return pa.Table.from_batches(
            [_to_batch(out, schema) for out in results], schema
        )

    cogrouped = _group_evenly(left, key, num_groups).cogroup(
        _group_evenly(right, key, num_groups)
    )
    return cogrouped.applyInArrow(process_cogroup, ddl)


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in one batch."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_run_start = int(np.searchsorted(keys, keys[-1]))
        if last_run_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_run_start)])
            pending = []
        pending.append(batch.slice(last_run_start))
    if pending:
        yield pa.concat_batches(pending)


def compute_task_count(
    spark: SparkSession, total_size: int, min_per_task: int, max_per_task: int
) -> int:
    """Return the number of tasks for a workload of ``total_size``.

    No task exceeds ``max_per_task``, and all cores are used if each gets at least ``min_per_task``.
    """
    return max(
        -(-total_size // max_per_task),
        min(total_size // min_per_task, spark.sparkContext.defaultParallelism),
        1,
    )
