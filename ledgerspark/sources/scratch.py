"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing here lives on an executor, so losing one never loses an intermediate result.
"""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress
from threading import Lock
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerspark.sources import files

_scratch_dirs: dict[str, str] = {}
_cleanup = ExitStack()
_lock = Lock()


@atexit.register
def _remove_scratch_dirs() -> None:
    with suppress(Py4JError, ConnectionError):
        _cleanup.close()


def scratch_root(spark: SparkSession) -> str:
    """Return this process's directory in the shared checkpoint location. It is removed at exit."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = f"file://{tempfile.gettempdir()}"
    with _lock:
        if shared_dir not in _scratch_dirs:
            _scratch_dirs[shared_dir] = _cleanup.enter_context(
                files.own_folder(spark, shared_dir)
            )
        return _scratch_dirs[shared_dir]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{scratch_root(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_root(frame.sparkSession))
    return frame.checkpoint()


def observe_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Observe the row count (``rows``) and any given metrics during the DataFrame's next action."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        frame.observe(observation, F.expr("count(1) as rows"), *metric_columns),
        observation,
    )


def checkpoint_measured(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame, collecting its row count (``rows``) and metrics in the same pass."""
    frame, observation = observe_metrics(frame, **metrics)
    return checkpoint(frame), observation.get


def checkpoint_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and return it with its exact row count."""
    checkpointed_df, metrics = checkpoint_measured(frame)
    return checkpointed_df, metrics["rows"]


@contextmanager
def spilled(frame: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Like ``checkpoint_with_count``, but backed by Parquet files deleted when the block exits.

    Use this for iterative self-joins. A checkpoint inherits the optimizer's size estimate, which
    is squared on every iteration until planning takes longer than execution. Reading from files
    resets the estimate to the actual size.
    """
    spark = frame.sparkSession
    with files.own_folder(spark, scratch_root(spark)) as tmp_dir:
        frame, observation = observe_metrics(frame)
        frame.write.parquet(f"{tmp_dir}/rows")
        yield spark.read.schema(frame.schema).parquet(
            f"{tmp_dir}/rows"
        ), observation.get["rows"]
