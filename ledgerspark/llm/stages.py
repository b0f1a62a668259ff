"""Run a pipeline of checkpointed stages that can resume after an interruption.

Each stage writes to its own directory and is complete once a small commit marker points to that
directory. Nothing is overwritten or renamed, and partial output is never read.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm.workspace import write_table
from ledgerspark.sources import files
from ledgerspark.sources.scratch import observe_metrics

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StageResult:
    """The location of a stage's Parquet output and whether it was reused from an earlier run."""

    name: str
    path: str
    rows: int
    is_reused: bool


def _compute_run_fingerprint(
    spark: SparkSession, input_paths: list[str], stage_names: list[str]
) -> str:
    """Hash the stage names and each input file's path, size and mtime, without opening any file."""
    files_df = spark.read.load(input_paths, "binaryFile", recursiveFileLookup=True)
    (input_hash,) = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return (
        "run-" + sha256(json.dumps([input_hash, stage_names]).encode()).hexdigest()[:16]
    )


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    inputs: Sequence[str],
    out_dir: str,
) -> Iterator[StageResult]:
    """Run the named stages in order on the first input, yielding each result once it is committed.

    ``inputs`` lists every table in ``data_dir`` that the stages read. Stages already completed in
    ``out_dir`` are skipped unless an input file or the list of stage names has changed. Changes to
    a stage's logic are not detected and require a new ``out_dir``.
    """
    input_paths = [f"{data_dir}/{name}.parquet" for name in inputs]
    run_dir = f"{out_dir}/{_compute_run_fingerprint(spark, input_paths, [name for name, _ in stages])}"
    path = input_paths[0]
    for stage_number, (name, stage) in enumerate(stages, 1):
        marker_file = f"{stage_number}-{name}.json"
        if not (is_reused := files.exists(spark, f"{run_dir}/{marker_file}")):
            table = f"{stage_number}-{name}-{uuid4().hex}"
            result, observation = observe_metrics(
                stage(spark, spark.read.parquet(path), data_dir)
            )
            write_table(result, f"{run_dir}/{table}")
            content = json.dumps({"table": table, "rows": observation.get["rows"]})
            files.write_new_file(spark, run_dir, marker_file, content.encode())
        metadata = json.loads(files.read_text(spark, f"{run_dir}/{marker_file}"))
        path = f"{run_dir}/{metadata['table']}"
        yield StageResult(name, path, metadata["rows"], is_reused)
