"""The run log: an append-only table of start and finish events.

Events are written separately from the data, so they persist even if a data write fails.
"""

import io
import secrets
from collections.abc import Collection, Mapping, Sequence
from datetime import UTC, date, datetime
from typing import Self
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerspark.operators.runs import (
    ERROR,
    LOAD_ERROR_LENGTH,
    LOAD_PREFIX,
    OTHER_ERROR_LENGTH,
    RUNNING,
    SUCCESS,
    run_history,
)
from ledgerspark.schemas import LOG_EVENTS, RUN_LOG
from ledgerspark.sources import files
from ledgerspark.sources.tables import StoredTable

_DETAILS = [name for name in RUN_LOG.columns if name not in LOG_EVENTS.columns]


class AppendOnlyTable(StoredTable):
    """An append-only table that supports concurrent appends to different partitions."""

    def read(self, partitions: Collection[str] = ()) -> DataFrame:
        """Read the given partitions, or all partitions if none are given."""
        existing_dirs = files.glob_relative_paths(
            self.spark, self.path, self._folder("*")
        )
        requested_dirs = map(self._folder, partitions) if partitions else existing_dirs
        return self._read_folders(set(requested_dirs).intersection(existing_dirs))

    def append(self, df: DataFrame, partition: str) -> None:
        df = df.selectExpr(*self.spec.casts).drop(self.spec.partition)
        df.write.mode("append").parquet(f"{self.path}/{self._folder(partition)}")

    def append_records(
        self, records: Sequence[Mapping[str, object]], partition: str
    ) -> None:
        """Append a few records from the driver, without needing a Spark job or executors."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(self.spec.ddl))
        arrow_table = pa.Table.from_pylist(records, arrow_schema)
        buffer = io.BytesIO()
        pq.write_table(arrow_table.drop_columns(self.spec.partition), buffer)
        directory = f"{self.path}/{self._folder(partition)}"
        name = f"part-{uuid4().hex}.parquet"
        files.write_new_file(self.spark, directory, name, buffer.getvalue())

    def _folder(self, partition: str) -> str:
        return f"{self.spec.partition}={partition}"


class RunLog:
    """Reads the run log and writes events to it under a single ``job_id``."""

    def __init__(self, table: AppendOnlyTable):
        self.table = table
        self.job_id = uuid4().hex

    def events(self, *processes: str) -> DataFrame:
        return self.table.read(processes)

    def runs(self, *processes: str) -> DataFrame:
        """Return one row per run of the given processes (all processes by default)."""
        return run_history(self.events(*processes), _DETAILS)

    def latest_by_date(self, *processes: str) -> DataFrame:
        """Return the latest run's start time, status, job ID and message per process and date."""
        return (
            self.runs(*processes)
            .groupBy("dag_id", "on_date")
            .agg(F.expr("max(struct(start_ts, status, job_id, message)) as latest"))
            .select("dag_id", "on_date", "latest.*")
        )

    def step(self, process: str, message: str, dates: Collection[date] = ()) -> "Step":
        """Create a step with one run, or one run per date with the date appended to its message."""
        run_details = [{"on_date": day, "message": f"{message} {day}"} for day in dates]
        return Step(self, process, run_details or [{"message": message}])


class Step:
    """Context manager that logs runs as ``Running`` on entry, ``Success`` or ``Error`` on exit."""

    def __init__(self, log: RunLog, process: str, run_details: list[dict]):
        self._table = log.table
        self._process = process
        self._ids = {"job_id": log.job_id, "step_id": uuid4().hex}
        self._runs = [
            {"id": secrets.randbits(63), **details} for details in run_details
        ]
        self._length = (
            LOAD_ERROR_LENGTH if process.startswith(LOAD_PREFIX) else OTHER_ERROR_LENGTH
        )
        self._outcome = {"status": SUCCESS, "message": None}
        self._open_files: DataFrame | None = None

    def __enter__(self) -> Self:
        self._log_runs({"status": RUNNING})
        return self

    def __exit__(self, _exc_type, error: BaseException | None, _traceback) -> None:
        if error is None:
            self._log_runs(self._outcome)
            return
        failure = {
            "status": ERROR,
            "message": (str(error) or repr(error))[: self._length],
        }
        self._log_runs(failure)
        if self._open_files is not None:
            failure_columns = {name: F.lit(value) for name, value in failure.items()}
            self._log_files(self._open_files.withColumns(failure_columns))

    def stored(self, row_count: int) -> int:
        """Record and return the number of rows written by the step."""
        self._outcome |= {"message": f"stored {row_count} rows", "row_count": row_count}
        return row_count

    def fail(self, reason: str) -> None:
        """Set the step's final status to ``Error`` without raising an exception."""
        self._outcome |= {"status": ERROR, "message": reason}

    def start_files(self, files_df: DataFrame) -> None:
        """Start an additional run per file. Each row needs a ``file_id`` and a ``message``."""
        self._log_files(files_df.withColumn("status", F.lit(RUNNING)))
        self._open_files = files_df

    def finish_files(self, outcomes_df: DataFrame) -> None:
        """Finish the per-file runs, each with its own ``status`` and ``message``."""
        self._log_files(outcomes_df)
        self._open_files = None

    def _stamp(self) -> dict:
        return {"event_ts": datetime.now(UTC).replace(tzinfo=None), **self._ids}

    def _log_runs(self, fields: dict) -> None:
        metadata = self._stamp()
        self._table.append_records(
            [run | metadata | fields for run in self._runs], self._process
        )

    def _log_files(self, df: DataFrame) -> None:
        exprs = {
            name: name if name in df.columns else "null" for name in RUN_LOG.columns
        }
        exprs |= {name: f"'{value}'" for name, value in self._stamp().items()}
        exprs["id"] = f"xxhash64({exprs['step_id']}, file_id)"
        exprs["message"] = f"left(message, {self._length})"
        events = df.selectExpr(*[f"{expr} as {name}" for name, expr in exprs.items()])
        self._table.append(events, self._process)
