"""Idempotent micro-batch sinks whose write cost is proportional to the batch size."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerspark.schemas import TableSpec
from ledgerspark.sources import files
from ledgerspark.sources.tables import StoredTable
from ledgerspark.sources.warehouse import Warehouse

LIVE = "live"

# Batch ID reserved for a table's initial rows.
BEFORE_FIRST_BATCH = -1

# Compact this many directories into one when they each cover the same number of batches.
FOLDERS_TO_COMBINE = 16

_BATCH_DIR_PREFIX = "batches="


@dataclass(frozen=True, eq=False, kw_only=True)
class LiveSpec(TableSpec):
    """Spec for a streaming sink table. If it has a key, rows are summed by key across batches.

    ``aggregates`` overrides the SQL aggregate function for columns that should not be summed.
    """

    aggregates: tuple[tuple[str, str], ...] = ()


class _BatchRange(NamedTuple):
    first: int
    last: int

    @property
    def folder(self) -> str:
        return f"{_BATCH_DIR_PREFIX}{self.first}_{self.last}"


class LiveTable(StoredTable):
    """A table that commits each batch atomically as a directory and aggregates by key on read.

    The table is its job's only state. Without a watermark, Spark's state store could never evict
    anything and would duplicate the table. Tiered compaction keeps the number of directories to
    read small while rewriting each row only a few times.
    """

    def __init__(self, warehouse: Warehouse, spec: LiveSpec):
        super().__init__(warehouse.spark, warehouse.root, spec)

    def read(self) -> DataFrame:
        return self._folded(self._in_use())

    def start_with(self, rows: DataFrame) -> None:
        """Write the table's initial rows, unless an earlier run has already initialized it."""
        if not self._in_use():
            self.add(rows, BEFORE_FIRST_BATCH)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch unless it was committed before a restart, then compact if needed."""
        if any(batch_range.last > batch_id for batch_range in self._in_use()):
            raise ValueError(
                f"{self.spec.name} is ahead of the saved progress of its job"
            )
        self._write(rows, _BatchRange(batch_id, batch_id))
        while len(latest := self._in_use()[-FOLDERS_TO_COMBINE:]) == FOLDERS_TO_COMBINE:
            if (
                len({batch_range.last - batch_range.first for batch_range in latest})
                > 1
            ):
                break
            self._write(
                self._folded(latest), _BatchRange(latest[0].first, latest[-1].last)
            )

    def superseded(self) -> list[str]:
        """List the directories that were replaced by compaction and are no longer read."""
        unused_ranges = set(self._stored()) - set(self._in_use())
        return [
            f"{self.path}/{batch_range.folder}" for batch_range in sorted(unused_ranges)
        ]

    def _stored(self) -> list[_BatchRange]:
        dir_names = files.glob_relative_paths(
            self.spark, self.path, f"{_BATCH_DIR_PREFIX}*"
        )
        return [
            _BatchRange(*map(int, name.removeprefix(_BATCH_DIR_PREFIX).split("_")))
            for name in dir_names
        ]

    def _in_use(self) -> list[_BatchRange]:
        """Return the fewest ranges that cover every batch exactly once, in batch order."""
        active_ranges = []
        for batch_range in sorted(self._stored(), key=lambda r: (r.first, -r.last)):
            if not active_ranges or batch_range.first > active_ranges[-1].last:
                active_ranges.append(batch_range)
        return active_ranges

    def _folded(self, batch_ranges: list[_BatchRange]) -> DataFrame:
        rows = self._read_folders(batch_range.folder for batch_range in batch_ranges)
        if not self.spec.key:
            return rows
        agg_funcs = dict(self.spec.aggregates)
        agg_exprs = [
            F.expr(f"{agg_funcs.get(name, 'sum')}({name}) as {name}")
            for name in self.spec.payload
        ]
        return rows.groupBy(*self.spec.key).agg(*agg_exprs).selectExpr(*self.spec.casts)

    def _write(self, rows: DataFrame, batch_range: _BatchRange) -> None:
        # A retried batch must still be computed, because that is what updates the streaming state.
        with files.own_folder(self.spark, self.path) as staging_dir:
            rows.selectExpr(*self.spec.casts).write.parquet(f"{staging_dir}/rows")
            if batch_range not in self._stored():
                files.move(
                    self.spark,
                    f"{staging_dir}/rows",
                    f"{self.path}/{batch_range.folder}",
                )


def build_foreach_batch_writer(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` per micro-batch and checkpoints under ``name``."""
    checkpoint_dir = f"{warehouse.root}/progress/{name}"
    return df.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        write_batch
    )
