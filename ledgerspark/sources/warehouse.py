"""Access to the detail (``ds``), mart (``dm``) and ``logs`` tables under one warehouse root."""

from functools import partial

from pyspark.sql import SparkSession

from ledgerspark.schemas import RUN_LOG, TableSpec
from ledgerspark.session import run_concurrently
from ledgerspark.sources.ledger import Ledger
from ledgerspark.sources.runlog import AppendOnlyTable, RunLog
from ledgerspark.sources.scratch import scratch_path
from ledgerspark.sources.tables import Table


class Warehouse:
    """A per-job handle to a warehouse. All persistent state is stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log = RunLog(AppendOnlyTable(spark, root, RUN_LOG))

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory, removed at process exit."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.root, spec)

    @property
    def ledger(self) -> Ledger:
        """The warehouse's detail tables, each read at its current version when requested."""
        return Ledger(lambda spec: self.table(spec).read())

    def copy_from(self, source: Ledger, *specs: TableSpec) -> None:
        """Overwrite the given detail tables with the data from another ledger."""
        copy_tasks = [
            partial(self.table(spec).replace, source.read(spec)) for spec in specs
        ]
        run_concurrently(self.spark, copy_tasks)
