"""Intermediate tables, stored in the shared checkpoint location to survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerspark.session import settings
from ledgerspark.sources import files
from ledgerspark.sources.scratch import observe_metrics, scratch_root

# A row can be megabytes in size, and readers load a whole row group into memory. Keep row groups
# small and check their size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

# Upstream shuffle files are never read again once the result is written, so clean them up.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def write_table(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write a DataFrame as Parquet. The path must not already exist."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_PARQUET_OPTIONS).parquet(
            path, partitionBy=list(partition_by)
        )


@dataclass(frozen=True)
class Workspace:
    """A scratch directory where DataFrames are materialised as Parquet and read back."""

    spark: SparkSession
    folder: str

    def save(self, df: DataFrame, *partition_by: str) -> DataFrame:
        path = f"{self.folder}/table-{uuid4().hex}"
        write_table(df, path, *partition_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_measured(
        self, df: DataFrame, *partition_by: str, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Save ``df`` and return it with the ``rows`` count and ``metrics`` from the same pass."""
        df, observation = observe_metrics(df, **metrics)
        return self.save(df, *partition_by), observation.get

    def save_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        saved_df, metrics = self.save_measured(df)
        return saved_df, metrics["rows"]


def get_process_workspace(spark: SparkSession) -> Workspace:
    """Return the workspace for tables that back returned DataFrames, deleted at process exit."""
    return Workspace(spark, scratch_root(spark))


@contextmanager
def temporary(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace that is deleted, with its tables, when the block exits."""
    with files.own_folder(spark, scratch_root(spark)) as folder:
        yield Workspace(spark, folder)
