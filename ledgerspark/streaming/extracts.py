"""Streaming upserts from extract files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerspark.plans.load import load_table
from ledgerspark.schemas import TableSpec
from ledgerspark.sources.inbox import read_archive_batch
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.streaming.sinks import build_foreach_batch_writer


def stream_upserts(
    feed: DataFrame, warehouse: Warehouse, spec: TableSpec
) -> DataStreamWriter:
    """Upsert into a keyed table from a stream of archive rows, each containing a whole file.

    Every stored value tracks its source file, so a late-arriving file cannot overwrite newer data
    and reprocessing a batch is idempotent.
    """
    if not spec.key:
        raise ValueError(f"{spec.name} has no key to upsert by")

    def upsert_batch(archive_df: DataFrame, _: int) -> None:
        load_table(warehouse, spec, lambda: read_archive_batch(archive_df))

    files_df = feed.filter(F.col("table_name") == spec.name)
    return build_foreach_batch_writer(
        files_df, warehouse, f"upserts_{spec.name}", upsert_batch
    )
