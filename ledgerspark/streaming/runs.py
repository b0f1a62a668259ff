"""A live view of the run log that tolerates late, duplicate and out-of-order events."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerspark.operators.runs import (
    FINISH_TYPE,
    RUN_COLUMNS,
    START_TYPE,
    describe_runs,
    aggregate_run_events,
)
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.streaming.sinks import (
    LIVE,
    LiveSpec,
    LiveTable,
    build_foreach_batch_writer,
)

LIVE_RUNS = LiveSpec(
    LIVE,
    "etl_log",
    {"id": "bigint", "start": START_TYPE, "finish": FINISH_TYPE},
    key=("id",),
    aggregates=(("start", "min"), ("finish", "min")),
)


def live_run_history(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain ``LIVE_RUNS``, which stores the effective start and finish events of each run."""
    table = LiveTable(warehouse, LIVE_RUNS)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        table.add(aggregate_run_events(events), batch_id)

    return build_foreach_batch_writer(feed, warehouse, table.spec.name, process_batch)


def read_live_runs(warehouse: Warehouse) -> DataFrame:
    """Return one row per run, based on the events received so far."""
    return describe_runs(LiveTable(warehouse, LIVE_RUNS).read()).select(*RUN_COLUMNS)
