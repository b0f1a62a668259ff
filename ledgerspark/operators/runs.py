"""Aggregate start and finish events into one row per run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNNING = "Running"
SUCCESS = "Success"
ERROR = "Error"

# Job names used in the run log.
LOAD_PREFIX = "load_"
CALCULATION_PREFIX = "fill_"
FILL_TURNOVER = "fill_account_turnover_f"
FILL_BALANCES = "fill_account_balance_f"
FILL_FORM_101 = "fill_f101_round_f"
EXPORT_FORM_101 = "export_f101"
IMPORT_FORM_101 = "import_f101"
CHECK_DELIVERY = "check_delivery"
CHECK_SEED = "check_opening_balance"

# Maximum length of a logged error message, in characters.
LOAD_ERROR_LENGTH = 500
OTHER_ERROR_LENGTH = 200

RUN_COLUMNS = ("id", "dag_id", "start_ts", "end_ts", "status", "message")

# Struct fields are ordered by precedence, so min() selects the event to keep.
START_TYPE = "struct<ts:timestamp_ntz, no_dag:boolean, dag_id:string, no_message:boolean, message:string>"
FINISH_TYPE = (
    "struct<age:interval day to second, status:string, no_message:boolean, message:string,"
    " ts:timestamp_ntz>"
)
_START = "struct(event_ts, dag_id is null, dag_id, message is null, message)"
_FINISH = "struct(timestamp_ntz'1970-01-01' - event_ts, status, message is null, message, event_ts)"


def aggregate_run_events(
    events: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each run's earliest ``start``, latest ``finish`` and the max of each extra column.

    Ties prefer errors, then the lexicographically smallest text. Both events are selected with
    ``min``, so duplicates and arrival order do not matter and the result can be re-aggregated
    with later events.
    """
    event_aggs = (
        f"cast(min(if(status = '{RUNNING}', {_START}, null)) as {START_TYPE}) as start",
        f"cast(min(if(status = '{RUNNING}', null, {_FINISH})) as {FINISH_TYPE}) as finish",
    )
    return (
        events.filter(F.col("status").isin(RUNNING, SUCCESS, ERROR))
        .groupBy("id")
        .agg(
            *map(F.expr, event_aggs),
            *[F.max(name).alias(name) for name in extra_columns],
        )
    )


def describe_runs(runs: DataFrame) -> DataFrame:
    """Add the DAG ID, timestamps, status and message to aggregated runs."""
    message = F.nvl("finish.message", "start.message")
    is_load = F.col("start.dag_id").startswith(LOAD_PREFIX)
    truncated = F.left(
        message, F.when(is_load, LOAD_ERROR_LENGTH).otherwise(OTHER_ERROR_LENGTH)
    )
    return runs.withColumns(
        {
            "dag_id": F.col("start.dag_id"),
            "start_ts": F.col("start.ts"),
            "end_ts": F.col("finish.ts"),
            "status": F.nvl("finish.status", F.lit(RUNNING)),
            "message": F.when(F.col("finish.status") == ERROR, truncated).otherwise(
                message
            ),
        }
    )


def run_history(events: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per run. A run without a finish event has the status ``Running``."""
    return describe_runs(aggregate_run_events(events, extra_columns)).select(
        *RUN_COLUMNS, *extra_columns
    )
