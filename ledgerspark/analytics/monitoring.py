"""Job health monitoring based on the run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.running import RunningTotal, running_totals
from ledgerspark.operators.runs import (
    CALCULATION_PREFIX,
    ERROR,
    FILL_BALANCES,
    FILL_TURNOVER,
    LOAD_PREFIX,
    RUNNING,
    SUCCESS,
    describe_runs,
    aggregate_run_events,
)
from ledgerspark.periods import Period, filter_by_period


def compute_daily_run_statistics(runs: DataFrame) -> DataFrame:
    """Compute status counts and exact duration percentiles per process and start date.

    Durations are computed only for successful runs with ``end_ts >= start_ts``.
    """
    group_cols = ("dag_id", "run_date")
    has_duration = f"status = '{SUCCESS}' and end_ts >= start_ts"
    started_runs = runs.filter("start_ts is not null").selectExpr(
        "dag_id",
        "cast(start_ts as date) as run_date",
        "status",
        f"if({has_duration}, cast(end_ts - start_ts as decimal(20,6)), null) as seconds",
    )
    # A group's summary row sorts first, so the running total carries its size to the duration rows.
    histogram = started_runs.groupingSets(
        [group_cols, [*group_cols, "seconds"]], *group_cols, "seconds"
    ).agg(
        (F.grouping("seconds") == 0).alias("is_duration"),
        F.expr("count(1) as runs"),
        F.expr(f"count_if(status = '{SUCCESS}') as succeeded"),
        F.expr(f"count_if(status = '{ERROR}') as failed"),
        F.expr(f"count_if(status = '{RUNNING}') as running"),
        F.count("seconds").alias("timed"),
    )
    ranked = running_totals(
        histogram.selectExpr(
            "*",
            "if(is_duration, timed, 0) as here",
            "if(is_duration, 0, timed) as announced",
        ),
        order=(*group_cols, "is_duration", "seconds"),
        totals={
            "rank": RunningTotal("here", group_cols),
            "size": RunningTotal("announced", group_cols),
        },
    )
    counts = [
        f"max({name}) filter (where not is_duration) as {name}"
        for name in ("runs", "succeeded", "failed", "running")
    ]
    percentiles = [
        f"double(min(seconds) filter (where rank * 100 >= size * {percent})) as {name}_seconds"
        for name, percent in {"median": 50, "p95": 95, "max": 100}.items()
    ]
    return ranked.groupBy(*group_cols).agg(*map(F.expr, counts + percentiles))


def get_mart_date_statuses(events: DataFrame, period: Period) -> DataFrame:
    """Classify each date of the two daily marts as missing, failed, running, stale or done.

    A run's date is parsed from the end of its start message. Balances are stale if their run
    started before that day's turnover or the previous day's balances last finished. Dates logged
    with the same ``step_id`` were computed together and do not make each other stale.
    """
    if "step_id" not in events.columns:
        events = events.withColumn("step_id", F.lit(None).cast("string"))
    on_date = F.regexp_substr("start.message", F.lit(r"\d{4}-\d\d-\d\d\z")).try_cast(
        "date"
    )
    runs_by_date = (
        describe_runs(aggregate_run_events(events, ["step_id"]))
        .filter(F.col("dag_id").isin(FILL_TURNOVER, FILL_BALANCES))
        .groupBy("dag_id", on_date.alias("on_date"))
        .agg(
            F.expr("count(1) as attempts"),
            F.expr("max(struct(start_ts, id, status, step_id)) as last_run"),
            F.expr(
                f"max(if(status = '{SUCCESS}', struct(end_ts, step_id), null)) as last_success"
            ),
        )
    )
    # Emit two rows per mart date: its own status, and its last success for the downstream balances.
    dependent_date = f"on_date + if(dag_id = '{FILL_BALANCES}', 1, 0)"
    status_rows = runs_by_date.selectExpr(f"""stack(2,
            dag_id, on_date, attempts, last_run, null,
            '{FILL_BALANCES}', {dependent_date}, 0L, null, last_success
        ) as (dag_id, on_date, attempts, last_run, last_input)""")
    expected_dates = (
        events.sparkSession.sql(
            f"values ('{FILL_TURNOVER}'), ('{FILL_BALANCES}') as marts(dag_id)"
        )
        .withColumn("on_date", period.each_day())
        .withColumn("attempts", F.lit(0))
    )
    state = f"""case
        when last_run is null then 'missing'
        when last_run.status = '{ERROR}' then 'failed'
        when last_run.status = '{RUNNING}' then 'running'
        when last_run.step_id = last_input.step_id then 'done'
        when last_run.start_ts < last_input.end_ts then 'stale'
        else 'done'
    end as state"""
    return (
        filter_by_period(status_rows, "on_date", period)
        .unionByName(expected_dates, allowMissingColumns=True)
        .groupBy("dag_id", "on_date")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.max("last_run").alias("last_run"),
            F.max("last_input").alias("last_input"),
        )
        .selectExpr(
            "dag_id", "on_date", "attempts", "last_run.id as last_run_id", state
        )
    )


def find_runs_overlapping_loads(runs: DataFrame) -> DataFrame:
    """Return the mart and report runs that overlapped a load, with the number of such loads.

    The overlap count is the loads started before the run's end minus those ended by its start.
    Both are running counts over a timeline, which avoids a self-join of the runs.
    """
    finished_runs = runs.filter("end_ts > start_ts").selectExpr(
        "struct(id, dag_id, start_ts, end_ts) as run",
        f"startswith(dag_id, '{LOAD_PREFIX}') as is_load",
        f"if(status = '{ERROR}', 1, 0) as failed",
    )
    relevant_runs = finished_runs.filter(
        f"is_load or startswith(run.dag_id, '{CALCULATION_PREFIX}')"
    )
    # Timeline +1 holds load starts and calculation ends; -1 holds load ends and calculation starts.
    # Ends sort before starts at the same timestamp, so back-to-back runs do not overlap.
    boundary_events = relevant_runs.selectExpr(
        "if(is_load, null, run) as run",
        "if(is_load, 1, 0) as load",
        "if(is_load, failed, 0) as failed_load",
        """stack(2,
            if(is_load, 1, -1), run.start_ts, true,
            if(is_load, -1, 1), run.end_ts, false
        ) as (line, moment, is_start)""",
    )
    running_counts = running_totals(
        boundary_events,
        order=("line", "moment", "is_start"),
        totals={
            "loads": RunningTotal("load", within=("line",)),
            "failed_loads": RunningTotal("failed_load", within=("line",)),
        },
    )
    return (
        running_counts.filter("run is not null")
        .groupBy("run.id", "run.dag_id", "run.start_ts", "run.end_ts")
        .agg(
            F.expr("sum(line * loads) as loads"),
            F.expr("sum(line * failed_loads) as failed_loads"),
        )
        .filter("loads > 0")
    )
