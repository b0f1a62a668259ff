"""Monitoring queries over the ETL run log."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.analytics import monitoring
from ledgerspark.operators import runs
from ledgerspark.queries import shared_sql as sql
from ledgerspark.queries.common import BOTH_MONTHS
from ledgerspark.schemas import LOG_EVENTS
from ledgerspark.sources.tables import read_flat

_WITH_RUNS = """
    with starts as (
        select * from etl_log_events where status = 'Running'
        qualify 1 = row_number() over (partition by id order by event_ts, dag_id, message)
    ),
    finishes as (
        select * from etl_log_events where status in ('Success', 'Error')
        qualify 1 = row_number() over (partition by id order by event_ts desc, status, message)
    ),
    runs as (
        select id, s.dag_id, s.event_ts as start_ts, f.event_ts as end_ts,
               coalesce(f.status, 'Running') as status, s.message as start_message,
               coalesce(f.message, s.message) as whole_message,
               if(starts_with(s.dag_id, 'load_'), 500, 200) as error_length,
               if(f.status = 'Error', whole_message[:error_length], whole_message) as message
        from starts s full join finishes f using (id)
    )
"""


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run with its start and end times, status and message."""
    return runs.run_history(read_flat(spark, data_dir, LOG_EVENTS))


RUN_HISTORY_SQL = (
    _WITH_RUNS + "select id, dag_id, start_ts, end_ts, status, message from runs"
)


def run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status counts and run duration statistics per DAG and day."""
    return monitoring.compute_daily_run_statistics(run_history(spark, data_dir))


RUN_STATISTICS_SQL = f"""{_WITH_RUNS}
    select dag_id, cast(start_ts as date) as run_date, count(*) as runs,
           count(*) filter (status = 'Success') as succeeded,
           count(*) filter (status = 'Error') as failed,
           count(*) filter (status = 'Running') as running,
           list(took order by took)[(50 * count(took) + 99) // 100] as median_seconds,
           list(took order by took)[(95 * count(took) + 99) // 100] as p95_seconds,
           max(took) as max_seconds
    from (
        select *, case when status = 'Success' and end_ts >= start_ts
                       then (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 end as took
        from runs where start_ts is not null
    )
    group by 1, 2
"""


def mart_dates_to_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of both daily marts for each date in January and February."""
    return monitoring.get_mart_date_statuses(
        read_flat(spark, data_dir, LOG_EVENTS), BOTH_MONTHS
    )


MART_DATE_STATES_SQL = f"""{_WITH_RUNS},
    mart_runs as (select *, right(start_message, 10) as label from runs),
    latest as (
        select c.dag_id, c.on_date, r.id, r.status, r.start_ts, count(r.id) over w as attempts
        from (
            select on_date, unnest(['fill_account_turnover_f', 'fill_account_balance_f']) as dag_id
            from {sql.date_spine_sql(BOTH_MONTHS)}
        ) c
        left join mart_runs r on r.dag_id = c.dag_id and r.label = cast(c.on_date as text)
        window w as (partition by c.dag_id, c.on_date)
        qualify 1 = row_number() over (w order by r.start_ts desc, r.id desc)
    )
    select dag_id, on_date, attempts, id as last_run_id,
           case when id is null then 'missing'
                when status = 'Error' then 'failed'
                when status = 'Running' then 'running'
                when dag_id = 'fill_account_balance_f' and exists (
                    select 1 from mart_runs i
                    where i.status = 'Success' and i.end_ts > l.start_ts and i.label = cast(
                        case i.dag_id when 'fill_account_turnover_f' then l.on_date
                                      when 'fill_account_balance_f' then l.on_date - 1 end as text)
                ) then 'stale'
                else 'done' end as state
    from latest l
"""


def marts_run_during_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mart runs that overlapped a load and may have read partially refreshed tables."""
    return monitoring.find_runs_overlapping_loads(run_history(spark, data_dir))


CALCULATIONS_DURING_LOADS_SQL = f"""{_WITH_RUNS},
    lasting as (select * from runs where end_ts > start_ts)
    select c.id, c.dag_id, c.start_ts, c.end_ts, count(*) as loads,
           count(*) filter (l.status = 'Error') as failed_loads
    from lasting c join lasting l on l.start_ts < c.end_ts and c.start_ts < l.end_ts
    where starts_with(c.dag_id, 'fill_') and starts_with(l.dag_id, 'load_')
    group by all
"""
