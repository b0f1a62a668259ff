"""Queries that replay stored tables through the streaming jobs, restarting the jobs mid-replay."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.queries import shared_sql as sql
from ledgerspark.queries.common import JANUARY, JANUARY_REPORT, read_archived_files
from ledgerspark.schemas import LOG_EVENTS, SNAPSHOTS
from ledgerspark.sources.ledger import Ledger
from ledgerspark.sources.tables import read_flat
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.streaming import marts, postings
from ledgerspark.streaming.extracts import stream_upserts
from ledgerspark.streaming.feeds import replay
from ledgerspark.streaming.runs import live_run_history, read_live_runs
from ledgerspark.streaming.sinks import LiveTable


def stream_account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate account turnover for all dates from the postings stream."""
    warehouse = Warehouse.temporary(spark)
    ledger = Ledger.from_folder(spark, data_dir)
    replay(
        ledger.postings,
        "entered_at",
        lambda stream: marts.stream_turnover(stream, warehouse, ledger),
    )
    return LiveTable(warehouse, marts.LIVE_TURNOVER).read()


ALL_TURNOVER_SQL = sql.WITH_LEGS + "select * from turnover"


def stream_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each account's January closing balance from the postings stream."""
    warehouse = Warehouse.temporary(spark)
    ledger = Ledger.from_folder(spark, data_dir)
    replay(
        ledger.postings,
        "entered_at",
        lambda stream: marts.stream_balances(stream, warehouse, ledger, JANUARY_REPORT),
    )
    return LiveTable(
        warehouse, marts.spec_for_period(marts.LIVE_BALANCES, JANUARY)
    ).read()


CLOSING_BALANCES_SQL = f"""{sql.WITH_BALANCES}
    select account_rk, balance_out, balance_out_rub, (
        select max(t.on_date) from turnover t
        where t.account_rk = b.account_rk and t.on_date {sql.IN_JANUARY}
    ) as last_posting_date
    from rolled b where on_date = {sql.MONTH_END}
"""


def stream_form_101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build January's Form 101 from the postings stream."""
    warehouse = Warehouse.temporary(spark)
    ledger = Ledger.from_folder(spark, data_dir)
    replay(
        ledger.postings,
        "entered_at",
        lambda stream: marts.live_form_101(stream, warehouse, ledger, JANUARY_REPORT),
    )
    return LiveTable(
        warehouse, marts.spec_for_period(marts.LIVE_FORM_101, JANUARY)
    ).read()


def stream_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the postings stream, keeping the first occurrence of each posting."""
    warehouse = Warehouse.temporary(spark)
    ledger = Ledger.from_folder(spark, data_dir)
    replay(
        ledger.postings,
        "entered_at",
        lambda stream: postings.distinct_postings(stream, warehouse),
    )
    return LiveTable(warehouse, postings.DISTINCT_POSTINGS).read()


DISTINCT_POSTINGS_SQL = """
    select distinct oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
    from ft_posting_f
"""


def stream_balance_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert balance snapshot extracts one batch at a time and return the resulting table."""
    warehouse = Warehouse.temporary(spark)
    warehouse.copy_from(Ledger.from_folder(spark, data_dir), SNAPSHOTS)
    files = read_archived_files(spark, data_dir, SNAPSHOTS)
    replay(
        files,
        "received_at",
        lambda stream: stream_upserts(stream, warehouse, SNAPSHOTS),
    )
    return warehouse.table(SNAPSHOTS).read()


def stream_posting_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed postings and count them by date and outcome (accepted or quarantine reason)."""
    warehouse = Warehouse.temporary(spark)
    ledger = Ledger.from_folder(spark, data_dir)
    replay(
        ledger.postings,
        "entered_at",
        lambda stream: postings.validate_postings(stream, warehouse, ledger),
    )
    return postings.count_validation_outcomes(warehouse)


_VERSIONS_IN_FORCE = (
    f"select 1 from md_account_d a where {sql.effective_on_sql('a', 'p.oper_date')}"
)
VALIDATION_COUNTS_SQL = f"""
    select oper_date, outcome, count(*) as postings
    from (
        select oper_date,
               case when oper_date is null then 'no_date'
                    when credit_account_rk is null or debet_account_rk is null then 'no_account'
                    when credit_amount is null or debet_amount is null then 'no_amount'
                    when exists ({_VERSIONS_IN_FORCE} and a.account_rk = p.credit_account_rk)
                     and exists ({_VERSIONS_IN_FORCE} and a.account_rk = p.debet_account_rk)
                    then 'accepted'
                    else 'not_in_force' end as outcome
        from ft_posting_f p
    )
    group by all
"""


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream's posting count, rouble value and back-dated count by hour of entry."""
    warehouse = Warehouse.temporary(spark)
    ledger = Ledger.from_folder(spark, data_dir)
    replay(
        ledger.postings,
        "entered_at",
        lambda stream: postings.monitor_volume(stream, warehouse, ledger),
    )
    return LiveTable(warehouse, postings.HOURLY_VOLUME).read()


HOURLY_VOLUME_SQL = f"""{sql.WITH_LEGS}
    select date_trunc('hour', entered_at) as hour_start, count(*) as postings,
           count(*) filter (p.oper_date < cast(entered_at as date)) as back_dated,
           min(p.oper_date) as oldest_oper_date,
           coalesce(sum(cast(debet_amount as decimal(24,2)) * rate), 0) as debet_rub
    from ft_posting_f p
    left join pricing d on d.account_rk = p.debet_account_rk and d.oper_date = p.oper_date
    where entered_at is not null group by all
"""


def stream_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run, updated incrementally from the log event stream."""
    warehouse = Warehouse.temporary(spark)
    events = read_flat(spark, data_dir, LOG_EVENTS)
    replay(events, "event_ts", lambda stream: live_run_history(stream, warehouse))
    return read_live_runs(warehouse)
