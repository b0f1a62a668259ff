"""Queries for the account, currency, exchange rate and chart of accounts dimensions."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.analytics import dimensions
from ledgerspark.periods import Period
from ledgerspark.queries import shared_sql as sql
from ledgerspark.queries.common import BOTH_MONTHS, JANUARY
from ledgerspark.schemas import ACCOUNTS, DIMENSIONS
from ledgerspark.sources.exchange import export_csv, import_csv
from ledgerspark.sources.ledger import Ledger
from ledgerspark.sources.scratch import scratch_path

_MART_DAYS = Period(BOTH_MONTHS.opening_day, BOTH_MONTHS.end)


def account_directory_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the accounts effective at the end of January to CSV and read them back."""
    ledger = Ledger.from_folder(spark, data_dir)
    directory_df = dimensions.build_account_directory(
        ledger.accounts, ledger.chart, ledger.currencies, JANUARY.end
    )
    export_dir = scratch_path(spark, "directory")
    export_csv(directory_df, export_dir)
    return import_csv(spark, export_dir, dict(directory_df.dtypes))


ACCOUNT_DIRECTORY_SQL = f"""
    select a.account_rk, a.account_number, a.char_type,
           substr(a.account_number, 1, 5) as ledger_account,
           l.chapter, l.section_name, l.ledger_account_name, c.currency_code
    from md_account_d a
    left join md_ledger_account_s l on l.ledger_account = substr(a.account_number, 1, 5)
        and {sql.effective_on_sql("l", sql.MONTH_END, "start_date", "end_date")}
    left join md_currency_d c on c.currency_rk = a.currency_rk
        and {sql.effective_on_sql("c", sql.MONTH_END)}
    where {sql.effective_on_sql("a", sql.MONTH_END)}
    qualify 1 = row_number() over (
        partition by a.account_rk
        order by a.data_actual_date desc, l.start_date desc, c.data_actual_date desc)
"""


def daily_rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's daily exchange rate from year end through February."""
    ledger = Ledger.from_folder(spark, data_dir)
    return dimensions.build_rate_calendar(ledger.currencies, ledger.rates, _MART_DAYS)


RATE_CALENDAR_SQL = f"""
    select d.currency_rk, d.on_date, c.currency_code, r.data_actual_date as rate_start,
           r.reduced_cource is not null as quoted,
           cast(coalesce(r.reduced_cource, 1) as decimal(14,8)) as rate
    from (
        select currency_rk, unnest((select list(on_date) from {sql.date_spine_sql(_MART_DAYS)})) as on_date
        from (select currency_rk from md_currency_d
              union select currency_rk from md_exchange_rate_d)
    ) d
    left join md_currency_d c on c.currency_rk = d.currency_rk and {sql.effective_on_sql("c", "d.on_date")}
    left join md_exchange_rate_d r
        on r.currency_rk = d.currency_rk and {sql.effective_on_sql("r", "d.on_date")}
    qualify 1 = row_number() over (
        partition by d.currency_rk, d.on_date
        order by c.data_actual_date desc, r.data_actual_date desc)
"""


def account_version_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's version history as non-overlapping validity intervals."""
    return dimensions.build_version_timeline(
        Ledger.from_folder(spark, data_dir).accounts, ACCOUNTS
    )


ACCOUNT_TIMELINE_SQL = f"""
    with cuts as (
        select account_rk, data_actual_date as valid_from from md_account_d
        union
        select account_rk, data_actual_end_date + 1 from md_account_d
        where data_actual_end_date is not null
    ),
    pieces as (
        select p.*, struct_pack(account_number, char_type, currency_rk, currency_code) as terms
        from (
            select *, lead(valid_from) over (partition by account_rk order by valid_from) - 1
                   as valid_to
            from cuts
        ) p
        join md_account_d a on a.account_rk = p.account_rk and {sql.effective_on_sql("a", "p.valid_from")}
        qualify 1 = row_number() over (
            partition by p.account_rk, p.valid_from order by a.data_actual_date desc)
    ),
    marked as (
        select *, lag(valid_to) over w is distinct from valid_from - 1
                  or lag(terms) over w is distinct from terms as is_first
        from pieces window w as (partition by account_rk order by valid_from)
    )
    select account_rk, min(valid_from) as valid_from,
           last(valid_to order by valid_from) as valid_to,
           terms.account_number, terms.char_type, terms.currency_rk, terms.currency_code
    from (
        select *, count_if(is_first) over (partition by account_rk order by valid_from) as run
        from marked
    )
    group by account_rk, run, terms
"""


def version_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reversed validity intervals, overlaps and gaps in all four dimensions."""
    ledger = Ledger.from_folder(spark, data_dir)
    return dimensions.interval_faults({spec: ledger.read(spec) for spec in DIMENSIONS})


_ALL_VERSIONS = " union all ".join(
    f"select '{spec.name}' as table_name, cast({spec.entity} as text) as entity,"
    f" {spec.start} as valid_from, {spec.end} as valid_to from {spec.name}"
    for spec in DIMENSIONS
)
INTERVAL_FAULTS_SQL = f"""
    with versions as ({_ALL_VERSIONS}),
    compared as (
        select v.*, (
            select max(coalesce(e.valid_to, date '99999-01-01')) from versions e
            where e.table_name = v.table_name and e.entity = v.entity
                and e.valid_from < v.valid_from and (e.valid_to < e.valid_from) is not true
        ) as covered_to
        from versions v
    )
    select table_name, entity, valid_from, valid_to,
           case when valid_to < valid_from then 'reversed'
                when valid_from <= covered_to then 'overlap'
                when valid_from > covered_to + 1 then 'gap' end as problem,
           case when problem = 'gap' then valid_from - covered_to - 1 end as gap_days
    from compared where problem is not null
"""


def account_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account versions that are malformed or inconsistent with the chart or currency table."""
    ledger = Ledger.from_folder(spark, data_dir)
    return dimensions.account_faults(ledger.accounts, ledger.chart, ledger.currencies)


_IN_CHART = (
    "select 1 from md_ledger_account_s l where l.ledger_account = a.account_number[:5]"
)
_IN_LIST = "select 1 from md_currency_d c where c.currency_rk = a.currency_rk"
ACCOUNT_FAULTS_SQL = " union all ".join(
    f"select account_rk, data_actual_date, '{problem}' as problem from md_account_d a where {predicate}"
    for problem, predicate in {
        "bad_number": "regexp_full_match(account_number, '[0-9]{20}') is not true",
        "bad_side": "(char_type in ('А', 'П')) is not true",
        "no_ledger": f"not exists ({_IN_CHART})",
        "side_differs": f"exists ({_IN_CHART})"
        f" and not exists ({_IN_CHART} and l.characteristic = a.char_type)",
        "no_currency": f"not exists ({_IN_LIST})",
        "code_differs": f"exists ({_IN_LIST})"
        f" and not exists ({_IN_LIST} and c.currency_code = a.currency_code)",
    }.items()
)
